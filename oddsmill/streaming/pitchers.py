"""Enrich a stream of MLB quotes with the listed pitchers from a stream of game updates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from oddsmill.functions.dates import utc_day
from oddsmill.operators.ranking import last_per_key
from oddsmill.operators.skew import salted_join
from oddsmill.plans.pitchers import LISTING_TTL, tag_with_pitchers
from oddsmill.schemas import DATE, LONG, MLB, PITCHER_COLS, STRING, TIMESTAMP, schema
from oddsmill.session import materialize
from oddsmill.store.layout import PartitionLayout
from oddsmill.store.merged import MergedTable
from oddsmill.store.table import Table
from oddsmill.streaming.batches import BATCHES_PER_REWRITE, StreamConfig

_PITCHERS_SCHEMA = schema(**dict.fromkeys(PITCHER_COLS, STRING))
_QUOTE_SCHEMA = schema(
    id=LONG, game_id=STRING, provider=STRING, fetched_at=TIMESTAMP, fetch_day=DATE
)
_LISTING_SCHEMA = schema(
    schema(id=LONG, game_id=STRING, fetched_at=TIMESTAMP, fetch_day=DATE),
    _PITCHERS_SCHEMA,
)
TAGGED_QUOTES_SCHEMA = schema(
    _QUOTE_SCHEMA, schema(update_id=LONG), _PITCHERS_SCHEMA, listed_at=TIMESTAMP
)

_DAILY_LAYOUT = PartitionLayout(("fetch_day",))
_LISTING_TTL = timedelta(seconds=LISTING_TTL)


def stream_quotes_with_pitchers(
    raw_quotes: DataFrame,
    game_updates: DataFrame,
    path: str,
    stream_config: StreamConfig,
) -> MergedTable:
    """Maintain a table under `path` of MLB quotes and the pitchers listed at their fetch time.

    A listing may arrive long after the quotes it applies to, so each micro-batch tags its own
    quotes and also reprocesses the stored quotes for the games and days its listings cover.
    When a quote is tagged more than once, the row from the latest listing is kept.
    """
    spark = raw_quotes.sparkSession
    listings_table = Table(spark, f"{path}/listings", _LISTING_SCHEMA, _DAILY_LAYOUT)
    tagged_table = MergedTable(
        spark,
        f"{path}/tagged_quotes",
        TAGGED_QUOTES_SCHEMA,
        _DAILY_LAYOUT,
        rule=lambda df: last_per_key(df, ["id"], ["listed_at", "update_id"]),
        rewrite_every=BATCHES_PER_REWRITE,
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        day = col("fetch_day")
        first_day, last_day = batch_df.agg(F.min(day), F.max(day)).first()
        if first_day is None:
            return
        partition_filter = day.between(
            first_day - _LISTING_TTL, last_day + _LISTING_TTL
        )
        new_listings = (
            batch_df.where(~col("is_quote")).select(_LISTING_SCHEMA.names).distinct()
        )
        listings_table.append(new_listings, batch_id)

        days_covered = explode(sequence(day, date_add(day, _LISTING_TTL.days)))
        affected_keys = new_listings.select(
            "game_id", days_covered.alias("fetch_day")
        ).distinct()
        stale_quotes = tagged_table.read(
            lambda df: salted_join(
                df.where(partition_filter),
                affected_keys,
                affected_keys.columns,
                salt="id",
            )
        )
        new_quotes = batch_df.where("is_quote").select(_QUOTE_SCHEMA.names)
        quotes = materialize(
            new_quotes.union(stale_quotes.select(_QUOTE_SCHEMA.names)).distinct(),
            "quotes",
        )
        tagged_table.merge(
            tag_with_pitchers(quotes, listings_table.read().where(partition_filter)),
            batch_id,
        )

    events = raw_quotes.withColumn("is_quote", lit(True)).unionByName(
        game_updates.withColumn("is_quote", lit(False)), allowMissingColumns=True
    )
    mlb_events = events.where(col("sport") == MLB).withColumn(
        "fetch_day", utc_day("fetched_at")
    )
    stream_config.run(
        mlb_events.select("is_quote", *_QUOTE_SCHEMA.names, *PITCHER_COLS),
        process_batch,
    )
    return tagged_table
