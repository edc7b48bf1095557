"""Roll back payloads captured in a date range, as if they had never been ingested."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from oddsmill.functions.dates import utc_day
from oddsmill.operators.frames import union_by_name
from oddsmill.operators.skew import salted_join
from oddsmill.schemas import GAME_DETAIL_COLS, MLB, PLAYER_STATS_SCHEMA
from oddsmill.session import materialize
from oddsmill.sources.feeds import extract_records
from oddsmill.sources.payloads import is_accepted
from oddsmill.sources.scoreboard import NFL_SCOREBOARD
from oddsmill.sources.sportsbook import NFL_SPORTSBOOK
from oddsmill.store.catalog import Store
from oddsmill.store.merged import MergedTable
from oddsmill.store.writes import remove_payloads, get_distinct_new_rows

_FIRST_WRITE_WINS_FEEDS = (NFL_SPORTSBOOK.name, NFL_SCOREBOARD.name)


def retract_payloads(
    store: Store,
    payloads: DataFrame,
    first_day: date,
    last_day: date,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """Delete rows captured in a UTC date range and restore the rows they overwrote or blocked.

    `payloads` must contain every payload ingested into the store. Replacement rows come from the
    remaining payloads and from each table's initial load. Previously retracted payloads stay
    excluded until a refresh ingests them again. Overwritten rows that came from update batches are
    not retained, so those batches must be replayed.

    After a refresh of all these payloads, pass its `accepted` records to avoid parsing them again.

    Only the parts that contain a retracted row are rewritten. Each table write is atomic, so
    rerunning an interrupted retraction completes it. Returns the number of rows this run
    `removed` and `restored` for each game or player.
    """

    def is_in_period(timestamp_col: str) -> Column:
        return utc_day(timestamp_col).between(first_day, last_day)

    retracted_ids = payloads.where(is_in_period("fetched_at")).select("payload_id")
    store.retracted_payloads.append(
        get_distinct_new_rows(
            retracted_ids, store.retracted_payloads.read(), "payload_id"
        )
    )
    remove_payloads(store.rejected_records, retracted_ids)

    # Football games are first-write-wins, so their replacements can only come from after the
    # period. Everything else is last-write-wins, so replacements can only come from before it.
    day = utc_day("fetched_at")
    is_football = col("feed").isin(*_FIRST_WRITE_WINS_FEEDS)
    is_candidate = when(is_football, day > last_day).otherwise(day < first_day)
    if accepted is None:
        records = extract_records(payloads.where(is_candidate))
    else:
        records = accepted.where(is_candidate)
    records = records.join(store.retracted_payloads.read(), "payload_id", "left_anti")
    records = materialize(records.where(is_accepted()).drop("cells"), "records")

    is_retracted = (col("write_order.feed_rank") >= 0) & is_in_period(
        "write_order.fetched_at"
    )
    game_changes = _replace_retracted_rows(store.games, is_retracted, records)
    batter_changes = _replace_retracted_rows(store.player_stats, is_retracted, records)
    # Quotes never overwrite other rows, so only the retracted ones need to be diffed.
    is_retracted_quote = col("snapshot_day").between(first_day, last_day) & is_retracted
    retracted_quotes = store.odds.read().where(is_retracted_quote)
    store.odds.delete(is_retracted_quote)

    stat_cols = [
        name for name in PLAYER_STATS_SCHEMA.names if name not in ("id", "player_name")
    ]
    return union_by_name(
        _diff_rows("games", *game_changes, "sport", "game_id", *GAME_DETAIL_COLS),
        _diff_rows(
            "odds",
            retracted_quotes,
            store.odds.read().where(is_retracted_quote),
            "sport",
            "game_id",
        ),
        _diff_rows(
            "player_stats", *batter_changes, lit(MLB), "player_name", *stat_cols
        ),
    )


def _replace_retracted_rows(
    table: MergedTable, is_retracted: Column, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Re-merge each retracted key from its remaining records. Return the rows before and after."""
    key_cols = list(table.key)
    is_retained = ~is_retracted.eqNullSafe(True)
    before = materialize(table.read().where(is_retracted), "retracted")
    affected_keys = before.select(key_cols).dropna()
    initial_rows = table.read_as_loaded().withColumn(
        "payload_id", xxhash64(*table.schema.names)
    )
    candidates = union_by_name(initial_rows, records).dropna(subset=key_cols)
    replacements = salted_join(candidates, affected_keys, key_cols, salt="payload_id")
    replacements = replacements.withColumns(dict(table.derived)).select(
        table.schema.names
    )
    table.rewrite(
        before, lambda df: table.rule(df.unionByName(replacements).where(is_retained))
    )
    return before, table.read(lambda df: df.join(affected_keys, key_cols, "left_semi"))


def _diff_rows(
    table_name: str, before: DataFrame, after: DataFrame, *columns: Column | str
) -> DataFrame:
    """Count removed and restored rows by comparing `columns`, starting with sport and subject."""
    compare_cols = ["sport", "subject", *columns[2:]]
    signed_rows = before.select(*columns, lit(-1)).union(after.select(*columns, lit(1)))
    delta = col("gain")
    return (
        signed_rows.toDF(*compare_cols, "gain")
        .groupBy(compare_cols)
        .agg(F.sum(delta).alias("gain"))
        .where(delta != 0)
        .groupBy(lit(table_name).alias("table_name"), "sport", "subject")
        .agg(
            F.sum(greatest(-delta, lit(0))).alias("removed"),
            F.sum(greatest(delta, lit(0))).alias("restored"),
        )
    )
