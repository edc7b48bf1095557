"""Combined record extraction for all five feeds, with rejection reports and ingest metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from oddsmill.operators.frames import union_by_name
from oddsmill.session import materialize
from oddsmill.sources.leaderboard import MLB_LEADERBOARD
from oddsmill.sources.payloads import (
    BAD_PAYLOAD,
    PAYLOAD_METADATA_COLS,
    FieldCheck,
    Feed,
    build_feed_records,
    is_accepted,
    parse_payloads,
)
from oddsmill.sources.schedule import MLB_SCHEDULE
from oddsmill.sources.scoreboard import NFL_SCOREBOARD
from oddsmill.sources.sportsbook import MLB_SPORTSBOOK, NFL_SPORTSBOOK

FEEDS = {
    feed.name: feed
    for feed in (
        MLB_SCHEDULE,
        MLB_SPORTSBOOK,
        MLB_LEADERBOARD,
        NFL_SPORTSBOOK,
        NFL_SCOREBOARD,
    )
}

WHOLE_PAYLOAD_POS = -1

_FIELD_ERROR_DDL = "struct<field: string, text: string, rejects: boolean>"


def extract_records(payloads: DataFrame, feed_name: str | None = None) -> DataFrame:
    """Run `build_feed_records` for one feed or all feeds, reading and parsing each body once.

    When all feeds are read, payloads from unknown feeds are rejected entirely.
    """
    if feed_name is not None:
        feed = FEEDS[feed_name]
        feed_payloads = payloads.where(col("feed") == feed.name)
        return build_feed_records(parse_payloads(feed_payloads, [feed]), feed)
    parsed = materialize(
        parse_payloads(payloads, list(FEEDS.values())), "parsed-payloads"
    )
    unknown_payloads = parsed.where(~col("feed").isin(*FEEDS)).select(
        *PAYLOAD_METADATA_COLS
    )
    return union_by_name(
        *[build_feed_records(parsed, feed) for feed in FEEDS.values()],
        unknown_payloads.withColumn("reason", lit(BAD_PAYLOAD)),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected payloads and records with the reason. `pos` is -1 for an entire payload."""
    return records.where(isnotnull("reason")).select(
        "payload_id",
        zeroifnull("table_idx").alias("table_idx"),
        coalesce("row_idx", lit(WHOLE_PAYLOAD_POS)).alias("pos"),
        "feed",
        "reason",
    )


def field_faults(payloads: DataFrame) -> DataFrame:
    """Return one row per missing or unparseable `field` of a JSON record, with its raw `text`.

    A record appears in `rejected_records` if and only if one of its errors has `rejects` set. Other
    errors invalidate only that value. A non-object element is missing every required field.
    """
    return union_by_name(
        *(
            _extract_field_errors(payloads, feed)
            for feed in FEEDS.values()
            if feed.checks
        )
    )


def _extract_field_errors(payloads: DataFrame, feed: Feed) -> DataFrame:
    def build_error(check: FieldCheck) -> Column:
        error = struct(lit(check.field), check.text or lit(None), lit(check.rejects))
        return when(~check.passes, error.cast(_FIELD_ERROR_DDL))

    parsed = parse_payloads(payloads.where(col("feed") == feed.name), [feed])
    records = feed.to_records(
        parsed.select(*PAYLOAD_METADATA_COLS, col(feed.name).alias("sections"))
    )
    errors = array_compact(array(*map(build_error, feed.checks())))
    return records.where(isnotnull("pos")).select(
        *PAYLOAD_METADATA_COLS, "pos", inline(errors)
    )


def compute_ingest_counts(records: DataFrame) -> DataFrame:
    """Count input elements or rows (`seen`) and accepted records (`kept`) per payload section."""
    return (
        records.where(isnotnull("section_idx"))
        .groupBy("payload_id", "section_idx", "feed", "section_label")
        .agg(
            F.sum(when(isnull("pos"), 0).otherwise(col("row_count"))).alias("seen"),
            count_if(is_accepted()).alias("kept"),
        )
    )


def aggregate_counts_by_feed(counts: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_ingest_counts` by feed."""
    return counts.groupBy("feed").agg(
        count_if(col("section_idx") == 0).alias("payloads"),
        count("*").alias("sections"),
        F.sum("seen").alias("seen"),
        F.sum("kept").alias("kept"),
    )
