"""Parsing logic shared by all feeds: a payload contains sections, and a section contains records.

A section is one day of a schedule, one table on a page or a scoreboard's event list.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    transform,
    when,
)

from oddsmill.functions.lineage import record_id, write_order
from oddsmill.functions.text import has_text
from oddsmill.operators.frames import ensure_min_parallelism
from oddsmill.session import cap_size_conf
from oddsmill.sources.documents import (
    parse_json_in_jvm,
    parse_json_in_python,
    apply_if_not_null,
)

# Tie-break order for applying payloads with the same capture timestamp.
FEED_ORDER = (
    "mlb_schedule",
    "mlb_sportsbook",
    "mlb_leaderboard",
    "nfl_sportsbook",
    "nfl_scoreboard",
)

BAD_PAYLOAD = "bad_payload"
NO_TABLE = "no_table"
MISSING_FIELD = "missing_field"
SHORT_ROW = "short_row"
MISSING_TEAM = "missing_team"
UNPAIRED_ROW = "unpaired_row"

PAYLOAD_METADATA_COLS = ("payload_id", "feed", "fetched_at")

# A Python worker holds an entire batch of bodies and their parsed output in memory at once.
BODY_BATCH_BYTES = 2 << 20


class FieldCheck(NamedTuple):
    """A validation rule for one field of a record. `passes` is never null."""

    field: str
    # Column holding the field's raw text, or None for a presence-only check.
    text: str | None
    passes: Column
    # Whether a failure rejects the entire record rather than invalidating only this value.
    rejects: bool = True


def missing_field(checks: Sequence[FieldCheck]) -> Column:
    """Build the `fault` column: `MISSING_FIELD` if any check with `rejects` set fails, else null."""
    return when(
        ~least(*(check.passes for check in checks if check.rejects)), MISSING_FIELD
    )


@dataclass(frozen=True)
class Feed:
    """Parsing and validation configuration for one feed."""

    name: str
    # Target tables in the store.
    tables: tuple[str, ...]
    # Parses a body into an array of (label, records), or null on failure (see `unreadable`).
    sections: Callable[[Column], Column]
    unreadable: str
    # Converts payloads with `sections` to typed rows, setting `fault` on invalid records.
    to_records: Callable[[DataFrame], DataFrame]
    # Slower fallback parser for bodies that `sections` fails to parse.
    second_reading: Callable[[Column], Column] | None = None
    # Builds the validation rules for the output of `to_records`, for feeds with named fields.
    checks: Callable[[], list[FieldCheck]] | None = None


def build_json_feed(
    name: str,
    tables: tuple[str, ...],
    schema: str,
    build_sections: Callable[[Column], Column],
    to_records: Callable[[DataFrame], DataFrame],
    build_checks: Callable[[], list[FieldCheck]],
) -> Feed:
    """Create a feed whose `sections` are built from a JSON object with the given schema."""
    return Feed(
        name,
        tables,
        lambda body: apply_if_not_null(parse_json_in_jvm(body, schema), build_sections),
        BAD_PAYLOAD,
        to_records,
        lambda body: apply_if_not_null(
            parse_json_in_python(body, schema), build_sections
        ),
        build_checks,
    )


def repartition_for_parsing(payloads: DataFrame) -> DataFrame:
    """Distribute payloads across all cores and cap Arrow batches at about `BODY_BATCH_BYTES`.

    A body is never split: an oversized one ends its batch.
    """
    batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    cap_size_conf(payloads.sparkSession, batch_size_key, BODY_BATCH_BYTES)
    return ensure_min_parallelism(payloads)


def parse_payloads(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per distinct payload, with its parsed sections in a column named after its feed.

    Bodies are parsed map-side before deduplication, so only the much smaller parsed output is
    shuffled.
    """
    section_cols = [
        feed.sections(when(col("feed") == feed.name, col("body"))).alias(feed.name)
        for feed in feeds
    ]
    fallback_cols = {
        feed.name: coalesce(
            feed.name, feed.second_reading(when(is_unparsed, col("body")))
        )
        for feed in feeds
        for is_unparsed in [(col("feed") == feed.name) & isnull(feed.name)]
        if feed.second_reading
    }
    return (
        repartition_for_parsing(payloads)
        .select(
            *PAYLOAD_METADATA_COLS,
            has_text("body").alias("has_body"),
            "body",
            *section_cols,
        )
        .withColumns(fallback_cols)
        .drop("body")
        .dropDuplicates(["payload_id"])
    )


def explode_sections(payloads: DataFrame) -> DataFrame:
    """Explode `sections` into one row per `record`.

    `record_idx` is the index within the section and `pos` the index within the payload. An empty
    section or a payload without sections yields one row with null in both. `table_idx`, `row_idx`
    and `row_count` give a record's source location for reporting; a feed may override them.
    """
    passthrough_cols = [name for name in payloads.columns if name != "sections"]
    section_sizes = transform(
        "sections.records", lambda records: F.size(records)
    ).alias("_sizes")
    section_offset = aggregate(
        F.slice("_sizes", 1, "section_idx"), lit(0), lambda acc, size: acc + size
    )
    pos = col("_earlier") + col("record_idx")
    position_cols = {
        "pos": pos,
        "table_idx": lit(0),
        "row_idx": pos,
        "row_count": lit(1),
    }
    return (
        payloads.select(
            *passthrough_cols,
            section_sizes,
            posexplode_outer("sections").alias("section_idx", "_one"),
        )
        .select(
            *passthrough_cols, "section_idx", "_one.*", section_offset.alias("_earlier")
        )
        .select("*", posexplode_outer("records").alias("record_idx", "record"))
        .withColumns({"section_label": col("label"), **position_cols})
        .drop("label", "records", "_earlier")
    )


def build_feed_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Build all records, accepted and rejected, from the feed's parsed payloads.

    Rejected records and payloads have a non-null `reason`. IDs and write order are derived only
    from the payload, so a replay produces identical rows.
    """
    parse_failure_reason = when(col("has_body"), feed.unreadable).otherwise(BAD_PAYLOAD)
    payloads = parsed.where(col("feed") == feed.name).select(
        *PAYLOAD_METADATA_COLS,
        col(feed.name).alias("sections"),
        when(isnull(feed.name), parse_failure_reason).alias("reason"),
    )
    pos = col("pos")
    metadata_cols = {
        "reason": when(pos.isNull(), col("reason")).otherwise(col("fault")),
        "has_quote": isnotnull("updated_at") if "odds" in feed.tables else lit(False),
        "id": record_id("payload_id", pos),
        "write_order": write_order("payload_id", FEED_ORDER.index(feed.name), pos),
    }
    return feed.to_records(payloads).withColumns(metadata_cols).drop("record", "fault")


def is_accepted() -> Column:
    """Return a predicate that matches valid records in the output of `build_feed_records`."""
    return isnotnull("pos") & isnull("reason")


def extract_accepted_records(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's payloads and return its valid records."""
    parsed = parse_payloads(payloads.where(col("feed") == feed.name), [feed])
    return build_feed_records(parsed, feed).where(is_accepted())
