"""Time-based matching operators that avoid range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    lit,
    sequence,
    size,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from oddsmill.operators.series import (
    IS_REPLICA_COL,
    Series,
    next_non_null,
    previous_non_null,
)

BLOCK_COL = "_block"
_LOOKBACKS_PER_BLOCK = 8

# Maximum number of members tracked in a single window pass.
MEMBER_SLOTS = 16


def assign_time_blocks(df: DataFrame, time: str, lookback_seconds: int) -> DataFrame:
    """Assign each row a time block (`BLOCK_COL`) that also covers its preceding `lookback_seconds`.

    Rows near the end of a block are replicated into the next block and flagged with
    `IS_REPLICA_COL`. Pre-aggregate to a few rows per key and second, so that a block's size is
    bounded by its duration even for skewed keys.
    """
    block_seconds = _LOOKBACKS_PER_BLOCK * max(lookback_seconds, 1)
    source_block = floor(unix_seconds(time) / block_seconds)
    last_block = floor((unix_seconds(time) + lookback_seconds) / block_seconds)
    with_blocks = df.withColumn(BLOCK_COL, explode(sequence(source_block, last_block)))
    return with_blocks.withColumn(IS_REPLICA_COL, col(BLOCK_COL) != source_block)


def add_latest_per_member(
    df: DataFrame,
    key: Sequence[str],
    member_col: str,
    order: Sequence[str],
    value: Sequence[str],
    like: DataFrame,
    strictly_before: bool = False,
) -> DataFrame:
    """Add a `standing` array to each distinct row, with every member's latest record as of that row.

    Each struct holds the `order` columns followed by the `value` columns, which break ties. Members
    not yet seen are null. Rows that tie on `order` are visible to each other unless
    `strictly_before` is set, which requires a single integer order column. `member_col` must be
    non-null. Members and skewed keys are detected from `like`, which is cheaper to scan.

    Rows are shuffled once, by slice, with no self-join: a single window tracks up to `MEMBER_SLOTS`
    members. With more members, rows pass through the window once per batch of members.
    """
    input_cols = df.columns
    member_counts = dict(like.groupBy(member_col).count().take(MEMBER_SLOTS + 2))
    members = [name for name in member_counts if name is not None]
    series = Series.of(
        df,
        key,
        order,
        like,
        None if members[MEMBER_SLOTS:] else sum(member_counts.values()),
    )
    df = series.with_lead_in(member_col, *value)
    partition_cols = series.partition
    record = struct(*order, *value)

    def add_latest_per_slot(
        input_df: DataFrame, slot_conditions: list[Column], *batch_cols: str
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols, *batch_cols)
            .orderBy(*order)
            .rangeBetween(
                Window.unboundedPreceding, -1 if strictly_before else Window.currentRow
            )
        )
        latest_records = array(
            *[
                F.max(when(in_slot, record)).over(running_window)
                for in_slot in slot_conditions
            ]
        )
        with_latest = input_df.withColumn("standing", latest_records).where(
            ~col(IS_REPLICA_COL)
        )
        return with_latest.select(*input_cols, "standing")

    if 0 < len(members) <= MEMBER_SLOTS:
        return add_latest_per_slot(
            df.repartition(*partition_cols),
            [col(member_col) == name for name in members],
        )

    batched_df = (
        df.withColumn(
            "_roster", collect_set(member_col).over(Window.partitionBy(*partition_cols))
        )
        .withColumn("_place", array_position("_roster", col(member_col)))
        .withColumn(
            "_panel", explode(sequence(lit(1), size("_roster"), lit(MEMBER_SLOTS)))
        )
    )
    slot_conditions = [
        col("_place") == col("_panel") + slot for slot in range(MEMBER_SLOTS)
    ]
    return (
        add_latest_per_slot(batched_df, slot_conditions, "_panel")
        .groupBy(*input_cols)
        .agg(flatten(collect_list("standing")).alias("standing"))
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    tiebreak: str,
    ties_before: bool = True,
) -> DataFrame:
    """Join each probe row to the nearest events with the same key, as `before` and `after` structs.

    Both sides must have the `key` and `time` columns. Events with equal timestamps are ordered by
    `tiebreak`. Events at the probe's timestamp count as before it if `ties_before` is set, and as
    after it otherwise. Both sides are sorted into one sliced series, so the cost is linear in the
    input sizes.
    """
    event_struct = struct(*[name for name in events.columns if name not in key])
    event_rows = events.select(
        *key,
        time,
        lit(not ties_before).alias("_is_later"),
        col(tiebreak).alias("_tiebreak"),
        event_struct.alias("_event"),
    )
    probe_rows = probes.withColumns(
        {"_is_later": lit(ties_before), "_lot": xxhash64(*probes.columns)}
    )
    combined_df = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    matched = Series.of(
        combined_df, key, (time, "_is_later", "_tiebreak", "_lot")
    ).scan(before=previous_non_null(col("_event")), after=next_non_null(col("_event")))
    return matched.rows.where(col("_event").isNull()).select(
        *probes.columns, "before", "after"
    )
