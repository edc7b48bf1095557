"""Skew-tolerant ordered window functions over histories of any length.

A standard window sends all rows of a key to one task. A `Series` range-partitions each hot key
into slices of roughly equal size, evaluates the window within each slice, and carries state
between slices through a summary with one row per slice. Slice boundaries are sampled from the
data, so they also split a burst of rows within one day or one second. Other keys are not sliced
and are excluded from the summary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from oddsmill.operators.ranking import last_per_key, top_per_key
from oddsmill.operators.skew import (
    SAMPLES_PER_SLICE,
    join_bounded_lookup,
    sample_for_slicing,
)
from oddsmill.session import materialize

# Slice IDs start at 0 for each key, so the last slice ID of an unsliced key is 0.
SLICE_COL = "_slice"
LAST_SLICE_COL = "_last_slice"
# Flags a row replicated into another slice only as window context for that slice's rows.
IS_REPLICA_COL = "_lent"


@dataclass(frozen=True)
class Scan:
    """An aggregate of `value` over all preceding or all following rows with the same key."""

    value: Column
    # Builds the per-row aggregate over an ordered window, given the name of the value column.
    running: Callable[[str, WindowSpec], Column]
    # Builds the aggregate over a whole unordered slice, given each row's sort key.
    total: Callable[[Column], Column]
    # Merges the aggregate within the row's slice with the one carried over from other slices.
    merge: Callable[[Column, Column], Column]


def _nearest_non_null_scan(
    value: Column, offset_fn_name: str, select_fn: Callable[[Column, Column], Column]
) -> Scan:
    return Scan(
        value,
        running=lambda name, window: expr(
            f"{offset_fn_name}({name}) IGNORE NULLS"
        ).over(window),
        total=lambda sort_key: select_fn(value, when(value.isNotNull(), sort_key)),
        merge=coalesce,
    )


def _cumulative_scan(
    value: Column,
    agg_fn: Callable[..., Column],
    merge: Callable[[Column, Column], Column],
) -> Scan:
    def aggregate_preceding(name: str, window: WindowSpec) -> Column:
        return agg_fn(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return Scan(value, aggregate_preceding, total=lambda _: agg_fn(value), merge=merge)


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    return _nearest_non_null_scan(value, "lag", max_by)


def next_non_null(value: Column) -> Scan:
    """Build a scan for the first non-null value after the current row."""
    return _nearest_non_null_scan(value, "lead", min_by)


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum over the preceding rows."""
    return _cumulative_scan(value, F.max, greatest)


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum over the preceding rows, which is null for the first row."""
    return _cumulative_scan(
        value, F.sum, lambda local, carried: coalesce(local + carried, local, carried)
    )


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key and assigned to slices. Null is treated as a regular key."""

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool
    is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        total: int | None = None,
    ) -> "Series":
        """Split `df` into slices. Pass `like` to sample boundaries from a cheaper DataFrame.

        `total` is the row count of the DataFrame being sampled, if the caller already knows it.
        """
        key, order = tuple(key), tuple(order)
        boundaries, max_boundaries = _sample_slice_boundaries(
            df if like is None else like, key, order, total
        )
        if not max_boundaries:
            return cls(df, key, order, has_cuts=False)
        sliced_df = _assign_slice_ids(
            join_bounded_lookup(df, boundaries, xxhash64(*key)), order, max_boundaries
        )
        return cls(sliced_df, key, order, has_cuts=True)

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify a slice. Grouping by a superset needs no further shuffle."""
        return (*self.key, SLICE_COL, LAST_SLICE_COL) if self.has_cuts else self.key

    def where(self, condition: Column) -> "Series":
        """Filter rows by the condition, preserving slice assignments."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns computed from row-level expressions."""
        return replace(self, rows=self.rows.withColumns(columns))

    def drop(self, *columns: str) -> "Series":
        """Drop columns that later scans do not need."""
        return replace(self, rows=self.rows.drop(*columns))

    def scan(self, **scans: Scan) -> "Series":
        """Add one new column per scan."""
        if self.is_shuffled and self.has_cuts:
            # Otherwise the rows and their summary both recompute earlier scans, doubling the plan.
            materialized_df = materialize(self.rows, "series")
            return replace(self, rows=materialized_df, is_shuffled=False).scan(**scans)
        # Repartition first so that the scan values, which duplicate other columns, aren't shuffled.
        df = self.rows if self.is_shuffled else self.rows.repartition(*self.partition)
        window = Window.partitionBy(*self.partition).orderBy(*self.order)
        df = df.withColumns({name: scan.value for name, scan in scans.items()})
        df = df.withColumns(
            {name: scan.running(name, window) for name, scan in scans.items()}
        )
        if self.has_cuts:
            merged_cols = {
                name: scan.merge(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
            slice_key = when(col(LAST_SLICE_COL) > 0, struct(*self.partition))
            df = join_bounded_lookup(df, self._carried(scans), slice_key)
            df = df.withColumns(merged_cols).drop("_carried")
        return replace(self, rows=df, is_shuffled=True)

    def neighbours(self, output_col: str, value_col: str, count: int) -> DataFrame:
        """Add an array of `value_col` from the `count` rows before and after each row.

        The array is padded with nulls at the start and end of a key's history.
        """
        boundary_rows = None
        if self.has_cuts:
            first_rows, last_rows = (
                top_per_key(
                    self._cut_rows,
                    self.partition,
                    [*map(sort_fn, self.order)],
                    count,
                    "_n",
                )
                for sort_fn in (asc, desc)
            )
            overlap_window = (
                Window.partitionBy(*self.key)
                .orderBy(*self.order)
                .rowsBetween(-count, count)
            )
            boundary_rows = (
                first_rows.unionByName(last_rows)
                .drop("_n")
                .distinct()
                .withColumn("_borrowers", collect_set(SLICE_COL).over(overlap_window))
                .withColumn("_borrowers", array_remove("_borrowers", col(SLICE_COL)))
            )
        window = Window.partitionBy(*self.partition).orderBy(*self.order)
        values = [
            lag(value_col, offset).over(window)
            for offset in range(count, -count - 1, -1)
            if offset
        ]
        return (
            self._with_lent(boundary_rows)
            .withColumn(output_col, array(*values))
            .where(~col(IS_REPLICA_COL))
        )

    def with_lead_in(self, member_col: str, *tiebreak_cols: str) -> DataFrame:
        """Return the rows, replicating into each slice the last earlier row per `member_col`.

        Replicas are flagged in `IS_REPLICA_COL`. Rows that tie on the sort order share a slice,
        and `tiebreak_cols` determine which of them is last.
        """
        last_rows = None
        if self.has_cuts:
            next_member_slice = lead(SLICE_COL).over(
                Window.partitionBy(*self.key, member_col).orderBy(SLICE_COL)
            )
            last_rows = (
                last_per_key(
                    self._cut_rows,
                    (*self.partition, member_col),
                    (*self.order, *tiebreak_cols),
                )
                .withColumn(
                    "_borrowers",
                    sequence(SLICE_COL, coalesce(next_member_slice, LAST_SLICE_COL)),
                )
                .withColumn("_borrowers", array_remove("_borrowers", col(SLICE_COL)))
            )
        return self._with_lent(last_rows)

    @property
    def _cut_rows(self) -> DataFrame:
        return self.rows.where(col(LAST_SLICE_COL) > 0)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Return, per slice, each scan's aggregate over the preceding or following slices."""
        sort_key = struct(*self.order)
        summaries = self._cut_rows.groupBy(*self.partition).agg(
            *[scan.total(sort_key).alias(name) for name, scan in scans.items()]
        )
        window = Window.partitionBy(*self.key).orderBy(SLICE_COL)
        carried_cols = [
            scan.running(name, window).alias(name) for name, scan in scans.items()
        ]
        return summaries.select(
            struct(*self.partition).alias("_match"),
            struct(*carried_cols).alias("_carried"),
        )

    def _with_lent(self, rows_to_replicate: DataFrame | None) -> DataFrame:
        """Return the rows, plus a replica of `rows_to_replicate` for each slice in `_borrowers`."""
        originals = self.rows.withColumn(IS_REPLICA_COL, lit(False))
        if rows_to_replicate is None:
            return originals
        replicas = rows_to_replicate.withColumn(SLICE_COL, explode("_borrowers")).drop(
            "_borrowers"
        )
        return originals.unionByName(replicas.withColumn(IS_REPLICA_COL, lit(True)))


def _sample_slice_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str], total: int | None
) -> tuple[DataFrame | None, int]:
    """Return each hot key's sorted slice boundaries (`_cuts`) and the maximum number per key."""
    sample = sample_for_slicing(df.select(*key, *order), total)
    if sample is None:
        return None, 0
    evenly_spaced = F.filter(
        "_cuts", lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    boundaries = (
        sample.groupBy(xxhash64(*key).alias("_match"))
        .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
        .where(size("_cuts") >= 2 * SAMPLES_PER_SLICE)
        .withColumn("_cuts", evenly_spaced)
        .toArrow()
    )
    if not boundaries.num_rows:
        return None, 0
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    return df.sparkSession.createDataFrame(boundaries), max_boundaries


def _assign_slice_ids(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Set each row's slice ID to the number of boundaries (`_cuts`) at or before it.

    Uses a binary search unrolled into projections.
    """
    sort_key = struct(*order)
    df = df.withColumns(
        {SLICE_COL: lit(0), LAST_SLICE_COL: coalesce(array_size("_cuts"), lit(0))}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col(SLICE_COL) + 2**bit
        reaches_boundary = get("_cuts", candidate_slice - 1) <= sort_key
        df = df.withColumn(
            SLICE_COL, when(reaches_boundary, candidate_slice).otherwise(col(SLICE_COL))
        )
    return df.drop("_cuts")
