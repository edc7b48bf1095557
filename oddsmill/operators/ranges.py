"""Cover a set of sequential IDs with a few ranges so that scans can skip Parquet row groups.

A single min-max range would stop pruning effectively as soon as the set held one old outlier.
"""

from heapq import nlargest
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

MAX_RANGES = 64
# Values are aggregated into buckets, which widen by `_WIDENING_BITS` per pass until there are few
# enough to collect.
_MAX_CELLS = 4096
_INITIAL_CELL_BITS = 8
_WIDENING_BITS = 6


def compute_covering_ranges(
    df: DataFrame, col_name: str, most: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to `most` sorted, inclusive ranges covering a column, split at the widest gaps."""
    values = df.select(col(col_name).cast("long")).dropna()
    for bits in count(_INITIAL_CELL_BITS, _WIDENING_BITS):
        bucket_bounds = values.groupBy(shiftright(col_name, bits)).agg(
            F.min(col_name), F.max(col_name)
        )
        buckets = sorted(
            (lower, upper) for _, lower, upper in bucket_bounds.take(_MAX_CELLS + 1)
        )
        if len(buckets) <= _MAX_CELLS:
            break
    split_indices = nlargest(
        most - 1,
        range(1, len(buckets)),
        key=lambda i: buckets[i][0] - buckets[i - 1][1],
    )
    index_ranges = pairwise(sorted({0, *split_indices, len(buckets)}))
    return [(buckets[start][0], buckets[stop - 1][1]) for start, stop in index_ranges]


def is_in_ranges(col_name: str, ranges: list[tuple[int, int]]) -> Column:
    """Build a predicate for values in any of the ranges that can be pushed down to Parquet."""
    predicates = [
        f"`{col_name}` >= {lower} AND `{col_name}` <= {upper}"
        for lower, upper in ranges
    ]
    return expr(" OR ".join(predicates) or "false")
