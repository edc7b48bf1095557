"""Select the first, last or top N rows per key.

Each task reduces its rows before the shuffle, so a hot key shuffles only a few rows per task. This
sorts all of the task's rows, so pass large inputs through `repartition_for_ranking` first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from oddsmill.operators.frames import ROWS_PER_TASK, get_shuffle_partitions
from oddsmill.operators.skew import repartition_with_salt

# Session config for the target rows sorted per task when ranking; defaults to `ROWS_PER_TASK`.
SORT_ROWS_CONF = "spark.oddsmill.sortRows"
# Partitions up to this multiple of the target are sorted as they are, to avoid a shuffle.
SORT_TOLERANCE_FACTOR = 4


def repartition_for_ranking(
    rows: DataFrame, key: Sequence[str], salt: str = "id"
) -> DataFrame:
    """Repartition `rows` if needed so that each partition is small enough to rank per `key`.

    File split size cannot guarantee this: a megabyte may hold any number of rows, and a row group
    is never split. Rows are therefore counted eagerly per partition. They are repartitioned if an
    input partition is too large, or if the shuffle partitions would be when ranking drops no rows
    before the shuffle.
    """
    target_rows = int(rows.sparkSession.conf.get(SORT_ROWS_CONF, str(ROWS_PER_TASK)))
    partition_counts = rows.groupBy(spark_partition_id()).count()
    total_rows, max_rows = partition_counts.agg(F.sum("count"), F.max("count")).first()
    if (
        not total_rows
        or max(max_rows, total_rows / get_shuffle_partitions(rows))
        <= SORT_TOLERANCE_FACTOR * target_rows
    ):
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return repartition_with_salt(
        rows, key, salt, max(num_cores, total_rows // target_rows)
    )


def _select_one_per_key(
    select_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_struct = struct(*[name for name in rows.columns if name not in key])
    selected_row = select_fn(non_key_struct, struct(*order)).alias("_chosen")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*key)
        .agg(selected_row, *agg_exprs)
        .select(*key, "_chosen.*", *aggregates)
    )


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` per key, plus `aggregates` over the key's rows.

    Nulls in `order` sort first.
    """
    return _select_one_per_key(max_by, rows, key, order, aggregates)


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Like `last_per_key`, but return the row with the smallest `order`."""
    return _select_one_per_key(min_by, rows, key, order, aggregates)


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the first `count` rows per key, with their 1-based row number in column `place`.

    Spark applies the limit before the shuffle for counts up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, by default 1000.
    """
    ranked = rows.withColumn(
        place, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.where(col(place) <= count)
