"""Stream a partition through a Python generator in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmill.llm.batches import Batches

Rows = Iterator[tuple]

ROWS_PER_BATCH = 2048


def map_rows(
    rows: DataFrame,
    kernel: Callable[[Rows], Iterable[tuple]],
    schema: StructType | str,
    rows_at_a_time: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Apply `kernel` to each partition's rows, in order, and return its tuples as a DataFrame."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Batches) -> Rows:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                yield from zip(
                    *(c.to_pylist() for c in batch.slice(start, ROWS_PER_BATCH).columns)
                )

    def process_partition(batches: Batches) -> Batches:
        for chunk in batched(kernel(iter_rows(batches)), rows_at_a_time):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    positional_df = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    return positional_df.mapInArrow(process_partition, schema)
