"""Route small messages to the stored rows they refer to, to avoid shuffling those rows.

A row's home partition is identified by its Parquet file and a row range within that file, so it is
stable across input splits and task retries. Messages are staged in a `PartitionStore`, with one
directory per home partition.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, xxhash64

from oddsmill.llm.batches import Batches, is_run_start
from oddsmill.llm.selection import ROWS_PER_HOME_PARTITION
from oddsmill.llm.shelf import PartitionStore
from oddsmill.operators.frames import ensure_min_parallelism
from oddsmill.session import materialize


def select_with_home_partition(
    df: DataFrame, *columns: Column | str, rows_per_home: int = ROWS_PER_HOME_PARTITION
) -> DataFrame:
    """Select the `home` partition ID and `columns`, materializing to Parquet first if needed."""

    def select_with_home(source_df: DataFrame, *select_cols: Column | str) -> DataFrame:
        metadata = source_df.metadataColumn("_metadata")
        home_id = xxhash64(
            metadata["file_path"], floor(metadata["row_index"] / rows_per_home)
        )
        return ensure_min_parallelism(
            source_df.select(home_id.alias("home"), *select_cols)
        )

    try:
        return select_with_home(df, *columns)
    except AnalysisException:
        return select_with_home(materialize(df.select(*columns), "homes"), "*")


def iter_partitions_with_messages(
    batches: Batches,
    store: PartitionStore,
    parse_messages: Callable[[pa.Table], object],
) -> Iterator[tuple[pa.RecordBatch, object]]:
    """Yield each run of rows from one home partition, along with its parsed messages."""
    load_messages = lru_cache(1)(lambda home_id: parse_messages(store.fetch(home_id)))
    for batch in batches:
        home_ids = batch["home"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(home_ids)), len(batch)]
        ):
            yield batch[start:stop], load_messages(home_ids[start])
