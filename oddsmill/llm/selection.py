"""Filter a document table by a set of ids without shuffling the text.

Each row of a Parquet table belongs to a home partition, identified by its file and a row range in
that file. Only ids are shuffled to decide which rows to keep. The excluded ids are then stored by
home partition, and each task filters them out of the rows it reads. Home partitions do not depend
on Spark's file splits or on task retries.
"""

from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    floor,
    isnull,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from oddsmill.llm.batches import Batches, is_run_start
from oddsmill.llm.shelf import PartitionStore, check_store_access, write_scratch_store
from oddsmill.session import materialize

# Limits the number of ids a task holds in memory at once.
ROWS_PER_HOME_PARTITION = 1 << 18


def filter_documents(
    docs: DataFrame,
    retained_ids: DataFrame,
    keep: Sequence[str] = ("doc_id", "text"),
    rows_per_home: int = ROWS_PER_HOME_PARTITION,
) -> DataFrame:
    """Return the `keep` columns of one row of `docs` for each `doc_id` in `retained_ids`.

    Among rows with the same id, one with the longest text is kept. Rows with a null id are dropped,
    and unmatched ids are ignored. Texts pass through unchanged, even if null, empty or long. If
    either input is empty, so is the result. If `docs` has duplicate ids or is not read from
    Parquet, this falls back to a join, which gives the same result but shuffles the text.
    """
    check_store_access(docs.sparkSession)
    docs = docs.where(col("doc_id").isNotNull())
    try:
        metadata = docs.metadataColumn("_metadata")
        home_id = xxhash64(
            metadata["file_path"], floor(metadata["row_index"] / rows_per_home)
        )
        docs_with_home = docs.select(
            "doc_id", home_id.alias("home"), struct(*keep).alias("kept")
        )
    except AnalysisException:
        return _filter_by_join(docs, retained_ids, keep)

    id_status = materialize(
        docs_with_home.select("doc_id", "home")
        .unionByName(retained_ids.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.min("home").alias("home"),
            count("home").alias("n_rows"),
            bool_or(isnull("home")).alias("stays"),
        ),
        "verdicts",
    )
    if not id_status.where(col("n_rows") > 1).isEmpty():
        return _filter_by_join(docs, id_status.where("stays"), keep)
    excluded_ids = (
        id_status.where(~col("stays")).select("home", "doc_id").repartition("home")
    )
    drop_rows = partial(
        _drop_excluded_rows, write_scratch_store(excluded_ids, "home", "dropped")
    )
    return docs_with_home.mapInArrow(
        drop_rows, docs_with_home.select("kept").schema
    ).select("kept.*")


def _drop_excluded_rows(going: PartitionStore, batches: Batches) -> Batches:
    fetch_excluded = lru_cache(1)(
        lambda home_id: going.fetch(home_id)["doc_id"].combine_chunks()
    )
    for batch in batches:
        home_ids = batch["home"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(home_ids)), len(batch)]
        ):
            rows = batch[start:stop]
            is_excluded = pc.is_in(rows["doc_id"], fetch_excluded(home_ids[start]))
            yield rows.select(["kept"]).filter(pc.invert(is_excluded))


def _filter_by_join(
    docs: DataFrame, retained_ids: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Filter with a join, deduplicating first so that each task shuffles only one row per id."""
    longest_first = Window.partitionBy("doc_id").orderBy(desc("n_bytes"))
    return (
        docs.select("doc_id", octet_length("text"), struct(*keep))
        .toDF("doc_id", "n_bytes", "kept")
        .withColumn("turn", row_number().over(longest_first))
        .where(col("turn") == 1)
        .join(retained_ids.select("doc_id").distinct(), "doc_id")
        .select("kept.*")
    )
