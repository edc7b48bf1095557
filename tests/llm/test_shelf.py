"""Test the scratch store and bounded sampling."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, raise_error

from oddsmill.llm.exact_dedup import exact_duplicates
from oddsmill.llm.line_dedup import remove_shared_lines
from oddsmill.llm.prefix_trie import prefix_trie
from oddsmill.llm.sampling import bounded_sample
from oddsmill.llm.shelf import write_scratch_store
from oddsmill.llm.suffix_dedup import remove_repeats


def test_fetch_returns_rows_for_partition_key(spark):
    df = spark.range(10).withColumn("box", col("id") % 3).repartition("box")
    store = write_scratch_store(df, "box", "test")
    assert sorted(store.fetch(1)["id"].to_pylist()) == [1, 4, 7]
    assert len(store.fetch(3)) == 0
    with pytest.raises(FileNotFoundError):
        replace(store, folder=f"{store.folder}-elsewhere").fetch(1)


@pytest.mark.parametrize(
    "operator", [exact_duplicates, remove_shared_lines, remove_repeats, prefix_trie]
)
def test_unsupported_arrow_filesystem_raises_before_reading_rows(
    spark, monkeypatch, operator
):
    monkeypatch.setattr(
        "oddsmill.files.absolute", lambda *_: "alluxio://cluster/scratch"
    )
    unreadable_df = spark.range(1).select(raise_error("A row was read.").alias("text"))
    with pytest.raises(OSError, match="Arrow cannot open alluxio://cluster/scratch"):
        operator(unreadable_df)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(500).union(spark.range(100))
    sample = sorted(bounded_sample(df, "id", 40).collect())
    assert sample == sorted(bounded_sample(df.repartition(3), "id", 40).collect())
    assert 20 < len(set(sample)) == len(sample) <= 40
