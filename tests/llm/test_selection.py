"""Test filtering documents by a DataFrame of selected IDs."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from oddsmill.llm.selection import filter_documents
from oddsmill.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_documents_df,
    make_df,
    generate_text,
)
from tests.tables import settings


def ids(spark, doc_ids):
    return make_df(spark, [(doc_id,) for doc_id in doc_ids], doc_id=pa.int64())


def has_shuffle(df):
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_filtering_materialized_documents_preserves_text_without_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000)] * 2),
        (None, "no id"),
    ]
    docs_df = materialize(make_documents_df(spark, rows).repartition(3), "documents")
    filtered_df = filter_documents(
        docs_df, ids(spark, [*range(10), 3, 999, None]), rows_per_home=2
    )
    assert not has_shuffle(filtered_df)
    assert_rows_equal(filtered_df, rows[:10])


def test_filter_tolerates_different_file_splits_at_execution(spark, tmp_path):
    rows = [(i, generate_text(i, 50)) for i in range(1000)]
    path = str(tmp_path / "documents")
    make_documents_df(spark, rows).coalesce(1).write.option(
        "parquet.block.size", 1 << 14
    ).parquet(path)
    selected_ids_df = ids(spark, range(0, 1000, 3))
    filtered_df = filter_documents(
        spark.read.parquet(path), selected_ids_df, rows_per_home=150
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert filtered_df.select(spark_partition_id()).distinct().count() > 1
        assert_rows_equal(filtered_df, rows[::3])


@pytest.mark.parametrize("is_stored", [True, False])
def test_deduplicates_ids_keeping_longest_text(spark, is_stored):
    docs_df = make_documents_df(
        spark, [(1, None), (1, "long"), (1, "a"), (2, "b"), (2, "b"), (3, "c")] * 2
    )
    docs_df = materialize(docs_df.repartition(3), "documents") if is_stored else docs_df
    assert_rows_equal(
        filter_documents(docs_df, ids(spark, [1, 2, 2])), [(1, "long"), (2, "b")]
    )


@pytest.mark.parametrize("is_stored", [True, False])
def test_passthrough_columns_do_not_collide_with_internal_names(spark, is_stored):
    col_names = ("home", "kept", "stays", "turn", "n_bytes", "_metadata")
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b")]).withColumns(
        {name: lit(name) for name in col_names}
    )
    docs_df = materialize(docs_df, "documents") if is_stored else docs_df
    assert_rows_equal(
        filter_documents(docs_df, ids(spark, [2]), ["text", *col_names]),
        [("b", *col_names)],
    )


@pytest.mark.parametrize(
    ("present", "staying"), [([], [1]), ([1, 2], []), ([1, 2], [1, 2])]
)
def test_selects_none_or_all_documents(spark, present, staying):
    docs_df = materialize(
        make_documents_df(spark, [(i, "a") for i in present]), "documents"
    )
    expected = [(i, "a") for i in present if i in staying]
    assert_rows_equal(filter_documents(docs_df, ids(spark, staying)), expected)
