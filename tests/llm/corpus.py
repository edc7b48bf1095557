"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLS = (
    *(
        "fingerprint",
        "component_id",
        "cell",
        "digest",
        "suspect",
        "kept",
        "keep_id",
        "n_chars",
    ),
    *(
        "payload",
        "refers_to",
        "score",
        "label",
        "quality",
        "lang_pred",
        "vector",
        "rank",
        "ids",
    ),
    *(
        "chunk",
        "document",
        "share",
        "capacity",
        "address",
        "block",
        "spans",
        "n_bytes",
        "ticket",
    ),
    *(
        "home",
        "position",
        "text_hash",
        "kept_0",
        "n_lines",
        "depth",
        "parent",
        "piece",
        "audit",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "A b",
    "12 34 !?",
    "\x00",
    "É é É",
    "😀 漢字",
]


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = tuple("abcdefghiéß")
) -> str:
    """Generate `num_words` words of one to five random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("x") for name in CONFLICTING_COLS if name not in rows.columns}
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, plus dummy columns for the remaining `CONFLICTING_COLS`."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)
