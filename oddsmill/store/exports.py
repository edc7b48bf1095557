"""Lossless CSV export and import of games and odds between installations.

An export has one directory per table, partitioned by sport, and a manifest with the row counts.
An empty field is null and a quoted empty field is an empty string.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_csv,
    when,
)

from oddsmill.functions.dates import iso_text
from oddsmill.operators.frames import union_by_name
from oddsmill.schemas import LONG, STRING, TABLE_SCHEMAS, schema
from oddsmill.session import materialize, run_concurrently, limit_scan_partition_size
from oddsmill.store.catalog import Store
from oddsmill.store.table import publish

# Multiline CSV files are not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_MANIFEST_SCHEMA = schema(table_name=STRING, row_count=LONG)
_REQUIRED_COLS = {
    "games": ("sport", "game_id"),
    "odds": ("id", "sport", "game_id", "updated_at"),
}


class IncompleteExportError(Exception):
    """Raised when the row counts of an export's files do not match its manifest."""


def export_tables(games: DataFrame, odds: DataFrame, folder: str) -> None:
    """Export both tables to a new directory, writing the manifest last."""
    # Limit the input per task, since each task sorts all its rows by sport before writing.
    limit_scan_partition_size(odds.sparkSession)
    tables = {
        "games": games,
        "odds": odds.withColumn("updated_at", iso_text("updated_at")),
    }
    write_tasks, count_dfs = [], []
    for name, df in tables.items():
        writer = df.select(TABLE_SCHEMAS[name].names).write.partitionBy("sport")
        writer = writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
        write_tasks.append(partial(writer.csv, f"{folder}/{name}"))
        count_dfs.append(
            df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        )
    run_concurrently(games.sparkSession, *write_tasks)
    union_by_name(*count_dfs).write.options(**_CSV_OPTIONS).csv(f"{folder}/manifest")


def _read_export(
    spark: SparkSession, folder: str, name: str, line_end: str
) -> DataFrame:
    """Read an exported table. Malformed or incomplete rows have their CSV text in `line`."""
    table_schema = TABLE_SCHEMAS[name]
    df = (
        spark.read.schema(schema(table_schema, line=STRING))
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            lineSep=line_end,
            columnNameOfCorruptRecord="line",
        )
        # Spark reads a quoted empty string as null unless `nullValue` is set to something else.
        .option("nullValue", uuid.uuid4().hex)
        .csv(f"{folder}/{name}")
        .fillna({"sport": ""})
    )
    is_missing_required = greatest(*map(isnull, _REQUIRED_COLS[name]))
    invalid_line = when(
        is_missing_required, to_csv(struct(*table_schema.names), {"timeZone": "UTC"})
    )
    return df.withColumn("line", coalesce("line", invalid_line))


def import_exports(store: Store, folder: str, line_end: str = "\n") -> DataFrame:
    """Overwrite the store's games and odds with an export and return the quarantined lines.

    Odds without a matching game are kept. If the row counts do not match the manifest, the store
    is left unchanged.
    """
    spark = store.spark
    manifest_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .options(**_CSV_OPTIONS)
        .csv(f"{folder}/manifest")
    )
    expected_counts = dict(manifest_df.collect())
    tables, actual_counts = {}, {}
    for name in _REQUIRED_COLS:
        observation = Observation()
        df = _read_export(spark, folder, name, line_end).observe(
            observation, count("*").alias("rows")
        )
        tables[name] = materialize(df, f"imported-{name}")
        actual_counts[name] = observation.get["rows"]
    if actual_counts != expected_counts:
        raise IncompleteExportError(
            f"The manifest states {expected_counts}, but the files hold {actual_counts}."
        )

    load_tasks, quarantine_dfs = [], []
    for name, df in tables.items():
        load_tasks.append(partial(store.tables[name].load, df.where(isnull("line"))))
        # Unlike `dropna`, this filter is pushed down to skip row groups with no invalid rows.
        invalid_df = df.where(isnotnull("line"))
        quarantine_dfs.append(invalid_df.select(lit(name).alias("table_name"), "line"))
    run_concurrently(spark, *load_tasks)
    return publish(union_by_name(*quarantine_dfs), f"{store.root}/import_quarantine")
