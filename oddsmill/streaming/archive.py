"""Deduplicated archive of raw payloads, partitioned by feed and fetch date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    least,
    octet_length,
    sha2,
    when,
)

from oddsmill.functions.dates import iso_text, utc_day
from oddsmill.functions.text import has_text
from oddsmill.schemas import DATE, LONG, PAYLOADS_SCHEMA, STRING, schema
from oddsmill.session import materialize, run_concurrently
from oddsmill.sources.payloads import PAYLOAD_METADATA_COLS, FEED_ORDER
from oddsmill.store.layout import PartitionLayout
from oddsmill.store.table import Table
from oddsmill.store.writes import get_distinct_new_rows
from oddsmill.streaming.batches import (
    BYTES_PER_BATCH,
    StreamConfig,
    build_file_stream_reader,
)

OTHER_FEEDS_PARTITION = "other"

_ARCHIVE_SCHEMA = schema(PAYLOADS_SCHEMA, feed_folder=STRING, fetch_day=DATE)
_DELIVERIES_SCHEMA = schema(payload_id=LONG, landed_file=STRING)
_QUARANTINE_SCHEMA = schema(landed_file=STRING, line=STRING)


def write_payloads_to_landing(payloads: DataFrame, landing_dir: str) -> None:
    """Append payloads to a landing directory as JSON Lines, the archive's input format."""
    output_df = payloads.select(PAYLOADS_SCHEMA.names).withColumn(
        "fetched_at", iso_text("fetched_at")
    )
    output_df.write.mode("append").json(landing_dir)


class PayloadArchive:
    """The payload archive under `root`, with a delivery log and a quarantine table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        feed = col("feed")
        partition_exprs = {
            "feed_folder": when(feed.isin(*FEED_ORDER), feed).otherwise(
                OTHER_FEEDS_PARTITION
            ),
            "fetch_day": utc_day("fetched_at"),
        }
        self.payloads = Table(
            spark,
            f"{root}/payloads",
            _ARCHIVE_SCHEMA,
            PartitionLayout(tuple(partition_exprs)),
            partition_exprs,
        )
        self.deliveries = Table(spark, f"{root}/deliveries", _DELIVERIES_SCHEMA)
        self.quarantine = Table(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)

    def load(
        self,
        landing_dir: str,
        poll_interval: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
        consumed_dir: str | None = None,
    ) -> None:
        """Archive the new payloads in the files that have arrived since the last load.

        Lines that do not match the payload schema are quarantined. An archive reads from a single
        landing directory. See `poll` in `StreamConfig` for `poll_interval`, and `consumed` in
        `build_file_stream_reader` for `consumed_dir`.
        """
        json_options = {"columnNameOfCorruptRecord": "misfit", "timeZone": "UTC"}
        parsed = from_json(
            "value", schema(PAYLOADS_SCHEMA, misfit=STRING), json_options
        )
        is_valid = isnull("misfit") & least(*map(isnotnull, PAYLOAD_METADATA_COLS))
        stream_df = (
            build_file_stream_reader(
                self.spark, bytes_per_batch=bytes_per_batch, consumed=consumed_dir
            )
            .text(landing_dir)
            .select("value", col("_metadata.file_path").alias("landed_file"))
            .where(has_text("value"))
            .select("*", inline_outer(array(parsed)))
            .select(
                "landed_file",
                when(~is_valid, col("value")).alias("line"),
                *PAYLOADS_SCHEMA.names,
            )
        )
        StreamConfig(f"{self.root}/progress", poll_interval).run(stream_df, self._add)

    def _add(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df, "landed-lines")
        valid_df = batch_df.where(isnull("line"))
        new_df = get_distinct_new_rows(valid_df, self.payloads.read(), "payload_id")
        run_concurrently(
            self.spark,
            lambda: self.payloads.append(new_df, batch_id),
            lambda: self.deliveries.append(valid_df, batch_id),
            lambda: self.quarantine.append(batch_df.where(isnotnull("line")), batch_id),
        )

    def compact(self) -> list[str]:
        """Compact all three tables and return the directories that are no longer referenced."""
        tables = (self.payloads, self.deliveries, self.quarantine)
        run_concurrently(self.spark, *(table.compact for table in tables))
        return [path for table in tables for path in table.unused_folders()]

    def read(self) -> DataFrame:
        """Return the archived payloads, ready to be replayed by a refresh."""
        return self.payloads.read().drop("feed_folder")

    def inventory(self) -> DataFrame:
        """Return each archived payload's metadata, delivery count, body size and checksum."""
        delivery_counts_df = self.deliveries.read().groupBy("payload_id").count()
        payloads_df = self.read().withColumns(
            {
                "body_bytes": octet_length("body").cast("long"),
                "body_sha256": sha2("body", 256),
            }
        )
        return payloads_df.join(delivery_counts_df, "payload_id", "left").select(
            *PAYLOAD_METADATA_COLS,
            "fetch_day",
            col("count").alias("deliveries"),
            "body_bytes",
            "body_sha256",
        )
