"""Line movement alerts for streaming odds snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, isnotnull, lit, struct

from oddsmill.functions.lines import moved_lines
from oddsmill.operators.ranking import last_per_key
from oddsmill.operators.series import Series, max_before
from oddsmill.schemas import (
    GAME_PROVIDER_KEY_COLS,
    LINE_COLS,
    LONG,
    ODDS_SCHEMA,
    SNAPSHOT_ORDER_COLS,
    STRING,
    TIMESTAMP,
    schema,
)
from oddsmill.store.merged import MergedTable
from oddsmill.store.table import Table
from oddsmill.streaming.batches import BATCHES_PER_REWRITE, StreamConfig

ALERTS_SCHEMA = schema(
    id=LONG,
    line_name=STRING,
    sport=STRING,
    game_id=STRING,
    provider=STRING,
    old_value=STRING,
    new_value=STRING,
    updated_at=TIMESTAMP,
)


def detect_movement_alerts(current_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return an alert for each line in `batch_df` that moved from its provider's current snapshot.

    Snapshots are processed in id order, and a late one, older than the current snapshot, is
    ignored. The current snapshot is thus the latest seen so far: a running maximum, which unlike
    a sequential loop can be computed in parallel.
    """
    combined_df = current_df.withColumn("is_new", lit(False)).unionByName(
        batch_df.withColumn("is_new", lit(True))
    )
    flagged_batch_df = batch_df.withColumn("is_new", lit(True))
    with_previous = Series.of(
        combined_df, GAME_PROVIDER_KEY_COLS, ("is_new", "id"), flagged_batch_df
    ).scan(old=max_before(struct(*SNAPSHOT_ORDER_COLS, *LINE_COLS)))
    return (
        with_previous.rows.where(col("updated_at") >= col("old.updated_at"))
        .select("*", inline(moved_lines(col("old"), struct(*LINE_COLS))))
        .select(ALERTS_SCHEMA.names)
    )


def stream_movement_alerts(
    odds: DataFrame, path: str, stream_config: StreamConfig
) -> Table:
    """Append an alert for each line movement to the `alerts` table under `path`.

    Snapshots must arrive in id order. The `current` table holds each provider's current snapshot.
    It is written after the alerts, so a replayed batch either finds its alerts already committed
    or recomputes them from the same state.
    """
    spark = odds.sparkSession
    alerts_table = Table(spark, f"{path}/alerts", ALERTS_SCHEMA)
    state_table = MergedTable(
        spark,
        f"{path}/current",
        ODDS_SCHEMA,
        rule=lambda df: last_per_key(df, GAME_PROVIDER_KEY_COLS, SNAPSHOT_ORDER_COLS),
        rewrite_every=BATCHES_PER_REWRITE,
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        keys_df = batch_df.select(*GAME_PROVIDER_KEY_COLS).distinct()
        current_df = state_table.read(
            lambda df: df.join(keys_df, list(GAME_PROVIDER_KEY_COLS), "left_semi")
        )
        alerts_table.append(detect_movement_alerts(current_df, batch_df), batch_id)
        state_table.merge(batch_df, batch_id)

    stream_config.run(odds.where(isnotnull("provider")), process_batch)
    return alerts_table
