"""Test that streaming results match batch results regardless of batch boundaries or interruptions."""

import json
from pathlib import Path

import pytest

from oddsmill.plans.refresh import current_lines, refreshed_games
from oddsmill.queries import all_queries
from oddsmill.queries.definitions import load_sql_definitions
from oddsmill.queries.inputs import read_table
from oddsmill.schemas import TABLE_SCHEMAS
from oddsmill.store.catalog import init_tables
from oddsmill.streaming.archive import PayloadArchive, write_payloads_to_landing
from oddsmill.streaming.batches import StreamConfig, read_stream
from oddsmill.streaming.ingest import refresh_incremental
from tests import bodies
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plain_ingest import PlainIngest
from tests.tables import (
    utc_timestamp,
    make_df,
    write_landing_file,
    read_rows,
    stopping_at,
)

# Stream name -> (input tables, table whose write is followed by a simulated failure).
STREAMS = {
    "stream_append_odds": (["raw_quotes"], "odds"),
    "stream_player_stats": (["stat_updates"], "player_stats"),
    "stream_live_board": (["odds"], "tables"),
    "stream_movement_alerts": (["odds"], "alerts"),
    "stream_quote_volume": (["odds"], "tables"),
    "stream_polling_sessions": (["odds"], "tables"),
    "stream_quotes_with_pitchers": (["raw_quotes", "game_updates"], "listings"),
}


def get_micro_batch(rows: list[dict], batch_index: int) -> list[dict]:
    return rows[batch_index * len(rows) // 3 : (batch_index + 1) * len(rows) // 3]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_mid_batch_failure(spark, awkward_dir, tmp_path, name):
    input_tables, fail_after_table = STREAMS[name]
    for table in TABLE_SCHEMAS.keys() - input_tables:
        write_landing_file(
            tmp_path / f"{table}.parquet", table, read_rows(awkward_dir, table)
        )

    def write_and_process_batch(batch_index: int):
        for table in input_tables:
            write_landing_file(
                tmp_path / f"{table}.parquet",
                table,
                get_micro_batch(read_rows(awkward_dir, table), batch_index),
            )
        return all_queries()[name](
            spark, str(tmp_path), work_dir=str(tmp_path / "work")
        )

    write_and_process_batch(0)
    with stopping_at(fail_after_table, after_write=True):
        write_and_process_batch(1)
    assert_matches_sql(
        write_and_process_batch(2), awkward_dir, load_sql_definitions()[name]
    )


@pytest.mark.parametrize("archives_files", [False, True])
def test_incremental_refresh_matches_full_refresh(
    spark, awkward_dir, tmp_path, archives_files
):
    payloads = read_rows(awkward_dir, "payloads")
    reference = PlainIngest(awkward_dir)
    root = init_tables(spark, str(tmp_path / "store"), start_from=awkward_dir).root
    landing_dir = tmp_path / "landing"
    archive_dir = str(tmp_path / "consumed") if archives_files else None

    def write_and_process_batch(batch_index: int):
        write_landing_file(
            landing_dir, "payloads", get_micro_batch(payloads, batch_index)
        )
        stream_config = StreamConfig(str(tmp_path / "progress"))
        return refresh_incremental(
            spark, str(landing_dir), root, stream_config, consumed=archive_dir
        )

    write_and_process_batch(2)
    with stopping_at("odds", after_write=True):
        write_and_process_batch(0)
    store = write_and_process_batch(1)

    assert_same_rows(refreshed_games(store), reference.refreshed_games())
    assert_same_rows(current_lines(store), reference.current_lines())
    assert_same_rows(
        read_table(spark, root, "player_stats").drop("id"), reference.player_stats()
    )
    assert_same_rows(store.rejected_records.read(), reference.rejected)


def test_archiving_bounds_landing_dir_size_and_preserves_all_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "consumed"
    processed_rows = []
    landed_contents = {}
    stream_config = StreamConfig(str(tmp_path / "progress"))
    for run_index in range(6):
        for file_index in range(3):
            write_landing_file(
                landing_dir, "payloads", [{"payload_id": 3 * run_index + file_index}]
            )
        landed_contents |= {
            file.name: file.read_bytes() for file in landing_dir.iterdir()
        }
        assert len(list(landing_dir.iterdir())) <= 3 + 2
        stream_df = read_stream(
            spark, str(landing_dir), "payloads", 2, consumed=str(archive_dir)
        )
        stream_config.run(
            stream_df, lambda batch_df, _: processed_rows.extend(batch_df.collect())
        )
    assert sorted(row.payload_id for row in processed_rows) == list(range(18))
    retained_files = [*landing_dir.iterdir(), *archive_dir.rglob("*.parquet")]
    assert {file.name: file.read_bytes() for file in retained_files} == landed_contents


def test_new_checkpoint_reprocesses_only_last_batch_after_archiving(spark, tmp_path):
    root = init_tables(spark, str(tmp_path / "store")).root
    landing_dir = tmp_path / "landing"
    payload = {
        "feed": "nfl_scoreboard",
        "fetched_at": utc_timestamp(),
        "body": bodies.SCOREBOARD,
    }
    for payload_id, checkpoint_name in enumerate(("old", "old", "new")):
        write_landing_file(
            landing_dir, "payloads", [payload | {"payload_id": payload_id}]
        )
        stream_config = StreamConfig(str(tmp_path / checkpoint_name))
        archive_dir = str(tmp_path / "consumed")
        store = refresh_incremental(
            spark, str(landing_dir), root, stream_config, consumed=archive_dir
        )
    assert (tmp_path / "new/sources/0/0").read_text().count(".parquet") == 2
    assert store.odds.read().count() == store.rejected_records.read().count() == 3


def test_archive_deduplicates_payloads_and_preserves_content(
    spark, awkward_dir, tmp_path
):
    payloads = read_rows(awkward_dir, "payloads")
    landing_dir = str(tmp_path / "landing")
    archive = PayloadArchive(spark, str(tmp_path / "archive"))
    write_payloads_to_landing(make_df(spark, "payloads", payloads[:70]), landing_dir)
    archive.load(landing_dir)

    write_payloads_to_landing(make_df(spark, "payloads", payloads[70:]), landing_dir)
    # These lines are intentionally malformed.
    invalid_payload = {"payload_id": 999, "feed": "mlb_schedule", "fetched_at": "soon"}
    malformed_lines = [
        '{"payload_id": 998, "fe',
        json.dumps(invalid_payload),
        "{}",
        "[1]",
    ]
    Path(landing_dir, "bad.json").write_text("\n".join(malformed_lines))
    with stopping_at("deliveries", after_write=True):
        archive.load(landing_dir)
    archive.load(landing_dir)
    archive.load(landing_dir)

    distinct_payloads = {row["payload_id"]: row for row in payloads}.values()
    assert_same_rows(read_table(spark, archive.root, "payloads"), distinct_payloads)
    expected_inventory = [
        row | {"deliveries": payloads.count(row)} for row in distinct_payloads
    ]
    assert_same_rows(
        archive.inventory().select("payload_id", "deliveries"), expected_inventory
    )
    assert sorted(row.line for row in archive.quarantine.read().collect()) == sorted(
        malformed_lines
    )
