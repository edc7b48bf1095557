"""Test that a batch scans and rewrites only the affected data, not the full table. All rows are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2, timestamp_seconds

from oddsmill.functions.lineage import FIRST_RECORD_ID, write_order
from oddsmill.operators.ranges import compute_covering_ranges, is_in_ranges
from oddsmill.schemas import GAMES_SCHEMA, PLAYER_STATS_SCHEMA
from oddsmill.store import exports, writes
from oddsmill.store.catalog import Store
from oddsmill.store.layout import BUCKET_BYTES_CONF_KEY
from oddsmill.store.manifest import OutdatedTableLayoutError
from oddsmill.store.table import APPENDS_PER_COMPACTION, Table
from tests.comparison import assert_same_rows, to_records
from tests.tables import utc_timestamp, make_df, settings, stopping_at

NULL_GAME_ROW = dict.fromkeys(GAMES_SCHEMA.names)
NULL_BATTER_ROW = dict.fromkeys(PLAYER_STATS_SCHEMA.names)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def make_game_row(sport: str, game_number: int, home_team: str = "Owls") -> dict:
    return NULL_GAME_ROW | {
        "sport": sport,
        "game_id": f"Game {game_number}",
        "home_team": home_team,
    }


def make_game_updates_df(spark, *games: dict) -> DataFrame:
    rows = [
        game | {"id": row_id, "fetched_at": utc_timestamp()}
        for row_id, game in enumerate(games)
    ]
    return make_df(spark, "game_updates", rows)


def make_snapshots_df(spark, hour: int, *games: dict) -> DataFrame:
    updates_df = make_game_updates_df(spark, *games).withColumn(
        "fetched_at", lit(utc_timestamp(hours=hour))
    )
    return updates_df.withColumn("write_order", write_order("id"))


def make_batter_row(row_id: int, player_name: str, season: int | None) -> dict:
    return NULL_BATTER_ROW | dict(
        id=row_id, player_name=player_name, season=season, last_updated=utc_timestamp()
    )


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows read by its Parquet scans. Requires a plan without AQE."""
    df.collect()
    leaf_nodes = df._jdf.queryExecution().executedPlan().collectLeaves().iterator()

    def iter_scan_row_counts() -> Iterator[int]:
        while leaf_nodes.hasNext():
            if "parquet" in (node := leaf_nodes.next()).nodeName():
                yield node.metrics().apply("numOutputRows").value()

    return sum(iter_scan_row_counts())


def test_deduplication_skips_id_ranges_between_old_and_new_ids(spark, store):
    num_days, rows_per_day = 20, 1_000
    updated_at = timestamp_seconds(col("id") / rows_per_day * 86_400).alias(
        "updated_at"
    )
    history_df = spark.range(num_days * rows_per_day).select(
        "id", updated_at, lit("NFL").alias("sport")
    )
    store.odds.load(history_df.withColumn("game_id", (col("id") % 7).cast("string")))
    old_ids = [3, 9_500]
    new_ids = range(num_days * rows_per_day, num_days * rows_per_day + 50)
    quote = dict(sport="NFL", game_id="A", fetched_at=utc_timestamp())
    batch_df = make_df(
        spark, "raw_quotes", [quote | {"id": row_id} for row_id in (*old_ids, *new_ids)]
    )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        new_rows_df = writes.get_distinct_new_rows(batch_df, store.odds.read(), "id")
        assert 0 < count_scanned_rows(new_rows_df) <= len(old_ids) * rows_per_day
    writes.append_odds(store, batch_df)
    assert sorted(row.id for row in store.odds.read().collect()) == list(
        range(new_ids.stop)
    )


def test_deduplication_skips_parquet_pages_in_files_with_payload_derived_ids(
    spark, store
):
    num_rows, rows_per_page = 20_000, 500
    mixed_id = col("id") + col("id") % 2 * FIRST_RECORD_ID
    history_df = spark.range(num_rows).withColumns(
        {
            "game_id": (col("id") % 199).cast("string"),
            "id": mixed_id,
            "updated_at": lit(utc_timestamp()),
        }
    )
    with settings(spark, {"parquet.page.row.count.limit": str(rows_per_page)}):
        store.odds.load(history_df.withColumn("sport", lit("NFL")))
    batch_df = make_df(spark, "raw_quotes", [{"id": num_rows + n} for n in range(50)])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            count_scanned_rows(
                writes.get_distinct_new_rows(batch_df, store.odds.read(), "id")
            )
            <= rows_per_page
        )


@pytest.mark.parametrize("scattered", [0, 40, 9_000])
def test_ranges_cover_all_ids_and_split_at_largest_gaps(spark, scattered):
    id_ranges = [
        (-(2**63), -(2**63)),
        (-700, 900),
        (2**62, 2**62 + 5),
        (2**63 - 1, 2**63 - 1),
    ]
    dense_ids = [
        row_id for lower, upper in id_ranges for row_id in range(lower, upper + 1)
    ]
    sparse_ids = random.Random(1).sample(range(2**40, 2**41), scattered)
    odds_df = make_df(
        spark, "odds", [{"id": row_id} for row_id in (*dense_ids, *sparse_ids, None)]
    )
    id_ranges += [(min(sparse_ids), max(sparse_ids))] if sparse_ids else []
    assert compute_covering_ranges(odds_df, "id", most=len(id_ranges)) == sorted(
        id_ranges
    )
    covered_df = odds_df.where(
        is_in_ranges("id", compute_covering_ranges(odds_df, "id"))
    )
    assert covered_df.count() == len(dense_ids) + scattered


def test_new_nfl_games_are_appended_without_shuffling_existing_rows(spark, store):
    existing_rows = [
        make_game_row(sport, game_number)
        for sport in ("NFL", "MLB")
        for game_number in range(200)
    ]
    store.games.load(make_df(spark, "games", existing_rows))
    files_before = list_data_files(store.games)
    batch_df = make_game_updates_df(
        spark,
        make_game_row("NFL", 5, "Late"),
        make_game_row("NFL", 200),
        make_game_row("NFL", 200, "Late"),
    )

    with patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        writes.insert_new_games(store, batch_df)
    plan_lines = (
        write_spy.call_args.args[1]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    (scan_index,) = (
        index for index, line in enumerate(plan_lines) if "FileScan" in line
    )
    assert "ReadSchema: struct<game_id:string>" in plan_lines[scan_index]
    nearest_join_or_exchange = next(
        line for line in plan_lines[scan_index::-1] if re.search("Join|Exchange", line)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", nearest_join_or_exchange)

    manifest = store.games.manifest()
    writes.insert_new_games(store, batch_df)
    assert store.games.manifest() == manifest and not manifest.pending
    (added_file,) = list_data_files(store.games) - files_before
    assert spark.read.parquet(str(added_file)).count() == 1
    assert_same_rows(
        store.games.read().select(GAMES_SCHEMA.names),
        [*existing_rows, make_game_row("NFL", 200)],
    )


def test_merge_rewrites_nfl_bucket_only_for_late_arriving_record(spark, store):
    def merge_and_count_written_rows(hour: int, *games: dict) -> dict[str, int]:
        files_before = list_data_files(store.games)
        writes.merge_games(store, make_snapshots_df(spark, hour, *games))
        written_by_sport = Counter()
        for file in list_data_files(store.games) - files_before:
            written_by_sport[file.parts[-3].removeprefix("sport=")] += pq.read_metadata(
                file
            ).num_rows
        return written_by_sport

    existing_rows = [
        make_game_row(sport, game_number)
        for game_number in range(200)
        for sport in ("NFL", "MLB")
    ]
    assert merge_and_count_written_rows(5, *existing_rows) == {"NFL": 200, "MLB": 200}
    on_time_rows = [
        make_game_row("NFL", 0, "Later"),
        make_game_row("NFL", 200),
        make_game_row("MLB", 0, "Elks"),
    ]
    with stopping_at("games"):
        merge_and_count_written_rows(6, *on_time_rows)
    assert_same_rows(store.games.read().select(GAMES_SCHEMA.names), existing_rows)

    written_by_sport = merge_and_count_written_rows(6, *on_time_rows)
    assert written_by_sport["NFL"] == 1 and 1 < written_by_sport["MLB"] < 50
    manifest = store.games.manifest()
    assert manifest.version == 2 and not manifest.pending
    assert (
        not merge_and_count_written_rows(6, *on_time_rows[:2])
        and store.games.manifest() == manifest
    )

    late_row = make_game_row("NFL", 0, "Earlier")
    assert 1 < merge_and_count_written_rows(4, late_row)["NFL"] < 50
    assert_same_rows(
        store.games.read().select(GAMES_SCHEMA.names),
        [late_row, *on_time_rows[1:], *existing_rows[2:]],
    )


def test_bucket_count_increases_for_insert_only_table(spark, store):
    def make_games_df(start: int, stop: int) -> DataFrame:
        game_id = sha2(col("id").cast("string"), 256).alias("game_id")
        return spark.range(start, stop).select(game_id, lit("NFL").alias("sport"))

    with settings(spark, {BUCKET_BYTES_CONF_KEY: "20000"}):
        store.games.insert(make_games_df(0, 100))
        assert store.games.manifest().buckets == 8
        store.games.insert(make_games_df(50, 7_000))
        assert store.games.manifest().buckets > 8
    assert store.games.read().count() == 7_000


def test_single_game_batch_scans_and_rewrites_one_bucket(spark, store):
    existing_rows = [
        make_game_row(sport, game_number)
        for sport in ("MLB", "NFL")
        for game_number in range(400)
    ]
    store.games.load(make_df(spark, "games", existing_rows))
    batch_df = make_game_updates_df(spark, make_game_row("MLB", 0, "Elks"))
    with stopping_at("games"):
        writes.replace_games(store, batch_df)
    assert_same_rows(store.games.read().select(GAMES_SCHEMA.names), existing_rows)

    files_before = list_data_files(store.games)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with patch.object(
            Table, "_write", autospec=True, side_effect=Table._write
        ) as write_spy:
            writes.replace_games(store, batch_df)
        (rewritten_file,) = list_data_files(store.games) - files_before
        bucket_row_count = spark.read.parquet(str(rewritten_file)).count()
        assert count_scanned_rows(write_spy.call_args.args[1]) == bucket_row_count < 80
        assert count_scanned_rows(store.games.read()) == len(existing_rows)
    assert_same_rows(
        store.games.read().select(GAMES_SCHEMA.names),
        [make_game_row("MLB", 0, "Elks"), *existing_rows[1:]],
    )

    writes.replace_games(
        store, make_game_updates_df(spark, make_game_row("MLB", 0, "Hares"))
    )
    assert len(store.games.manifest().writes) == 2


def test_single_season_upsert_does_not_rewrite_other_partitions(spark, store):
    seasons = (None, 7, 2023, 2024, 2025)
    existing_rows = [
        make_batter_row(n, f"Player {n // 5}", seasons[n % 5]) for n in range(100)
    ]
    store.player_stats.load(make_df(spark, "player_stats", existing_rows))
    files_before = list_data_files(store.player_stats)
    assert len(files_before) == 4

    batch_rows = [
        make_batter_row(100, "Player 19", 2025),
        make_batter_row(101, "Rookie", 2025),
    ]
    writes.upsert_player_stats(store, make_df(spark, "stat_updates", batch_rows))
    writes.upsert_player_stats(store, make_df(spark, "stat_updates", []))
    (rewritten_file,) = list_data_files(store.player_stats) - files_before
    assert "season_folder=2025" in rewritten_file.parts
    assert_same_rows(
        store.player_stats.read().select(PLAYER_STATS_SCHEMA.names),
        existing_rows[:-1] + batch_rows,
    )


def test_first_upsert_deduplicates_keys_from_initial_load(spark, store):
    existing_rows = [
        make_batter_row(1, "Twice", 2020),
        make_batter_row(2, "Twice", 2020),
        make_batter_row(3, "Once", 2021),
    ]
    store.player_stats.load(make_df(spark, "player_stats", existing_rows))
    files_before = list_data_files(store.player_stats)
    new_row = make_batter_row(4, "Once", 2025)
    writes.upsert_player_stats(store, make_df(spark, "stat_updates", [new_row]))
    assert_same_rows(
        store.player_stats.read().select(PLAYER_STATS_SCHEMA.names),
        [*existing_rows[1:], new_row],
    )
    assert len(list_data_files(store.player_stats) - files_before) == 2


def test_bucket_count_increases_with_table_size(spark, store):
    def make_batters_df(start: int, stop: int) -> DataFrame:
        player_name = sha2(col("id").cast("string"), 256).alias("player_name")
        return spark.range(start, stop).select(
            "id", player_name, lit(2025).alias("season")
        )

    table = store.player_stats
    with settings(spark, {BUCKET_BYTES_CONF_KEY: "100000"}):
        table.load(make_batters_df(0, 2_000))
        assert table.manifest().buckets == 2
        table.merge(make_batters_df(1_000, 12_000))
        assert table.manifest().buckets >= 8
        files_before = list_data_files(table)
        table.merge(make_batters_df(5, 6))
    (rewritten_file,) = list_data_files(table) - files_before
    assert rewritten_file.stat().st_size < 200_000
    assert sorted(row.id for row in table.read().select("id").collect()) == list(
        range(12_000)
    )


def test_inserts_interleaved_with_upserts_are_compacted_without_data_loss(spark, store):
    expected_by_key = {("NFL", 0): make_game_row("NFL", 0)}
    store.games.load(make_df(spark, "games", list(expected_by_key.values())))
    for batch_index in range(APPENDS_PER_COMPACTION + 1):
        nfl_row = make_game_row("NFL", batch_index + 1)
        mlb_row = make_game_row("MLB", batch_index % 3, f"Team {batch_index}")
        expected_by_key |= {
            ("NFL", batch_index + 1): nfl_row,
            ("MLB", batch_index % 3): mlb_row,
        }
        writes.insert_new_games(
            store,
            make_game_updates_df(
                spark, nfl_row, make_game_row("NFL", batch_index, "Late")
            ),
        )
        writes.replace_games(store, make_game_updates_df(spark, mlb_row))
        if batch_index == 3:
            store.games.merge(
                make_df(spark, "games", [make_game_row("NFL", 2, "Earlier")])
            )
            expected_by_key["NFL", 2] = make_game_row("NFL", 2, "Earlier")
    assert sum(write.batches > 0 for write in store.games.manifest().writes) == 2
    assert_same_rows(
        store.games.read().select(GAMES_SCHEMA.names), expected_by_key.values()
    )
    rows_before_compaction = to_records(store.games.read())
    store.games.compact()
    assert_same_rows(store.games.read(), rows_before_compaction)


def test_read_raises_on_outdated_table_layout(store):
    manifests_dir = Path(store.games.path, "_manifests")
    manifests_dir.mkdir(parents=True)
    (manifests_dir / "1").write_text(
        '{"version": 1, "writes": [], "loaded": [], "last_batches": {}}'
    )
    with pytest.raises(OutdatedTableLayoutError):
        store.games.read()


def test_import_does_not_rescan_valid_rows_for_validation(spark, store, tmp_path):
    games_df = make_df(
        spark,
        "games",
        [make_game_row("NFL", 1), make_game_row("NFL", 2) | {"game_id": None}],
    )
    quote = dict(id=1, sport="NFL", game_id="Game 1", updated_at=utc_timestamp())
    exports.export_tables(
        games_df, make_df(spark, "odds", [quote] * 100), str(tmp_path / "export")
    )
    with (
        patch.object(
            type(games_df), "count", side_effect=AssertionError("counted apart")
        ),
        patch.object(exports, "publish", wraps=exports.publish) as publish_spy,
    ):
        quarantined_df = exports.import_exports(store, str(tmp_path / "export"))
    assert count_scanned_rows(publish_spy.call_args.args[0]) <= games_df.count()
    assert [row.table_name for row in quarantined_df.collect()] == ["games"]
    assert (store.games.read().count(), store.odds.read().count()) == (1, 100)


def test_import_handles_empty_export(spark, store, tmp_path):
    empty_dfs = [make_df(spark, table_name, []) for table_name in ("games", "odds")]
    exports.export_tables(*empty_dfs, str(tmp_path / "export"))
    assert exports.import_exports(store, str(tmp_path / "export")).isEmpty()
    assert store.odds.exists() and store.odds.read().isEmpty()
