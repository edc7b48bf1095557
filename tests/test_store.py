"""Tests for the store's failure recovery, idempotent writes and lossless export and import."""

import re
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from oddsmill import files
from oddsmill.plans.refresh import (
    current_lines,
    find_new_quotes,
    refresh,
    refreshed_games,
)
from oddsmill.queries import all_queries, storage
from oddsmill.queries.definitions import load_sql_statement
from oddsmill.queries.inputs import read_table, read_tables
from oddsmill.schemas import PAYLOADS_SCHEMA
from oddsmill.session import materialize
from oddsmill.sources.feeds import extract_records
from oddsmill.sources.payloads import is_accepted
from oddsmill.store import exports, writes
from oddsmill.store.catalog import Store, compact_store, init_tables, scan_table
from oddsmill.store.merged import MergedTable
from oddsmill.store.table import APPENDS_PER_COMPACTION, Table
from tests import bodies
from tests.comparison import assert_matches_sql, assert_same_rows, to_records
from tests.plain_ingest import PlainIngest
from tests.tables import utc_timestamp, make_df, read_rows, stopping_at


def make_scoreboard_payloads_df(spark, fetch_times: dict[int, datetime]):
    base_payload = {"feed": "nfl_scoreboard", "body": bodies.SCOREBOARD}
    rows = [
        base_payload | {"payload_id": payload_id, "fetched_at": ts}
        for payload_id, ts in fetch_times.items()
    ]
    return make_df(spark, "payloads", rows)


@pytest.fixture
def store(spark, tmp_path, awkward_dir) -> Store:
    return init_tables(spark, str(tmp_path / "store"), start_from=awkward_dir)


def test_init_tables_preserves_rows_and_resets_only_player_stats(spark, awkward_dir):
    source_counts = {
        name: len(read_rows(awkward_dir, name))
        for name in ("games", "odds", "player_stats")
    }
    phase_counts = {
        "created": dict.fromkeys(source_counts, 0),
        "loaded": source_counts,
        "rerun": source_counts,
        "reset": source_counts | {"player_stats": 0},
    }
    actual = {
        row[:2]: row.row_count
        for row in storage.init_tables(spark, awkward_dir).collect()
    }
    assert actual == {
        (phase, name): phase_counts[phase][name]
        for phase in phase_counts
        for name in source_counts
    }


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), spark.range(0).schema)
    table.load(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).where(assert_true(col("id") < 99).isNull())
    for write in (table.load, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert table.read().count() == 3
    table.append(spark.range(2))
    assert table.read().count() == 5


def test_append_with_batch_id_is_idempotent_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), spark.range(0).schema)
    table.append(spark.range(1), "stream-1")
    before_df = table.read()
    table.append(spark.range(2), "stream-2")
    table.append(spark.range(4), "another-1")
    table.compact()
    table.append(spark.range(2), "stream-2")
    assert (before_df.count(), table.read().count()) == (1, 7)
    unused_dirs = table.unused_folders()
    assert len(unused_dirs) == 3
    assert not any(
        unused_dir in file
        for unused_dir in unused_dirs
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("is_merged", [False, True])
def test_write_cost_stays_bounded_as_batches_accumulate(
    spark, tmp_path, monkeypatch, is_merged
):
    table_args = spark, str(tmp_path), spark.range(0).schema
    merged_table = MergedTable(
        *table_args, rule=lambda df: df.distinct(), rewrite_every=32
    )
    table, write_batch = (
        (merged_table, merged_table.merge)
        if is_merged
        else (Table(*table_args), Table(*table_args).append)
    )
    table.load(spark.range(-100_000, 0))
    locate_spy = Mock(wraps=files.locate)
    monkeypatch.setattr(files, "locate", locate_spy)
    monkeypatch.setattr(
        files, "list_names", Mock(side_effect=AssertionError("folder listed"))
    )
    for batch_id in range(40):
        locate_spy.reset_mock()
        write_batch(spark.range(batch_id, batch_id + 1, 1, 1), f"stream-{batch_id}")
        assert locate_spy.call_count <= 10
        assert len(table.manifest().writes) <= 2 * APPENDS_PER_COMPACTION
    assert sorted(row.id for row in table.read().where("id >= 0").collect()) == list(
        range(40)
    )


def test_latest_manifest_lookup_needs_few_existence_checks(monkeypatch):
    for count in (0, 1, 15, 16, 17, 1_440, 525_600):
        mock_fs = Mock(
            **{"exists.side_effect": lambda name, n=count: int(name[1:]) <= n}
        )
        monkeypatch.setattr(
            files, "locate", Mock(return_value=(mock_fs, Mock(suffix=str)))
        )
        assert files.count_numbered_files(None, "manifests") == count
        assert mock_fs.exists.call_count <= 26


def test_interrupted_compaction_preserves_data_and_allows_later_writes(
    spark, store, awkward_dir
):
    writes.append_odds(store, read_table(spark, awkward_dir, "raw_quotes"))
    writes.replace_games(store, read_table(spark, awkward_dir, "game_updates"))
    rows_before = {
        name: to_records(table.read()) for name, table in store.tables.items()
    }
    with stopping_at("odds"):
        compact_store(spark, store.root)
    assert_same_rows(store.odds.read(), rows_before["odds"])

    assert len(compact_store(spark, store.root)) == 3
    for name, table in store.tables.items():
        assert len(table.manifest().writes) == 1
        assert_same_rows(table.read(), rows_before[name])
    assert all("/snapshot_day=" in file for file in store.odds.read().inputFiles())
    writes.append_odds(store, read_table(spark, awkward_dir, "raw_quotes"))
    refresh(
        store,
        make_scoreboard_payloads_df(spark, {1: utc_timestamp()}),
        "nfl_scoreboard",
    )
    assert store.odds.read().count() == len(rows_before["odds"]) + 1


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    schema = spark.range(0).schema
    table = MergedTable(
        spark, str(tmp_path), schema, rule=lambda df: df.distinct(), rewrite_every=2
    )

    def merge_and_count_writes(*batch_sizes: int) -> int:
        for size in batch_sizes:
            table.merge(spark.range(size))
        return len({Path(file).parent for file in table.read().inputFiles()})

    assert merge_and_count_writes(10_000, 1, 2, 3, 4) == 5
    assert merge_and_count_writes(30_000, 5) == 1
    assert table.read().count() == 30_000


def test_scan_prunes_partitions_by_sport(spark, store):
    store.odds.load(store.odds.read())
    plan = (
        scan_table(spark, store.root, "odds", "NFL")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "= NFL" in plan.collectLeaves().head().metadata().apply("PartitionFilters")
    assert scan_table(spark, store.root, "odds", "NHL").isEmpty()


def test_append_writes_only_new_rows_and_preserves_unparsed_values(spark, store):
    quote = dict(
        sport="NFL",
        game_id="A",
        over_under="47½",
        moneyline_home=" ",
        fetched_at=utc_timestamp(),
    )
    batch_df = make_df(
        spark, "raw_quotes", [quote | {"id": quote_id} for quote_id in (0, 1, 1)]
    )
    for _ in range(2):
        writes.append_odds(store, batch_df)
    written_rows = spark.read.parquet(store.odds.path).collect()
    assert [(row.id, row.unparsed) for row in written_rows] == [
        (1, {"over_under": "47½"})
    ]


@pytest.mark.parametrize("rewrite_every", [1, 3])
def test_upsert_is_idempotent_and_independent_of_batching(
    spark, store, tmp_path, awkward_dir, rewrite_every
):
    rows = read_rows(awkward_dir, "stat_updates")
    writes.upsert_player_stats(store, make_df(spark, "stat_updates", rows))
    root = init_tables(spark, str(tmp_path / "piecemeal"), start_from=awkward_dir).root
    incremental_store = Store(spark, root, rewrite_every)
    for batch in (rows[200:], [], rows[:200], rows[100:]):
        writes.upsert_player_stats(
            incremental_store, make_df(spark, "stat_updates", batch)
        )
    assert_same_rows(
        incremental_store.player_stats.read(), to_records(store.player_stats.read())
    )


@pytest.mark.parametrize("rewrite_every", [1, 3])
def test_batch_order_takes_precedence_over_timestamps(
    spark, store, awkward_dir, rewrite_every
):
    store = Store(spark, store.root, rewrite_every)
    expected = {
        (game["sport"], game["game_id"]): game
        for game in read_rows(awkward_dir, "games")
    }
    rows = read_rows(awkward_dir, "game_updates")
    for batch in (rows[200:], [], rows[:200], rows[:200]):
        store.games.merge(make_df(spark, "games", []))
        writes.insert_new_games(store, make_df(spark, "game_updates", batch))
        writes.replace_games(store, make_df(spark, "game_updates", batch))
        for update in sorted(batch, key=lambda row: (row["fetched_at"], row["id"])):
            key = update["sport"], update["game_id"]
            if key[0] == "MLB" or key[0] == "NFL" and key not in expected:
                expected[key] = update
        assert_same_rows(read_table(spark, store.root, "games"), expected.values())


def test_merge_does_not_rewrite_other_sport_partitions(spark, store, awkward_dir):
    nfl_games = to_records(scan_table(spark, store.root, "games", "NFL"))
    writes.replace_games(store, read_table(spark, awkward_dir, "game_updates"))
    assert_same_rows(scan_table(spark, store.root, "games", "NFL"), nfl_games)
    assert {
        partition.name for partition in Path(store.games.path).glob("*/sport=*")
    } == {"sport=MLB"}


def test_refresh_prunes_day_partitions_and_does_not_shuffle_stored_odds(spark, store):
    store.odds.load(store.odds.read())
    fetch_times = {
        1: utc_timestamp("2025-10-12"),
        2: utc_timestamp("2025-10-13"),
        3: utc_timestamp("2025-10-17"),
    }
    refresh(store, make_scoreboard_payloads_df(spark, fetch_times), "nfl_scoreboard")
    batch_df = extract_records(
        make_scoreboard_payloads_df(spark, {1: fetch_times[1], 4: fetch_times[3]}),
        "nfl_scoreboard",
    )
    new_quotes_df = find_new_quotes(
        store, materialize(batch_df.where(is_accepted()), "records")
    )

    plan_lines = (
        new_quotes_df._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    (scan_index,) = (
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "snapshot_day" in line
    )
    scanned_days = re.search(
        r"PartitionFilters: \[snapshot_day#\d+ IN \((.*?)\)", plan_lines[scan_index]
    )[1]
    assert sorted(scanned_days.split(",")) == ["2025-10-12", "2025-10-17"]
    nearest_join_or_exchange = next(
        line for line in plan_lines[scan_index::-1] if re.search("Join|Exchange", line)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", nearest_join_or_exchange)
    assert [row.payload_id for row in new_quotes_df.collect()] == [4]


def test_store_queries_break_ties_by_write_order(spark, tmp_path, tiny_slices):
    def make_mlb_page(total: str) -> str:
        return bodies.SPORTSBOOK.replace("47.5", total)

    # In both sports the payload that is applied last has the smaller id.
    payloads = [
        (2, "nfl_sportsbook", utc_timestamp(), bodies.SPORTSBOOK),
        (1, "nfl_scoreboard", utc_timestamp(), bodies.SCOREBOARD),
        *[
            (n, "mlb_sportsbook", utc_timestamp(seconds=0.25), make_mlb_page("8.5"))
            for n in range(4, 90)
        ],
        (3, "mlb_sportsbook", utc_timestamp(seconds=0.75), make_mlb_page("9.5")),
    ]
    store = init_tables(spark, str(tmp_path))
    refresh(
        store,
        make_df(
            spark,
            "payloads",
            [dict(zip(PAYLOADS_SCHEMA.names, row)) for row in payloads],
        ),
    )

    def collect_distinct(query: str, *columns: str) -> set[tuple]:
        return set(
            map(
                tuple,
                all_queries()[query](spark, store.root).select(*columns).collect(),
            )
        )

    expected_latest = {(47.5, -300), (9.5, -310)}
    current_rows = current_lines(store).collect()
    assert {
        (row.over_under, row.moneyline_home) for row in current_rows
    } == expected_latest
    for query in ("latest_odds", "daily_boards"):
        assert (
            collect_distinct(query, "over_under", "moneyline_home") == expected_latest
        )
    assert collect_distinct("nfl_board", "moneyline_home") == {("-300",)}
    assert collect_distinct("mlb_board", "total") == {("9.5",)}
    assert collect_distinct("line_change_history", "old_value", "new_value") == {
        ("8.5", "9.5")
    }
    assert collect_distinct("line_movement_report", "old_value", "new_value") == {
        ("8.5", "9.5"),
        ("-310", "-300"),
        ("+7 | 47.5", "BIR -7"),
    }


def test_retry_completes_interrupted_refresh(spark, store, awkward_dir):
    payloads_df = read_table(spark, awkward_dir, "payloads")
    reference = PlainIngest(awkward_dir)
    with stopping_at("games"):
        refresh(store, payloads_df)
    counts = refresh(store, payloads_df).counts.values()

    assert sum(count.kept for count in counts) == len(reference.accepted)
    assert sum(count.quotes for count in counts) == len(reference.odds) - len(
        read_rows(awkward_dir, "odds")
    )
    assert_same_rows(refreshed_games(store), reference.refreshed_games())
    assert_same_rows(store.rejected_records.read(), reference.rejected)
    odds_df, player_stats_df = read_tables(spark, store.root, "odds", "player_stats")
    assert_same_rows(odds_df.drop("id", "write_order"), reference.odds)
    assert_same_rows(player_stats_df.drop("id"), reference.player_stats())
    assert odds_df.select("id").distinct().count() == len(reference.odds)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "arbitrage_history",
            "best_prices",
            "pitcher_change_impact",
            "provider_price_gaps",
        ),
        *(
            "scan_table",
            "settle_closing_lines",
            "signal_backtest",
            "stale_quotes",
            "total_spikes",
        ),
    ],
)
def test_query_on_store_matches_sql_on_parquet_tables(
    spark, store, awkward_dir, tiny_slices, name
):
    for table in ("game_updates", "bet_shares", "results"):
        Path(store.root, f"{table}.parquet").symlink_to(
            f"{awkward_dir}/{table}.parquet"
        )
    assert_matches_sql(
        all_queries()[name](spark, store.root), awkward_dir, load_sql_statement(name)
    )


def test_csv_round_trip_is_lossless(spark, tmp_path, awkward_dir):
    edge_case_strings = [
        "",
        " ",
        '"',
        '""',
        '","',
        "a\nb",
        "a\r\nb\r",
        "\n",
        "#",
        "\\",
        '\\"',
        "\\N",
        "null",
    ]
    games = read_rows(awkward_dir, "games")
    games += [
        games[0] | {"game_id": text, "home_pitcher": text} for text in edge_case_strings
    ]
    odds = read_rows(awkward_dir, "odds")
    odds.append(
        odds[0]
        | {
            "id": -1,
            "over_under": 0.1 + 0.2,
            "updated_at": utc_timestamp(seconds=0.000001),
        }
    )
    export_dir = str(tmp_path / "export")
    root = str(tmp_path / "store")

    exports.export_tables(
        make_df(spark, "games", games), make_df(spark, "odds", odds), export_dir
    )
    assert exports.import_exports(Store(spark, root), export_dir).isEmpty()
    assert_same_rows(read_table(spark, root, "games"), games)
    assert_same_rows(read_table(spark, root, "odds").drop("write_order"), odds)


def write_export(export_dir: Path, odds_lines: list[str], stated_odds: int) -> str:
    """Write a CSV export with CRLF line endings, as an external tool might."""
    contents = {
        "manifest": ["table_name,row_count", "games,1", f"odds,{stated_odds}"],
        "games/sport=NFL": ["heading", "A,TBD,TBD,Foxes,Owls,,"],
        "odds/sport=NFL": ["heading", *odds_lines],
    }
    for subdir, lines in contents.items():
        (export_dir / subdir).mkdir(parents=True)
        (export_dir / subdir / "rows.csv").write_text(
            "\r\n".join([*lines, ""]), newline=""
        )
    return str(export_dir)


VALID_ODDS_LINE = "1,A,Book,,47.5,-110,100,2025-09-05T00:20:00+00:00"


def test_malformed_csv_lines_are_quarantined(spark, store, tmp_path):
    # These lines are intentionally malformed.
    malformed_lines = [
        VALID_ODDS_LINE.replace("-110", "EVEN"),
        "3,A",
        "4,A,Book,,47.5,-110,100,",
    ]
    export_dir = write_export(
        tmp_path / "export", [VALID_ODDS_LINE, *malformed_lines], stated_odds=4
    )
    assert exports.import_exports(store, export_dir, "\r\n").count() == 3
    assert [row.id for row in store.odds.read().collect()] == [1]


def test_incomplete_export_raises_and_leaves_store_unchanged(
    spark, store, tmp_path, awkward_dir
):
    export_dir = write_export(tmp_path / "export", [VALID_ODDS_LINE], stated_odds=2)
    with pytest.raises(exports.IncompleteExportError):
        exports.import_exports(store, export_dir, "\r\n")
    assert store.games.read().count() == len(read_rows(awkward_dir, "games"))
