"""Tests that a retraction leaves the store as if the payloads had never been ingested."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

from pyspark.sql.functions import col, lit

from oddsmill.cli import main
from oddsmill.plans.refresh import refresh, refreshed_games
from oddsmill.plans.retraction import retract_payloads
from oddsmill.queries import defaults, ingest
from oddsmill.queries.inputs import read_table, read_tables
from oddsmill.schemas import TABLE_SCHEMAS
from oddsmill.sources import feeds
from oddsmill.store import writes
from oddsmill.store.catalog import Store, init_tables
from tests import bodies
from tests.comparison import assert_same_rows, to_records
from tests.plain_ingest import PlainIngest
from tests.tables import utc_timestamp, make_df, read_rows, stopping_at, write_tables

STORED_TABLES = ("games", "odds", "player_stats")


def build_reference_excluding_days(
    data_dir: str, output_dir: Path, first_day: date, last_day: date
) -> PlainIngest:
    payloads = read_rows(data_dir, "payloads")
    remaining_payloads = [
        row for row in payloads if not first_day <= row["fetched_at"].date() <= last_day
    ]
    stored_rows = {name: read_rows(data_dir, name) for name in STORED_TABLES}
    return PlainIngest(
        write_tables(output_dir, payloads=remaining_payloads, **stored_rows)
    )


def count_reference_rows(reference: PlainIngest) -> Counter:
    tables = zip(
        STORED_TABLES,
        (reference.games.values(), reference.odds, reference.player_stats()),
    )
    return Counter(
        (
            name,
            row.get("sport", "MLB"),
            row.get("game_id", row.get("player_name")),
            *values,
        )
        for name, rows in tables
        for row in rows
        for values in [
            [row[column] for column in TABLE_SCHEMAS[name].names if column != "id"]
        ]
    )


def test_retraction_report_matches_diff_of_reference_ingests(
    spark, data_dir, sample_dir, tmp_path
):
    date_range = defaults.RETRACTION_FIRST_DAY, defaults.RETRACTION_LAST_DAY
    before = count_reference_rows(PlainIngest(data_dir))
    after = count_reference_rows(
        build_reference_excluding_days(data_dir, tmp_path, *date_range)
    )
    removed_rows = before - after
    restored_rows = after - before
    removed, restored = (
        Counter(row[:3] for row in rows.elements())
        for rows in (removed_rows, restored_rows)
    )
    # In the edge-case dataset, payloads in this range repeat games from other days, so no game changes.
    assert {name for name, *_ in removed} == set(
        STORED_TABLES if data_dir == sample_dir else STORED_TABLES[1:]
    )
    actual_df = ingest.retract_payloads(spark, data_dir)
    expected = [(*key, removed[key], restored[key]) for key in removed | restored]
    rows = [dict(zip(actual_df.columns, row)) for row in expected]
    assert_same_rows(actual_df, rows, query="retract_payloads")


def test_retry_completes_interrupted_retraction_on_streaming_store(
    spark, awkward_dir, tmp_path
):
    root = init_tables(spark, str(tmp_path / "store"), start_from=awkward_dir).root
    store = Store(spark, root, rewrite_every=9)
    payloads_df = read_table(spark, awkward_dir, "payloads")
    refresh(store, payloads_df)
    date_range = (date(2025, 10, 26), date(2025, 11, 30))
    partitions_before = set(Path(root).glob("odds/*/*/*"))
    with stopping_at("player_stats"):
        retract_payloads(store, payloads_df, *date_range)
    retract_payloads(store, payloads_df, *date_range)

    reference = build_reference_excluding_days(
        awkward_dir, tmp_path / "rest", *date_range
    )
    odds_df, player_stats_df = read_tables(spark, root, "odds", "player_stats")
    assert_same_rows(refreshed_games(store), reference.refreshed_games())
    assert_same_rows(odds_df.drop("id", "write_order"), reference.odds)
    assert_same_rows(player_stats_df.drop("id"), reference.player_stats())
    assert_same_rows(store.rejected_records.read(), reference.rejected)
    rewritten_partitions = set(Path(root).glob("odds/*/*/*")) - partitions_before
    assert all(
        partition.name >= "snapshot_day=2025-10-26"
        for partition in rewritten_partitions
    )


def test_payload_stays_retracted_until_reapplied(spark, tmp_path):
    def make_schedule_payload(day: int) -> dict:
        game = bodies.scheduled_game(pitcher={"fullName": f"Pitcher {day}"})
        metadata = dict(
            payload_id=day,
            feed="mlb_schedule",
            fetched_at=utc_timestamp(f"2025-10-0{day}"),
        )
        return metadata | {"body": bodies.make_schedule({"games": [game]})}

    def retract_and_get_pitchers(day: int) -> set[str]:
        main(
            [
                "retract",
                store.root,
                f"{tables_dir}/payloads.parquet",
                *[f"2025-10-0{day}"] * 2,
            ],
            spark,
        )
        return {row.away_pitcher for row in store.games.read().collect()}

    tables_dir = write_tables(
        tmp_path / "tables", payloads=[make_schedule_payload(day) for day in (1, 2, 3)]
    )
    store = Store(spark, str(tmp_path / "store"))
    payloads_df = read_table(spark, tables_dir, "payloads")
    update = dict(
        id=3,
        sport="MLB",
        game_id="B",
        away_pitcher="Own",
        fetched_at=utc_timestamp("2025-10-03"),
    )
    writes.replace_games(store, make_df(spark, "game_updates", [update]))
    refresh(store, payloads_df, "mlb_schedule")
    assert retract_and_get_pitchers(2) == {"Pitcher 3", "Own"}
    assert retract_and_get_pitchers(3) == {"Pitcher 1", "Own"}
    assert retract_payloads(
        store, payloads_df, date(2025, 10, 2), date(2025, 10, 3)
    ).isEmpty()
    refresh(store, payloads_df, "mlb_schedule")
    assert retract_and_get_pitchers(3) == {"Pitcher 2", "Own"}


def make_store_with_history(spark, base_dir: Path) -> Store:
    """Create a store seeded with synthetic quotes: a duplicate id, a null game_id and a null timestamp."""
    quote = dict(id=1, sport="NFL", game_id="A", updated_at=utc_timestamp("2025-10-02"))
    quotes_with_nulls = [
        quote | {"id": 2, "game_id": None},
        quote | {"id": 3, "updated_at": None},
    ]
    tables_dir = write_tables(
        base_dir / "tables", odds=[quote, quote, *quotes_with_nulls]
    )
    return init_tables(spark, str(base_dir / "store"), start_from=tables_dir)


def test_retraction_does_not_copy_or_diff_seed_data(spark, tmp_path):
    store = make_store_with_history(spark, tmp_path)
    day = date(2025, 10, 2)
    seed_rows = to_records(store.odds.read())
    seed_write = store.odds.manifest().writes[0]
    metadata = dict(
        payload_id=1, feed="nfl_scoreboard", fetched_at=utc_timestamp("2025-10-02")
    )
    payloads_df = make_df(
        spark, "payloads", [metadata | {"body": bodies.SCOREBOARD}] * 2
    )
    refresh(store, payloads_df)

    changes_df = retract_payloads(store, payloads_df, day, day)
    assert changes_df.where("table_name = 'odds'").select(
        "removed", "restored"
    ).collect() == [(1, 0)]
    assert not any("odds.parquet" in file for file in changes_df.inputFiles())
    assert store.odds.manifest().writes[0] == seed_write
    assert_same_rows(store.odds.read(), seed_rows)


def test_delete_removes_matching_rows_from_seed_data(spark, tmp_path):
    odds_table = make_store_with_history(spark, tmp_path).odds
    odds_table.append(
        odds_table.read().where("id = 1").withColumn("id", lit(4).cast("long"))
    )
    odds_table.delete(col("id") == 4)
    assert sorted(row.id for row in odds_table.read().collect()) == [1, 1, 2, 3]
    odds_table.delete(col("game_id") == "A")
    assert [(row.id, row.game_id) for row in odds_table.read().collect()] == [(2, None)]


def test_newly_applied_payloads_are_not_reparsed(spark, tmp_path):
    def make_schedule_payload(payload_id: int, day: int) -> dict:
        game = bodies.scheduled_game(pitcher={"fullName": f"Pitcher {payload_id}"})
        metadata = dict(
            payload_id=payload_id,
            feed="mlb_schedule",
            fetched_at=utc_timestamp(f"2025-10-0{day}"),
        )
        return metadata | {"body": bodies.make_schedule({"games": [game]})}

    # Synthetic payloads. Only the first one, which is duplicated, can replace the retracted payload.
    invalid_payloads = [
        make_schedule_payload(2, 2) | {"body": None},
        make_schedule_payload(3, 2) | {"feed": None},
    ]
    payloads = [
        make_schedule_payload(1, 1),
        make_schedule_payload(1, 1),
        *invalid_payloads,
        make_schedule_payload(4, 3),
    ]
    tables_dir = write_tables(tmp_path / "tables", payloads=payloads)
    day = date(2025, 10, 3)
    with patch.object(feeds, "parse_payloads", wraps=feeds.parse_payloads) as parse_spy:
        changes_df = ingest.retract_payloads(spark, tables_dir, day, day)
    assert parse_spy.call_count == 1
    assert changes_df.select("table_name", "removed", "restored").collect() == [
        ("games", 1, 1)
    ]
