"""End-to-end CLI tests, from initializing an empty store to printing an odds board."""

from datetime import date

import pytest

from oddsmill.cli import main
from oddsmill.streaming.archive import write_payloads_to_landing
from tests import bodies
from tests.tables import utc_timestamp, make_df, write_tables


def test_end_to_end_from_landing_to_reports(spark, tmp_path, capsys):
    landing_dir, archive_dir, store_dir, export_dir, copy_dir, output_dir = (
        str(tmp_path / name) for name in "abcdef"
    )
    payloads = [
        dict(
            payload_id=1,
            feed="nfl_scoreboard",
            fetched_at=utc_timestamp(),
            body=bodies.SCOREBOARD,
        ),
        dict(
            payload_id=2,
            feed="nfl_sportsbook",
            fetched_at=utc_timestamp(hours=1),
            body=bodies.SPORTSBOOK,
        ),
    ]
    write_payloads_to_landing(make_df(spark, "payloads", payloads), landing_dir)
    for command in (
        ["init", store_dir],
        ["archive", archive_dir, landing_dir],
        ["replay", store_dir, archive_dir, "--since", "2025-10-26"],
        ["compact", store_dir],
        ["export", store_dir, export_dir],
        ["import", copy_dir, export_dir],
        ["query", "line_movement_report", copy_dir, "--save", output_dir],
        [
            "query",
            "nfl_board",
            store_dir,
            "--today",
            "2025-09-03",
            "--date-option",
            "Tomorrow",
        ],
    ):
        main(command, spark)

    stdout = capsys.readouterr().out
    assert "Moneyline Home" in stdout and "Owls @ Foxes" in stdout and "+250" in stdout
    line_movements = (
        spark.read.parquet(output_dir)
        .select("line_name", "old_value", "new_value")
        .collect()
    )
    assert sorted(map(tuple, line_movements)) == [
        ("Moneyline Home", "-300", "-310"),
        ("Spread", "BIR -7", "+7 | 47.5"),
    ]


def test_defaults_to_current_date_and_no_filters(spark, tmp_path):
    game = dict(
        sport="MLB", game_id="A", home_team="Red Sox", game_date=str(date.today())
    )
    data_dir = write_tables(
        tmp_path / "tables",
        games=[game],
        odds=[game | {"id": 1, "updated_at": utc_timestamp()}],
        player_stats=[
            dict(id=1, player_name="Reed, Sam", last_updated=utc_timestamp())
        ],
    )

    def run_query(query_name: str) -> list:
        main(
            ["query", query_name, data_dir, "--save", str(tmp_path / query_name)], spark
        )
        return spark.read.parquet(str(tmp_path / query_name)).collect()

    summary = {(row.sport, row.date_option): row for row in run_query("view_summary")}
    assert (summary["MLB", "Today"].total_games, summary["MLB", "Today"].players) == (
        1,
        1,
    )
    assert len(run_query("filter_by_team")) == len(run_query("filter_by_player")) == 1


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="^oddsmill: .*games.parquet.*$"):
        main(["query", "nfl_board", str(tmp_path)], spark)


@pytest.mark.parametrize(
    "command",
    [
        ["query", "no_such_query", "tables"],
        ["query", "nfl_board", "tables", "--date-option", "Yesterday"],
        ["refresh", "store", "payloads", "--feed", "nba"],
    ],
)
def test_invalid_arguments_fail_fast(command, capsys):
    with pytest.raises(SystemExit):
        main(command)
    assert "invalid" in capsys.readouterr().err
