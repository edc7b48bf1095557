"""MLB schedule feed: JSON listing each day's games and probable pitchers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from oddsmill.functions import dates
from oddsmill.functions.text import has_text
from oddsmill.schemas import MLB
from oddsmill.sources.cleaning import add_game_key, add_local_start
from oddsmill.sources.payloads import (
    FieldCheck,
    extract_accepted_records,
    explode_sections,
    build_json_feed,
    missing_field,
)

# Game keys from the schedule use this fixed UTC offset, with no daylight saving adjustment.
GAME_KEY_TIMEZONE = "-06:00"
UNKNOWN_STATUS = "Unknown"

_PITCHER_DDL = "struct<n_keys: int, has_fullName: boolean, fullName: string>"
_TEAM_SIDE_DDL = f"struct<team: struct<name: string>, probablePitcher: {_PITCHER_DDL}>"
_GAME_DDL = f"""struct<
    has_gamePk: boolean,
    has_gameDate: boolean,
    gameDate: string,
    officialDate: string,
    status: struct<detailedState: string>,
    teams: struct<away: {_TEAM_SIDE_DDL}, home: {_TEAM_SIDE_DDL}>
>"""
_BODY_DDL = f"dates array<struct<date: string, games: array<{_GAME_DDL}>>>"


def _build_section(day: Column) -> Column:
    games = coalesce(day["games"], array())
    return struct(day["date"].alias("label"), games.alias("records"))


def _build_day_sections(document: Column) -> Column:
    return transform(coalesce(document["dates"], array()), _build_section)


def _pitcher(side: str) -> Column:
    """Return the probable pitcher's name, or TBD if the pitcher is listed without one."""
    pitcher = col(f"record.teams.{side}.probablePitcher")
    is_name_missing = (pitcher["n_keys"] > 0) & ~pitcher["has_fullName"]
    return when(is_name_missing, dates.TBD).otherwise(pitcher["fullName"])


def _build_checks() -> list[FieldCheck]:
    """Build the field checks. The start time is required, but an unparseable one becomes TBD."""
    has_start = col("record.has_gameDate").eqNullSafe(True)
    return [
        FieldCheck("gamePk", None, col("record.has_gamePk").eqNullSafe(True)),
        FieldCheck("gameDate", None, has_start),
        FieldCheck(
            "gameDate",
            "record.gameDate",
            ~has_start | isnotnull("start_ts"),
            rejects=False,
        ),
        FieldCheck("officialDate", "record.officialDate", isnotnull("official_date")),
        FieldCheck("away.team.name", "away_team", has_text("away_team")),
        FieldCheck("home.team.name", "home_team", has_text("home_team")),
    ]


def _extract_games(payloads: DataFrame) -> DataFrame:
    base_cols = {
        "sport": lit(MLB),
        "official_date": dates.parse_iso_date(col("record.officialDate")),
        "start_ts": dates.parse_iso_instant(col("record.gameDate")),
        "home_team": col("record.teams.home.team.name"),
        "away_team": col("record.teams.away.team.name"),
        "away_pitcher": _pitcher("away"),
        "home_pitcher": _pitcher("home"),
        "status": coalesce("record.status.detailedState", lit(UNKNOWN_STATUS)),
    }
    derived_cols = {
        "start_time": col("local_clock"),
        "game_date": dates.date_label("official_date"),
        "fault": missing_field(_build_checks()),
    }
    games = add_local_start(
        explode_sections(payloads).withColumns(base_cols), GAME_KEY_TIMEZONE
    )
    return add_game_key(games.withColumns(derived_cols))


MLB_SCHEDULE = build_json_feed(
    "mlb_schedule",
    ("games",),
    _BODY_DDL,
    _build_day_sections,
    _extract_games,
    _build_checks,
)


def schedule_games(payloads: DataFrame) -> DataFrame:
    """Return one row per valid game in each schedule payload."""
    return extract_accepted_records(payloads, MLB_SCHEDULE)
