"""NFL scoreboard feed: JSON events, each describing a game with at most one quote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from oddsmill.functions import dates
from oddsmill.functions.text import has_text
from oddsmill.schemas import NFL
from oddsmill.sources.cleaning import add_game_key, add_local_start, parse_quote_values
from oddsmill.sources.payloads import (
    FieldCheck,
    extract_accepted_records,
    explode_sections,
    build_json_feed,
    missing_field,
)

# Used when a quote does not specify a provider.
DEFAULT_PROVIDER = "ESPN"

_COMPETITOR_DDL = "struct<homeAway: string, team: struct<name: string>>"
_QUOTE_DDL = """struct<
    provider: struct<name: string>,
    details: string,
    overUnder: string,
    moneylineHome: string,
    moneylineAway: string
>"""
_COMPETITION_DDL = (
    f"struct<competitors: array<{_COMPETITOR_DDL}>, odds: array<{_QUOTE_DDL}>>"
)
_BODY_DDL = f"events array<struct<has_id: boolean, date: string, competitions: array<{_COMPETITION_DDL}>>>"


def _flatten_event(event: Column) -> Column:
    """Flatten an event, keeping the competitors and first quote of its first competition."""
    competition = get(event["competitions"], 0)
    return struct(
        event["has_id"].eqNullSafe(True).alias("has_id"),
        event["date"].alias("date"),
        competition["competitors"].alias("competitors"),
        (array_size(competition["odds"]) > 0).alias("is_quoted"),
        get(competition["odds"], 0).alias("quote"),
    )


def _sections(document: Column) -> Column:
    """Wrap the event list in a single section, or return no sections if the list is missing."""
    records = transform(document["events"], _flatten_event)
    section = struct(lit(None).cast("string").alias("label"), records.alias("records"))
    return when(document["events"].isNotNull(), array(section)).otherwise(array())


def _get_team_name(side: str) -> Column:
    side_competitors = F.filter(
        "record.competitors", lambda competitor: competitor["homeAway"] == side
    )
    return get(side_competitors, 0)["team"]["name"]


def _build_numeric_check(field: str, parsed_col: str) -> FieldCheck:
    raw_col = f"record.quote.{field}"
    return FieldCheck(
        field, raw_col, isnotnull(parsed_col) | ~has_text(raw_col), rejects=False
    )


def _build_checks() -> list[FieldCheck]:
    """Build the field checks. Betting lines are optional, and non-numeric ones are stored as null."""
    return [
        FieldCheck("id", None, col("record.has_id").eqNullSafe(True)),
        FieldCheck("date", "start_time", isnotnull("start_ts")),
        FieldCheck("away.team.name", "away_team", has_text("away_team")),
        FieldCheck("home.team.name", "home_team", has_text("home_team")),
        _build_numeric_check("overUnder", "over_under"),
        _build_numeric_check("moneylineHome", "moneyline_home"),
        _build_numeric_check("moneylineAway", "moneyline_away"),
    ]


def _extract_games(payloads: DataFrame) -> DataFrame:
    has_quote = col("record.is_quoted")
    provider = coalesce("record.quote.provider.name", lit(DEFAULT_PROVIDER))
    base_cols = {
        "sport": lit(NFL),
        "start_time": col("record.date"),
        "start_ts": dates.parse_iso_instant(col("record.date")),
        "home_team": _get_team_name("home"),
        "away_team": _get_team_name("away"),
        "provider": when(has_quote, provider),
        "spread_details": col("record.quote.details"),
        "over_under": col("record.quote.overUnder"),
        "moneyline_home": col("record.quote.moneylineHome"),
        "moneyline_away": col("record.quote.moneylineAway"),
    }
    derived_cols = {
        "game_date": col("local_day").cast("string"),
        "updated_at": when(has_quote, col("updated_at")),
        "fault": missing_field(_build_checks()),
    }
    games = add_local_start(
        explode_sections(payloads).withColumns(base_cols), dates.FEED_ZONE
    )
    return add_game_key(
        parse_quote_values(games).withColumns(derived_cols), clock="local_clock"
    )


NFL_SCOREBOARD = build_json_feed(
    "nfl_scoreboard",
    ("games", "odds"),
    _BODY_DDL,
    _sections,
    _extract_games,
    _build_checks,
)


def extract_scoreboard_games(payloads: DataFrame) -> DataFrame:
    """Return one row per valid event in each scoreboard payload."""
    return extract_accepted_records(payloads, NFL_SCOREBOARD)


def scoreboard_odds(payloads: DataFrame) -> DataFrame:
    """Return the valid events that have a quote."""
    return extract_scoreboard_games(payloads).where("has_quote")
