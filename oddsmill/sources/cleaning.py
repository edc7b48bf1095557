"""Shared transformations that parse extracted feed text into typed games, quotes and batter rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    date_add,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
    year,
)

from oddsmill.functions import dates
from oddsmill.functions.numbers import (
    normalize_minus_signs,
    parse_decimal,
    parse_integer,
    parse_percentage,
)
from oddsmill.functions.text import has_text, nickname
from oddsmill.schemas import BATTER_STATS_SCHEMA, INT, NFL

# A leaderboard row starts with the batter's rank and name.
FIRST_STAT_CELL_INDEX = 2

_QUOTE_PARSERS = {
    "over_under": parse_decimal,
    "moneyline_home": parse_integer,
    "moneyline_away": parse_integer,
}


def add_local_start(games_df: DataFrame, zone: str) -> DataFrame:
    """Add `local_day` and `local_clock` from `start_ts` in `zone`. Unknown times default to TBD."""
    clock_time = coalesce(dates.format_clock_time("start_ts", zone), lit(dates.TBD))
    return games_df.withColumns(
        {"local_day": dates.local_day("start_ts", zone), "local_clock": clock_time}
    )


def add_game_key(
    games_df: DataFrame, clock: Column | str = "start_time", with_date: bool = False
) -> DataFrame:
    """Add `game_id`, the join key across feeds: '{away}@{home} {clock time}'.

    NFL keys use team nicknames and normalized clock times, the only forms those feeds agree on.
    `with_date` appends `game_date`, resolved as of capture time, to avoid key collisions between
    repeat matchups in a long history.
    """
    away, home = (
        when((col("sport") == NFL) & isnotnull(team_col), nickname(team_col)).otherwise(
            col(team_col)
        )
        for team_col in ("away_team", "home_team")
    )
    clock_time = coalesce(
        when(col("sport") == NFL, dates.normalize_clock_time(clock)), clock
    )
    game_key = concat(away, lit("@"), home, lit(" "), clock_time)
    if with_date:
        games_df = resolve_date_labels(games_df)
        game_day = dates.parse_game_day(
            col("game_date"), year(dates.utc_day("fetched_at"))
        )
        game_key = dates.dated_game_key(game_key, game_day)
    return games_df.withColumn("game_id", game_key)


def resolve_date_labels(games_df: DataFrame, zone: str = dates.FEED_ZONE) -> DataFrame:
    """Resolve a `game_date` of TODAY or TOMORROW to a date label relative to `fetched_at`."""
    label = col("game_date")
    days_ahead = when(label == "TODAY", 0).when(label == "TOMORROW", 1)
    resolved_label = dates.date_label(
        date_add(dates.local_day("fetched_at", zone), days_ahead)
    )
    return games_df.withColumn("game_date", coalesce(resolved_label, label))


def parse_quote_values(quotes_df: DataFrame) -> DataFrame:
    """Parse the total and moneyline strings into numbers and add `updated_at`.

    Values that fail to parse become null. Their raw text is kept in the `unparsed` map, keyed by
    column name.
    """
    parsed_df = quotes_df.withColumns(
        {f"_{name}_text": col(name) for name in _QUOTE_PARSERS}
        | {
            name: parser(normalize_minus_signs(name))
            for name, parser in _QUOTE_PARSERS.items()
        }
    )
    parse_failures = [
        when(
            isnull(name) & has_text(f"_{name}_text"), struct(lit(name), f"_{name}_text")
        )
        for name in _QUOTE_PARSERS
    ]
    unparsed_entries = array(
        *[failure.cast("struct<key:string,value:string>") for failure in parse_failures]
    )
    return parsed_df.select(
        *quotes_df.columns,
        map_from_entries(array_compact(unparsed_entries)).alias("unparsed"),
        dates.truncate_to_seconds("fetched_at").alias("updated_at"),
    )


def parse_player_stats(df: DataFrame) -> DataFrame:
    """Parse the `cells` array into typed batter stat columns. Unparseable cells become null."""
    stat_cols = {}
    for index, field in enumerate(BATTER_STATS_SCHEMA, FIRST_STAT_CELL_INDEX):
        if field.name.endswith(("_rate", "_pct")):
            parser = parse_percentage
        else:
            parser = parse_integer if field.dataType == INT else parse_decimal
        stat_cols[field.name] = parser(get("cells", index))
    return df.withColumns(stat_cols | {"last_updated": col("fetched_at")})
