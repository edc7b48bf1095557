"""MLB batter leaderboard feed: an HTML table with one row of positional cells per batter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, when

from oddsmill.schemas import BATTER_STATS_SCHEMA
from oddsmill.sources import pages
from oddsmill.sources.cleaning import FIRST_STAT_CELL_INDEX, parse_player_stats
from oddsmill.sources.payloads import (
    NO_TABLE,
    SHORT_ROW,
    Feed,
    extract_accepted_records,
    explode_sections,
)

FULL_ROW_CELL_COUNT = FIRST_STAT_CELL_INDEX + len(BATTER_STATS_SCHEMA)


def _extract_batters(payloads: DataFrame) -> DataFrame:
    is_short_row = array_size("record.cells") < FULL_ROW_CELL_COUNT
    rows = explode_sections(payloads).select(
        "*",
        "record.player_name",
        "record.cells",
        when(is_short_row, SHORT_ROW).alias("fault"),
    )
    return parse_player_stats(rows)


MLB_LEADERBOARD = Feed(
    "mlb_leaderboard", ("player_stats",), pages.stats_table, NO_TABLE, _extract_batters
)


def extract_leaderboard_rows(payloads: DataFrame) -> DataFrame:
    """Return the complete batter rows of each leaderboard, with raw `cells` and typed columns."""
    return extract_accepted_records(payloads, MLB_LEADERBOARD)
