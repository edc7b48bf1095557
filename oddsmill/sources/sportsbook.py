"""Sportsbook feeds: HTML with one table per day, and an away row and a home row per game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from oddsmill.functions.dates import TBD, normalize_clock_time
from oddsmill.functions.text import has_text
from oddsmill.schemas import MLB, NFL
from oddsmill.sources import pages
from oddsmill.sources.cleaning import (
    add_game_key,
    resolve_date_labels,
    parse_quote_values,
)
from oddsmill.sources.payloads import (
    PAYLOAD_METADATA_COLS,
    MISSING_TEAM,
    NO_TABLE,
    UNPAIRED_ROW,
    Feed,
    extract_accepted_records,
    explode_sections,
    parse_payloads,
)

# Provider name stored with the quotes from each sport's pages.
PROVIDER_BY_SPORT = {NFL: "DraftKings-Web", MLB: "DraftKings-MLB-Web"}
SPREAD_SEPARATOR = " | "


def _parse_odds_tables(body: Column) -> Column:
    """Parse the odds tables, upper-casing headings to match how a browser renders them."""
    return transform(
        pages.odds_tables(body),
        lambda table: table.withField(
            "label", coalesce(upper(table["label"]), lit(TBD))
        ),
    )


def _build_row_pairs(rows: Column) -> Column:
    away_rows = F.filter(rows, lambda _, index: index % 2 == 0)
    return transform(
        away_rows,
        lambda away, pair_idx: struct(
            away.alias("away"), get(rows, 2 * pair_idx + 1).alias("home")
        ),
    )


def pair_team_rows(payloads: DataFrame) -> DataFrame:
    """Combine each table's consecutive team rows into one row per (away, home) pair.

    Rows are paired by position before validation, so an extra row misaligns the rest of its
    table. Pairing operates on each page's arrays and needs no shuffle.
    """
    paired_sections = transform(
        "sections",
        lambda table: table.withField("records", _build_row_pairs(table["records"])),
    )
    is_unpaired = isnull("record.home")
    has_teams = has_text("record.away.team") & has_text("record.home.team")
    pair_cols = {
        "table_idx": col("section_idx"),
        "pair_idx": col("record_idx"),
        "row_idx": 2 * col("record_idx"),
        "row_count": when(is_unpaired, 1).otherwise(2),
        "start_time": coalesce("record.away.start_time", lit(TBD)),
        "game_date": col("section_label"),
        "home_team": col("record.home.team"),
        "away_team": col("record.away.team"),
        "over_under": col("record.away.total"),
        "moneyline_home": try_element_at("record.home.prices", lit(-1)),
        "moneyline_away": try_element_at("record.away.prices", lit(-1)),
        "fault": when(is_unpaired, UNPAIRED_ROW).when(~has_teams, MISSING_TEAM),
    }
    return explode_sections(
        payloads.withColumn("sections", paired_sections)
    ).withColumns(pair_cols)


def _extract_nfl_quotes(payloads: DataFrame) -> DataFrame:
    lines = col("record.away.lines")
    nfl_cols = {
        "sport": lit(NFL),
        "start_time": normalize_clock_time("start_time"),
        "provider": lit(PROVIDER_BY_SPORT[NFL]),
        "spread_details": when(size(lines) > 0, array_join(lines, SPREAD_SEPARATOR)),
    }
    return parse_quote_values(
        add_game_key(pair_team_rows(payloads).withColumns(nfl_cols))
    )


def _extract_mlb_quotes(payloads: DataFrame) -> DataFrame:
    mlb_cols = {
        "sport": lit(MLB),
        "away_pitcher": col("record.away.pitcher"),
        "home_pitcher": col("record.home.pitcher"),
        "provider": lit(PROVIDER_BY_SPORT[MLB]),
        "spread_details": lit(None).cast("string"),
    }
    games = resolve_date_labels(pair_team_rows(payloads).withColumns(mlb_cols))
    return parse_quote_values(add_game_key(games))


MLB_SPORTSBOOK = Feed(
    "mlb_sportsbook",
    ("games", "odds"),
    _parse_odds_tables,
    NO_TABLE,
    _extract_mlb_quotes,
)
NFL_SPORTSBOOK = Feed(
    "nfl_sportsbook",
    ("games", "odds"),
    _parse_odds_tables,
    NO_TABLE,
    _extract_nfl_quotes,
)


def parse_sportsbook_pages(payloads: DataFrame) -> DataFrame:
    """Return one row per captured MLB or NFL page, with its tables in `sections`."""
    feed_names = (MLB_SPORTSBOOK.name, NFL_SPORTSBOOK.name)
    parsed = parse_payloads(
        payloads.where(col("feed").isin(*feed_names)), (MLB_SPORTSBOOK, NFL_SPORTSBOOK)
    )
    return parsed.select(
        *PAYLOAD_METADATA_COLS, coalesce(*feed_names).alias("sections")
    )


def sportsbook_rows(payloads: DataFrame) -> DataFrame:
    """Return every team row from every captured page, with all its raw lines and prices."""
    return (
        explode_sections(parse_sportsbook_pages(payloads))
        .where(isnotnull("pos"))
        .select(
            "payload_id",
            col("section_idx").alias("table_idx"),
            col("record_idx").alias("row_idx"),
            "feed",
            col("section_label").alias("date_label"),
            "record.*",
        )
    )


def sportsbook_nfl_quotes(payloads: DataFrame) -> DataFrame:
    """Return one game and quote per valid row pair on the NFL pages."""
    return extract_accepted_records(payloads, NFL_SPORTSBOOK)


def extract_sportsbook_mlb_quotes(payloads: DataFrame) -> DataFrame:
    """Return one game and quote per valid row pair on the MLB pages."""
    return extract_accepted_records(payloads, MLB_SPORTSBOOK)
