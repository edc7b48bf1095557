"""Table schemas and column groups shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

NFL = "NFL"
MLB = "MLB"
SPORTS = (NFL, MLB)

# game_id comes first because Spark sorts fastest when the leading key has high cardinality.
GAME_KEY_COLS = ("game_id", "sport")
GAME_PROVIDER_KEY_COLS = (*GAME_KEY_COLS, "provider")
SNAPSHOT_ORDER_COLS = ("updated_at", "id")
LINE_COLS = ("spread_details", "over_under", "moneyline_home", "moneyline_away")
TEAM_COLS = ("home_team", "away_team")
PITCHER_COLS = ("away_pitcher", "home_pitcher")
GAME_DETAIL_COLS = ("start_time", "game_date", *TEAM_COLS, *PITCHER_COLS)

PLAYER_SEASON_KEY_COLS = ("player_name", "season")
STATS_ORDER_COLS = ("last_updated", "id")


def get_snapshot_order_cols(odds_df: DataFrame) -> tuple[str, ...]:
    """Return the snapshot sort columns. In a store, `write_order` breaks ties within a second."""
    return (
        ("updated_at", "write_order", "id")
        if "write_order" in odds_df.columns
        else SNAPSHOT_ORDER_COLS
    )


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts` followed by `columns`."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


PAYLOADS_SCHEMA = schema(
    payload_id=LONG, feed=STRING, fetched_at=TIMESTAMP, body=STRING
)

GAMES_SCHEMA = schema(**dict.fromkeys((*GAME_KEY_COLS, *GAME_DETAIL_COLS), STRING))
GAME_UPDATES_SCHEMA = schema(
    schema(id=LONG), GAMES_SCHEMA, feed=STRING, fetched_at=TIMESTAMP
)

_QUOTE_BASE_SCHEMA = schema(
    id=LONG, sport=STRING, game_id=STRING, provider=STRING, spread_details=STRING
)
ODDS_SCHEMA = schema(
    _QUOTE_BASE_SCHEMA,
    over_under=DOUBLE,
    moneyline_home=INT,
    moneyline_away=INT,
    updated_at=TIMESTAMP,
)
RAW_QUOTES_SCHEMA = schema(
    _QUOTE_BASE_SCHEMA,
    over_under=STRING,
    moneyline_home=STRING,
    moneyline_away=STRING,
    fetched_at=TIMESTAMP,
)

# Batter stats, in leaderboard column order.
BATTER_STATS_SCHEMA = schema(
    season=INT,
    at_bats=INT,
    plate_appearances=INT,
    hits=INT,
    singles=INT,
    doubles=INT,
    home_runs=INT,
    strikeouts=INT,
    walks=INT,
    strikeout_rate=DOUBLE,
    walk_rate=DOUBLE,
    batting_avg=DOUBLE,
    slg=DOUBLE,
    obp=DOUBLE,
    iso=DOUBLE,
    rbi=INT,
    stolen_bases=INT,
    games_played=INT,
    woba=DOUBLE,
    xwoba=DOUBLE,
    la_sweet_spot_pct=DOUBLE,
    barrel_pct=DOUBLE,
    hard_hit_pct=DOUBLE,
    ev50=DOUBLE,
    adjusted_ev=DOUBLE,
    whiff_pct=DOUBLE,
    swing_pct=DOUBLE,
)
BATTER_COUNT_COLS = tuple(
    f.name for f in BATTER_STATS_SCHEMA if f.dataType == INT and f.name != "season"
)
BATTER_METRIC_COLS = tuple(f.name for f in BATTER_STATS_SCHEMA if f.dataType == DOUBLE)
PLAYER_STATS_SCHEMA = schema(
    schema(id=LONG, player_name=STRING), BATTER_STATS_SCHEMA, last_updated=TIMESTAMP
)

# A record's position in the write sequence. Merges rank by this key, so late or replayed records
# are ordered deterministically regardless of arrival time. Externally loaded rows have no write
# order and are treated as the earliest writes.
WRITE_ORDER_SCHEMA = schema(
    fetched_at=TIMESTAMP, feed_rank=INT, source_id=LONG, pos=INT
)

REJECTED_RECORDS_SCHEMA = schema(
    payload_id=LONG, table_idx=INT, pos=INT, feed=STRING, reason=STRING
)

_GAME_RECORD_BASE_SCHEMA = schema(id=LONG, sport=STRING, game_id=STRING)
BET_SHARES_SCHEMA = schema(
    _GAME_RECORD_BASE_SCHEMA, home_bet_share=DOUBLE, fetched_at=TIMESTAMP
)
RESULTS_SCHEMA = schema(
    _GAME_RECORD_BASE_SCHEMA,
    game_day=DATE,
    home_abbr=STRING,
    away_abbr=STRING,
    home_score=INT,
    away_score=INT,
    fetched_at=TIMESTAMP,
)

TABLE_SCHEMAS = {
    "payloads": PAYLOADS_SCHEMA,
    "games": GAMES_SCHEMA,
    "odds": ODDS_SCHEMA,
    "player_stats": PLAYER_STATS_SCHEMA,
    "game_updates": GAME_UPDATES_SCHEMA,
    "raw_quotes": RAW_QUOTES_SCHEMA,
    "stat_updates": PLAYER_STATS_SCHEMA,
    "bet_shares": BET_SHARES_SCHEMA,
    "results": RESULTS_SCHEMA,
}
