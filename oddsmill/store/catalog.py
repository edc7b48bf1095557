"""Store catalog: a directory containing the games, odds, player_stats and rejected_records tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import MapType

from oddsmill import schemas
from oddsmill.functions.dates import utc_day
from oddsmill.functions.lineage import FIRST_RECORD_ID
from oddsmill.schemas import (
    DATE,
    GAME_KEY_COLS,
    INT,
    LONG,
    PLAYER_SEASON_KEY_COLS,
    STRING,
    WRITE_ORDER_SCHEMA,
    schema,
)
from oddsmill.session import run_concurrently, new_scratch_path
from oddsmill.sources.tables import table_path
from oddsmill.store.layout import PartitionLayout
from oddsmill.store.merged import MergedTable
from oddsmill.store.rules import winning_games, winning_player_stats
from oddsmill.store.table import Table

STORED_GAMES_SCHEMA = schema(
    schemas.GAMES_SCHEMA, feed=STRING, write_order=WRITE_ORDER_SCHEMA
)
STORED_ODDS_SCHEMA = schema(
    schemas.ODDS_SCHEMA,
    unparsed=MapType(STRING, STRING),
    write_order=WRITE_ORDER_SCHEMA,
    snapshot_day=DATE,
)
STORED_PLAYER_STATS_SCHEMA = schema(
    schemas.PLAYER_STATS_SCHEMA, write_order=WRITE_ORDER_SCHEMA, season_folder=INT
)

_GAMES_LAYOUT = PartitionLayout(("sport",), bucket_by=("game_id",), least_buckets=8)
# Cluster by game so map-side aggregation leaves very few rows. Sort sequential IDs separately from
# payload-derived IDs, or every Parquet page's min/max range would cover all future sequential IDs.
_ODDS_LAYOUT = PartitionLayout(
    ("sport", "snapshot_day"), sort_by=(f"id >= {FIRST_RECORD_ID}", "game_id")
)
# Rows with a null season never conflict, so those with the same name need not share a bucket.
_STATS_LAYOUT = PartitionLayout(
    ("season_folder",), bucket_by=("player_name", "nvl2(season, NULL, id)")
)
# A misparsed cell can yield any number as the season. Values outside this range go to partition 0.
_VALID_SEASON_RANGE = (1800, 2200)


class Store:
    """The tables stored under `root`. See `MergedTable` for `rewrite_every`."""

    def __init__(self, spark: SparkSession, root: str, rewrite_every: int = 1):
        self.spark = spark
        self.root = root
        self.games = MergedTable(
            spark,
            f"{root}/games",
            STORED_GAMES_SCHEMA,
            _GAMES_LAYOUT,
            rule=winning_games,
            key=GAME_KEY_COLS,
            rewrite_every=rewrite_every,
        )
        self.odds = Table(
            spark,
            f"{root}/odds",
            STORED_ODDS_SCHEMA,
            _ODDS_LAYOUT,
            derived={"snapshot_day": utc_day("updated_at")},
        )
        season = col("season")
        self.player_stats = MergedTable(
            spark,
            f"{root}/player_stats",
            STORED_PLAYER_STATS_SCHEMA,
            _STATS_LAYOUT,
            derived={
                "season_folder": when(
                    season.between(*_VALID_SEASON_RANGE), season
                ).otherwise(0)
            },
            rule=winning_player_stats,
            key=PLAYER_SEASON_KEY_COLS,
            load_may_repeat_keys=True,
            rewrite_every=rewrite_every,
        )
        self.rejected_records = Table(
            spark, f"{root}/rejected_records", schemas.REJECTED_RECORDS_SCHEMA
        )
        self.retracted_payloads = Table(
            spark, f"{root}/retracted", schema(payload_id=LONG)
        )

    @property
    def tables(self) -> dict[str, Table]:
        """The three data tables, keyed by name."""
        return {
            "games": self.games,
            "odds": self.odds,
            "player_stats": self.player_stats,
        }


def init_tables(
    spark: SparkSession,
    root: str,
    reset_stats: bool = False,
    start_from: str | None = None,
) -> Store:
    """Create any missing tables under `root`, leaving existing tables unchanged.

    New tables are empty, or seeded from the tables of the same name in the `start_from` directory.
    Seed files are read in place and must not be removed. `reset_stats` truncates player_stats.
    """
    store = Store(spark, root)
    for name, table in store.tables.items():
        if table.exists():
            continue
        if start_from is None:
            table.clear()
        else:
            table.adopt(table_path(start_from, name), schemas.TABLE_SCHEMAS[name])
    if reset_stats:
        store.player_stats.clear()
    return store


def compact_store(spark: SparkSession, root: str) -> list[str]:
    """Compact each table into a single write and return the directories no longer referenced.

    Data is unchanged. A table switches to its new files only once they are complete, so readers see
    each row exactly once, even after an interruption. Old directories are kept for active readers.
    """
    store = Store(spark, root)
    tables = [*store.tables.values(), store.rejected_records, store.retracted_payloads]
    run_concurrently(spark, *(table.compact for table in tables))
    return [folder for table in tables for folder in table.unused_folders()]


def create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store in scratch space, seeded from the tables in `data_dir`."""
    return init_tables(spark, new_scratch_path(spark, "store"), start_from=data_dir)


def scan_table(
    spark: SparkSession, root: str, name: str, sport: str | None = None
) -> DataFrame:
    """Read a stored table, optionally pruned to one sport. Return an empty DataFrame if no rows match."""
    rows = Store(spark, root).tables[name].read()
    return rows if sport is None else rows.where(col("sport") == sport)
