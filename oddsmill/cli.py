"""Command-line interface. Arguments are derived from each command or query function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import get_args

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsmill.plans.board import DateOption
from oddsmill.plans.refresh import refresh
from oddsmill.plans.retraction import retract_payloads
from oddsmill.queries import all_queries
from oddsmill.schemas import PAYLOADS_SCHEMA
from oddsmill.session import build_session, short_lived_scratch
from oddsmill.sources.payloads import FEED_ORDER
from oddsmill.store import exports
from oddsmill.store.catalog import Store, compact_store, init_tables
from oddsmill.store.manifest import OutdatedTableLayoutError
from oddsmill.streaming.archive import PayloadArchive
from oddsmill.streaming.batches import BYTES_PER_BATCH, StreamConfig
from oddsmill.streaming.ingest import refresh_incremental

log = logging.getLogger(__name__)

_TRAINING_HOLDOUT_PERIOD = timedelta(weeks=2)

_USER_INPUT_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    IllegalArgumentException,
    OutdatedTableLayoutError,
    exports.IncompleteExportError,
)


def _init(
    spark: SparkSession,
    store: str,
    reset_stats: bool = False,
    start_from: str | None = None,
) -> None:
    """Create a store's missing tables, optionally seeded from a directory of Parquet tables."""
    init_tables(spark, store, reset_stats, start_from)


def _refresh(
    spark: SparkSession, store: str, payloads: str, feed: str | None = None
) -> None:
    """Apply a Parquet table of payloads to a store, optionally for a single feed."""
    refresh(
        init_tables(spark, store),
        spark.read.schema(PAYLOADS_SCHEMA).parquet(payloads),
        feed,
    )


def _watch(
    spark: SparkSession,
    store: str,
    landing: str,
    progress: str,
    poll: str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    consumed: str | None = None,
) -> None:
    """Ingest new Parquet payload files into a store, once or at every --poll interval.

    With --consumed, processed files are moved to that directory to keep the landing zone small.
    """
    init_tables(spark, store)
    batch_size = (files_per_batch, bytes_per_batch)
    refresh_incremental(
        spark, landing, store, StreamConfig(progress, poll), *batch_size, consumed
    )


def _archive(
    spark: SparkSession,
    archive: str,
    landing: str,
    poll: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    consumed: str | None = None,
) -> None:
    """Ingest new JSON Lines captures into an archive. See watch for --consumed."""
    PayloadArchive(spark, archive).load(landing, poll, bytes_per_batch, consumed)


def _replay(
    spark: SparkSession,
    store: str,
    archive: str,
    feed: str | None = None,
    since: date | None = None,
) -> None:
    """Replay archived payloads into a store, optionally starting from a given date."""
    payloads_df = PayloadArchive(spark, archive).read()
    if since:
        payloads_df = payloads_df.where(col("fetch_day") >= since)
    refresh(init_tables(spark, store), payloads_df, feed)


def _retract(
    spark: SparkSession, store: str, payloads: str, first_day: date, last_day: date
) -> None:
    """Roll back captures in a UTC date range, given the store's payload table or archive."""
    archive = PayloadArchive(spark, payloads)
    is_archive = archive.payloads.exists()
    applied = (
        archive.read()
        if is_archive
        else spark.read.schema(PAYLOADS_SCHEMA).parquet(payloads)
    )
    changes = retract_payloads(Store(spark, store), applied, first_day, last_day)
    for totals in sorted(
        changes.groupBy("table_name").sum("removed", "restored").collect()
    ):
        log.info("%s: %d rows removed, %d restored", *totals)


def _export(spark: SparkSession, store: str, folder: str) -> None:
    """Export a store's games and odds tables to a new directory as CSV."""
    source = Store(spark, store)
    exports.export_tables(source.games.read(), source.odds.read(), folder)


def _import(spark: SparkSession, store: str, folder: str, crlf: bool = False) -> None:
    """Replace a store's games and odds tables with a CSV export."""
    bad_rows = exports.import_exports(
        init_tables(spark, store), folder, "\r\n" if crlf else "\n"
    )
    log.info("%d lines quarantined", bad_rows.count())


def _compact(spark: SparkSession, store: str) -> None:
    """Compact each table of a store or archive and print the superseded directories."""
    for directory in [
        *compact_store(spark, store),
        *PayloadArchive(spark, store).compact(),
    ]:
        print(directory)


COMMANDS = {
    "init": _init,
    "refresh": _refresh,
    "watch": _watch,
    "archive": _archive,
    "replay": _replay,
    "retract": _retract,
    "export": _export,
    "import": _import,
    "compact": _compact,
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _interactive_defaults(today: date) -> dict[str, object]:
    """Return CLI overrides for the queries' fixed defaults: current dates and no filters."""
    return {
        **dict.fromkeys(("today", "start"), today),
        **dict.fromkeys(("year", "season"), today.year),
        **dict.fromkeys(("pattern", "team_pattern", "player_pattern", "chosen_date")),
        "cutoff": instant(str(today - _TRAINING_HOLDOUT_PERIOD)),
    }


def _add_command(subparsers, name: str, handler: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=handler)
    cli_defaults = _interactive_defaults(date.today())
    for parameter in list(inspect.signature(handler).parameters.values())[1:]:
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        converter = {date: date.fromisoformat, datetime: instant}.get(
            param_type, param_type
        )
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=converter,
                choices={"feed": FEED_ORDER, "date_option": [*DateOption]}.get(
                    parameter.name
                ),
                default=cli_defaults.get(parameter.name, parameter.default),
                help="default: %(default)s",
            )
    return parser


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="oddsmill", description="Sports betting data on Spark."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        _add_command(commands, name, command)
    query_cmd = commands.add_parser(
        "query", help="Run a query on a folder of tables or a store."
    )
    queries = query_cmd.add_subparsers(metavar="NAME", required=True)
    for name, query in all_queries().items():
        subparser = _add_command(queries, name, query)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write all rows there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _save_or_show(
    df: DataFrame | None, save_path: str | None, n_rows: int | None
) -> None:
    if save_path:
        df.write.parquet(save_path)
    elif df is not None:
        headers = [name.replace("_", " ").title() for name in df.columns]
        df.toDF(*headers).show(n_rows, truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    options = vars(_parser().parse_args(argv))
    handler, save_path, n_rows = (
        options.pop(name, None) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = spark or build_session()
    try:
        with short_lived_scratch(spark):
            _save_or_show(handler(spark, **options), save_path, n_rows)
    except _USER_INPUT_ERRORS as error:
        raise SystemExit(f"oddsmill: {error}") from error
