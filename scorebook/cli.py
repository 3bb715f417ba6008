"""The command line: ``python -m scorebook <command>``, or the same arguments after ``spark-submit``."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from scorebook.audits.constraints import stored_constraint_audit
from scorebook.catalog import JOBS
from scorebook.operators.joins import union_all
from scorebook.plans import (
    calendar,
    dimensions,
    facts,
    ingest,
    landed,
    loads,
    logs,
    maintenance,
    publish,
    repairs,
    restatements,
    setup,
)
from scorebook.reports.exports import game_summary_export
from scorebook.schemas import (
    BOXSCORE_FEED,
    FEEDS,
    PROFILE_FEED,
    REFRESH_REQUESTS,
    SCHEDULE_FEED,
    SCHEDULE_STATUS,
    Table,
)
from scorebook.session import build_session
from scorebook.sources.database import Database
from scorebook.sources.landing import landed_lines
from scorebook.sources.tables import (
    has_table,
    read_table,
    read_tables,
    create_stream_reader,
    stream_table,
)
from scorebook.sources.warehouse import Warehouse
from scorebook.streaming import (
    alerts,
    bursts,
    incremental,
    landing,
    live_dimensions,
    live_totals,
    monitoring,
)
from scorebook.transforms.roles import ROLES

STREAMS = (
    "route",
    "load",
    "scores",
    "players",
    "totals",
    "health",
    "match",
    "stalls",
    "bursts",
)


def _read_feeds(warehouse: Warehouse, args: Namespace) -> loads.Feeds:
    return loads.Feeds.read(warehouse.spark, args.feeds or args.location)


def _read_feed_tables(
    warehouse: Warehouse, args: Namespace, *tables: Table
) -> list[DataFrame]:
    return read_tables(warehouse.spark, args.feeds or args.location, *tables)


def _create(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create the missing tables, optionally copy existing ones in, and list them."""
    setup.create_tables(
        Warehouse(warehouse.spark, args.location, args.buckets), args.reset
    )
    if args.adopt:
        setup.import_tables(warehouse, args.adopt)
    return setup.summarize_tables(warehouse)


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Read new JSON Lines files into the feed tables."""
    ingest.ingest_landing(warehouse, args.landing)


def _load_landed(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Ingest new JSON Lines files, load all games of the feed tables, and refresh the facts that they touch."""
    return landed.load_landing(warehouse, args.landing, args.load_date)


def _schedule(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the games of a range of dates, as a load would find them."""
    return calendar.build_game_calendar(
        _read_feeds(warehouse, args), args.first_day, args.last_day
    )


def _load_players(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the latest profile of everyone who appeared in a game."""
    dimensions.merge_players(
        warehouse,
        *_read_feed_tables(warehouse, args, SCHEDULE_FEED, BOXSCORE_FEED, PROFILE_FEED),
    )


def _load_day(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the games of one date."""
    return loads.load_day(
        warehouse,
        _read_feeds(warehouse, args),
        args.day,
        args.load_date,
        args.refresh_facts,
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load a range of dates. After a stop, repeat the command on any day to resume."""
    span = args.first_day, args.last_day, args.load_date
    return loads.backfill(
        warehouse,
        _read_feeds(warehouse, args),
        *span,
        args.days_per_step,
        args.refresh_facts,
    )


def _rebuild(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load every game of the feeds and recompute both facts."""
    loads.load_everything(warehouse, _read_feeds(warehouse, args), args.load_date)
    return setup.summarize_tables(warehouse)


def _correct(warehouse: Warehouse, args: Namespace) -> None:
    """Make the stored lines of a range of dates agree with the latest box scores, and refresh their facts."""
    feeds = _read_feeds(warehouse, args)
    boxscores = feeds.boxscores_of(feeds.games_between(args.first_day, args.last_day))
    correct = logs.append_missing_lines if args.only_missing else logs.correct_lines
    with warehouse.change("correct") as change:
        for role in ROLES:
            facts.refresh_fact_after_corrections(
                change, role, correct(change, role, boxscores)
            )


def _restate(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Carry the final figures of loaded games into the games, logs and facts, and list the seasons restated."""
    if not has_table(warehouse.spark, args.feeds or args.location, SCHEDULE_STATUS):
        raise SystemExit(
            f"Only {SCHEDULE_STATUS.name} tells which games are final; name its folder with --feeds."
        )
    fetched = _read_feed_tables(
        warehouse, args, SCHEDULE_FEED, SCHEDULE_STATUS, BOXSCORE_FEED
    )
    return restatements.restate_games(warehouse, *fetched)


def _repair(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Add the games, teams, venues and players that stored rows name, and store the rest as 'missing_ids'."""
    fetched = _read_feed_tables(warehouse, args, SCHEDULE_FEED, PROFILE_FEED)
    return repairs.repair_dimensions(warehouse, *fetched, args.load_date)


def _facts(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute both facts, for everyone or for one player or season."""
    with warehouse.change("facts") as change:
        for role in ROLES:
            facts.build_fact(change, role, args.player, args.season)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute the player-seasons that a Parquet table of requests names."""
    with warehouse.change("refresh") as change:
        for role in ROLES:
            facts.refresh_fact(
                change, role, warehouse.spark.read.parquet(args.requests)
            )


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite tables, by default both logs, into few well-ordered files."""
    maintenance.compact_tables(warehouse, args.tables or [role.log for role in ROLES])


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    spark = warehouse.spark
    source = partial(stream_table, spark, args.source, batch_bytes=args.batch_bytes)
    schedule = partial(read_table, spark, args.source, SCHEDULE_FEED)

    def deliveries() -> DataFrame:
        return union_all(
            monitoring.to_deliveries(source(feed.table), feed) for feed in FEEDS
        )

    match args.job:
        case "route":
            lines = landed_lines(
                spark, args.source, reader=create_stream_reader(spark, args.batch_bytes)
            )
            start = partial(landing.start_routing, lines)
        case "load":
            start = partial(
                incremental.start_incremental_load,
                source(BOXSCORE_FEED),
                schedule,
                latest_totals=True,
            )
        case "scores":
            start = partial(live_dimensions.start_live_scores, source(SCHEDULE_FEED))
        case "players":
            start = partial(live_dimensions.start_player_upserts, source(PROFILE_FEED))
        case "totals":
            start = partial(
                live_totals.start_live_totals, source(BOXSCORE_FEED), schedule
            )
        case "health":
            start = partial(monitoring.start_feed_health, deliveries())
        case "match":
            start = partial(monitoring.start_matching, deliveries())
        case "stalls":
            start = partial(alerts.start_stall_alerts, source(SCHEDULE_FEED))
        case _:
            start = partial(bursts.start_refresh_queue, source(REFRESH_REQUESTS))
    start(warehouse, args.every).awaitTermination()


def _totals(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the batters' season totals, as far as the 'totals' stream has seen."""
    return live_totals.live_totals(warehouse.snapshot())


def _alerts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the games whose fetches stopped during play, as far as the 'stalls' stream has seen."""
    return alerts.get_current_alerts(warehouse, args.feeds or args.location)


def _audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Check keys, required columns and text widths, and store the failing rows as 'constraint_faults'."""
    return stored_constraint_audit(warehouse.spark, args.location, args.location)


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export one row per game as plain Parquet, in place of the earlier export."""
    game_summary_export(warehouse.spark, args.location, args.target)


def _publish(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the dimensions, logs and facts over JDBC."""
    database = Database(
        warehouse.spark, **json.loads(Path(args.connection).read_text())
    )
    return publish.publish_to_database(warehouse.spark, args.location, database)


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a query that names tables in braces, as in 'SELECT * FROM {dim_teams}'."""
    return warehouse.sql(args.query)


def _run(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run an audit, report, model or trial load on a warehouse or a folder of Parquet tables."""
    return JOBS[args.job](warehouse.spark, args.location)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="scorebook")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *days: str, feeds: bool = False, loading: bool = False
    ) -> ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        added.add_argument("location", help="the warehouse")
        added.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else its start is shown",
        )
        for day in days:
            added.add_argument(day, type=date.fromisoformat)
        if feeds:
            added.add_argument(
                "--feeds", help="the folder with the feed tables, if not the warehouse"
            )
        if loading:
            added.add_argument(
                "--load-date", type=date.fromisoformat, default=date.today()
            )
        return added

    create = command(_create)
    create.add_argument(
        "--adopt",
        metavar="DATA_DIR",
        help="copy the dimensions and logs from this folder",
    )
    create.add_argument(
        "--buckets", type=int, default=1, help="hash buckets for each keyed table"
    )
    create.add_argument("--reset", action="store_true", help="empty the tables first")

    command(_ingest).add_argument("landing")
    command(_load_landed, loading=True).add_argument("landing")
    command(_schedule, "first_day", "last_day", feeds=True)
    command(_load_players, feeds=True)
    command(_load_day, "day", feeds=True, loading=True).add_argument(
        "--refresh-facts", action="store_true"
    )
    backfill = command(_backfill, "first_day", "last_day", feeds=True, loading=True)
    backfill.set_defaults(load_date=None)
    backfill.add_argument("--refresh-facts", action="store_true")
    backfill.add_argument("--days-per-step", type=int, default=loads.DAYS_PER_STEP)
    command(_rebuild, feeds=True, loading=True)
    correct = command(_correct, "first_day", "last_day", feeds=True)
    correct.add_argument(
        "--only-missing",
        action="store_true",
        help="add missing lines, but change no stored one",
    )
    command(_restate, feeds=True)
    command(_repair, feeds=True, loading=True)

    recompute = command(_facts)
    recompute.add_argument("--player", type=int)
    recompute.add_argument("--season", type=int)
    command(_refresh).add_argument("requests")
    command(_compact).add_argument("tables", nargs="*")

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "source", help="the landing folder, or a folder of <table>.parquet folders"
    )
    stream.add_argument(
        "--every",
        help="such as '5 minutes'; without it the job stops once it has caught up",
    )
    stream.add_argument("--batch-bytes", type=int)

    command(_totals)
    command(_alerts, feeds=True)
    command(_audit)
    command(_export).add_argument("target")
    command(_publish).add_argument(
        "connection", help='a JSON file such as {"url": ..., "properties": {...}}'
    )
    command(_sql).add_argument("query")
    command(_run).add_argument("job", choices=sorted(JOBS), metavar="job")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.handler(Warehouse(build_session(), args.location), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=40)
