"""Command-line interface: ``python -m hopledger``, or ``spark-submit hopledger/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hopledger import catalog
from hopledger.collector import migrations
from hopledger.collector.preparation import prepare_warehouse
from hopledger.collector.service import run_collector, summarize_tables
from hopledger.plans import sql_functions
from hopledger.plans.dashboard import ForwardsRequest, GroupType, aggregate_forwards
from hopledger.session import build_session
from hopledger.sources.data_folder import DataFolder
from hopledger.sources.table import find_superseded_folders
from hopledger.streaming.runner import POLL_INTERVAL


def _describe_jobs(job_name: str | None) -> None:
    if job_name:
        print(inspect.getdoc(catalog.jobs()[job_name]))
        return
    for name, job in catalog.jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _collect(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    run_collector(source, source.warehouse, None if options.drain else options.interval)
    return summarize_tables(source.warehouse)


def _migrate(source: DataFolder, options: argparse.Namespace) -> None:
    if options.down:
        migrations.downgrade(source.warehouse, options.down)
    else:
        prepare_warehouse(source.warehouse, source, *migrations.MIGRATION_STEPS)
    for table_name in migrations.MIGRATION_STEPS:
        print(
            f"{table_name}: schema version {source.warehouse.series()[table_name].stored_version()}"
        )


def _compact(source: DataFolder, options: argparse.Namespace) -> None:
    for table in source.warehouse.tables():
        table.compact()


def _list_superseded(source: DataFolder, options: argparse.Namespace) -> None:
    for folder in find_superseded_folders(
        source.spark, options.output or source.warehouse.path
    ):
        print(folder)


def _query_forwards(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    group_type = GroupType[options.by.upper()]
    ids = (
        [int(raw_id) for raw_id in options.ids]
        if group_type == GroupType.CHANNEL
        else options.ids
    )
    request = ForwardsRequest(group_type, options.from_ts, options.to_ts, ids)
    forwards_df = source.read("forwards", *request.time_range())
    snapshot_df = (
        source.read("channel_snapshot") if group_type == GroupType.TAG else None
    )
    return aggregate_forwards(
        request,
        forwards_df,
        source.read("channel_event"),
        source.read("node_event"),
        snapshot_df,
    )


def _run_job(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    job = catalog.jobs()[options.job]
    if not options.output:
        return job(source.spark, source.path)
    if "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables of its own; use --save to store its result"
        )
    return job(source.spark, source.path, output=options.output)


def _run_sql(source: DataFolder, options: argparse.Namespace) -> DataFrame:
    sql_functions.register(source)
    return source.spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hopledger", description="Collect and analyse a routing node's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs_parser = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs_parser.add_argument(
        "job", nargs="?", choices=list(catalog.jobs()), metavar="job"
    )

    def add_command(
        name: str, handler: object, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--data", required=True, help="the data folder")
        subparser.set_defaults(handler=handler, save=None, files_per_batch=None)
        return subparser

    collect_parser = add_command(
        "collect",
        _collect,
        "import the snapshots and follow the feeds into <data>/warehouse",
    )
    collect_parser.add_argument(
        "--drain", action="store_true", help="stop when the landed files are worked off"
    )
    collect_parser.add_argument(
        "--interval", default=POLL_INTERVAL, help="how often to look for new files"
    )
    collect_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog this many files at a time",
    )

    migrate_parser = add_command(
        "migrate", _migrate, "bring the event tables to the current schema version"
    )
    migrate_parser.add_argument(
        "--down",
        choices=list(migrations.MIGRATION_STEPS),
        help="instead take this table back one version",
    )

    add_command(
        "compact",
        _compact,
        "rewrite each of the warehouse's tables in one piece; stop the collector first",
    )

    superseded_parser = add_command(
        "superseded",
        _list_superseded,
        "list the warehouse's folders that readers no longer open",
    )
    superseded_parser.add_argument(
        "--output", help="instead list those of a job that keeps its tables here"
    )

    forwards_parser = add_command(
        "forwards", _query_forwards, "total the forwards per channel, peer or tag"
    )
    forwards_parser.add_argument(
        "--by", required=True, choices=[group.name.lower() for group in GroupType]
    )
    forwards_parser.add_argument(
        "--from-ts", type=int, default=0, help="epoch seconds; by default no start"
    )
    forwards_parser.add_argument(
        "--to-ts", type=int, default=0, help="epoch seconds; by default now"
    )
    forwards_parser.add_argument(
        "--ids",
        nargs="+",
        default=[],
        help="channel ids, node keys or tags; by default all",
    )

    run_parser = add_command("run", _run_job, "run one job")
    run_parser.add_argument("job", choices=list(catalog.jobs()), metavar="job")
    run_parser.add_argument(
        "--output", help="where the job keeps its tables, checkpoint or model"
    )

    sql_parser = add_command(
        "sql",
        _run_sql,
        "run a Spark SQL statement over the tables and the totals functions",
    )
    sql_parser.add_argument("statement")

    for command_parser in (forwards_parser, run_parser, sql_parser):
        command_parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        _describe_jobs(options.job)
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hopledger").setLevel(logging.INFO)
    result_df = options.handler(
        DataFolder(build_session(), options.data, options.files_per_batch), options
    )
    if options.save:
        result_df.write.parquet(options.save)
    elif result_df is not None:
        result_df.show(truncate=70)
