"""Cohort analytics for credit-card portfolios. A command that fails exits with a non-zero code."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from cohortlens.audits.reconciliation import reconcile
from cohortlens.jobs import JOBS
from cohortlens.plans import publish
from cohortlens.plans.marts import register_marts
from cohortlens.plans.refresh import refresh_marts
from cohortlens.plans.revisions import revise_marts
from cohortlens.session import build_session
from cohortlens.sources.documents import stream_document
from cohortlens.sources.readers import NamedTables, parquet_path, read_accounts
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.store import Table
from cohortlens.streaming import channels, cohorts
from cohortlens.streaming.runner import read_landing

# Each streaming job, and the tables that it takes as streams.
STREAMS = {
    job.__name__: (job, tables)
    for job, tables in (
        (channels.ingest_messages, ["channel_messages"]),
        (channels.track_latest_channel, ["channel_log"]),
        (channels.count_hourly, ["channel_log"]),
        (channels.attribute_conversions, ["accounts", "channel_log"]),
        (cohorts.maintain_segment_summary, ["accounts"]),
        (cohorts.maintain_revised_totals, ["account_revisions"]),
    )
}

_HELP = {
    "--source": "folder of <table>.parquet, or catalog:<database>",
    "--table": "TABLE=NAME: read one source table under its full name in the catalog",
    "--target": "folder that the job keeps its tables in",
    "--marts": "folder of the seven stored marts",
    "--output": "folder to write to",
    "--payload": "folder that the payload command wrote to",
    "--landing": "folder in whose <table>.parquet subfolders files arrive",
}

# How a job's parameter is read, by the type of its default.
_PARSERS: dict[type, Callable[[str], Any]] = {
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    float: float,
    int: int,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    if getattr(arguments, "table", None):
        arguments.source = NamedTables(dict(arguments.table), arguments.source)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _refresh(args: Namespace) -> None:
    """Rebuild the seven marts and publish the snapshot, or resume a run that stopped."""
    spark = build_session()
    refresh_marts(spark, args.source, args.target, args.run_date, args.rebuild).show()
    if args.database:
        register_marts(spark, f"{args.target}/marts", args.database)


def _revise(args: Namespace) -> None:
    """Apply the source's revisions to stored marts, rebuilding only the cohorts they touch."""
    print("rebuilt cohorts:", *revise_marts(build_session(), args.source, args.marts))


def _snapshot(args: Namespace) -> None:
    """Export the offline snapshot from stored marts, as a folder or as one JSON file."""
    write = publish.publish_snapshot_file if args.one_file else publish.publish_snapshot
    write(publish.read_marts(build_session(), args.marts), args.output, args.as_of)


def _payload(args: Namespace) -> None:
    """Write the live dashboard's JSON document from stored marts."""
    marts = publish.read_marts(build_session(), args.marts)
    publish.publish_payload(marts, args.output, args.partial)


def _document(args: Namespace) -> None:
    """Print a stored payload as one JSON text."""
    sys.stdout.buffer.writelines(stream_document(build_session(), args.payload))


def _reconcile(args: Namespace) -> int:
    """Check stored marts against the source, and fail if any does not add up."""
    unbalanced = (
        reconcile(build_session(), args.source, args.marts)
        .filter("NOT balanced")
        .take(20)
    )
    for row in unbalanced:
        print(row.asDict())
    return 1 if unbalanced else 0


def _unused(args: Namespace) -> None:
    """Print the folders of a stored table that its newest versions no longer need."""
    for folder in Table(build_session(), args.folder).unused_folders(args.keep):
        print(folder)


def _run(args: Namespace) -> None:
    """Run any batch job, and show or save its result."""
    job = JOBS[args.job]
    settings = [*args.set, f"target={args.target}"] if args.target else args.set
    options = _parse_job_options(job, settings)
    result = job(build_session(), args.source, **options)
    if args.output:
        result.write.save(args.output, args.format, header=True, ignoreNullFields=False)
    else:
        result.show(args.rows, truncate=60)


def _stream(args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a landing folder."""
    job, tables = STREAMS[args.job]
    starts_from_accounts = job is cohorts.maintain_revised_totals
    if starts_from_accounts and not args.source:
        raise SystemExit(
            f"{args.job} needs --source, for the accounts that it starts from"
        )
    options = _parse_job_options(job, args.set) | {"every": args.every}
    spark = build_session()
    inputs = [read_accounts(spark, args.source)] if starts_from_accounts else []
    for table in tables:
        arrivals = parquet_path(args.landing, table)
        inputs.append(read_landing(spark, arrivals, table, args.files_per_batch))
    job(*inputs, args.target, **options).awaitTermination()


def _list(_args: Namespace) -> None:
    """Name the batch and streaming jobs."""
    for name, job in (JOBS | {name: job for name, (job, _) in STREAMS.items()}).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        print(f"{'run' if name in JOBS else 'stream':7}{name:32} {summary}")


def _parse_job_options(
    job: Callable[..., Any], settings: Sequence[str]
) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    options = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            known = ", ".join(defaults) or "none"
            raise SystemExit(f"{job.__name__} has no parameter {name}; it has: {known}")
        try:
            options[name] = _PARSERS.get(type(defaults[name]), str)(text)
        except ValueError:
            raise SystemExit(
                f"{name} needs a value like {defaults[name]}, not {text!r}"
            ) from None
    return options


def _table_name(setting: str) -> tuple[str, str]:
    table, _, name = setting.partition("=")
    if table not in SCHEMAS or not name:
        raise ArgumentTypeError(
            f"expected TABLE=NAME, with one of {', '.join(SCHEMAS)}"
        )
    return table, name


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cohortlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Namespace], int | None], *folders: str
    ) -> ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(command=action)
        for folder in folders:
            added.add_argument(folder, required=True, help=_HELP[folder])
        if "--source" in folders:
            added.add_argument(
                "--table", action="append", type=_table_name, help=_HELP["--table"]
            )
        return added

    refresh = command(_refresh, "--source", "--target")
    refresh.add_argument("--run-date", required=True, type=date.fromisoformat)
    refresh.add_argument(
        "--rebuild", action="store_true", help="redo even what is finished"
    )
    refresh.add_argument(
        "--database", help="catalog database that gets a view of each mart"
    )

    command(_revise, "--source", "--marts")

    snapshot = command(_snapshot, "--marts", "--output")
    snapshot.add_argument("--as-of", required=True, type=date.fromisoformat)
    snapshot.add_argument(
        "--one-file", action="store_true", help="take --output as a file"
    )

    payload = command(_payload, "--marts", "--output")
    payload.add_argument(
        "--partial", nargs="*", default=publish.PARTIAL_COHORTS, metavar="COHORT"
    )

    command(_document, "--payload")
    command(_reconcile, "--source", "--marts")

    unused = command(_unused)
    unused.add_argument("folder", help="folder of one stored table")
    unused.add_argument(
        "--keep", default=2, type=int, help="how many versions stay readable"
    )

    run = command(_run, "--source")
    run.add_argument("job", choices=JOBS, metavar="job", help="see the list command")
    run.add_argument("--target", help=_HELP["--target"])
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument(
        "--output", help="new folder to save the result in, instead of showing it"
    )
    run.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    run.add_argument("--rows", default=20, type=int, help="how many rows to show")

    stream = command(_stream, "--landing", "--target")
    stream.add_argument(
        "job", choices=STREAMS, metavar="job", help="see the list command"
    )
    stream.add_argument("--source", help=_HELP["--source"])
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    stream.add_argument("--files-per-batch", type=int)

    command(_list)
    return parser
