"""The command line: the monthly batch, the report, the loader, and any other job by name."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Mapping, Sequence
from numbers import Real

from roadtally.errors import InputError
from roadtally.jobs import Job, all_jobs
from roadtally.plans.boundaries.shapes import import_boundaries
from roadtally.plans.facts.stored import store_facts
from roadtally.plans.loading.raw_tables import compact_tables, load_raw_files
from roadtally.plans.monthly.batch import run_monthly_batch
from roadtally.plans.report.from_files import run_month_report
from roadtally.schemas import MONTHS, RAW_COLUMNS
from roadtally.session import build_session
from roadtally.sources import filesystem
from roadtally.sources.monthly_folders import list_months
from roadtally.sources.tables import FACTS_SETTING, TableFolder, write_table
from roadtally.sources.targets import CatalogTarget, DatabaseTarget
from roadtally.streaming.runner import Pace

# Credentials come from these variables, which keeps them out of process lists and shell histories.
CREDENTIAL_ENV_VARS = {"user": "ROADTALLY_DB_USER", "password": "ROADTALLY_DB_PASSWORD"}


def _batch(args: argparse.Namespace) -> None:
    """Publish monthly statistics from the raw CSV files."""
    run_monthly_batch(build_session(), args.input_dir, args.archive_dir, args.months)


def _months(args: argparse.Namespace) -> None:
    """List the published months."""
    print(*list_months(build_session(), args.archive_dir), sep="\n")


def _report(args: argparse.Namespace) -> None:
    """Write one month's summary, map layers, top 20 and export."""
    report = run_month_report(
        build_session(),
        args.archive_dir,
        args.boundary_file,
        args.output_dir,
        args.month,
        args.min_accidents,
    )
    if report is not None:
        report.summary.show(vertical=True, truncate=False)
        report.top.orderBy("position").show(truncate=False)


def _load(args: argparse.Namespace) -> None:
    """Append the four raw CSV files to Spark's catalog or to a database."""
    spark = build_session()
    if args.jdbc_url:
        credentials = {
            key: os.environ[name]
            for key, name in CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        target = DatabaseTarget(spark, args.jdbc_url, credentials, args.connections)
    else:
        target = CatalogTarget(spark, args.database, args.location)
    load_raw_files(
        spark, args.input_dir, target, args.tables, args.multiline, args.quarantine
    )


def _compact(args: argparse.Namespace) -> None:
    """Remove the copied rows from the four raw tables in Spark's catalog."""
    compact_tables(CatalogTarget(build_session(), args.database, args.location)).show()


def _facts(args: argparse.Namespace) -> None:
    """Store the accident and person facts once, for jobs run with --facts."""
    store_facts(TableFolder(build_session(), args.data_dir), args.facts_dir)


def _boundaries(args: argparse.Namespace) -> None:
    """Turn a GeoJSON boundary file into the communes table of a folder of Parquet tables."""
    import_boundaries(build_session(), args.boundary_file, args.data_dir)


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs that "run" knows."""
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _check_options(job: Job, options: Mapping[str, object]) -> None:
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    for name, value in options.items():
        if name not in defaults:
            raise InputError(
                f"{job.__name__} takes no {name}. Its options: {', '.join(defaults) or 'none'}."
            )
        if isinstance(defaults[name], Real) and not isinstance(value, Real):
            raise InputError(f"{name} must be a number, not {value!r}.")
        if isinstance(defaults[name], tuple) and not isinstance(value, list):
            raise InputError(f"{name} must be a list such as [1, 2], not {value!r}.")


def _run(args: argparse.Namespace) -> None:
    """Run a job on a folder of Parquet tables."""
    job = all_jobs()[args.job]
    options = dict(args.set)
    if args.output_dir:
        options["output_dir"] = args.output_dir
    if args.files_per_batch or args.interval:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    _check_options(job, options)
    spark = build_session(settings={FACTS_SETTING: args.facts} if args.facts else None)
    if args.save and filesystem.exists(spark, args.save):
        raise InputError(f"{args.save} already exists.")
    result = job(spark, args.data_dir, **options)
    if args.save:
        result = write_table(result, args.save)
    result.show(truncate=40)


def _option(text: str) -> tuple[str, object]:
    """``name=value``, where the value is JSON or else plain text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def build_parser() -> argparse.ArgumentParser:
    """The commands and their arguments."""
    parser = argparse.ArgumentParser(
        prog="roadtally", description="Road-accident statistics, maps and audits."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *positional: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in positional:
            subparser.add_argument(name)
        return subparser

    batch = command(_batch, "input_dir", "archive_dir")
    batch.add_argument(
        "--months",
        nargs="+",
        default=MONTHS,
        metavar="MONTH",
        help="default: all twelve",
    )

    command(_months, "archive_dir")

    report = command(_report, "archive_dir", "boundary_file", "output_dir")
    report.add_argument("--month", help="default: the first published")
    report.add_argument(
        "--min-accidents",
        type=int,
        default=1,
        help="hide communes with fewer accidents",
    )

    load = command(_load, "input_dir")
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument("--database", help="a database of Spark's catalog")
    target.add_argument(
        "--jdbc-url",
        help=f"credentials are read from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    )
    load.add_argument(
        "--tables",
        nargs="+",
        default=list(RAW_COLUMNS),
        metavar="TABLE",
        help="default: all four",
    )
    load.add_argument("--location", help="the folder for the catalog's tables")
    load.add_argument(
        "--connections",
        type=int,
        default=16,
        help="the most JDBC connections to open at once",
    )
    load.add_argument(
        "--multiline",
        action="store_true",
        help="quoted values may hold line breaks; one task per file",
    )
    load.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="keep records with too many fields there, and go on",
    )

    compact = command(_compact, "database")
    compact.add_argument(
        "--location", help="the folder that the tables were loaded into"
    )

    command(_facts, "data_dir", "facts_dir")
    command(_boundaries, "boundary_file", "data_dir")
    command(_jobs)

    run = command(_run)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output-dir", help="where the job keeps what it writes")
    run.add_argument(
        "--facts",
        metavar="FOLDER",
        help='read the tables that "facts" stored instead of deriving them',
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="also write the whole result as a new Parquet table",
    )
    run.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="for streams: the most input files in one batch",
    )
    run.add_argument(
        "--interval",
        help='for streams: keep running, with a batch every so often, such as "5 minutes"',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 2, after a one-line message, if its input is missing or unusable."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadtally").setLevel(logging.INFO)
    try:
        args.action(args)
    except InputError as error:
        print(f"roadtally: {error}", file=sys.stderr)
        return 2
    return 0
