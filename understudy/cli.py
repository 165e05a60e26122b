"""The command line. Each command runs one job and prints its report."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from understudy import queries
from understudy.errors import SettingsError, UnderstudyError
from understudy.functions.draws import DEFAULT_SEED
from understudy.operators import describe
from understudy.operators.calendar import Dated
from understudy.operators.regions import Regions
from understudy.plans import conversion, generation
from understudy.plans.audit import DAMAGED, audit_parts
from understudy.plans.backfill import BACKFILL_DAYS, BACKFILL_ROWS_PER_DAY, backfill
from understudy.plans.cleaning import drop_orphans
from understudy.plans.compaction import compact
from understudy.plans.comparison import compare_with_history
from understudy.plans.daily import DAILY_ROWS, run_daily_job
from understudy.plans.first_day import run_first_day
from understudy.plans.key_supply import key_supply_report
from understudy.plans.readiness import find_problems
from understudy.plans.resume import daily_linkage_report, resume
from understudy.plans.rework import merge_batches, repair_batches
from understudy.plans.subset import extract_subset
from understudy.plans.takeover import take_over
from understudy.plans.validation import ValidationReport, validate
from understudy.plans.workspace import Workspace
from understudy.session import build_session
from understudy.settings import Catalog, Dataset
from understudy.sources.folders import Folder
from understudy.sources.history import History
from understudy.sources.output import OutputFolder, uncompacted_pattern
from understudy.sources.parquet import build_inventory, read_table, replace_tables
from understudy.streaming.monitors import maintain_current_ledger
from understudy.streaming.runner import StreamTarget, read_stream

log = logging.getLogger(__name__)

_MAX_PRINTED_ROWS = 10_000

# A command returns False if it ran to its end but found something wrong.
Command = Callable[[SparkSession, argparse.Namespace], bool | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if it found a failure, and 2 if it could not run."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("understudy").setLevel(logging.INFO)
    try:
        return (
            1 if options.command(build_session(options.master), options) is False else 0
        )
    except UnderstudyError as error:
        log.error("%s", error)
        return 2


def _convert(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Convert each CSV file of the raw folder into a Parquet table of the history."""
    report = conversion.convert_folder(
        spark, options.raw, options.history, parse_dates=not options.dates_as_text
    )
    _print(report)
    return report.filter("error IS NOT NULL").isEmpty()


def _explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a Parquet table, and statistics of every column."""
    rows = read_table(spark, options.table)
    _print(describe.first_rows(rows))
    _print(describe.explore({"table": rows}).drop("dataset").orderBy("ordinal"))


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the statistical profile of the history."""
    profile = History(spark, options.history).full_profile(
        _datasets(options), datetime.now()
    )
    if options.save_in:
        profile = replace_tables(Folder(spark, options.save_in), {"profile": profile})[
            "profile"
        ]
    _print(profile.drop("fingerprint", "exact_range").orderBy("dataset", "ordinal"))


def _ready(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List whatever in the settings or the history would stop generation."""
    problems = find_problems(History(spark, options.history), _load_catalog(options))
    _print(problems)
    return problems.isEmpty()


def _generate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Store the next batch of one dataset, or of all with parents first."""
    workspace = _workspace(spark, options)
    switches = {"force": options.force, "skip_unreadable": options.skip_unreadable}
    if options.dataset:
        outcome = generation.generate_dataset(
            workspace, options.dataset, options.rows, day=options.day, **switches
        )
        outcomes = [outcome]
    elif options.day:
        raise SettingsError("--day needs --dataset")
    else:
        rows = dict.fromkeys(workspace.catalog.names, options.rows)
        outcomes = generation.generate_all(workspace, rows, **switches)
    _print(generation.generation_report(workspace, outcomes))
    for outcome in outcomes:
        if outcome.place_summary is not None:
            _print(outcome.place_summary)
        if outcome.batch and outcome.batch.skipped:
            for link in outcome.dataset.dependencies:
                _print(
                    key_supply_report(workspace, outcome.batch, link).orderBy(
                        "file_name"
                    )
                )
    return all(outcome.is_up_to_date for outcome in outcomes)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill an empty output: base datasets once, daily datasets for many days."""
    sizes = (options.days, options.rows_per_day, dict(options.base_rows))
    result = backfill(_workspace(spark, options), *sizes, options.start_day)
    _print(result.report.orderBy("is_total", "file_name"))


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add one linked day to the daily datasets."""
    switches = {"force": options.force, "skip_unreadable": options.skip_unreadable}
    _print(run_daily_job(_workspace(spark, options), options.rows, **switches).report)


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make a dataset's batches for the days on which only its parent has one."""
    workspace = _workspace(spark, options)
    log.info(
        "wrote %d missing days",
        len(resume(workspace, options.dataset, options.lag_days)),
    )
    _print(
        daily_linkage_report(workspace, options.dataset, options.lag_days).orderBy(
            "batch_date"
        )
    )


def _first_day(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Convert the raw folder, generate a batch of every dataset and validate it."""
    result = run_first_day(_workspace(spark, options), options.raw, options.scale)
    _print(result.summary())
    return _print_validation(result.validation)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how far each dataset has come, and which day is next."""
    names = [dataset.name for dataset in _datasets(options)]
    _print(generation.status_report(_workspace(spark, options), names))


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make one dataset start again after its history. No rows are removed."""
    generation.reset_dataset(_workspace(spark, options), options.dataset)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge each dataset's batch tables into one."""
    output = OutputFolder(spark, options.output)
    for dataset in _datasets(options):
        compact(output, dataset)
    _files(spark, options)


def _files(spark: SparkSession, options: argparse.Namespace) -> None:
    """List rows, columns and size of every stored table."""
    _print(
        build_inventory(Folder(spark, options.output)).orderBy("is_total", "file_name")
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Find the stored tables that have an empty, cut-off or corrupt part file."""
    report = audit_parts(Folder(spark, options.output), decode=not options.footers_only)
    _print(report)
    return report.filter(report.status == DAMAGED).isEmpty()


def _take_over(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy an older folder of batches into an empty output, from which generation then goes on."""
    folders = (OutputFolder(spark, path) for path in (options.older, options.output))
    report = take_over(*folders, _load_catalog(options))
    _print(report)
    return report.filter("error IS NOT NULL").isEmpty()


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check dates, foreign keys, postal coverage and ids of the stored output."""
    return _print_validation(
        validate(OutputFolder(spark, options.output), _load_catalog(options))
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Measure how closely a dataset's stored batches follow its history."""
    for report in compare_with_history(
        _workspace(spark, options), options.dataset
    ).values():
        _print(report.orderBy(report.columns[:2]))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a ledger of the dated datasets' loose batches as those land."""
    folder = Folder(spark, options.output)
    streams = {
        dataset.name: Dated(
            read_stream(folder, uncompacted_pattern(dataset)), dataset.date_column
        )
        for dataset in _datasets(options)
        if dataset.date_column
    }
    if not streams:
        raise SettingsError("there is no dated dataset to watch")
    ledger = maintain_current_ledger(
        streams, StreamTarget(options.target, options.every)
    ).finish()
    _print(ledger.orderBy("dataset", "batch_date"))


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a dataset's stored rows with valid keys in place of null and unknown ones."""
    workspace = _workspace(spark, options)
    dataset = workspace.catalog[options.dataset]
    parents = {}
    for parent in (workspace.catalog[link.dataset] for link in dataset.dependencies):
        stored = workspace.output.read(parent)
        parents[parent.name] = (
            workspace.history.read(parent) if stored is None else stored
        )
    rows = workspace.output.require(dataset)
    target = Folder(spark, options.target)
    repaired = repair_batches(dataset, rows, parents, target, options.seed)
    _print(repaired.groupBy(repaired.drop(*rows.columns).columns).count())


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a dataset's stored batches into a copy of its history, by its id column."""
    workspace = _workspace(spark, options)
    dataset = workspace.catalog[options.dataset]
    if not dataset.id_column:
        raise SettingsError(f"{dataset.name} has no id_column to merge by")
    sides = (workspace.history.read(dataset), workspace.output.require(dataset))
    merged = merge_batches(*sides, dataset.id_column, options.prefer, options.target)
    _print(merged.groupBy("action").count())


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of marketplace tables, or list the queries."""
    known = queries.get_queries_by_name()
    if options.name is None:
        for name, query in known.items():
            print(f"{name}: {query.__doc__}")
        return
    if options.name not in known:
        raise SettingsError(f"unknown query {options.name!r}")
    result = known[options.name](spark, options.history)
    if options.save_in:
        (result,) = replace_tables(
            Folder(spark, options.save_in), {options.name: result}
        ).values()
    _print(result)


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of the history without orphan rows, and those rows in a quarantine."""
    catalog = _load_catalog(options)
    tables = History(spark, options.history).read_all(catalog)
    _print(drop_orphans(catalog, tables, Folder(spark, options.target)))


def _subset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the rows of one dataset that meet a condition, with all rows related to them."""
    catalog = _load_catalog(options)
    target = Folder(spark, options.target)
    tables = History(spark, options.history).read_all(catalog)
    _print(extract_subset(catalog, tables, options.dataset, options.where, target))


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    option = shared.add_argument
    option("--raw", default="data/raw", help="folder of CSV files")
    option(
        "--history",
        default="data/processed",
        help="folder of historical Parquet tables",
    )
    option("--output", default="data/synthetic", help="folder of synthetic batches")
    option(
        "--config",
        type=Path,
        help="YAML file of dataset settings, instead of the built-in",
    )
    option("--regions", help="Parquet table of postal regions, instead of the built-in")
    option(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="the same seed gives the same rows",
    )
    option("--master", help="Spark master, unless spark-submit sets it")

    parser = argparse.ArgumentParser(prog="understudy", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> Callable[..., argparse.Action]:
        """Register a command, and return the function that adds options to it."""
        own = commands.add_parser(
            command.__name__.strip("_").replace("_", "-"),
            parents=[shared],
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        own.set_defaults(command=command)
        return own.add_argument

    add(_convert)(
        "--dates-as-text", action="store_true", help="do not parse dates and times"
    )
    add(_explore)("table", help="path of a Parquet file or folder")
    option = add(_profile)
    option("--dataset", help="only this dataset")
    option("--save-in", help="folder in which to store profile.parquet")
    add(_ready)

    option = add(_generate)
    option("--dataset", help="only this dataset")
    option(
        "--rows",
        type=int,
        help="rows per batch, instead of each dataset's daily target",
    )
    option(
        "--day",
        type=date.fromisoformat,
        help="make or replace this day instead of the next",
    )
    option("--force", action="store_true", help="even if it already ran today")
    option(
        "--skip-unreadable",
        action="store_true",
        help="pass over damaged parent batches",
    )

    option = add(_backfill)
    option("--days", type=int, default=BACKFILL_DAYS, help="number of daily batches")
    option("--rows-per-day", type=int, default=BACKFILL_ROWS_PER_DAY, help="at ratio 1")
    option(
        "--base-rows", type=_named_count, nargs="*", default=[], metavar="DATASET=ROWS"
    )
    option(
        "--start-day", type=date.fromisoformat, help="one first day for all datasets"
    )

    option = add(_daily)
    option(
        "--rows", type=int, default=DAILY_ROWS, help="rows of a dataset with ratio 1"
    )
    option("--force", action="store_true", help="even if it already ran today")
    option(
        "--skip-unreadable",
        action="store_true",
        help="pass over damaged parent batches",
    )

    option = add(_resume)
    option("--dataset", required=True)
    option(
        "--lag-days",
        type=int,
        help="after its parent, instead of the gap between their starts",
    )

    add(_first_day)(
        "--scale", type=float, help="rows per raw record, instead of daily targets"
    )
    add(_status)("--dataset", help="only this dataset")
    add(_reset)("--dataset", required=True)
    add(_compact)("--dataset", help="only this dataset")
    add(_files)
    add(_audit)("--footers-only", action="store_true", help="do not decode the columns")
    add(_validate)
    add(_take_over)(
        "older", help="folder of batches from another tool; it is only read"
    )
    add(_compare)("--dataset", required=True)

    option = add(_watch)
    option("target", help="folder for the ledger and its checkpoints")
    option("--dataset", help="only this dataset")
    option("--every", help="keep running and look this often, such as '5 minutes'")

    option = add(_repair)
    option("target", help="folder for the repaired table")
    option("--dataset", required=True)

    option = add(_merge)
    option("target", help="folder for the versions of the merged table")
    option("--dataset", required=True)
    option(
        "--prefer",
        nargs="*",
        default=[],
        help="of repeated history rows, the greatest in these",
    )

    add(_clean)("target", help="folder for the cleaned tables")

    option = add(_subset)
    option("target", help="folder for the smaller tables")
    option("--dataset", required=True)
    option("--where", required=True, help="SQL condition on the dataset's rows")

    option = add(_query)
    option("name", nargs="?", help="the query; its tables lie in the history folder")
    option("--save-in", help="folder in which to store the whole result")
    return parser


def _named_count(text: str) -> tuple[str, int]:
    name, _, count = text.partition("=")
    return name, int(count)


def _load_catalog(options: argparse.Namespace) -> Catalog:
    if options.config:
        return Catalog.from_yaml(options.config.read_text("utf-8"))
    return Catalog.marketplace()


def _datasets(options: argparse.Namespace) -> list[Dataset]:
    catalog = _load_catalog(options)
    return [catalog[options.dataset]] if options.dataset else list(catalog)


def _workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    settings = {"catalog": _load_catalog(options), "seed": options.seed}
    if options.regions:
        settings["regions"] = Regions.of(read_table(spark, options.regions))
    return Workspace.open(spark, options.history, options.output, **settings)


def _print_validation(report: ValidationReport) -> bool:
    _print(report.checks)
    _print(report.progress)
    _print(report.files.orderBy("is_total", "file_name"))
    return report.passed


def _print(report: DataFrame) -> None:
    """A job's report is printed whole. Of a result that may be of any size, only the start is."""
    report.show(
        report.count() if report.isLocal() else _MAX_PRINTED_ROWS, truncate=False
    )
