"""Marketplace analytics on Spark.

The exit code is 0 on success, 1 on an unexpected error, 2 if the arguments or input tables are
invalid, and 3 if blocking data quality checks failed.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc
from operator import methodcaller

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martlet.changes.apply import apply_feed
from martlet.ingest import load, merge
from martlet.marts.catalog import MARTS
from martlet.models.catalog import MODELS, score_with_model, train_model
from martlet.models.queries import demand_forecast, product_recommendations
from martlet.plans import build, dashboards, refresh, serving
from martlet.plans.clean_build import CleanBuild
from martlet.quality.checks import Outcome, run_checks
from martlet.quality.reconciliation import reconcile_marts
from martlet.quality.rules import RULES, RuleFileError, load_rules
from martlet.quality.violations import store_violations
from martlet.registry import QUERIES
from martlet.schemas import SOURCES
from martlet.session import local_defaults, session_builder
from martlet.sources.csv_records import CsvFormatError
from martlet.sources.database import Database
from martlet.sources.raw import CatalogData, RawData, SourceSchemaError
from martlet.sources.scratch import materialize_small
from martlet.sources.warehouse import Warehouse
from martlet.streaming.catalog import STREAMS, run_stream

UNUSABLE_INPUT, CHECKS_FAILED = 2, 3
INPUT_ERRORS = (
    AnalysisException,
    CsvFormatError,
    FileExistsError,
    FileNotFoundError,
    RuleFileError,
    SourceSchemaError,
)

FOLDERS = {
    "csv_folder": "a folder with <table>.csv for each raw table and for category_map",
    "data": "a folder of input tables",
    "export": "the folder of the table csv_records",
    "project": "the folder for the layers raw, marts, snapshots and reports",
    "warehouse": "a folder of stored tables",
    "snapshots": "the folder for the snapshots",
    "reports": "the folder for the report tables",
    "model_folder": "the folder of a saved model",
    "--snapshots": "the folder of snapshots, read unless a database is given",
    "--output": "write the result to this new Parquet folder instead of showing it",
}
DATABASE_HELP = "a TOML file with `url`, and optionally `schema` and `[properties]`"
ARGUMENTS = {
    **{
        name: {"help": text, "type": methodcaller("rstrip", "/")}
        for name, text in FOLDERS.items()
    },
    "csv_file": {"help": "the category lookup as CSV, with a header"},
    "database": {"help": DATABASE_HELP},
    "namespace": {
        "help": "a namespace of Spark's catalog, which is created if need be"
    },
    "table": {"help": "the name of a stored table"},
    "statement": {"help": "SQL that names the marts without a schema"},
    "source": {"choices": SOURCES},
    "csv_path": {"help": "a CSV file with a header, or a folder of them"},
    "--rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("HEADER", "COLUMN"),
        "help": "read the CSV column HEADER as the declared COLUMN; may be repeated",
    },
    "stream": {"choices": STREAMS},
    "model": {"choices": MODELS},
    "day": {
        "type": date.fromisoformat,
        "help": "the first day to predict, as 2024-01-31",
    },
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of those shown by `list`",
    },
    "--catalog": {
        "action": "store_true",
        "help": "`data` is a catalog namespace, not a folder",
    },
    "--marts": {
        "nargs": "+",
        "choices": MARTS,
        "default": list(MARTS),
        "metavar": "MART",
    },
    "--database": {"help": DATABASE_HELP},
    "--rules": {"help": "a TOML file of checks to run in place of the built-in ones"},
    "--keep-violations": {
        "action": "store_true",
        "help": "also store the offending rows",
    },
    "--every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}

log = logging.getLogger(__name__)

type Command = Callable[[SparkSession, Namespace], int | None]

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<27}{getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "describe":
        print(getdoc(QUERIES[args.query]))
        return 0
    handler, arguments = COMMANDS[args.command]
    if "--snapshots" in arguments and not (args.snapshots or args.database):
        parser.error("give --snapshots or --database")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martlet").setLevel(logging.INFO)
    spark = session_builder(f"martlet {args.command}").getOrCreate()
    for key, value in local_defaults(spark).items():
        spark.conf.set(key, value)
    try:
        return handler(spark, args) or 0
    except INPUT_ERRORS as error:
        log.error("%s", str(error).strip().partition("\n")[0])
        return UNUSABLE_INPUT


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="martlet", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the ready-made queries.")
    describe = subparsers.add_parser(
        "describe", help="Tell what a query returns and is for."
    )
    describe.add_argument("query", **ARGUMENTS["query"])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("refresh", "csv_folder", "project", "--rename")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run a full refresh from CSV: raw tables, marts, checks, snapshots and both dashboards."""
    _log_outcome(
        refresh.full_refresh(spark, args.csv_folder, args.project, dict(args.rename))
    )


@_register_command("load-csv", "source", "csv_path", "warehouse", "--rename")
def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one raw table from CSV files, matching each file's columns by header name."""
    warehouse = Warehouse(spark, args.warehouse)
    load.load_source(args.source, args.csv_path, warehouse, dict(args.rename))


@_register_command("split", "csv_folder", "export")
def _split(spark: SparkSession, args: Namespace) -> None:
    """Split untrusted CSV files into the csv_records table, the input to `load` and `merge`."""
    load.store_export(args.csv_folder, Warehouse(spark, args.export))


@_register_command("load", "export", "warehouse")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load exported CSV records into raw tables and quarantine invalid records."""
    warehouse = Warehouse(spark, args.warehouse)
    load.load_records(RawData(spark, args.export).csv_records, warehouse)
    load.summarize_load(warehouse.read(load.LEDGER)).show()


@_register_command("seed", "csv_file", "warehouse")
def _seed(spark: SparkSession, args: Namespace) -> int:
    """Load the category lookup. Fails on duplicate keys or missing labels."""
    lookup_df = load.load_seed(args.csv_file, Warehouse(spark, args.warehouse))
    invalid_df = load.validate_seed(lookup_df).filter("NOT valid")
    if invalid_df.isEmpty():
        return 0
    invalid_df.show(truncate=False)
    return CHECKS_FAILED


@_register_command("merge", "export", "data", "project")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental export into the raw tables and refresh the marts."""
    refresh.apply_export(
        RawData(spark, args.export), RawData(spark, args.data), args.project
    )
    merge.summarize_merge(refresh.Project(spark, args.project).raw).show()


@_register_command("build", "data", "warehouse", "--catalog", "--marts")
def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and validate all or selected marts. Check failures are recorded but non-blocking."""
    raw = (CatalogData if args.catalog else RawData)(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    _log_outcome(build.build_star_schema(raw, warehouse, args.marts))
    build.control_totals(warehouse, args.marts).show(truncate=False)


@_register_command("strict-build", "data", "warehouse", "--catalog")
def _strict_build(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the marts, skipping those downstream of a table that failed a check."""
    raw = (CatalogData if args.catalog else RawData)(spark, args.data)
    outcome = build.strict_build(raw, Warehouse(spark, args.warehouse))
    build.table_statuses(spark, outcome).show(truncate=False)
    return _get_exit_code(outcome)


@_register_command("clean-build", "data", "project", "--catalog")
def _clean_build(spark: SparkSession, args: Namespace) -> int:
    """Quarantine source rows that would fail a check and build the marts from the rest."""
    job = CleanBuild(
        (CatalogData if args.catalog else RawData)(spark, args.data), args.project
    )
    outcome = job.run()
    job.summary().show(truncate=False)
    return _get_exit_code(outcome)


@_register_command("check", "warehouse", "--rules", "--keep-violations")
def _check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on the stored marts. Fails if any check fails."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = load_rules(args.rules) if args.rules else RULES
    outcome = run_checks(warehouse.read, warehouse, rules)
    if args.keep_violations:
        store_violations(warehouse.read, warehouse, rules)
    return _get_exit_code(outcome)


@_register_command("reconcile", "warehouse")
def _reconcile(spark: SparkSession, args: Namespace) -> int:
    """Reconcile totals in the stored marts against their detail rows. Fails on any mismatch."""
    balances_df = materialize_small(
        reconcile_marts(Warehouse(spark, args.warehouse).read)
    )
    balances_df.show(truncate=False)
    return 0 if balances_df.filter("NOT balanced").isEmpty() else CHECKS_FAILED


@_register_command("export", "warehouse", "snapshots", "--marts")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export stored marts as compressed Parquet snapshots."""
    marts = Warehouse(spark, args.warehouse)
    snapshots = Warehouse(spark, args.snapshots)
    serving.export_snapshots(marts.read, snapshots, args.marts)
    serving.describe_snapshots(snapshots, args.marts).show(truncate=False)


@_register_command("inspect", "snapshots", "--output", "--rows")
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Profile the columns, rows and nulls in a folder of snapshots written by any tool."""
    _write_or_show(serving.import_snapshots(spark, args.snapshots), args)


@_register_command("publish", "warehouse", "database", "--marts")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy stored marts into a relational database."""
    database = Database.from_file(args.database)
    serving.publish_marts(Warehouse(spark, args.warehouse).read, database, args.marts)


@_register_command("expose", "warehouse", "namespace", "--marts")
def _expose(spark: SparkSession, args: Namespace) -> None:
    """Register stored marts as views in the Spark catalog."""
    serving.expose_marts(Warehouse(spark, args.warehouse), args.namespace, args.marts)


@_register_command("dashboards", "reports", "--snapshots", "--database")
def _dashboards(spark: SparkSession, args: Namespace) -> None:
    """Refresh the tables for the executive and delivery dashboards."""
    source = _create_mart_source(spark, args)
    dashboards.refresh_dashboards(source.load_mart, Warehouse(spark, args.reports))


@_register_command(
    "sql", "statement", "--snapshots", "--database", "--output", "--rows"
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the marts. With --database, it runs there, in that database's dialect."""
    _write_or_show(_create_mart_source(spark, args).sql(args.statement), args)


@_register_command("changes", "data", "warehouse")
def _changes(spark: SparkSession, args: Namespace) -> None:
    """Apply order changes to the stored orders, order facts and status history."""
    raw = RawData(spark, args.data)
    apply_feed(raw.order_changes, raw, Warehouse(spark, args.warehouse))


@_register_command(
    "stream", "stream", "data", "warehouse", "--every", "--output", "--rows"
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query, resuming from its last checkpoint."""
    raw = RawData(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(run_stream(args.stream, raw, warehouse, args.every), args)


@_register_command("train", "model", "data", "model_folder", "day")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model on data before a cutoff date, and evaluate it on the rest."""
    holdout_df = train_model(
        args.model, RawData(spark, args.data), args.day, args.model_folder
    )
    for metric, value in MODELS[args.model].evaluate(holdout_df).items():
        print(f"{metric}: {round(value, 4)}")


@_register_command(
    "score", "model", "data", "model_folder", "day", "--output", "--rows"
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score data on or after a cutoff date with a saved model."""
    raw = RawData(spark, args.data)
    _write_or_show(score_with_model(args.model, raw, args.day, args.model_folder), args)


@_register_command("recommend", "data", "warehouse", "day")
def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Store ten product recommendations per customer, based on purchases before a cutoff date."""
    product_recommendations(spark, args.data, args.day, args.warehouse)


@_register_command("forecast", "data", "warehouse", "day")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Store a four-week forecast of daily units per category group, starting on a given date."""
    demand_forecast(spark, args.data, args.day, args.warehouse)


@_register_command("show", "warehouse", "table", "--output", "--rows")
def _show(spark: SparkSession, args: Namespace) -> None:
    """Show the current rows of a stored table, or copy them to plain Parquet."""
    _write_or_show(Warehouse(spark, args.warehouse).read(args.table), args)


@_register_command("obsolete", "warehouse")
def _list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders and commit files of old table versions, for a cleanup job."""
    for table in Warehouse(spark, args.warehouse).tables():
        for path in table.obsolete_folders() + table.obsolete_commits():
            print(path)


@_register_command("query", "query", "data", "--output", "--rows")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(QUERIES[args.query](spark, args.data), args)


def _create_mart_source(spark: SparkSession, args: Namespace) -> serving.MartSource:
    database = Database.from_file(args.database) if args.database else None
    return serving.MartSource(spark, args.snapshots, database)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _log_outcome(outcome: Outcome) -> None:
    for table, column, check, failure_count, *_ in sorted(outcome.failures):
        log.warning("%s.%s fails %s: %d", table, column, check, failure_count)
    for table in sorted(outcome.skipped):
        log.warning("%s was not rebuilt, as a table that it rests on failed", table)


def _get_exit_code(outcome: Outcome) -> int:
    _log_outcome(outcome)
    return CHECKS_FAILED if outcome.failed else 0
