"""Run a taxi-trip job. Every job that writes can be started again after a stop."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cabstand.analytics import queries as analytics_queries
from cabstand.errors import ConstraintViolation, RefusedInput
from cabstand.models import queries as model_queries
from cabstand.models.demand import forecast_week
from cabstand.models.store import ModelStore
from cabstand.models.trips import CancellationModel, DurationModel, FareModel
from cabstand.operators.frames import create_literal_df
from cabstand.plans import (
    csv_conversion,
    dimensions,
    maintenance,
    star,
    transfers,
    warehouse,
)
from cabstand.plans import queries as plan_queries
from cabstand.plans.end_to_end import Lake
from cabstand.plans.recovery import reprocess_quarantine
from cabstand.plans.sync import sync_files
from cabstand.quality import queries as quality_queries
from cabstand.reports import browse
from cabstand.reports import queries as report_queries
from cabstand.reports.summaries import build_summary_cube
from cabstand.reports.view import star_join
from cabstand.schemas import (
    CORE_TRIP_SCHEMA,
    FACT,
    SOURCE_FILE,
    STAR_SCHEMAS,
    TEXT,
    TIME,
    build_schema,
)
from cabstand.session import build_session
from cabstand.sources.database import Database
from cabstand.sources.dataset import DECLARED_SCHEMAS
from cabstand.sources.objects import list_objects, build_parquet_manifest
from cabstand.sources.text_files import read_numbered_lines, read_zone_lookup_csv
from cabstand.streaming.facts import KeyMonitor, LiveTakings
from cabstand.streaming.loads import StarSchemaLoader, ingest
from cabstand.streaming.runs import (
    process_available_batches,
    read_stream_with_source_file,
)
from cabstand.streaming.zones import BusySpells, ZoneDemand

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]


def get_public_functions(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    """The public functions that the modules define themselves, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = get_public_functions(
    [plan_queries, quality_queries, report_queries, analytics_queries, model_queries]
)
TRIP_MODELS = {
    "duration": DurationModel,
    "fare": FareModel,
    "cancellation": CancellationModel,
}
FORECAST_HISTORY = timedelta(weeks=52)
TRIP_STREAMS = {"demand": ZoneDemand, "spells": BusySpells}
FACT_STREAMS = {"takings": LiveTakings, "keys": KeyMonitor}

ARGUMENTS = {
    "lake": {
        "help": "folder with the landing store, warehouse, star schema and dashboard"
    },
    "folder": {"help": "folder of delivered files"},
    "target": {"help": "folder to write to"},
    "table": {"choices": STAR_SCHEMAS},
    "statement": {"help": "SQL in which the star tables go by their names"},
    "database": {"help": "name of the catalog database"},
    "requests": {
        "help": "Parquet table with id_vendor, id_time, id_zone and id_payment_type"
    },
    "job": {"choices": ["ingest", "star", *TRIP_STREAMS, *FACT_STREAMS]},
    "model": {"choices": ["demand", *TRIP_MODELS]},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "folder that holds each table as <name>.parquet"},
    "url": {"help": "JDBC address"},
    "--source": {
        "required": True,
        "help": "folder of the publisher's monthly Parquet files",
    },
    "--zones": {"required": True, "help": "the publisher's zone CSV"},
    "--months": {
        "choices": ["missing", "all", "latest", "backfill"],
        "default": "missing",
    },
    "--file": {"required": True, "help": "name of a monthly file"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "date of the run; by default now",
    },
    "--cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day not to learn",
    },
    "--store": {"help": "load this folder tree instead of the lake's landing store"},
    "--tolerant": {"action": "store_true", "help": "skip and report unreadable files"},
    "--strict": {"action": "store_true", "help": "end in error if any rule is broken"},
    "--allow-null": {
        "action": "store_true",
        "help": "let facts lose their payment type",
    },
    "--properties": {"type": Path, "help": "JSON file of connection properties"},
    "--rows": {"type": int, "default": browse.DEFAULT_PREVIEW_ROWS},
    "--files-per-batch": {"type": int},
}
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(*arguments: str) -> Callable[[Handler], Handler]:
    """Offer a function as the subcommand of its name, with the named `ARGUMENTS`."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, arguments)
        return handler

    return register


def _load_zone_lookup(spark: SparkSession, args: Arguments) -> DataFrame:
    lookup = read_zone_lookup_csv(spark, args.zones)
    dimensions.validate_zones(lookup)
    return lookup


def _get_database(spark: SparkSession, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties)


@command("lake", "--source", "--zones")
def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Take new monthly files through landing, warehouse, star schema and checks."""
    return Lake(spark, args.lake).run(args.source, _load_zone_lookup(spark, args))


@command("lake", "--source", "--months", "--as-of")
def land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land the missing files, all files, the latest month or the year so far."""
    store = Lake(spark, args.lake).landing
    outcomes = transfers.ingest_folder(args.source, store, args.months, args.as_of)
    return transfers.describe_landing(store, outcomes).drop("columns")


@command("lake", "--source", "--file")
def land_file(spark: SparkSession, args: Arguments) -> None:
    """Land one file, replacing any earlier edition of it."""
    transfers.ingest_file(args.source, Lake(spark, args.lake).landing, args.file)


@command("lake", "--store", "--tolerant")
def load_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the landed files that the warehouse lacks, and list those that were republished."""
    lake = Lake(spark, args.lake)
    store = args.store or lake.landing.path
    report = warehouse.load_warehouse(store, lake.warehouse, args.tolerant)
    return warehouse.load_status(lake.warehouse, report)


@command("lake", "--zones", "--strict")
def load_star(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the warehouse files that the star schema lacks, or holds in an older edition."""
    lake = Lake(spark, args.lake)
    lake.load_star(_load_zone_lookup(spark, args), args.strict)
    return browse.row_counts(lake.star.read())


@command("lake", "--source", "--zones", "--file")
def reissue(spark: SparkSession, args: Arguments) -> None:
    """Replace one month in the landing store, the warehouse and the star schema."""
    Lake(spark, args.lake).reissue(
        args.source, _load_zone_lookup(spark, args), args.file
    )


@command("lake", "--zones")
def sync(spark: SparkSession, args: Arguments) -> DataFrame:
    """Carry every new or republished landed file through to the warehouse and the star schema."""
    lake = Lake(spark, args.lake)
    actions = sync_files(
        lake.landing.path, lake.warehouse, lake.star, _load_zone_lookup(spark, args)
    )
    return create_literal_df(
        spark, sorted(actions.items()), build_schema(source_file=TEXT, action=TEXT)
    )


@command("lake", "--zones")
def recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the zone file's new zones, then move quarantined trips that now pass into the facts."""
    store = Lake(spark, args.lake).star
    before = store.read()
    star.prepare_star(store, _load_zone_lookup(spark, args))
    reprocess_quarantine(store)
    return star.growth(before, store.read())


@command("lake")
def reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare each warehouse file's rows with its facts and rejects."""
    lake = Lake(spark, args.lake)
    return star.reconcile(lake.star, lake.warehouse.read())


@command("lake", "--strict")
def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run and store the daily quality checks."""
    report = Lake(spark, args.lake).check()
    if args.strict and (failed := report.filter("outcome = 'fail'").count()):
        raise ConstraintViolation("star schema", {"failed_checks": failed})
    return report


@command("lake")
def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the dashboard's stored view and figures."""
    lake = Lake(spark, args.lake)
    lake.dashboard.refresh(lake.star.read())
    return lake.dashboard.headline.read()


@command("lake")
def summarize(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the stored takings by year, borough, vendor and payment method."""
    lake = Lake(spark, args.lake)
    return lake.summary.replace(build_summary_cube(star_join(lake.star.read())))


@command("lake", "--zones")
def clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the cleaned copy of the warehouse and account for the rows left out."""
    lake = Lake(spark, args.lake)
    lake.cleaned.write(lake.warehouse.read(), _load_zone_lookup(spark, args))
    return lake.cleaned.account()


@command("lake", "model", "target", "--cutoff")
def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and store a model on the warehouse's earlier trips; report its error on later ones."""
    trips = Lake(spark, args.lake).warehouse.read()
    store = ModelStore(spark, args.target)
    if args.model in TRIP_MODELS:
        TRIP_MODELS[args.model](store).backtest(trips, args.cutoff)
    else:
        forecast_week(trips, store, args.cutoff - FORECAST_HISTORY, args.cutoff)
    return store.evaluation.read()


@command("lake", "database")
def register(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create or update the star schema's tables in the Spark catalog."""
    Lake(spark, args.lake).star.register(args.database)
    return star.describe_database(spark, args.database)


@command("lake", "table", "--rows")
def preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show some rows of a star table, with its size."""
    return browse.preview(Lake(spark, args.lake).star.read(), args.table, args.rows)


@command("lake", "statement")
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer SQL text over the star tables."""
    return browse.run_sql(spark, Lake(spark, args.lake).star.read(), args.statement)


@command("lake", "requests", "--allow-null")
def remove_members(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove dimension members: payment types are cleared, the others take their facts along."""
    store = Lake(spark, args.lake).star
    requests = spark.read.schema(DECLARED_SCHEMAS["dimension_deletes"]).parquet(
        args.requests
    )
    before = store.read()
    maintenance.delete_members(store, requests, args.allow_null)
    return star.growth(before, store.read())


@command("lake")
def repair_times(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give every key of the time dimension one true row."""
    store = Lake(spark, args.lake).star
    return maintenance.repair_time_dimension(store.read()[TIME], store)


@command("lake")
def prune_times(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove the seconds that no fact uses from the time dimension."""
    store = Lake(spark, args.lake).star
    return maintenance.prune_time_dimension(
        store.read()[TIME], store.facts.read(), store
    )


@command("lake")
def superseded(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the replaced folders that a retention rule may remove."""
    folders = [(folder,) for folder in Lake(spark, args.lake).superseded()]
    return create_literal_df(spark, folders, build_schema(folder=TEXT))


@command("lake", "url", "--properties")
def export_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Append the warehouse's trips to the table `warehouse` of a relational database."""
    _get_database(spark, args).append(
        Lake(spark, args.lake).warehouse.read(), warehouse.DATABASE_TABLE
    )


@command("lake", "url", "--zones", "--properties")
def import_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the star schema from the table `warehouse` of a relational database."""
    store = Lake(spark, args.lake).star
    star.load_from_database(
        store, _get_database(spark, args), _load_zone_lookup(spark, args)
    )
    return browse.row_counts(store.read())


@command("folder")
def manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a folder tree's Parquet objects and the months they stand for."""
    return build_parquet_manifest(list_objects(spark, args.folder))


@command("folder", "target")
def convert_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert a delivery of CSV trip files to Parquet, setting broken lines aside."""
    trips = csv_conversion.convert_csv_to_parquet(
        read_numbered_lines(spark, args.folder), args.target
    )
    return trips.groupBy(SOURCE_FILE).count()


@command("lake", "job", "folder", "--files-per-batch")
def stream(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Take in the trip or fact files that have arrived in a folder since the last run."""
    store = Lake(spark, args.lake).star
    home = f"{args.lake}/streams/{args.job}"
    result = f"{home}/result"
    checkpoint = f"{home}/checkpoint"
    if args.job == "ingest":
        taken = ingest(args.folder, Lake(spark, args.lake).warehouse, checkpoint)
        log.info("took in %d files", len(taken))
        return None
    if args.job in FACT_STREAMS:
        job = FACT_STREAMS[args.job](spark, result, store.read())
        schema = STAR_SCHEMAS[FACT]
    elif args.job in TRIP_STREAMS:
        job = TRIP_STREAMS[args.job](spark, result)
        schema = CORE_TRIP_SCHEMA
    else:
        job = StarSchemaLoader(store)
        schema = CORE_TRIP_SCHEMA
    arrivals = read_stream_with_source_file(
        spark, args.folder, schema, args.files_per_batch
    )
    process_available_batches(arrivals, checkpoint, job.absorb)
    return job.read()


@command("query", "data_dir")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named report, audit, analysis or model on a dataset folder."""
    return QUERIES[args.query](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="cabstand", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; by default as spark-submit says"
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows of the result to print"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subcommand.set_defaults(handler=handler)
        for argument in arguments:
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its input was refused."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(args.master), args)
    except RefusedInput as refusal:
        log.error("%s", refusal)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
