"""End-to-end pipeline from monthly source files to dashboard metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans import landing, sync, transfers, warehouse
from cabstand.quality.checks import run_suites
from cabstand.quality.cleaning import CleanedTrips
from cabstand.quality.suites import STAR_SUITES
from cabstand.reports.dashboard import Dashboard, revenue_by_vendor_and_payment
from cabstand.reports.view import build_trip_view
from cabstand.sources.star_store import StarStore
from cabstand.sources.tables import SlicedTable, Table

log = logging.getLogger(__name__)


class Lake:
    """Storage layers under one root. Each stage reads only the previous stage's stored output."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing = SlicedTable(spark, f"{root}/landing")
        self.warehouse = SlicedTable(spark, f"{root}/warehouse")
        self.star = StarStore(spark, f"{root}/star")
        self.quality_report = Table(spark, f"{root}/quality_report")
        self.dashboard = Dashboard(spark, f"{root}/dashboard")
        self.summary = Table(spark, f"{root}/summary")
        self.cleaned = CleanedTrips(spark, f"{root}/cleaned")

    def land(self, source: DataFrame | str) -> None:
        """Ingest files not yet landed, from a folder or a DataFrame with a `source_file` column."""
        if isinstance(source, str):
            transfers.ingest_folder(source, self.landing, "missing")
        else:
            landing.land_missing(source, self.landing, recount=False)

    def load_warehouse(self) -> warehouse.LoadReport:
        """Load new and republished files into the warehouse."""
        return warehouse.load_warehouse(self.landing.path, self.warehouse, reload=True)

    def load_star(self, zone_lookup: DataFrame, strict: bool = False) -> dict[str, str]:
        """Incrementally load the star schema, reading only new and replaced warehouse files."""
        return sync.sync_star(self.warehouse, self.star, zone_lookup, strict)

    def reissue(self, folder: str, zone_lookup: DataFrame, file_name: str) -> None:
        """Load a new version of one file into the landing layer, warehouse and star schema."""
        transfers.ingest_file(folder, self.landing, file_name)
        warehouse.load_warehouse(self.landing.path, self.warehouse, reload=[file_name])
        self.load_star(zone_lookup)

    def check(self) -> DataFrame:
        """Run data quality checks and store the report. Failures are logged and non-blocking."""
        report = self.quality_report.replace(run_suites(self.star.read(), STAR_SUITES))
        for table, check, column, metric, _ in report.filter(
            "outcome = 'fail'"
        ).collect():
            log.warning(
                "failed check on %s: %s(%s) is %s", table, check, column, metric
            )
        return report

    def report(self) -> DataFrame:
        """Return revenue by vendor and payment method from the stored star schema."""
        return revenue_by_vendor_and_payment(build_trip_view(self.star.read()))

    def superseded(self) -> list[str]:
        """List stale folders left by overwrites, which new readers no longer use."""
        tables = [
            self.landing,
            self.warehouse,
            self.cleaned.table,
            self.star.still_rejected,
        ]
        tables += [
            *self.star.tables.values(),
            self.star.quarantine,
            self.star.invalid_times,
        ]
        tables += [self.quality_report, self.summary, *self.dashboard.tables()]
        return sorted(folder for table in tables for folder in table.superseded())

    def run(self, source: DataFrame | str, zone_lookup: DataFrame) -> DataFrame:
        """Run every stage. Stages skip completed work, so reruns are idempotent."""
        self.land(source)
        self.load_warehouse()
        self.load_star(zone_lookup)
        self.check()
        return self.report()
