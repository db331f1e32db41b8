"""Generate inventory reports for multiple organizations in a single run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.scope import resolve_account_scope
from fleetgauge.parameters import Instant, parse_instant
from fleetgauge.plans.compute.inventory import INVENTORY_LAYOUT, build_vm_inventory
from fleetgauge.runtime import materialize
from fleetgauge.sinks.reports import ReportFolder
from fleetgauge.sinks.requests import REQUEST_LAYOUT, RequestRun
from fleetgauge.sources.csv import scan_csv_by_header
from fleetgauge.sources.tables import Tables


def build_organization_requests(accounts: DataFrame) -> DataFrame:
    """Build one request per organization, keyed by its ID, with the lowest account ID as parent."""
    return (
        accounts.filter(F.col("org_id") != 0)
        .groupBy("org_id")
        .agg(F.min("account_id").cast("string").alias("accounts"))
        .withColumn("request_id", F.col("org_id").cast("string"))
    )


def scan_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct requests from a CSV file with the :data:`REQUEST_LAYOUT` headers."""
    raw_requests = scan_csv_by_header(
        spark, path, {f.header: f.column for f in REQUEST_LAYOUT}
    )
    return raw_requests.withColumn(
        "org_id", F.col("org_id").try_cast("long")
    ).distinct()


def organization_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    requests_csv: str | None = None,
    run_time: Instant = defaults.RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one inventory report per organization and return instance counts per in-scope account.

    All organizations are included by default. Pass ``requests_csv`` to specify the reports, each
    for a list of accounts or for a parent and its organization. Requests that resolve to no
    accounts fail without blocking the others, and their previous reports are removed. Each
    request's status is recorded with ``run_time``, and the list of failed requests can be passed as
    ``requests_csv`` to retry them. Reports that are not requested are left unchanged.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    tables = Tables(spark, data_dir)
    if requests_csv:
        # Materialize first: the input may be the failed-requests file that this run overwrites.
        requests = materialize(scan_requests(spark, requests_csv))
    else:
        requests = build_organization_requests(tables.accounts)
    run = RequestRun(reports, "requests", requests, parse_instant(run_time))
    scope = materialize(resolve_account_scope(requests, tables.accounts))
    scope_keys = ["request_id", "account_id"]
    inventory = materialize(
        lookup(
            build_vm_inventory(tables),
            scope.select(*scope_keys),
            ["account_id"],
            "inner",
        )
    )
    run.export(inventory, "vm_inventories", INVENTORY_LAYOUT)
    run.finish(scope.select("request_id").distinct(), inventory)
    return scope.join(
        inventory.groupBy(*scope_keys).count(), scope_keys, "left"
    ).select(
        "account_id",
        "org_id",
        "role",
        "endpoint",
        F.zeroifnull("count").alias("instances"),
    )
