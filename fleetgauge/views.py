"""Expose the account reports as SQL views for ad hoc queries."""

from pyspark.sql import SparkSession

from fleetgauge import defaults
from fleetgauge.parameters import AccountList, Instant, TimeRange, parse_instant
from fleetgauge.plans.account_reports import load_report_tables
from fleetgauge.plans.compute.inventory import build_vm_inventory
from fleetgauge.plans.compute.utilization import compute_instance_utilization
from fleetgauge.plans.storage.reports import (
    build_old_snapshots_report,
    build_unattached_volumes_report,
)


def register_report_views(
    spark: SparkSession,
    data_dir: str,
    *,
    accounts: AccountList | None = None,
    organization: int | None = None,
    start: Instant = defaults.START,
    end: Instant | None = defaults.END,
    cutoff: Instant = defaults.SNAPSHOT_CUTOFF,
) -> list[str]:
    """Register the reports as temporary views and return their names.

    The views are evaluated lazily, so a query computes only the columns it uses.
    """
    tables = load_report_tables(spark, data_dir, accounts, organization)
    views = {
        "instance_utilization": compute_instance_utilization(
            tables, TimeRange.between(start, end)
        ),
        "vm_inventory": build_vm_inventory(tables),
        "unattached_volumes": build_unattached_volumes_report(tables),
        "old_snapshots": build_old_snapshots_report(tables, parse_instant(cutoff)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
