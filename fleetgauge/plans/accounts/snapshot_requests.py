"""Snapshot reports for multiple organizations and account lists in one run."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.operators.joins import broadcast_if_small, lookup
from fleetgauge.operators.scope import (
    resolve_account_scope,
    explode_request_accounts,
    add_child_accounts,
)
from fleetgauge.parameters import Instant, parse_instant
from fleetgauge.plans.accounts.organizations import (
    build_organization_requests,
    scan_requests,
)
from fleetgauge.plans.storage import reports as storage_reports
from fleetgauge.plans.storage.snapshots import count_snapshots_by_account
from fleetgauge.runtime import run_concurrently, materialize
from fleetgauge.sinks.reports import Field, Layout, ReportFolder
from fleetgauge.sinks.requests import (
    RequestRun,
    open_status_table,
    get_pending_requests,
)
from fleetgauge.sources.tables import Tables

COUNTS_LAYOUT = (
    Field("Account_ID", "account_id"),
    Field("Found", "found"),
    Field("Undated", "undated"),
    Field("Old", "old_count"),
)
_COUNT_COLUMNS = [field.column for field in COUNTS_LAYOUT[1:]]
_MEMBER_KEY = ["request_id", "account_id"]
_RUN_NAME = "snapshot_requests"


def build_requests_for_all_accounts(accounts: DataFrame) -> DataFrame:
    """Build one request per organization, plus request 0 with a row per standalone account."""
    standalone_request = accounts.filter(F.zeroifnull("org_id") == 0).select(
        F.lit("0").alias("request_id"),
        F.col("account_id").cast("string").alias("accounts"),
        F.lit(0).cast("long").alias("org_id"),
    )
    return build_organization_requests(accounts).unionByName(standalone_request)


def _requests(tables: Tables, requests_csv: str | None) -> DataFrame:
    """Load and eagerly materialize the requests, since the run may overwrite their source CSV."""
    if requests_csv:
        return materialize(scan_requests(tables.spark, requests_csv))
    return materialize(build_requests_for_all_accounts(tables.accounts))


def _serve(
    tables: Tables,
    reports: ReportFolder,
    requests: DataFrame,
    cutoff: datetime,
    run_time: datetime,
) -> DataFrame:
    """Write reports and statuses for materialized ``requests``, reading only their accounts."""
    run = RequestRun(reports, _RUN_NAME, requests, run_time)
    accounts = tables.accounts
    resolved_ids = materialize(
        resolve_account_scope(requests, accounts).select("request_id").distinct()
    )
    requested_accounts = explode_request_accounts(
        lookup(requests, resolved_ids, ["request_id"], "left_semi")
    )
    members = materialize(
        add_child_accounts(requested_accounts, accounts).select(_MEMBER_KEY).distinct()
    )
    account_ids = broadcast_if_small(members.select("account_id"), members.count())
    tables = Tables(tables.spark, tables.data_dir, account_ids)

    def export_by_request(title: str, df: DataFrame, layout: Layout) -> DataFrame:
        report_df = materialize(lookup(df, members, ["account_id"], "inner"))
        run.export(report_df, f"{title}_by_request", layout)
        return report_df

    old_snapshots = storage_reports.build_old_snapshots_report(tables, cutoff)
    undated_snapshots = storage_reports.build_undated_snapshots_report(tables)
    write_tasks = [
        partial(
            export_by_request,
            "snapshot_counts",
            count_snapshots_by_account(tables, cutoff),
            COUNTS_LAYOUT,
        ),
        partial(
            export_by_request,
            "old_snapshots",
            old_snapshots,
            storage_reports.OLD_SNAPSHOTS_LAYOUT,
        ),
        partial(
            export_by_request,
            "undated_snapshots",
            undated_snapshots,
            storage_reports.UNDATED_LAYOUT,
        ),
    ]
    counts, exported_snapshots, _ = run_concurrently(tables.spark, write_tasks)
    run.finish(resolved_ids, exported_snapshots)
    return _compute_request_totals(requests, members.join(counts, _MEMBER_KEY, "left"))


def snapshot_requests_run(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    requests_csv: str | None = None,
    cutoff: Instant = defaults.SNAPSHOT_CUTOFF,
    run_time: Instant = defaults.RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write per-request reports of old snapshots, undated snapshots and counts by account.

    Requests use the same format as organization inventory requests and cover every account by
    default. Each request's status is stored with ``run_time``. When a request fails, its previous
    reports are deleted and it stays on the failed list until it succeeds. Pass that list as
    ``requests_csv`` to retry without affecting the reports and statuses of other requests.
    Returns the totals for each request.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    tables = Tables(spark, data_dir)
    cutoff = parse_instant(cutoff)
    run_time = parse_instant(run_time)
    return _serve(tables, reports, _requests(tables, requests_csv), cutoff, run_time)


def snapshot_requests_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    requests_csv: str | None = None,
    cutoff: Instant = defaults.SNAPSHOT_CUTOFF,
    run_time: Instant = defaults.RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Process the snapshot requests still pending for ``run_time`` and return all statuses.

    A request is pending if it is new, failed, interrupted, or last processed for an earlier run
    time. A scheduler can call this until none are pending without reprocessing completed requests.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    tables = Tables(spark, data_dir)
    cutoff = parse_instant(cutoff)
    run_time = parse_instant(run_time)
    status_table = open_status_table(spark, reports, _RUN_NAME)
    pending = materialize(
        get_pending_requests(
            _requests(tables, requests_csv), status_table.read(), run_time
        )
    )
    if not pending.isEmpty():
        _serve(tables, reports, pending, cutoff, run_time)
    return status_table.read().drop("lines")


def _compute_request_totals(requests: DataFrame, member_counts: DataFrame) -> DataFrame:
    """Aggregate member account counts to one row per request. Skipped accounts have null counts."""
    totals = member_counts.groupBy("request_id").agg(
        F.count("found").alias("accounts"),
        F.count_if(F.isnull("found")).alias("skipped"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    request_orgs = requests.groupBy("request_id").agg(F.max("org_id").alias("org_id"))
    return (
        request_orgs.join(totals, "request_id", "left")
        .select(
            "org_id",
            F.isnull("accounts").alias("failed"),
            "accounts",
            "skipped",
            *_COUNT_COLUMNS,
        )
        .fillna(0)
    )
