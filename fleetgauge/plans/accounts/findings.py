"""A recurring waste check that tracks each finding until it is closed."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.times import utc_text
from fleetgauge.operators.agent import CPU_IDLE, cpu_from_idle, instance_statistics
from fleetgauge.operators.current import get_latest_fetch
from fleetgauge.operators.storage import is_unattached
from fleetgauge.parameters import (
    AccountList,
    Instant,
    ParameterError,
    TimeRange,
    normalize_account_list,
    parse_instants,
)
from fleetgauge.plans.account_reports import load_requested_tables
from fleetgauge.runtime import materialize
from fleetgauge.sinks.register import FINDING_KEY, FindingsRegister
from fleetgauge.sinks.reports import Field, ReportFolder
from fleetgauge.sinks.requests import EMPTY, FAILED, WRITTEN, StatusTable
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables

log = logging.getLogger(__name__)

UNATTACHED_VOLUME = "unattached_volume"
IDLE_INSTANCE = "idle_instance"
ALL_ACCOUNTS = "all"

# An instance is idle if its minimum and mean CPU idle percentages exceed these thresholds.
IDLE_THROUGHOUT, IDLE_ON_AVERAGE = 80, 95

FINDINGS_LAYOUT = (
    Field("Run_Time", "run_time", utc_text),
    Field("Kind", "kind"),
    Field("Account_ID", "account_id"),
    Field("Href", "href"),
    Field("Size", "size"),
    Field("CPU_Avg(%)", "cpu_avg"),
)

_STATUS_SCHEMA = (
    "run_time timestamp, accounts string, status string, report string, problem string"
)


def get_waste_observations(tables: Tables, period: TimeRange) -> DataFrame:
    """Return volumes unattached at the end of ``period`` and instances with CPU readings in it.

    ``found`` flags the rows that are waste, and is always true for the volumes.
    """
    fetches = tables.disk_volumes.filter(F.col("fetched_at") < period.end)
    volume_states = fetches.select(
        *RESOURCE_KEY, "fetch_id", "size", is_unattached().alias("found")
    )
    volumes = (
        get_latest_fetch(volume_states)
        .filter("found")
        .withColumn("kind", F.lit(UNATTACHED_VOLUME))
    )
    idle = F.col("idle")
    is_idle = (idle["min"] > IDLE_THROUGHOUT) & (
        F.round(idle["mean"], 6) > IDLE_ON_AVERAGE
    )
    cpu_stats = instance_statistics(
        tables.monitoring_data, period, drop_zero=True, idle=CPU_IDLE
    )
    instances = cpu_stats.filter(idle["count"] > 0).select(
        F.lit(IDLE_INSTANCE).alias("kind"),
        *RESOURCE_KEY,
        is_idle.alias("found"),
        cpu_from_idle(idle["mean"]).alias("cpu_avg"),
    )
    return instances.unionByName(volumes.drop("fetch_id"), allowMissingColumns=True)


class WasteChecks:
    """Maintains the reports, ``statuses`` and ``register`` for checks by run time and accounts."""

    def __init__(self, spark: SparkSession, reports: ReportFolder):
        self._spark, self._reports = spark, reports
        self.register = FindingsRegister(spark, reports.path("waste_register"))
        path = reports.path("status_of_waste_checks")
        self.statuses = StatusTable(
            spark, path, _STATUS_SCHEMA, ["run_time", "accounts"]
        )

    def check(
        self, data_dir: str, period: TimeRange, accounts: str = ALL_ACCOUNTS
    ) -> None:
        """Run the waste check as of the end of ``period``. A failed check closes no findings.

        A :class:`ParameterError`, such as no account having a valid login, is logged rather than
        raised. Any other error is re-raised after the status is recorded.
        """
        digest = hashlib.sha256(accounts.encode()).hexdigest()[:16]
        scope = accounts if len(accounts) <= len(digest) else digest
        run_timestamp = period.end.replace(tzinfo=None).isoformat().replace(":", "")
        title = f"waste_findings/run={run_timestamp}/accounts={scope}"

        def record_status(status: str, error: Exception | None = None) -> None:
            report_path = self._reports.path(title) if status == WRITTEN else None
            required_cols = F.lit(period.end), F.lit(accounts), F.lit(status)
            nullable_cols = (
                F.lit(value and str(value)).cast("string")
                for value in (report_path, error)
            )
            status_df = self._spark.range(1, numPartitions=1).select(
                *required_cols, *nullable_cols
            )
            self.statuses.record(status_df.toDF(*self.statuses.read().columns))

        try:
            account_filter = None if accounts == ALL_ACCOUNTS else accounts
            tables = load_requested_tables(self._spark, data_dir, account_filter, None)
            findings = self._serve(tables, period, title)
        except Exception as error:
            self._reports.withdraw(title, FINDINGS_LAYOUT)
            record_status(FAILED, error)
            if not isinstance(error, ParameterError):
                raise
            log.warning(
                "the check of accounts %s at %s failed: %s", accounts, period.end, error
            )
        else:
            record_status(EMPTY if findings.isEmpty() else WRITTEN)

    def _serve(self, tables: Tables, period: TimeRange, title: str) -> DataFrame:
        observations = materialize(get_waste_observations(tables, period))
        findings = observations.filter("found").withColumn(
            "run_time", F.lit(period.end)
        )
        findings = self._reports.export(findings, title, FINDINGS_LAYOUT)
        self.register.record(period.end, observations, tables.account_ids)
        return findings


def waste_findings_register(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    run_times: Sequence[Instant] = defaults.WEEKLY_RUNS,
    accounts: AccountList | None = None,
    days: int = defaults.LOOKBACK_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Check for unattached volumes and idle instances, and track each finding until it is closed.

    Each run writes its findings under its run time, records its status, and updates the register
    for its accounts. Runs can be repeated or backfilled. Returns the full register: one row per
    finding and streak of consecutive runs. The status is ``open``, ``resolved``, or ``unmeasured``
    if the finding closed only because the instance had no readings in the ``days`` before a run.
    """
    periods = [
        TimeRange.lookback(run_time, days) for run_time in parse_instants(run_times)
    ]
    scope = ALL_ACCOUNTS
    if accounts is not None:
        scope = ",".join(
            map(str, sorted(set(map(int, normalize_account_list(accounts).split(",")))))
        )
    checks = WasteChecks(spark, ReportFolder(spark, output_dir, report_name))
    for period in periods:
        checks.check(data_dir, period, scope)
    status = (
        F.when(F.isnull("closed_at"), "open")
        .when((F.col("kind") == IDLE_INSTANCE) & ~F.col("cleared"), "unmeasured")
        .otherwise("resolved")
    )
    entries = checks.register.read().withColumn("status", status)
    return entries.select(*FINDING_KEY, "opened_at", "closed_at", "runs", "status")
