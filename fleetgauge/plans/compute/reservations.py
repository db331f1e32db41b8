"""Reserved capacity planning based on sustained concurrent usage per instance type."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.resources import null_if_empty
from fleetgauge.functions.times import HOUR, to_micros
from fleetgauge.operators.groups import OrderedGroups, apply_per_group
from fleetgauge.operators.instances import attach_instance_type
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.occupancy import compute_concurrency_durations
from fleetgauge.operators.scope import attach_cloud, get_reachable_clouds
from fleetgauge.parameters import Instant, ParameterError, TimeRange
from fleetgauge.plans.compute.usage import get_running_intervals
from fleetgauge.runtime import materialize
from fleetgauge.sinks.reports import Field, ReportFolder
from fleetgauge.sources.schemas import CLOUD_KEY, RESOURCE_KEY
from fleetgauge.sources.tables import Tables

POOL_KEY = ("parent_id", "cloud_href", "instance_type")

PLAN_LAYOUT = (
    Field("Parent_Account_ID", "parent_id"),
    Field("Cloud_Href", "cloud_href"),
    Field("Instance_Type", "instance_type"),
    Field("Peak", "peak"),
    Field("Reserve", "reserve"),
    Field("Hours", "hours"),
    Field("Covered_Hours", "covered_hours"),
)


def get_pool_intervals(tables: Tables, period: TimeRange) -> DataFrame:
    """Return running intervals per ``machine`` in reachable clouds, each with its pool key."""
    org_accounts = tables.accounts.filter(F.col("org_id") != 0)
    parent_accounts = org_accounts.groupBy("org_id").agg(
        F.min("account_id").alias("parent_id")
    )
    clouds = lookup(
        get_reachable_clouds(tables.accounts, tables.clouds),
        parent_accounts,
        ["org_id"],
    )
    clouds = clouds.select(
        *CLOUD_KEY, F.coalesce("parent_id", "account_id").alias("parent_id")
    )
    intervals = get_running_intervals(tables.instances, period, "resource_uid").filter(
        "started < ended"
    )
    with_type = attach_cloud(
        attach_instance_type(intervals, tables.cloud_catalog, "name"), clouds
    )
    uid = F.lower(null_if_empty("resource_uid"))
    machine_key = F.struct(
        uid.alias("uid"), F.when(uid.isNull(), F.struct(*RESOURCE_KEY)).alias("own")
    )
    return (
        with_type.withColumn("instance_type", F.col("type.name"))
        .filter(F.col("instance_type") != "")
        .select(*POOL_KEY, machine_key.alias("machine"), "started", "ended")
    )


def reservations(concurrency: DataFrame, required_micros: int) -> DataFrame:
    """Return each pool's highest concurrency reached for at least ``required_micros`` in total."""

    def sum_hours(condition: Column, machine_count: Column | int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(condition, F.col("span") / to_micros(HOUR) * machine_count))
        )

    def build_plan(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        level = F.col("level")
        meets_threshold = F.col("time_reached") >= required_micros
        cumulative_durations = groups.running_sum(
            df, [-level], F.col("span"), "time_reached"
        )
        reserved_count = F.zeroifnull(F.max(F.when(meets_threshold, level)))
        return cumulative_durations.groupBy(*POOL_KEY).agg(
            F.max(level).alias("peak"),
            reserved_count.alias("reserve"),
            sum_hours(F.lit(True), level).alias("hours"),
            (
                sum_hours(meets_threshold, level)
                + reserved_count * sum_hours(~meets_threshold, 1)
            ).alias("covered_hours"),
        )

    return apply_per_group(materialize(concurrency), POOL_KEY, build_plan)


def reserved_capacity_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
    required_percent: float = 70,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend how many machines to reserve per organization, cloud and instance type.

    The recommendation is the highest concurrency reached for a total of at least
    ``required_percent`` of the period. ``covered_hours`` is the running time those reservations
    would have covered. An organization is identified by its lowest account ID, and an account with
    no organization is its own parent. Instances with the same provider ID count as one machine
    visible to several accounts. The report is written even if the plan is empty.
    """
    if not 0 < required_percent <= 100:
        raise ParameterError(f"the required percentage cannot be {required_percent}")
    reports = ReportFolder(spark, output_dir, report_name)
    period = TimeRange.between(start, end)
    required_micros = math.ceil(
        Fraction(str(required_percent)) / 100 * to_micros(period.end - period.start)
    )
    concurrency = compute_concurrency_durations(
        get_pool_intervals(Tables(spark, data_dir), period), POOL_KEY, "machine"
    )
    plan = materialize(reservations(concurrency, required_micros))
    reports.write(plan, "reserved_capacity_plan", PLAN_LAYOUT)
    return plan
