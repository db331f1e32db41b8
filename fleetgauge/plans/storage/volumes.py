"""Analysis of idle volumes by size, ownership and idle duration."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.resources import equals_ignoring_case, is_true
from fleetgauge.functions.tags import normalize_tags
from fleetgauge.functions.times import DAY, elapsed, parse_timestamp
from fleetgauge.operators import storage
from fleetgauge.operators.current import get_current_instances, get_current_volumes
from fleetgauge.operators.instances import filter_instances_in_scope
from fleetgauge.operators.joins import join_link_target, lookup
from fleetgauge.operators.storage import has_status, total_size
from fleetgauge.parameters import Instant, TimeRange, parse_instant
from fleetgauge.runtime import materialize
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables

UNTAGGED = "(untagged)"


def storage_waste_rollup(
    spark: SparkSession, data_dir: str, *, as_of: Instant = defaults.RUN_DATE
) -> DataFrame:
    """Compare unattached and total storage by provider and age. Subtotals are labeled ``all``."""
    age_in_days = elapsed(
        parse_timestamp("created_at"), F.lit(parse_instant(as_of)), DAY
    )
    age_band = (
        F.when(F.col("age").isNull(), "undated")
        .when(F.col("age") < 90, "under_90d")
        .when(F.col("age") < 365, "under_365d")
        .otherwise("older")
    )
    volumes = storage.get_volumes_in_scope(Tables(spark, data_dir)).withColumn(
        "age", age_in_days
    )
    return (
        volumes.withColumn("age_band", age_band)
        .cube("provider", "age_band")
        .agg(
            F.count("*").alias("volumes"),
            total_size().alias("total_gb"),
            F.count_if("unattached").alias("unattached"),
            total_size(F.col("unattached")).alias("unattached_gb"),
        )
        .fillna("all")
    )


def largest_unattached_volumes(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank each organization's largest unattached volumes, with their share of its idle storage."""
    volumes = materialize(
        storage.get_unattached_in_scope(Tables(spark, data_dir))
        .filter(F.col("size") > 0)
        .select(F.zeroifnull("org_id").alias("org_id"), *RESOURCE_KEY, "name", "size")
    )
    # Spark pushes the limit down to each map task, so no single task sorts an entire organization.
    rank = F.row_number().over(
        Window.partitionBy("org_id").orderBy(F.desc("size"), *RESOURCE_KEY)
    )
    top_volumes = volumes.withColumn("rank", rank).filter(F.col("rank") <= top)
    org_totals = volumes.groupBy("org_id").agg(F.sum("size").alias("total"))
    return top_volumes.join(org_totals, "org_id").select(
        "org_id",
        "rank",
        *RESOURCE_KEY,
        "name",
        "size",
        (F.col("size") / F.col("total")).alias("share"),
    )


def volume_idle_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each unattached volume's current streak of ``available`` fetches began."""
    return find_idle_streaks(Tables(spark, data_dir))


def find_idle_streaks(tables: Tables) -> DataFrame:
    """Return the start and length of the latest idle streak for each in-scope unattached volume."""
    fetches = tables.disk_volumes
    status_summary = fetches.groupBy(*RESOURCE_KEY).agg(
        F.max(F.when(~has_status("available"), F.col("fetch_id"))).alias("last_break"),
        F.bool_or(has_status("in-use")).alias("seen_in_use"),
    )
    volumes = (
        storage.get_unattached_in_scope(tables)
        .select(*RESOURCE_KEY, "size")
        .join(status_summary, [*RESOURCE_KEY])
    )
    available = fetches.filter(has_status("available")).select(
        *RESOURCE_KEY, "fetch_id", "fetched_at"
    )
    streaks = (
        lookup(available.distinct(), volumes, RESOURCE_KEY, "inner")
        .filter(
            F.col("last_break").isNull() | (F.col("fetch_id") > F.col("last_break"))
        )
        .groupBy(*RESOURCE_KEY, "size", "seen_in_use")
        .agg(
            F.min_by("fetched_at", "fetch_id").alias("idle_since"),
            F.count("*").alias("idle_fetches"),
        )
    )
    return streaks.select(
        *RESOURCE_KEY, "size", "idle_since", "idle_fetches", "seen_in_use"
    )


def unattached_volume_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier: Instant = "2024-01-15",
    later: Instant = defaults.RUN_DATE,
) -> DataFrame:
    """Classify unattached volumes as new, resolved or remaining between two dates."""
    period = TimeRange.between(earlier, later)

    def value_as_of(instant: datetime, column: Column | str) -> Column:
        return F.max_by(
            column, F.when(F.col("fetched_at") < instant, F.col("fetch_id"))
        )

    fetches = Tables(spark, data_dir).disk_volumes.filter(
        F.col("fetched_at") < period.end
    )
    states = fetches.groupBy(*RESOURCE_KEY).agg(
        is_true(value_as_of(period.start, storage.is_unattached())).alias("before"),
        is_true(value_as_of(period.end, storage.is_unattached())).alias("after"),
        value_as_of(period.start, "size").alias("size_before"),
        value_as_of(period.end, "size").alias("size_after"),
    )
    was_unattached = F.col("before")
    is_unattached = F.col("after")
    change = (
        F.when(~was_unattached, "new")
        .when(~is_unattached, "resolved")
        .otherwise("remaining")
    )
    return states.filter(was_unattached | is_unattached).select(
        *RESOURCE_KEY, change.alias("change"), "size_before", "size_after"
    )


def stopped_instance_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the storage attached to each stopped instance, which unattached volume reports omit."""
    tables = Tables(spark, data_dir)
    hrefs = F.transform("volume_attachments.volume_href", lambda href: F.lower(href))
    attachments = (
        filter_instances_in_scope(get_current_instances(tables.instances), tables)
        .filter(equals_ignoring_case("state", "stopped"))
        .select(
            *RESOURCE_KEY,
            "cloud_href",
            "name",
            F.explode(F.array_distinct(hrefs)).alias("link"),
        )
    )
    return (
        join_link_target(
            attachments,
            "link",
            get_current_volumes(tables.disk_volumes),
            "volume",
            "size",
        )
        .filter(F.col("volume").isNotNull())
        .select(*RESOURCE_KEY, "name", "volume.size")
        .groupBy(*RESOURCE_KEY, "name")
        .agg(F.count("*").alias("volumes"), total_size().alias("total_gb"))
    )


def unattached_storage_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unattached storage by direct and inherited tags, counting a volume once per tag."""
    volumes = storage.get_unattached_with_tags(Tables(spark, data_dir))
    return (
        volumes.withColumn("tag", F.explode_outer(normalize_tags("tag_names")))
        .groupBy("account_id", F.coalesce("tag", F.lit(UNTAGGED)).alias("tag"))
        .agg(F.count("*").alias("volumes"), total_size().alias("total_gb"))
    )
