"""Data quality checks for inventory issues that cause missing rows or placeholders in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.resources import (
    ATTRIBUTES,
    OTHER_PROVIDER,
    classify_provider,
    is_true,
)
from fleetgauge.operators import current
from fleetgauge.operators.joins import lookup, union_with_label, union_all
from fleetgauge.operators.scope import INSTANCE_STAGES, supports_resource, stage_failed
from fleetgauge.runtime import materialize
from fleetgauge.sources.schemas import CLOUD_KEY, RESOURCE_KEY
from fleetgauge.sources.tables import Tables

# Expected target resource kind for each link relation.
LINK_TARGETS = {
    "instance_type": "instance_type",
    "volume_type": "volume_type",
    "placement_group": "placement_group",
    "parent_volume_snapshot": "snapshot",
    "parent_volume": "volume",
}


def skipped_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clouds excluded from reports, with the reason and number of affected resources."""
    tables = Tables(spark, data_dir)
    resource_counts_df = (
        current.get_current_resources(tables, "cloud_href")
        .filter(F.col("kind").isin("instance", "volume"))
        .groupBy(*CLOUD_KEY, "kind")
        .agg(F.count("*").alias("resources"))
    )
    accounts_df = tables.accounts.select(
        "account_id", F.struct("failed_stage").alias("account")
    )
    cloud_skip_reasons = F.struct(
        F.coalesce(*(F.when(stage_failed(s), s) for s in INSTANCE_STAGES)).alias(
            "for_instances"
        ),
        F.when(~supports_resource("volumes"), "no_volumes_link")
        .when(stage_failed("volumes"), "volumes")
        .alias("for_volumes"),
    )
    clouds_df = tables.clouds.select(*CLOUD_KEY, cloud_skip_reasons.alias("cloud"))
    reason = (
        F.when(F.col("account").isNull(), "unknown_account")
        .when(F.col("account.failed_stage").isNotNull(), F.col("account.failed_stage"))
        .when(F.col("cloud").isNull(), "unknown_cloud")
        .when(F.col("kind") == "instance", F.col("cloud.for_instances"))
        .otherwise(F.col("cloud.for_volumes"))
    )
    enriched_df = lookup(
        lookup(resource_counts_df, clouds_df, CLOUD_KEY), accounts_df, ["account_id"]
    )
    return enriched_df.select(
        *CLOUD_KEY, "kind", reason.alias("reason"), "resources"
    ).filter(F.col("reason").isNotNull())


def _extract_links(resources: DataFrame) -> DataFrame:
    link_structs = [
        F.struct(
            F.lit(rel).alias("rel"),
            F.lit(kind).alias("kind"),
            F.col(link_col).alias("target"),
        )
        for rel, kind in LINK_TARGETS.items()
        if (link_col := f"{rel}_link") in resources.columns
    ]
    links_df = resources.select(*CLOUD_KEY, "href", F.inline(F.array(*link_structs)))
    return links_df.filter(F.col("target").isNotNull())


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links with a missing target and flag whether the target exists in another account."""
    tables = Tables(spark, data_dir)
    instances_df = current.get_current_instances(tables.instances)
    disks_by_kind = {
        "volume": current.get_current_volumes(tables.disk_volumes),
        "snapshot": current.get_current_snapshots(tables.volume_snapshots),
    }
    links_df = union_all(map(_extract_links, [instances_df, *disks_by_kind.values()]))
    catalog_df = tables.cloud_catalog.filter(
        ~F.col("kind").isin(*disks_by_kind)
    ).select("kind", *CLOUD_KEY, "href")
    existing_df = catalog_df.unionByName(
        union_with_label(disks_by_kind, "kind", *CLOUD_KEY, "href")
    )
    targets_df = materialize(
        existing_df.select("kind", *CLOUD_KEY, F.lower("href").alias("key")).distinct()
    )
    keyed_links_df = links_df.withColumn("key", F.lower("target"))
    unmatched_df = lookup(keyed_links_df, targets_df, targets_df.columns, "left_anti")
    target_accounts_df = targets_df.groupBy("kind", "key").agg(
        F.min("account_id").alias("first_holder"),
        F.max("account_id").alias("last_holder"),
    )
    account_id = F.col("account_id")
    in_other_account = is_true(
        (F.col("first_holder") != account_id) | (F.col("last_holder") != account_id)
    )
    return lookup(unmatched_df, target_accounts_df, ["kind", "key"]).select(
        *RESOURCE_KEY, "rel", "target", in_other_account.alias("in_other_account")
    )


def provider_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile provider attributes: resource, null and distinct counts, and most frequent value."""
    tables = Tables(spark, data_dir)
    providers_df = tables.clouds.select(
        *CLOUD_KEY, classify_provider("display_name").alias("provider")
    )
    resources_df = current.get_current_resources(tables, "cloud_href", ATTRIBUTES)
    attributes_df = lookup(resources_df, providers_df, CLOUD_KEY).select(
        "kind",
        F.coalesce("provider", F.lit(OTHER_PROVIDER)).alias("provider"),
        F.explode(ATTRIBUTES).alias("attribute", "value"),
    )
    group_keys = ("kind", "provider", "attribute")
    is_null = F.col("value").isNull()
    frequency_sort_key = F.when(~is_null, F.struct(-F.col("count"), "value"))
    return (
        attributes_df.groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("resources"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_values"),
            F.count("value").alias("distinct_values"),
            F.min_by("value", frequency_sort_key).alias("top_value"),
        )
    )
