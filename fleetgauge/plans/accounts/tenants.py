"""Accounts that share a provider tenant and therefore list the same resources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.resources import classify_provider
from fleetgauge.operators.current import get_current_resources
from fleetgauge.operators.graphs import connected_components
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.scope import attach_cloud
from fleetgauge.sources.schemas import CLOUD_KEY
from fleetgauge.sources.tables import Tables


def get_clouds_with_tenant(clouds: DataFrame) -> DataFrame:
    """Return clouds that have a tenant, with their ``provider`` and lowercased ``tenant_uid``."""
    return clouds.filter(F.col("tenant_uid") != "").select(
        *CLOUD_KEY,
        classify_provider("display_name").alias("provider"),
        F.lower("tenant_uid").alias("tenant_uid"),
    )


def double_listed_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instances and volumes listed by multiple accounts, which reports would double-count."""
    tables = Tables(spark, data_dir)
    resources = get_current_resources(tables, "cloud_href", "resource_uid").filter(
        F.col("kind").isin("instance", "volume") & (F.col("resource_uid") != "")
    )
    return (
        attach_cloud(resources, get_clouds_with_tenant(tables.clouds))
        .groupBy(
            "kind",
            "cloud_href",
            "tenant_uid",
            F.lower("resource_uid").alias("resource_uid"),
        )
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.min("account_id").alias("first_account"),
        )
        .filter(F.col("accounts") > 1)
    )


def tenant_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are directly or transitively connected by shared tenants."""
    tables = Tables(spark, data_dir)
    accounts = tables.accounts
    tenant_key = ["provider", "tenant_uid"]
    tenant_accounts = lookup(
        get_clouds_with_tenant(tables.clouds), accounts, ["account_id"], "left_semi"
    )
    # Link each account to its tenant's minimum account ID to avoid generating all pairwise edges.
    min_accounts = tenant_accounts.groupBy(*tenant_key).agg(
        F.min("account_id").alias("a")
    )
    edges = lookup(tenant_accounts, min_accounts, tenant_key).select(
        "a", F.col("account_id").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "account_id")
    members = accounts.join(components, "account_id", "left").select(
        "account_id", "org_id", F.coalesce("component", "account_id").alias("group_id")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct(F.nullifzero("org_id")).alias("organizations"),
    )
    return lookup(members, groups, ["group_id"]).select("account_id", *groups.columns)
