"""Resolve which accounts and clouds a report covers.

Collection failures are treated as data: a failed request excludes its account or cloud from the
scope, so that a partially listed cloud is never mistaken for an empty one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.resources import (
    UNKNOWN,
    classify_provider,
    is_true,
    get_link_href,
    url_host,
)
from fleetgauge.operators.joins import lookup
from fleetgauge.sources.schemas import CLOUD_KEY

# The failed stage recorded when an account's login fails.
SESSION_STAGE = "session"

# Collection stages that must succeed for a cloud's instances to be reported.
INSTANCE_STAGES = ("instances", "instance_types")


def explode_request_accounts(requests: DataFrame) -> DataFrame:
    """Explode the comma-separated ``accounts`` into one row per request and distinct account.

    ``role`` is ``parent`` if a request specifies a single account and an organization (non-zero
    ``org_id``), and ``listed`` otherwise.
    """
    ids = F.transform(
        F.split("accounts", ","), lambda part: F.trim(part).try_cast("long")
    )
    parsed_requests = requests.withColumn("ids", F.array_distinct(F.array_compact(ids)))
    is_parent = (F.size("ids") == 1) & (F.col("org_id") != 0)
    role = F.when(is_parent, "parent").otherwise("listed")
    return parsed_requests.select(
        "request_id", "org_id", role.alias("role"), F.explode("ids").alias("account_id")
    )


def get_child_accounts(parents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the other accounts in each parent's organization, with their endpoint hosts."""
    parent_keys = parents.select(
        "request_id", "org_id", F.col("account_id").alias("parent_id")
    )
    org_accounts = lookup(accounts, parent_keys, ["org_id"], "inner")
    return org_accounts.filter(F.col("account_id") != F.col("parent_id")).select(
        "request_id",
        "org_id",
        F.lit("child").alias("role"),
        "account_id",
        url_host("account_url").alias("endpoint"),
    )


def add_child_accounts(requested_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Append each parent's child accounts to the output of :func:`explode_request_accounts`."""
    children = get_child_accounts(
        requested_accounts.filter(F.col("role") == "parent"), accounts
    )
    return requested_accounts.unionByName(children, allowMissingColumns=True)


def filter_login_accounts(accounts: DataFrame) -> DataFrame:
    """Exclude accounts whose login failed."""
    return accounts.filter(~F.col("failed_stage").eqNullSafe(SESSION_STAGE))


def resolve_account_scope(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve requests (``request_id``, ``accounts``, ``org_id``) to accounts with a valid login.

    Children are discovered through their parent, so a failed parent login yields no rows.
    """
    accounts = filter_login_accounts(accounts)
    requested_accounts = lookup(
        explode_request_accounts(requests), accounts, ["account_id"], "left_semi"
    )
    return add_child_accounts(requested_accounts, accounts)


def filter_reachable_accounts(accounts: DataFrame) -> DataFrame:
    """Keep accounts with no account-level collection failure."""
    return accounts.filter(F.col("failed_stage").isNull())


def get_reachable_clouds(accounts: DataFrame, clouds: DataFrame) -> DataFrame:
    """Return the clouds of reachable accounts, with the leading columns of every account report."""
    return lookup(
        clouds, filter_reachable_accounts(accounts), ["account_id"], "inner"
    ).select(
        *CLOUD_KEY,
        "org_id",
        F.coalesce("account_name", F.lit(UNKNOWN)).alias("account_name"),
        F.col("tenant_uid").alias("cloud_account_id"),
        F.col("display_name").alias("cloud"),
        classify_provider("display_name").alias("provider"),
    )


def stage_failed(stage: str) -> Column:
    """Check whether the given collection stage failed for a cloud."""
    return is_true(F.array_contains("failed_stages", stage))


def supports_resource(rel: str) -> Column:
    """Check whether a cloud links to the given resource type."""
    return get_link_href(rel).isNotNull()


def get_instance_clouds(accounts: DataFrame, clouds: DataFrame) -> DataFrame:
    """Return reachable clouds whose instances and instance types were listed successfully."""
    for stage in INSTANCE_STAGES:
        clouds = clouds.filter(~stage_failed(stage))
    return get_reachable_clouds(accounts, clouds)


def get_volume_clouds(accounts: DataFrame, clouds: DataFrame) -> DataFrame:
    """Return reachable clouds that support volumes and whose volumes were listed successfully."""
    return get_reachable_clouds(
        accounts, clouds.filter(supports_resource("volumes") & ~stage_failed("volumes"))
    )


def get_snapshot_clouds(accounts: DataFrame, clouds: DataFrame) -> DataFrame:
    """Return the clouds from :func:`get_volume_clouds` that also support snapshots."""
    return get_volume_clouds(
        accounts, clouds.filter(supports_resource("volume_snapshots"))
    )


def attach_cloud(resources: DataFrame, clouds: DataFrame) -> DataFrame:
    """Inner-join resources to ``clouds``, adding the cloud columns."""
    return lookup(resources, clouds, CLOUD_KEY, "inner")
