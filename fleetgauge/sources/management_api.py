"""Read raw cloud management API responses and transform them into the landed tables.

Each line holds one resource as returned by the API, along with the scope of the request that
fetched it (``account_id``, ``cloud_href``, ``fetch_id``). A resource's href is its ``self`` link.
For repeated fetches, the response or failure with the highest ``fetch_id`` takes precedence.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.resources import (
    ATTRIBUTES,
    classify_provider,
    is_true,
    get_link_href,
)
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.scope import SESSION_STAGE
from fleetgauge.runtime import run_concurrently, materialize
from fleetgauge.sources.landing import LandingReader, get_latest_responses
from fleetgauge.sources.schemas import (
    CLOUD_KEY,
    LINKS,
    RESOURCE_KEY,
    SCHEMAS,
    STRING_MAP,
)

# Tenants are looked up only for accounts that have a cloud from one of these providers.
TENANT_PROVIDERS = ("aws", "azure", "azurerm", "google")

# The source response directories for each table.
_CLOUD_LISTINGS = ("instances", "instance_types", "volumes")
SOURCES = {
    "accounts": ("projects", "account_names", "clouds", "fetch_errors"),
    "clouds": ("clouds", "cloud_accounts", "fetch_errors", *_CLOUD_LISTINGS),
    "cloud_catalog": ("instance_types", "volume_types", "placement_groups"),
    "instances": ("instances", "volume_attachments", "metric_catalog"),
    "disk_volumes": ("volumes",),
    "volume_snapshots": ("snapshots",),
    "resource_tags": ("tags",),
    "monitoring_data": ("metric_data",),
}

# The key columns of a single API request, for each source whose responses persist across loads.
REQUEST_KEYS = {
    "projects": ("id",),
    "fetch_errors": (*CLOUD_KEY, "stage"),
    "placement_groups": (*CLOUD_KEY, "links"),
    "tags": ("account_id", "resource_href"),
    **dict.fromkeys(("account_names", "clouds", "cloud_accounts"), ("account_id",)),
    **dict.fromkeys(("instance_types", "volume_types", "snapshots"), CLOUD_KEY),
    **dict.fromkeys(("instances", "volumes"), ("account_id", "fetch_id")),
    **dict.fromkeys(("volume_attachments", "metric_catalog"), ("fetch_id",)),
}

_FETCH_SCHEMA = "fetch_id bigint, fetched_at timestamp"
_DISK_SCHEMA = f"""name string, description string, resource_uid string, size bigint, created_at string,
    updated_at string, {ATTRIBUTES} {STRING_MAP}"""


def _union_allow_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _scan_resources(
    landing: LandingReader, source: str, payload_schema: str, *required: str
) -> DataFrame:
    schema = f"account_id bigint, cloud_href string, links {LINKS}, {payload_schema}"
    resources = landing.read(
        source, schema, [*CLOUD_KEY, get_link_href("self"), *required]
    )
    return resources.withColumn("href", get_link_href("self"))


def _scan_account_names(landing: LandingReader) -> DataFrame:
    schema = "account_id bigint, fetch_id bigint, name string"
    return landing.read("account_names", schema, ["account_id"])


def _scan_cloud_listings(landing: LandingReader) -> DataFrame:
    schema = f"account_id bigint, fetch_id bigint, display_name string, links {LINKS}"
    return landing.read("clouds", schema, ["account_id", get_link_href("self")])


def scan_fetch_errors(landing: LandingReader) -> DataFrame:
    """Return cloud-level and account-level request failures with no later successful retry.

    If the failure or the response has no ``fetch_id``, load order determines which is later.
    """
    stage_scans = [
        (SESSION_STAGE, _scan_account_names),
        (SESSION_STAGE, _scan_cloud_listings),
        ("clouds", _scan_cloud_listings),
        *zip(
            _CLOUD_LISTINGS, (_scan_instance_fetches, scan_instance_types, scan_volumes)
        ),
    ]
    schema = "account_id bigint, cloud_href string, stage string, fetch_id bigint"
    scan_failures = partial(
        landing.read, "fetch_errors", schema, ["account_id", "stage"]
    )
    scans = [scan_failures, *(partial(scan, landing) for _, scan in stage_scans)]
    failures, *responses = run_concurrently(landing.spark, scans)
    fetch_order = F.struct("fetch_id", "load")
    outcomes = [failures.select(*CLOUD_KEY, "stage", fetch_order.alias("failed"))]
    for (stage, _), df in zip(stage_scans, responses):
        scope_columns = [name for name in CLOUD_KEY if name in df.columns]
        outcomes.append(
            df.select(
                *scope_columns, F.lit(stage).alias("stage"), fetch_order.alias("worked")
            )
        )
    succeeded_later = (
        F.max(f"worked.{field}") > F.max(f"failed.{field}")
        for field in ("fetch_id", "load")
    )
    is_unresolved = (F.count("failed") > 0) & ~is_true(F.coalesce(*succeeded_later))
    requests = (
        _union_allow_missing_columns(outcomes)
        .groupBy(*CLOUD_KEY, "stage")
        .agg(is_unresolved.alias("stands"))
    )
    return materialize(requests.filter("stands").drop("stands"))


def scan_accounts(landing: LandingReader, errors: DataFrame) -> DataFrame:
    """Return every account found in the project listing, a name lookup or a failed request."""
    schema = """id string, fetch_id bigint, links struct<org:struct<id:string>>,
        legacy struct<account_url:string>"""
    account_id = F.col("id").try_cast("long")
    responses = landing.read("projects", schema, [account_id]).withColumn(
        "account_id", account_id
    )
    projects = get_latest_responses(responses, "account_id").select(
        "account_id",
        F.col("links.org.id").try_cast("long").alias("org_id"),
        "legacy.account_url",
    )
    names = get_latest_responses(_scan_account_names(landing), "account_id").select(
        "account_id", F.col("name").alias("account_name")
    )
    # A session failure sorts after a cloud listing failure, so max() selects the root cause.
    failed_stage = F.max("stage").alias("failed_stage")
    failures = (
        errors.filter(F.col("cloud_href").isNull())
        .groupBy("account_id")
        .agg(failed_stage)
    )
    return projects.join(names, "account_id", "full").join(
        failures, "account_id", "full"
    )


def scan_cloud_accounts(landing: LandingReader) -> DataFrame:
    """Return the provider's ``tenant_uid`` for each account and cloud."""
    schema = """account_id bigint, fetch_id bigint, tenant_uid string,
        links struct<cloud:struct<href:string>>"""
    responses = landing.read(
        "cloud_accounts", schema, ["account_id", "links.cloud.href"]
    )
    keyed_responses = responses.withColumn("cloud_href", F.col("links.cloud.href"))
    return get_latest_responses(keyed_responses, *CLOUD_KEY).select(
        *CLOUD_KEY, "tenant_uid"
    )


def attach_tenant(clouds: DataFrame, cloud_accounts: DataFrame) -> DataFrame:
    """Add ``tenant_uid``, leaving it null for accounts with no cloud in ``TENANT_PROVIDERS``."""
    eligible_clouds = clouds.filter(
        classify_provider("display_name").isin(*TENANT_PROVIDERS)
    )
    accounts = eligible_clouds.select("account_id").distinct()
    return lookup(
        clouds, lookup(cloud_accounts, accounts, ["account_id"], "left_semi"), CLOUD_KEY
    )


def scan_clouds(landing: LandingReader, errors: DataFrame) -> DataFrame:
    """Return one row per account and cloud, with its tenant and failed listing stages."""
    responses = _scan_cloud_listings(landing).withColumn(
        "cloud_href", get_link_href("self")
    )
    clouds = get_latest_responses(responses, *CLOUD_KEY)
    failed_stages = F.sort_array(F.collect_set("stage")).alias("failed_stages")
    failures = errors.groupBy(*CLOUD_KEY).agg(failed_stages)
    return lookup(
        attach_tenant(clouds, scan_cloud_accounts(landing)), failures, CLOUD_KEY
    )


def scan_instance_types(landing: LandingReader) -> DataFrame:
    """Read the instance types of each cloud, including deleted ones."""
    payload_schema = """name string, resource_uid string, description string, memory string,
        cpu_count bigint, cpu_architecture string, cpu_speed string, fetch_id bigint"""
    return _scan_resources(landing, "instance_types", payload_schema)


def scan_volume_types(landing: LandingReader) -> DataFrame:
    """Read the storage types of managed disks."""
    payload_schema = "name string, resource_uid string, fetch_id bigint"
    return _scan_resources(landing, "volume_types", payload_schema)


def scan_placement_groups(landing: LandingReader) -> DataFrame:
    """Read the storage accounts that back unmanaged disks."""
    payload_schema = (
        f"name string, resource_uid string, {ATTRIBUTES} {STRING_MAP}, fetch_id bigint"
    )
    return _scan_resources(landing, "placement_groups", payload_schema)


def scan_catalog(landing: LandingReader) -> DataFrame:
    """Union the latest instance types, volume types and placement groups, labeled by ``kind``."""
    dfs_by_kind = {
        "instance_type": scan_instance_types(landing),
        "volume_type": scan_volume_types(landing),
        "placement_group": scan_placement_groups(landing),
    }
    entries = _union_allow_missing_columns(
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
    return get_latest_responses(entries, *RESOURCE_KEY)


def scan_volume_attachments(landing: LandingReader) -> DataFrame:
    """Read each instance's attached devices, keyed by the instance response's ``fetch_id``."""
    schema = (
        f"fetch_id bigint, attachments array<struct<device_id:string,links:{LINKS}>>"
    )

    def parse_attachment(attachment: Column) -> Column:
        volume_href = get_link_href("volume", attachment["links"])
        return F.struct(
            attachment["device_id"].alias("device_id"), volume_href.alias("volume_href")
        )

    responses = landing.read("volume_attachments", schema, ["fetch_id"])
    devices = F.transform("attachments", parse_attachment).alias("volume_attachments")
    return responses.select("fetch_id", devices, "load").dropDuplicates(["fetch_id"])


def scan_metric_catalog(landing: LandingReader) -> DataFrame:
    """Read each instance's available metrics, keyed by the instance response's ``fetch_id``."""
    schema = (
        "fetch_id bigint, monitoring_metrics array<struct<plugin:string,view:string>>"
    )
    return landing.read("metric_catalog", schema, ["fetch_id"]).dropDuplicates(
        ["fetch_id"]
    )


def _scan_instance_fetches(landing: LandingReader) -> DataFrame:
    payload_schema = f"""{_FETCH_SCHEMA}, name string, resource_uid string, state string, os_platform string,
        private_ip_addresses array<string>, public_ip_addresses array<string>,
        {ATTRIBUTES} {STRING_MAP}"""
    return _scan_resources(
        landing, "instances", payload_schema, "fetch_id", "fetched_at"
    )


def scan_instances(landing: LandingReader) -> DataFrame:
    """Return every instance fetch, joined with its volume attachments and available metrics.

    These may arrive later than the instance, so ``load`` is the latest across the three sources.
    """
    instances = _scan_instance_fetches(landing).dropDuplicates(["fetch_id"])
    for details in (scan_volume_attachments(landing), scan_metric_catalog(landing)):
        joined = instances.join(
            details.withColumnRenamed("load", "added"), "fetch_id", "left"
        )
        instances = joined.withColumn("load", F.greatest("load", "added")).drop("added")
    return instances


def scan_volumes(landing: LandingReader) -> DataFrame:
    """Read every volume fetch."""
    payload_schema = f"""{_FETCH_SCHEMA}, {_DISK_SCHEMA}, volume_type_href string, iops bigint, status string,
        placement_group struct<name:string>"""
    return _scan_resources(landing, "volumes", payload_schema, "fetch_id", "fetched_at")


def scan_snapshots(landing: LandingReader) -> DataFrame:
    """Return the latest record for each snapshot, including its owning tenant on AWS."""
    payload_schema = (
        f"{_DISK_SCHEMA}, aws_owner_id string, state string, fetch_id bigint"
    )
    return get_latest_responses(
        _scan_resources(landing, "snapshots", payload_schema), *RESOURCE_KEY
    )


def scan_tags(landing: LandingReader) -> DataFrame:
    """Return the latest ordered list of tags for each resource."""
    schema = SCHEMAS["resource_tags"]
    responses = landing.read("tags", f"{schema.ddl}, fetch_id bigint", schema.required)
    return get_latest_responses(responses, *schema.identity)


def scan_metric_windows(landing: LandingReader) -> DataFrame:
    """Read every fetch of each agent metric window."""
    schema = SCHEMAS["monitoring_data"]
    return landing.read("metric_data", schema.ddl, schema.required)
