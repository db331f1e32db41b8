"""Read raw Azure and AWS responses, which use their providers' field names.

For repeated fetches, the response with the highest ``fetch_id`` takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import lookup
from fleetgauge.sources.landing import LandingReader, get_latest_responses
from fleetgauge.sources.schemas import SERIES_KEY, STRING_MAP

# The source response directories for each table.
LISTING_SOURCES = {
    "azure_vms": ("subscriptions", "vms", "vm_extensions"),
    "aws_listings": ("regions", "ec2_instances", "workspaces"),
}
METRIC_SOURCES = {"metric_grains": ("azure_metrics", "aws_metrics")}

_PAGE_COLUMNS = ("page_id", "region")
_METRIC_REQUEST_COLUMNS = ("fetch_id", "namespace", "region", *SERIES_KEY)

# Map each provider's metric statistics to output column names.
_AZURE_STATISTICS = {"Average": "average", "Maximum": "maximum"}
_AWS_STATISTICS = _AZURE_STATISTICS | {
    "Minimum": "minimum",
    "Sum": "total",
    "SampleCount": "sample_count",
}


def scan_subscriptions(landing: LandingReader) -> DataFrame:
    """Return each Azure subscription's name, with its lowercase ID as ``subscription_key``."""
    schema = "fetch_id bigint, SubscriptionId string, SubscriptionName string"
    responses = landing.read("subscriptions", schema, ["SubscriptionId"])
    keyed_responses = responses.withColumn(
        "subscription_key", F.lower("SubscriptionId")
    )
    name = F.col("SubscriptionName").alias("subscription_name")
    return get_latest_responses(keyed_responses, "subscription_key").select(
        "subscription_key", name
    )


def scan_vm_extensions(landing: LandingReader) -> DataFrame:
    """Return the latest ``extensions`` for each VM that has any."""
    schema = """fetch_id bigint, resource_id string,
        Extensions array<struct<Name:string,ProvisioningState:string,PublicSettings:string>>"""
    responses = landing.read("vm_extensions", schema, ["resource_id"])
    latest = get_latest_responses(responses, "resource_id")
    return latest.select("resource_id", F.col("Extensions").alias("extensions"))


def scan_azure_vms(landing: LandingReader) -> DataFrame:
    """Return one row per Azure VM, with its subscription name and extensions."""
    schema = f"""Id string, subscription_id string, ResourceGroupName string, Name string,
        Location string, fetch_id bigint,
        OSProfile struct<WindowsConfiguration:{STRING_MAP},LinuxConfiguration:{STRING_MAP}>,
        Statuses array<struct<DisplayStatus:string>>"""
    column_mapping = {
        "Id": "resource_id",
        "ResourceGroupName": "resource_group",
        "Name": "name",
        "Location": "location",
    }
    vms = (
        get_latest_responses(
            landing.read("vms", schema, ["subscription_id", *column_mapping]), "Id"
        )
        .withColumnsRenamed(
            column_mapping | {"OSProfile": "os_profile", "Statuses": "statuses"}
        )
        .join(scan_vm_extensions(landing), "resource_id", "left")
        .withColumn("subscription_key", F.lower("subscription_id"))
    )
    return lookup(vms, scan_subscriptions(landing), ["subscription_key"])


def scan_regions(landing: LandingReader) -> DataFrame:
    """Return each distinct ``region`` that is enabled for EC2."""
    responses = landing.read("regions", "Regions array<struct<RegionName:string>>")
    return responses.select(F.explode("Regions.RegionName").alias("region")).distinct()


def scan_ec2_pages(landing: LandingReader) -> DataFrame:
    """Read pages of EC2 ``reservations``, filtered to enabled regions if a region list exists."""
    reservation_schema = (
        "struct<ReservationId:string,Instances:array<struct<InstanceId:string>>>"
    )
    pages = _scan_pages(landing, "ec2_instances", "Reservations", reservation_schema)
    regions = scan_regions(landing)
    return (
        pages if regions.isEmpty() else lookup(pages, regions, ["region"], "left_semi")
    )


def scan_workspace_pages(landing: LandingReader) -> DataFrame:
    """Read pages of virtual desktop listings into a ``workspaces`` column."""
    return _scan_pages(
        landing, "workspaces", "Workspaces", "struct<WorkspaceId:string>"
    )


def _scan_pages(
    landing: LandingReader, source: str, field: str, element_schema: str
) -> DataFrame:
    schema = f"fetch_id bigint, page_id bigint, region string, {field} array<{element_schema}>"
    pages = get_latest_responses(
        landing.read(source, schema, _PAGE_COLUMNS), *_PAGE_COLUMNS
    )
    return pages.select(*_PAGE_COLUMNS, F.col(field).alias(field.lower()))


def scan_aws_listings(landing: LandingReader) -> DataFrame:
    """Return one row per page across the EC2 and WorkSpaces listings."""
    return scan_ec2_pages(landing).join(
        scan_workspace_pages(landing), [*_PAGE_COLUMNS], "full"
    )


def _scan_grains(
    landing: LandingReader, source: str, field: str, statistics: dict[str, str]
) -> DataFrame:
    grain_fields = ",".join(
        ["Timestamp:timestamp", *(f"{name}:double" for name in statistics)]
    )
    schema = f"""fetch_id bigint, namespace string, region string, resource_id string,
        metric string, {field} array<struct<{grain_fields}>>"""

    def has_timestamp(grain: Column) -> Column:
        return grain["Timestamp"].isNotNull()

    all_have_timestamps = F.when(
        F.coalesce(F.forall(field, has_timestamp), F.lit(True)), True
    )
    responses = landing.read(
        source, schema, [*_METRIC_REQUEST_COLUMNS, all_have_timestamps]
    )
    return responses.select(
        *_METRIC_REQUEST_COLUMNS, F.inline(field).alias("ts", *statistics.values())
    )


def scan_azure_metrics(landing: LandingReader) -> DataFrame:
    """Flatten each Azure metric response into one row per grain."""
    return _scan_grains(landing, "azure_metrics", "MetricValues", _AZURE_STATISTICS)


def scan_metric_datapoints(landing: LandingReader) -> DataFrame:
    """Flatten each CloudWatch response into one row per datapoint."""
    return _scan_grains(landing, "aws_metrics", "Datapoints", _AWS_STATISTICS)
