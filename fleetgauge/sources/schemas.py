"""Schemas and key columns of the tables that a collector lands.

Any row may be delivered more than once. In tables with a ``fetch_id``, a record may also be
refetched, and the row with the highest ``fetch_id`` for each key is the current version.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

LINKS = "array<struct<rel:string,href:string>>"
STRING_MAP = "map<string,string>"

# An href is unique only within its account, so href-based keys start with the account ID.
CLOUD_KEY = ("account_id", "cloud_href")
RESOURCE_KEY = ("account_id", "href")
SERIES_KEY = ("resource_id", "metric")


@dataclass(frozen=True)
class TableSchema:
    """A table's DDL schema, key columns (``identity``) and additional non-nullable columns."""

    ddl: str
    identity: tuple[str, ...]
    also_required: tuple[str, ...] = ()

    @cached_property
    def struct(self) -> StructType:
        """The schema as a Spark ``StructType``."""
        return StructType.fromDDL(self.ddl)

    @property
    def required(self) -> tuple[str, ...]:
        """All columns that must be non-null for a row to be valid."""
        return self.identity + self.also_required


SCHEMAS = {
    "accounts": TableSchema(
        """account_id bigint, org_id bigint, account_name string, account_url string,
        failed_stage string""",
        identity=("account_id",),
    ),
    "clouds": TableSchema(
        f"""account_id bigint, cloud_href string, display_name string, tenant_uid string,
        links {LINKS}, failed_stages array<string>""",
        identity=CLOUD_KEY,
    ),
    "cloud_catalog": TableSchema(
        f"""account_id bigint, cloud_href string, href string, kind string, name string,
        resource_uid string, description string, memory string, cpu_count bigint,
        cpu_architecture string, cpu_speed string, cloud_specific_attributes {STRING_MAP}""",
        identity=RESOURCE_KEY,
        also_required=("cloud_href", "kind"),
    ),
    "instances": TableSchema(
        f"""fetch_id bigint, fetched_at timestamp, account_id bigint, cloud_href string,
        href string, name string, resource_uid string, state string, os_platform string,
        private_ip_addresses array<string>, public_ip_addresses array<string>,
        cloud_specific_attributes {STRING_MAP}, links {LINKS},
        volume_attachments array<struct<device_id:string,volume_href:string>>,
        monitoring_metrics array<struct<plugin:string,view:string>>""",
        identity=RESOURCE_KEY,
        also_required=("cloud_href", "fetch_id", "fetched_at"),
    ),
    "disk_volumes": TableSchema(
        f"""fetch_id bigint, fetched_at timestamp, account_id bigint, cloud_href string,
        href string, name string, description string, resource_uid string,
        volume_type_href string, iops bigint, size bigint, status string, created_at string,
        updated_at string, placement_group struct<name:string>,
        cloud_specific_attributes {STRING_MAP}, links {LINKS}""",
        identity=RESOURCE_KEY,
        also_required=("cloud_href", "fetch_id", "fetched_at"),
    ),
    "volume_snapshots": TableSchema(
        f"""account_id bigint, cloud_href string, href string, aws_owner_id string, name string,
        description string, resource_uid string, size bigint, state string, created_at string,
        updated_at string, cloud_specific_attributes {STRING_MAP}, links {LINKS}""",
        identity=RESOURCE_KEY,
        also_required=("cloud_href",),
    ),
    "resource_tags": TableSchema(
        "account_id bigint, resource_href string, tags array<struct<name:string>>",
        identity=("account_id", "resource_href"),
    ),
    # Loaders add the timestamp of each window's last point. It is stored as an integer because
    # Parquet has no statistics for Spark's default timestamp format. Other writers may omit it.
    "monitoring_data": TableSchema(
        """fetch_id bigint, account_id bigint, instance_href string, metric string,
        window_start timestamp, variables_data array<struct<points:array<double>>>,
        end_micros bigint""",
        identity=("account_id", "instance_href", "metric", "window_start"),
        also_required=("fetch_id",),
    ),
    "azure_vms": TableSchema(
        f"""resource_id string, subscription_id string, subscription_name string,
        resource_group string, name string, location string,
        os_profile struct<windows_configuration:{STRING_MAP},linux_configuration:{STRING_MAP}>,
        statuses array<struct<display_status:string>>,
        extensions array<struct<name:string,provisioning_state:string,public_settings:string>>""",
        identity=("resource_id",),
        also_required=("subscription_id", "resource_group", "name", "location"),
    ),
    "aws_listings": TableSchema(
        """page_id bigint, region string,
        reservations array<struct<reservation_id:string,
                                  instances:array<struct<instance_id:string>>>>,
        workspaces array<struct<workspace_id:string>>""",
        identity=("page_id",),
        also_required=("region",),
    ),
    "metric_grains": TableSchema(
        """fetch_id bigint, namespace string, region string, resource_id string, metric string,
        ts timestamp, average double, maximum double, minimum double, total double,
        sample_count bigint""",
        identity=(*SERIES_KEY, "ts"),
        also_required=("fetch_id", "namespace", "region"),
    ),
    "cloud_samples": TableSchema(
        """sample_id bigint, namespace string, region string, resource_id string, metric string,
        ts timestamp, value double, received_at timestamp""",
        identity=("sample_id",),
        also_required=("namespace", "region", *SERIES_KEY, "ts", "received_at"),
    ),
}
