"""Filter volumes and snapshots by scope, status and age, and add backing storage details."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.resources import (
    NOT_APPLICABLE,
    UNKNOWN,
    get_provider_attribute,
    equals_ignoring_case,
    is_true,
    null_if_empty,
)
from fleetgauge.functions.times import parse_timestamp
from fleetgauge.operators.current import (
    get_current_rows,
    get_current_snapshots,
    get_current_volumes,
)
from fleetgauge.operators.joins import join_link_target
from fleetgauge.operators.scope import (
    attach_cloud,
    get_snapshot_clouds,
    get_volume_clouds,
)
from fleetgauge.operators.tags import attach_tags
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables

# Resource UID substrings that identify image disks, which appear available but are not waste.
IMAGE_MARKERS = ("system@Microsoft.Compute/Images/", "@images")

STORAGE_CLASS_COLUMNS = (
    "disk_type",
    "storage_type",
    "storage_account",
    "resource_group",
)


def has_status(status: str) -> Column:
    """Check whether a volume has the given status, ignoring case."""
    return equals_ignoring_case("status", status)


def is_unattached() -> Column:
    """Check whether a volume is unattached and is not an image disk."""
    unattached = has_status("available")
    for marker in IMAGE_MARKERS:
        unattached &= ~is_true(F.lower("resource_uid").contains(marker.lower()))
    return unattached


def total_size(condition: Column | None = None) -> Column:
    """Sum sizes in GB, optionally only where ``condition`` holds. Null sizes count as zero."""
    return F.zeroifnull(
        F.sum("size" if condition is None else F.when(condition, F.col("size")))
    )


def _get_unattached_volumes(tables: Tables) -> DataFrame:
    """Return currently unattached volumes. Other rows' payload is nulled to shrink the shuffle."""
    volumes = tables.disk_volumes
    payload_cols = [
        name for name in volumes.columns if name not in (*RESOURCE_KEY, "fetch_id")
    ]
    pruned = volumes.withColumn("unattached", is_unattached()).withColumns(
        {name: F.when(F.col("unattached"), F.col(name)) for name in payload_cols}
    )
    return get_current_volumes(pruned).filter("unattached")


def get_volumes_in_scope(tables: Tables) -> DataFrame:
    """Return the current volumes in fully listed clouds, with an ``unattached`` flag."""
    flagged = get_current_volumes(
        tables.disk_volumes.withColumn("unattached", is_unattached())
    )
    return attach_cloud(flagged, get_volume_clouds(tables.accounts, tables.clouds))


def get_unattached_in_scope(tables: Tables) -> DataFrame:
    """Return the unattached subset of :func:`get_volumes_in_scope`."""
    return attach_cloud(
        _get_unattached_volumes(tables),
        get_volume_clouds(tables.accounts, tables.clouds),
    )


def get_snapshots_in_scope(
    tables: Tables, condition: Column | None = None, tagged: bool = False
) -> DataFrame:
    """Return account-owned snapshots in fully listed clouds, with a ``created`` timestamp.

    AWS also lists other owners' public snapshots; these are excluded if the account's tenant is
    known. ``condition`` is applied at scan time, before the deduplication shuffle. If ``tagged``
    is true, the join that adds ``tag_names`` reuses that shuffle.
    """
    with_created = tables.volume_snapshots.withColumn(
        "created", parse_timestamp("created_at")
    )
    snapshots = get_current_snapshots(
        with_created if condition is None else with_created.filter(condition)
    )
    if tagged:
        snapshots = attach_tags(snapshots, tables.resource_tags)
    scoped = attach_cloud(
        snapshots, get_snapshot_clouds(tables.accounts, tables.clouds)
    )
    needs_owner_check = (F.col("provider") == "aws") & F.col(
        "cloud_account_id"
    ).isNotNull()
    is_account_owned = F.lower("aws_owner_id") == F.lower("cloud_account_id")
    return scoped.filter(~needs_owner_check | is_account_owned)


def is_older_than(cutoff: datetime) -> Column:
    """Check whether a snapshot was created strictly before ``cutoff``; null if it has no date."""
    return F.col("created") < cutoff


def is_undated() -> Column:
    """Check whether a snapshot's creation date is missing or could not be parsed."""
    return F.col("created").isNull()


def attach_parent_volume(snapshots: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add the ``parent`` struct, which is null if the snapshot's volume no longer exists."""
    return join_link_target(
        snapshots, "parent_volume_link", get_current_volumes(volumes), "parent"
    )


def attach_group_or_type(
    volumes: DataFrame, catalog: DataFrame, tags: DataFrame
) -> DataFrame:
    """Add the storage account (``group``) or managed disk ``type`` struct to AzureRM disks.

    A group link takes precedence over a type link, so one join covers both. Other volumes skip it.
    """
    kinds = ("placement_group", "volume_type")
    entries = attach_tags(
        get_current_rows(catalog.filter(F.col("kind").isin(*kinds))), tags
    )
    targets = entries.withColumns(
        {
            "href": F.concat_ws(" ", "kind", "href"),
            "account_type": get_provider_attribute("account_type"),
            "resource_group": get_provider_attribute("Resource Group"),
        }
    )
    join_key = F.coalesce(
        *(F.concat(F.lit(f"{kind} "), f"{kind}_link") for kind in kinds)
    )
    is_azure_rm = F.col("provider") == "azurerm"
    disks = volumes.filter(is_azure_rm).withColumn("entry_link", join_key)
    fields = ("kind", "name", "account_type", "resource_group", "tag_names")
    joined = join_link_target(disks, "entry_link", targets, "entry", *fields)
    group_entry, type_entry = (
        F.when(F.col("entry.kind") == kind, F.col("entry")) for kind in kinds
    )
    enriched = joined.withColumns({"group": group_entry, "type": type_entry}).drop(
        "entry", "entry_link"
    )
    return enriched.unionByName(volumes.filter(~is_azure_rm), allowMissingColumns=True)


def inherit_tags(volumes: DataFrame) -> DataFrame:
    """Append the tags of each volume's ``group`` to its ``tag_names``, keeping duplicates."""
    inherited = F.coalesce("group.tag_names", F.array())
    return volumes.withColumn("tag_names", F.concat("tag_names", inherited))


def get_unattached_with_tags(tables: Tables) -> DataFrame:
    """Return in-scope unattached volumes with ``group`` or ``type``, and own and inherited tags."""
    tagged = attach_tags(_get_unattached_volumes(tables), tables.resource_tags)
    scoped = attach_cloud(tagged, get_volume_clouds(tables.accounts, tables.clouds))
    return inherit_tags(
        attach_group_or_type(scoped, tables.cloud_catalog, tables.resource_tags)
    )


def classify_disk_storage(volumes: DataFrame) -> DataFrame:
    """Add Azure storage class columns to volumes that already have ``group`` and ``type``."""

    def build_storage_class(*values: Column | str) -> Column:
        return F.struct(
            *(F.lit(v).alias(name) for name, v in zip(STORAGE_CLASS_COLUMNS, values))
        )

    provider = F.col("provider")
    storage_account = F.col("placement_group.name")
    unmanaged = build_storage_class(
        "Unmanaged",
        F.col("group.account_type"),
        storage_account,
        F.col("group.resource_group"),
    )
    group_missing = build_storage_class("Unmanaged", "ERROR", storage_account, UNKNOWN)
    managed = build_storage_class(
        "Managed", F.col("type.name"), NOT_APPLICABLE, UNKNOWN
    )
    classic = build_storage_class(
        "Unmanaged",
        "Classic",
        F.coalesce(null_if_empty(storage_account), F.lit(UNKNOWN)),
        NOT_APPLICABLE,
    )
    storage_class = (
        F.when(provider == "azure", classic)
        .when(provider != "azurerm", build_storage_class(*[NOT_APPLICABLE] * 4))
        .when(F.col("group").isNotNull(), unmanaged)
        .when(F.col("placement_group_link").isNotNull(), group_missing)
        .when(F.col("volume_type_link").isNotNull(), managed)
        .otherwise(build_storage_class(*[UNKNOWN] * 4))
    )
    return volumes.withColumns(
        {name: storage_class[name] for name in STORAGE_CLASS_COLUMNS}
    )
