"""Enrich instances with their types, disks and utilization statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.quantities import parse_memory_bytes
from fleetgauge.functions.resources import get_provider_attribute, entry_count, is_true
from fleetgauge.operators.agent import instance_statistics, lists_metric
from fleetgauge.operators.current import get_current_instances
from fleetgauge.operators.joins import join_link_target
from fleetgauge.operators.scope import attach_cloud, get_instance_clouds
from fleetgauge.parameters import TimeRange
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables

# The device name of an instance's boot disk, by provider.
BOOT_DEVICES = {
    "azurerm": "osDisk",
    "google": "persistent-disk-0",
    "aws": "/dev/sda1",
    "ec2": "/dev/sda1",
}


def filter_instances_in_scope(instances: DataFrame, tables: Tables) -> DataFrame:
    """Filter ``instances`` to fully listed clouds and add their cloud's report columns.

    Do any joins on the instance key first, so that they reuse the deduplication shuffle.
    """
    return attach_cloud(instances, get_instance_clouds(tables.accounts, tables.clouds))


def instance_types(catalog: DataFrame) -> DataFrame:
    """Return the catalog's instance types with their ``memory_bytes``, including duplicates."""
    types = catalog.filter(F.col("kind") == "instance_type")
    return types.withColumn("memory_bytes", parse_memory_bytes("memory"))


def attach_instance_type(
    instances: DataFrame, catalog: DataFrame, *fields: str
) -> DataFrame:
    """Add a ``type`` struct with the href and ``fields`` of each instance's linked type."""
    return join_link_target(
        instances, "instance_type_link", instance_types(catalog), "type", *fields
    )


def compute_instance_statistics(
    tables: Tables, period: TimeRange, drop_zero: bool = True, **metrics: str
) -> DataFrame:
    """Return the current instances in scope with a struct of statistics for each named metric.

    A struct is null unless the instance advertises that metric.
    """
    metric_flags = {
        f"lists_{name}": lists_metric(metric) for name, metric in metrics.items()
    }
    instances = get_current_instances(tables.instances.withColumns(metric_flags))
    statistics = instance_statistics(
        tables.monitoring_data, period, drop_zero, **metrics
    )
    enriched = instances.join(statistics, [*RESOURCE_KEY], "left").withColumns(
        {name: F.when(F.col(f"lists_{name}"), F.col(name)) for name in metrics}
    )
    return filter_instances_in_scope(enriched, tables)


def has_managed_disks() -> Column:
    """Return whether an AzureRM instance boots from a managed disk; null for other providers."""
    return F.when(
        F.col("provider") == "azurerm",
        is_true(get_provider_attribute("root_volume_type_uid") != ""),
    )


def attached_disk_count() -> Column:
    """Count an instance's volume attachments, excluding its boot disk."""
    devices = [device.lower() for device in BOOT_DEVICES.values()]
    boot_device = F.try_element_at(
        F.map_from_arrays(F.lit(list(BOOT_DEVICES)), F.lit(devices)), "provider"
    )

    def is_data_disk(attachment: Column) -> Column:
        return attachment.isNotNull() & ~is_true(
            F.lower(attachment["device_id"]) == boot_device
        )

    return entry_count(F.filter("volume_attachments", is_data_disk)).cast("long")
