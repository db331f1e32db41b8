"""Azure VMs: their operating system, power state and diagnostics extension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.resources import entry_count, equals_ignoring_case
from fleetgauge.operators.joins import lookup

# The diagnostics extension of each operating system.
WINDOWS_EXTENSION = "IaaSDiagnostics"
LINUX_EXTENSION = "LinuxDiagnostic"

# Settings of up to this many characters are too short to configure any counters.
EMPTY_SETTINGS_LENGTH = 300

# The counters that the metrics report reads, as (Windows, Linux).
DEFAULT_COUNTERS = {
    "cpu": (
        r"\Processor Information(_Total)\% Processor Time",
        r"\Processor\PercentProcessorTime",
    ),
    "available_memory": (r"\Memory\Available Bytes", r"\Memory\AvailableMemory"),
    "used_memory": (r"\Memory\Committed Bytes", r"\Memory\UsedMemory"),
}
WINDOWS_COUNTERS, LINUX_COUNTERS = zip(*DEFAULT_COUNTERS.values())

# The CPU counter collected by the standard Windows settings, which differs from the default above.
INSTALLED_WINDOWS_CPU = r"\Processor(_Total)\% Processor Time"


def select_by_os(windows: Column | str, linux: Column | str) -> Column:
    """Return the value for the VM's operating system, or null if its profile specifies none."""
    is_windows = F.col("os_profile.windows_configuration").isNotNull()
    is_linux = F.col("os_profile.linux_configuration").isNotNull()
    return F.when(is_windows, windows).when(is_linux, linux)


def expected_extension_name() -> Column:
    """Return the name of the diagnostics extension that the VM needs."""
    return select_by_os(WINDOWS_EXTENSION, LINUX_EXTENSION)


def healthy_extensions() -> Column:
    """Return the VM's extensions that have the expected name and are provisioned and configured."""

    def is_healthy(extension: Column) -> Column:
        return (
            (F.lower(extension["name"]) == F.lower(expected_extension_name()))
            & equals_ignoring_case(extension["provisioning_state"], "Succeeded")
            & (F.length(extension["public_settings"]) > EMPTY_SETTINGS_LENGTH)
        )

    return F.filter("extensions", is_healthy)


def is_running() -> Column:
    """Return whether the VM is running, based on its power state (the second status entry)."""
    return equals_ignoring_case(F.get("statuses", 1)["display_status"], "VM running")


def attach_extension_state(vms: DataFrame) -> DataFrame:
    """Add ``extension_installed``: whether the VM has a healthy diagnostics extension."""
    return vms.withColumn("extension_installed", entry_count(healthy_extensions()) > 0)


def filter_by_subscription(
    vms: DataFrame,
    subscription_id: str | None = None,
    subscriptions: DataFrame | None = None,
) -> DataFrame:
    """Filter VMs by ``subscription_id`` if given, otherwise by ``subscriptions``, ignoring case.

    Returns all VMs if neither is given.
    """
    if subscription_id:
        return vms.filter(equals_ignoring_case("subscription_id", subscription_id))
    if subscriptions is None:
        return vms
    join_key = F.lower("subscription_id").alias("subscription_key")
    matched = lookup(
        vms.select("*", join_key),
        subscriptions.select(join_key).distinct(),
        ["subscription_key"],
        "left_semi",
    )
    return matched.select(vms.columns)
