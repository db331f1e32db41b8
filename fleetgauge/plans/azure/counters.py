"""Performance counters configured in Azure diagnostics extensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.diagnostics import parse_configured_counters
from fleetgauge.functions.resources import is_true
from fleetgauge.functions.times import duration_seconds
from fleetgauge.operators.azure import (
    DEFAULT_COUNTERS,
    select_by_os,
    healthy_extensions,
)
from fleetgauge.sources.tables import Tables


def diagnostics_counter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each extension's settings into rows of counter, sample rate, unit and label."""
    extensions = Tables(spark, data_dir).azure_vms.select(
        "resource_id",
        F.posexplode("extensions.public_settings").alias("extension_pos", "settings"),
    )
    counters = extensions.select(
        "resource_id",
        "extension_pos",
        F.posexplode(parse_configured_counters(F.col("settings"))).alias(
            "counter_pos", "entry"
        ),
    )
    return counters.select(
        "resource_id",
        "extension_pos",
        "counter_pos",
        "entry.counter",
        duration_seconds(F.col("entry.sample_rate")).alias("sample_seconds"),
        "entry.unit",
        "entry.label",
    )


def default_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VMs that pass the audit but do not collect a counter required by the metrics report."""
    vm_columns = ("resource_id", "subscription_id")
    extensions = Tables(spark, data_dir).azure_vms.select(
        *vm_columns,
        F.array(*(select_by_os(*names) for names in DEFAULT_COUNTERS.values())).alias(
            "needed"
        ),
        F.explode(healthy_extensions()["public_settings"]).alias("settings"),
    )
    required_counters = extensions.withColumn(
        "configured", parse_configured_counters(F.col("settings"))
    ).select(*vm_columns, "configured", F.explode("needed").alias("counter"))
    is_collected = F.exists(
        "configured.counter", lambda name: F.lower(name) == F.lower("counter")
    )
    has_parsed_settings = F.bool_or(F.col("configured").isNotNull())
    return (
        required_counters.groupBy("resource_id", "counter", "subscription_id")
        .agg(
            F.bool_or(is_true(is_collected)).alias("collected"),
            F.when(has_parsed_settings, "not_configured")
            .otherwise("unreadable")
            .alias("reason"),
        )
        .filter(~F.col("collected"))
        .drop("collected")
    )
