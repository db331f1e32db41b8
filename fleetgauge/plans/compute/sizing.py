"""Rightsizing recommendations for oversized instances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import bytes_to_gib
from fleetgauge.operators.agent import (
    CPU_IDLE,
    MEMORY_USED,
    cpu_from_idle,
    instance_statistics,
)
from fleetgauge.operators.current import get_current_instances
from fleetgauge.operators.groups import as_of_join
from fleetgauge.operators.instances import attach_instance_type, instance_types
from fleetgauge.operators.joins import lookup
from fleetgauge.parameters import Instant, TimeRange
from fleetgauge.sources.schemas import CLOUD_KEY, RESOURCE_KEY
from fleetgauge.sources.tables import Tables


def compute_peak_requirements(tables: Tables, period: TimeRange) -> DataFrame:
    """Return the peak cores and memory bytes used by each monitored instance of known ``type``."""
    peaks = instance_statistics(
        tables.monitoring_data, period, drop_zero=False, idle=CPU_IDLE, used=MEMORY_USED
    ).filter((F.col("idle.count") > 0) & (F.col("used.count") > 0))
    instance_stats = get_current_instances(tables.instances).join(
        peaks, [*RESOURCE_KEY]
    )
    with_type = attach_instance_type(
        instance_stats, tables.cloud_catalog, "cpu_count", "memory_bytes"
    )
    return with_type.filter(
        (F.col("type.cpu_count") > 0) & (F.col("type.memory_bytes") > 0)
    ).select(
        *RESOURCE_KEY,
        "cloud_href",
        "type",
        (F.col("type.cpu_count") * cpu_from_idle("idle.min") / 100).alias(
            "needed_cores"
        ),
        F.col("used.max").alias("needed_bytes"),
    )


def find_best_fit_types(requirements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the smallest type with enough memory (``fit``) per instance and sufficient core count.

    To avoid joining each instance to its cloud's entire catalog, instances fan out only over core
    counts up to their own. An as-of join then finds the memory size.
    """
    type_sizes = (
        instance_types(catalog)
        .filter((F.col("cpu_count") > 0) & (F.col("memory_bytes") > 0))
        .groupBy(*CLOUD_KEY, "cpu_count", "memory_bytes")
        .agg(
            F.struct("memory_bytes", "cpu_count", F.min("href").alias("href")).alias(
                "fit"
            )
        )
    )
    core_counts = type_sizes.select(*CLOUD_KEY, "cpu_count").distinct()
    candidates = lookup(requirements, core_counts, CLOUD_KEY, "inner").filter(
        F.col("cpu_count").between(F.col("needed_cores"), F.col("type.cpu_count"))
    )
    return as_of_join(
        candidates.withColumn("descending_bytes", -F.col("needed_bytes")),
        type_sizes.withColumn("descending_bytes", -F.col("memory_bytes")),
        [*CLOUD_KEY, "cpu_count"],
        at="descending_bytes",
        name="fit",
        ties=["href"],
    )


def rightsizing_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
) -> DataFrame:
    """Recommend the smallest type that covers each oversized instance's peak usage.

    The recommended type is in the same cloud, has no more cores or memory than the current type,
    and reduces at least one of them. Memory savings take priority over core savings.
    """
    tables = Tables(spark, data_dir)
    requirements = compute_peak_requirements(tables, TimeRange.between(start, end))
    cores_saved = F.col("type.cpu_count") - F.col("fit.cpu_count")
    bytes_saved = F.col("type.memory_bytes") - F.col("fit.memory_bytes")
    recommendations = (
        find_best_fit_types(requirements, tables.cloud_catalog)
        .filter((bytes_saved > 0) | ((bytes_saved == 0) & (cores_saved > 0)))
        .groupBy(*RESOURCE_KEY, "type", "needed_cores", "needed_bytes")
        .agg(F.min("fit").alias("fit"))
    )
    return recommendations.select(
        *RESOURCE_KEY,
        F.col("type.href").alias("present_type"),
        F.col("fit.href").alias("suggested_type"),
        "needed_cores",
        "needed_bytes",
        cores_saved.alias("cores_saved"),
        bytes_to_gib(bytes_saved).alias("gib_saved"),
    )
