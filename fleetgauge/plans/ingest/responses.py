"""Ingest landed JSON into the Parquet tables that all other jobs read.

These jobs take a directory of JSON subdirectories, and their ``output_dir`` is a valid ``data_dir``
for downstream jobs. Sources missing from a batch keep their existing data. Management responses
replace only earlier responses to the same requests, while other sources are fully overwritten.
Loads are idempotent.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.resources import ATTRIBUTES, entry_count
from fleetgauge.functions.times import parse_timestamp, utc_day
from fleetgauge.operators.current import get_current_rows
from fleetgauge.operators.grains import current_grains_by_series
from fleetgauge.operators.joins import lookup, union_with_label
from fleetgauge.runtime import run_concurrently, resolve_output_folder
from fleetgauge.sinks.buckets import HashBuckets
from fleetgauge.sinks.fetches import append_fetches, append_windows
from fleetgauge.sinks.tables import overwrite_partitions, write_table
from fleetgauge.sources import management_api, provider_apis
from fleetgauge.sources.landing import LandingReader, PartialLandingReader
from fleetgauge.sources.schemas import (
    CLOUD_KEY,
    LINKS,
    RESOURCE_KEY,
    SCHEMAS,
    SERIES_KEY,
)
from fleetgauge.sources.tables import Tables

RESOURCE_TABLES = ("cloud_catalog", "instances", "disk_volumes", "volume_snapshots")
INVENTORY_TABLES = ("accounts", "clouds", *RESOURCE_TABLES)


def _cast_to_schema(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(
        [F.col(field.name).cast(field.dataType) for field in SCHEMAS[name].struct]
    )


def _overwrite_table(landing: LandingReader, name: str, rows: DataFrame) -> None:
    write_table(_cast_to_schema(rows, name), landing.output_dir, name)


def _update_table(landing: PartialLandingReader, name: str, rows: DataFrame) -> None:
    """Update a table incrementally, writing only what the landed batch requires.

    Volumes and metric windows are appended. Instance details may arrive late, so the affected
    ``fetch_day`` partitions are overwritten. Listings are overwritten by account bucket.
    """
    output_dir = landing.output_dir
    is_current_load = F.col("load") == landing.load

    def rewrite_partitions(
        partition_col: str, partition_expr: Column, partition_values: list
    ) -> None:
        affected_df = _cast_to_schema(
            rows.filter(partition_expr.isin(partition_values)), name
        ).withColumn(partition_col, partition_expr)
        overwrite_partitions(
            affected_df.hint("rebalance", partition_col),
            f"{output_dir}/{name}.parquet",
            partition_col,
        )

    if name == "monitoring_data":
        append_windows(_cast_to_schema(rows.filter(is_current_load), name), output_dir)
    elif name == "disk_volumes":
        append_fetches(
            _cast_to_schema(rows.filter(is_current_load), name), output_dir, name
        )
    elif name == "instances":
        fetch_day = utc_day("fetched_at")
        affected_days = (
            rows.filter(is_current_load).select(fetch_day).distinct().collect()
        )
        rewrite_partitions("fetch_day", fetch_day, [day for (day,) in affected_days])
    elif name in ("accounts", "clouds"):
        _overwrite_table(landing, name, rows)
    else:
        rewrite_partitions(
            "account_bucket",
            landing.buckets.of("account_id"),
            landing.changed_buckets(name),
        )


def store_tables(
    landing: LandingReader,
    scans: Mapping[str, Callable[[], DataFrame]],
    write_fn: Callable[[LandingReader, str, DataFrame], None] = _overwrite_table,
) -> dict[str, DataFrame]:
    """Scan and write the affected tables concurrently, then read back every table in ``scans``."""

    def store_table(name: str) -> DataFrame:
        if landing.rebuilds(name):
            write_fn(landing, name, scans[name]())
        return Tables(landing.spark, landing.output_dir).read(name)

    return dict(
        zip(
            scans,
            run_concurrently(
                landing.spark, [partial(store_table, name) for name in scans]
            ),
        )
    )


def count_rows_and_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count (``rows``) and distinct key count (``identities``)."""
    counts_by_table = {
        name: df.groupBy(*SCHEMAS[name].identity)
        .count()
        .agg(
            F.zeroifnull(F.sum("count")).alias("rows"), F.count("*").alias("identities")
        )
        for name, df in tables.items()
    }
    return union_with_label(counts_by_table, "table_name")


def build_inventory_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per inventory resource, enriched with its account and cloud names."""
    null_defaults = {
        "links": F.lit(None).cast(LINKS),
        "created_at": F.lit(None).cast("string"),
    }

    def select_overview_columns(rows: DataFrame) -> DataFrame:
        aligned_df = rows.withColumns(
            {
                c: default
                for c, default in null_defaults.items()
                if c not in rows.columns
            }
        )
        return aligned_df.select(
            *CLOUD_KEY,
            "href",
            "name",
            parse_timestamp("created_at").alias("created"),
            entry_count(F.array_compact("links")).alias("link_count"),
            entry_count(ATTRIBUTES).alias("attribute_count"),
        )

    resources_df = union_with_label(
        {name: select_overview_columns(tables[name]) for name in RESOURCE_TABLES},
        "source",
    )
    clouds_df = tables["clouds"].select(
        *CLOUD_KEY, F.col("display_name").alias("cloud")
    )
    enriched_df = lookup(
        lookup(resources_df, clouds_df, CLOUD_KEY), tables["accounts"], ["account_id"]
    )
    detail_cols = ("name", "created", "link_count", "attribute_count")
    return enriched_df.select(
        "source", *RESOURCE_KEY, "account_name", "cloud", *detail_cols
    )


def landed_inventory_load(
    spark: SparkSession, landing_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load inventory from JSON Lines matching the table schemas, keeping the latest row per key.

    Malformed records are quarantined. Returns an overview of the stored resources.
    """
    sources = {name: [name] for name in INVENTORY_TABLES}
    landing = LandingReader(
        spark, landing_dir, resolve_output_folder(spark, output_dir), sources
    )

    def scan_table(name: str) -> DataFrame:
        schema = SCHEMAS[name]
        return get_current_rows(
            landing.read(name, schema.ddl, schema.required), schema.identity
        )

    scans = {name: partial(scan_table, name) for name in INVENTORY_TABLES}
    return build_inventory_overview(store_tables(landing, scans))


def management_responses_load(
    spark: SparkSession, landing_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the account, inventory, tag and agent tables from raw management API responses.

    A batch may cover any subset of accounts and clouds; all others keep their rows. Every fetch of
    an instance, volume or agent window is retained for jobs that need history. A cloud's listing
    of snapshots or types replaces its previous one. Returns row and key counts for each table.
    """
    target_dir = resolve_output_folder(spark, output_dir)
    landing = PartialLandingReader(
        spark,
        landing_dir,
        target_dir,
        management_api.SOURCES,
        management_api.REQUEST_KEYS,
    )
    fetch_errors = management_api.scan_fetch_errors(landing)
    scans = {
        "accounts": partial(management_api.scan_accounts, landing, fetch_errors),
        "clouds": partial(management_api.scan_clouds, landing, fetch_errors),
        "cloud_catalog": partial(management_api.scan_catalog, landing),
        "instances": partial(management_api.scan_instances, landing),
        "disk_volumes": partial(management_api.scan_volumes, landing),
        "volume_snapshots": partial(management_api.scan_snapshots, landing),
        "resource_tags": partial(management_api.scan_tags, landing),
        "monitoring_data": partial(management_api.scan_metric_windows, landing),
    }
    return count_rows_and_keys(store_tables(landing, scans, _update_table))


def provider_listings_load(
    spark: SparkSession, landing_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the Azure VM and AWS listing tables from raw provider API responses."""
    target_dir = resolve_output_folder(spark, output_dir)
    landing = LandingReader(
        spark, landing_dir, target_dir, provider_apis.LISTING_SOURCES
    )
    scans = {
        "azure_vms": partial(provider_apis.scan_azure_vms, landing),
        "aws_listings": partial(provider_apis.scan_aws_listings, landing),
    }
    return count_rows_and_keys(store_tables(landing, scans))


def metric_responses_load(
    spark: SparkSession, landing_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten Azure and CloudWatch metric responses into one table of current grains.

    Returns a summary of each stored series.
    """
    target_dir = resolve_output_folder(spark, output_dir)
    landing = LandingReader(
        spark, landing_dir, target_dir, provider_apis.METRIC_SOURCES
    )
    scans = (provider_apis.scan_azure_metrics, provider_apis.scan_metric_datapoints)
    azure_df, aws_df = run_concurrently(
        spark, [partial(scan, landing) for scan in scans]
    )
    scan_grains = partial(
        current_grains_by_series, azure_df.unionByName(aws_df, allowMissingColumns=True)
    )
    grains_df = store_tables(landing, {"metric_grains": scan_grains})["metric_grains"]
    return grains_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("grains"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("average").alias("mean_average"),
        F.max("maximum").alias("maximum"),
        F.min("minimum").alias("minimum"),
        F.sum("total").alias("total"),
    )
