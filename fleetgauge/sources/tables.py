"""Batch and streaming readers for a directory of landed Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetgauge.folders import StorageDirectory
from fleetgauge.sources.schemas import SCHEMAS


def _scan(
    reader: DataFrameReader | DataStreamReader, name: str, path: str
) -> DataFrame:
    """Read a table with its declared schema, dropping any extra partition columns."""
    schema = SCHEMAS[name].struct
    df = reader.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(schema.names)


def _table(name: str) -> property:
    return property(
        lambda tables: tables.read(name), doc=f"The ``{name}`` table as landed."
    )


@dataclass(frozen=True)
class Tables:
    """The tables under ``data_dir``, each a Parquet file or directory named ``<name>.parquet``.

    If ``account_ids`` is set, every account-scoped table is filtered to those accounts
    immediately after the scan, before any shuffle.
    """

    spark: SparkSession
    data_dir: str
    account_ids: DataFrame | None = None

    accounts = _table("accounts")
    clouds = _table("clouds")
    cloud_catalog = _table("cloud_catalog")
    instances = _table("instances")
    disk_volumes = _table("disk_volumes")
    volume_snapshots = _table("volume_snapshots")
    resource_tags = _table("resource_tags")
    monitoring_data = _table("monitoring_data")
    azure_vms = _table("azure_vms")
    aws_listings = _table("aws_listings")
    metric_grains = _table("metric_grains")
    cloud_samples = _table("cloud_samples")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, including duplicates and superseded fetches."""
        df = _scan(self.spark.read, name, f"{self.data_dir}/{name}.parquet")
        if self.account_ids is None or "account_id" not in SCHEMAS[name].identity:
            return df
        return df.join(self.account_ids, "account_id", "left_semi")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        relative_path = f"{name}.parquet"
        if StorageDirectory(self.spark, self.data_dir).has_file(relative_path):
            # A file stream source accepts a single file only if its path is a glob pattern.
            relative_path = f"{{{relative_path}}}"
        return _scan(reader, name, f"{self.data_dir}/{relative_path}")
