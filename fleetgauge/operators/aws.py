"""Extract EC2 instances and WorkSpaces virtual desktops from paginated AWS listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AWS_RESOURCE_KEY = ("region", "resource_id")


def _explode_resources(pages: DataFrame, ids_col: str) -> DataFrame:
    exploded = pages.select(
        "page_id", "region", F.explode(ids_col).alias("resource_id")
    )
    return exploded.filter(F.col("resource_id").isNotNull())


def explode_instances(listings: DataFrame) -> DataFrame:
    """Return one row per occurrence of an EC2 instance across all reservations and pages."""
    reservations = listings.withColumn("instances", F.explode("reservations.instances"))
    return _explode_resources(reservations, "instances.instance_id")


def explode_workspaces(listings: DataFrame) -> DataFrame:
    """Return one row per occurrence of a WorkSpace across all pages."""
    return _explode_resources(listings, "workspaces.workspace_id")


def distinct_listed_instances(listings: DataFrame) -> DataFrame:
    """Return the distinct listed EC2 instances as ``region`` and ``resource_id``."""
    return explode_instances(listings).select(*AWS_RESOURCE_KEY).distinct()


def get_listed_workspaces(listings: DataFrame) -> DataFrame:
    """Return the distinct listed WorkSpaces as ``region`` and ``resource_id``."""
    return explode_workspaces(listings).select(*AWS_RESOURCE_KEY).distinct()
