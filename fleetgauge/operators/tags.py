"""Join resources to their tags, keeping one ordered array per resource to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.tags import tag_key, tag_value
from fleetgauge.operators.current import get_current_rows
from fleetgauge.sources.schemas import RESOURCE_KEY


def collect_tag_lists(tags: DataFrame) -> DataFrame:
    """Return the non-null ``tag_names`` per resource (``account_id``, ``href``), in order."""
    tag_names = F.array_compact("tags.name").alias("tag_names")
    return get_current_rows(
        tags.select("account_id", F.col("resource_href").alias("href"), tag_names)
    )


def attach_tags(resources: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each resource's own ``tag_names``, defaulting to an empty array."""
    tagged = resources.join(collect_tag_lists(tags), [*RESOURCE_KEY], "left")
    return tagged.withColumn("tag_names", F.coalesce("tag_names", F.array()))


def flatten_tags(tags: DataFrame) -> DataFrame:
    """Explode to one row per tag, with its ``position`` and its name split into key and value."""
    keys = ["account_id", "resource_href"]
    exploded = get_current_rows(tags, keys).select(
        *keys, F.posexplode("tags.name").alias("position", "name")
    )
    return exploded.filter(F.col("name").isNotNull()).withColumns(
        {"tag_key": tag_key(F.col("name")), "tag_value": tag_value(F.col("name"))}
    )
