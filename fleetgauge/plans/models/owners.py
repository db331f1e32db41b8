"""Predict owners for resources that have no owner tag.

A resource's features (``clues``) are its name tokens, its other tags, and the resources it is
linked or attached to. The model maps each feature to its most frequent owner, per account and
across the fleet, then predicts by a weighted vote of the resource's features. It uses only
co-occurrence counts, with no pairwise comparison of resources.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.tags import OWNER_PREFIX, normalize_tags, tag_owners
from fleetgauge.operators import current
from fleetgauge.operators.joins import lookup, union_with_label
from fleetgauge.operators.tags import attach_tags
from fleetgauge.runtime import materialize
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables

# Baseline feature shared by all resources. It votes for the most frequent owner.
ANY_RESOURCE = "any resource"

# Scope of cross-account statistics; any other scope is an account ID.
FLEET = "fleet"

# Smoothing pseudo-count: the weight given to a feature's overall agreement rate as a prior.
_PRIOR_WEIGHT = 2

# Votes are weighted by precision to this power, so one strong feature outweighs several weak ones.
_VOTE_EXPONENT = 4

_KEY = (*RESOURCE_KEY, "kind")


def _prefix_with_label(label: str, values: Column) -> Column:
    non_empty_values = F.filter(
        F.coalesce(values, F.array()), lambda value: value != ""
    )
    return F.transform(
        non_empty_values, lambda value: F.concat(F.lit(f"{label} "), F.lower(value))
    )


def extract_resource_features(
    tables: Tables, owner_prefix: str = OWNER_PREFIX
) -> DataFrame:
    """Return ``owners`` and features (``clues``) for each current instance, volume and snapshot."""
    resources_by_kind = {
        "instance": current.get_current_instances(tables.instances).withColumn(
            "related", F.coalesce("volume_attachments.volume_href", F.array())
        ),
        "volume": current.get_current_volumes(tables.disk_volumes).withColumn(
            "related", F.array("parent_volume_snapshot_link", "placement_group_link")
        ),
        "snapshot": current.get_current_snapshots(tables.volume_snapshots).withColumn(
            "related", F.array("parent_volume_link")
        ),
    }
    resources_df = union_with_label(
        resources_by_kind, "kind", *RESOURCE_KEY, "name", "related"
    )
    tagged_df = attach_tags(resources_df, tables.resource_tags)
    prefix = owner_prefix.lower()
    non_owner_tags = F.filter(
        normalize_tags("tag_names"), lambda tag: ~tag.startswith(prefix)
    )
    features = F.concat(
        _prefix_with_label("name", F.split("name", r"\P{L}+")),
        _prefix_with_label("tag", non_owner_tags),
        _prefix_with_label("link", F.array_append("related", F.col("href"))),
        F.array(F.lit(ANY_RESOURCE)),
    )
    owners = tag_owners("tag_names", owner_prefix)
    return tagged_df.select(
        *_KEY, owners.alias("owners"), F.array_distinct(features).alias("clues")
    )


def _is_link_feature() -> Column:
    """Return whether a feature is an href, which is only meaningful within its account."""
    return F.col("clue").startswith("link ")


def _count_feature_owners(observations_df: DataFrame) -> DataFrame:
    """Return the most frequent ``owner`` and the owner agreement counts per scope and feature."""
    count = F.col("count")
    return (
        observations_df.groupBy("scope", "clue", "owner")
        .count()
        .groupBy("scope", "clue")
        .agg(
            F.min_by("owner", F.struct(-count, "owner")).alias("owner"),
            F.max(count).alias("hits"),
            F.sum(count.cast("double")).alias("seen"),
            F.sum(count * (count - 1.0)).alias("agreeing_pairs"),
        )
    )


def fit_owner_model(labeled_df: DataFrame, across_accounts: bool = True) -> DataFrame:
    """Return the most frequent ``owner`` and its estimated ``precision`` per scope and feature.

    Precision is smoothed toward the feature's agreement rate over all accounts, which matters most
    for rare features. For example, resources that share an application name usually share an owner,
    while those that share the token "disk" do not.
    """
    observations_df = labeled_df.withColumn("owner", F.explode("owners")).select(
        F.col("account_id").cast("string").alias("scope"),
        "owner",
        F.explode("clues").alias("clue"),
    )
    feature_family = F.when(_is_link_feature(), "link").otherwise(F.col("clue"))
    account_stats_df = materialize(
        _count_feature_owners(observations_df).withColumn("family", feature_family)
    )
    hit_count = F.col("hits")
    total_count = F.col("seen")
    agreement_rate = (F.sum("agreeing_pairs") + 1) / (
        F.sum(total_count * (total_count - 1)) + 2
    )
    priors_df = account_stats_df.groupBy("family").agg(
        agreement_rate.alias("agreement")
    )
    precision = (hit_count - 1 + _PRIOR_WEIGHT * F.col("agreement")) / (
        total_count - 1 + _PRIOR_WEIGHT
    )
    model_cols = ("scope", "clue", "owner")
    model_df = lookup(account_stats_df, priors_df, ["family"]).select(
        *model_cols, precision.alias("precision")
    )
    if not across_accounts:
        return model_df
    # Count each account once per feature so that large accounts do not dominate fleet statistics.
    fleet_stats_df = _count_feature_owners(
        account_stats_df.filter(~_is_link_feature()).withColumn("scope", F.lit(FLEET))
    )
    return model_df.union(
        fleet_stats_df.select(*model_cols, hit_count / (total_count + _PRIOR_WEIGHT))
    )


def suggest_owners(resources_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return each resource's top-voted owner, with the best supporting feature and its precision."""
    account_scope = F.col("account_id").cast("string")
    scopes = F.when(_is_link_feature(), F.array(account_scope)).otherwise(
        F.array(account_scope, F.lit(FLEET))
    )
    features_df = resources_df.select(*_KEY, F.explode("clues").alias("clue"))
    scoped_features_df = features_df.withColumn("scope", F.explode(scopes))
    scope_suffix = F.when(F.col("scope") == FLEET, " in the fleet").otherwise(
        " in the account"
    )
    evidence = F.concat("clue", scope_suffix).alias("evidence")
    top_owners_df = (
        lookup(scoped_features_df, model_df, ["scope", "clue"], "inner")
        .groupBy(*_KEY, F.col("owner").alias("suggested_owner"))
        .agg(
            F.round(F.sum(F.pow("precision", _VOTE_EXPONENT)), 9).alias("votes"),
            F.max(F.struct(F.col("precision").alias("confidence"), evidence)).alias(
                "best"
            ),
        )
        .groupBy(*_KEY)
        .agg(F.max(F.struct("votes", "suggested_owner", "best")).alias("winner"))
    )
    suggestions_df = resources_df.join(top_owners_df, [*_KEY], "left")
    return suggestions_df.select(*_KEY, "winner.suggested_owner", "winner.best.*")


def owner_tag_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    owner_prefix: str = OWNER_PREFIX,
    across_accounts: bool = True,
) -> DataFrame:
    """Suggest an owner for every resource without one, with a confidence and the main evidence.

    Disable ``across_accounts`` when accounts belong to different customers. Resources in an
    account with no owner tags then get no suggestion.
    """
    resources_df = materialize(
        extract_resource_features(Tables(spark, data_dir), owner_prefix)
    )
    has_owner = F.size("owners") > 0
    model_df = fit_owner_model(resources_df.filter(has_owner), across_accounts)
    return suggest_owners(resources_df.filter(~has_owner), model_df)
