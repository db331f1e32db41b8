"""Graph traversal in a number of iterations that is logarithmic in the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import lookup, union_all
from fleetgauge.runtime import materialize


def find_roots(links: DataFrame) -> DataFrame:
    """Find the root of each node in ``links`` (one ``node`` and its ``parent`` per row).

    Returns each row's ``node``, its ``root`` and its ``depth`` below that root. Both are null if
    the node's ancestors lead into a cycle. Uses pointer jumping: each iteration replaces a node's
    ancestor with that ancestor's own, doubling the distance covered. Resolved nodes are not
    rewritten.
    """
    pending = materialize(
        links.select(
            "node", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")
        )
    )
    pending_count, resolved = pending.count(), []
    while pending_count:
        all_nodes = union_all(
            [pending.withColumn("final", F.lit(False))]
            + [df.withColumn("final", F.lit(True)) for df in resolved]
        )
        ancestors = all_nodes.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "final").alias("above"),
        )
        updated = materialize(
            lookup(pending, ancestors, ["root"]).select(
                "node",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
                F.coalesce("above.final", F.lit(True)).alias("final"),
            )
        )
        resolved.append(updated.filter("final").drop("final"))
        pending = updated.filter(~F.col("final")).drop("final")
        previous_count = pending_count
        pending_count = pending.count()
        # Each iteration resolves the shallowest pending node of every acyclic path, so no
        # progress means that all remaining nodes lead into cycles.
        if pending_count == previous_count:
            break
    cyclic = pending.select(
        "node", F.lit(None).alias("root"), F.lit(None).alias("depth")
    )
    return union_all([pending.limit(0), *resolved, cyclic])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``a``, ``b``) with the smallest node of its ``component``.

    That smallest node has no row of its own. Each iteration links every node to its smallest
    neighbour and contracts the resulting trees, which at least halves the node count every two
    iterations.
    """
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        parent_links = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_roots(parent_links).drop("depth")
        labels = materialize(
            _replace_with_root(labels, "root", roots).unionByName(roots)
        )
        edges = _deduplicate_edges(
            _replace_with_root(_replace_with_root(edges, "a", roots), "b", roots)
        )
    return labels.withColumnRenamed("root", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter(F.col("a") != F.col("b")).distinct())


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_mapping = roots.select(
        F.col("node").alias(column), F.col("root").alias("renamed")
    )
    joined = lookup(df, root_mapping, [column])
    return joined.withColumn(column, F.coalesce("renamed", column)).select(df.columns)
