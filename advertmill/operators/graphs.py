"""Resolve chains and connected components in a number of iterations logarithmic in their length.

Each iteration is materialized as a table in shared storage, so losing an executor costs only part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from advertmill.operators.keyed import lookup
from advertmill.sources.workspace import stage


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow directed `edges` (node, target; one row per node) until reaching a target with no outgoing edge.

    Returns node, its final target and the number of hops. The last two are null if the path enters a cycle. Uses
    pointer jumping: each iteration extends every unresolved path by its target's path, doubling its length.
    """
    is_unresolved = col("open")
    paths = edges.select(
        "node", "target", lit(1).cast("long").alias("hops"), lit(True).alias("open")
    )
    n_unresolved = None
    while n_unresolved != 0:
        next_paths = paths.select(
            col("node").alias("target"), struct("target", "hops", "open").alias("next")
        )
        extended_paths = lookup(
            paths.where(is_unresolved), next_paths, "target"
        ).select(
            "node",
            coalesce("next.target", "target").alias("target"),
            (col("hops") + zeroifnull("next.hops")).alias("hops"),
            coalesce("next.open", lit(False)).alias("open"),
        )
        paths = stage(paths.where(~is_unresolved).unionByName(extended_paths))
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.where(is_unresolved).count()
        # The unresolved path closest to a terminal node always resolves, so no progress means only cycles remain.
        if n_unresolved == prev_n_unresolved:
            break
    return paths.select(
        "node",
        *(when(~is_unresolved, col(name)).alias(name) for name in ("target", "hops"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node and its component (the smallest node connected to it) for undirected `edges` (a, b).

    The smallest node of a component has no row. Each iteration points every node to its smallest lower
    neighbour, contracts the resulting trees to their roots, and keeps only the edges between trees.
    """
    components = edges.select(
        col("a").alias("node"), col("b").alias("component")
    ).limit(0)
    while True:
        oriented_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges = stage(oriented_edges.where(col("a") != col("b")).distinct())
        if edges.isEmpty():
            return components
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
        roots = resolve_chains(parents).select("node", col("target").alias("component"))
        edges = _relabel(_relabel(edges, "a", roots), "b", roots)
        components = _relabel(components, "component", roots).unionByName(roots)


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.toDF(column, "_root"), column)
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
