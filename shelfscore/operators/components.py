"""Connected components by randomised contraction. The iteration count is logarithmic in the component size."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from shelfscore.operators.joins import lookup_join
from shelfscore.session import checkpoint

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, given undirected edges between ``a`` and ``b``.

    The component ID is an arbitrary member node. Each iteration distributes the edges evenly across
    partitions of bounded size, so high-degree nodes cause no skew. Every node then merges into the node with
    the lowest random priority reachable within any one partition, and the edges are relabelled. Even a path
    graph loses half of its nodes per iteration (Boegeholz et al. 2020, "In-database connected component analysis").
    """
    edges = _deduplicate_edges(edges)
    merge_mappings = []
    while (num_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
        merge_mappings.append(
            _find_merge_targets(
                edges.repartition(num_partitions, "a", "b"), seed=len(merge_mappings)
            )
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", merge_mappings[-1]), "b", merge_mappings[-1])
        )

    # The remaining edges fit in one partition, so a single task can resolve every remaining component.
    components = _find_merge_targets(edges.repartition(1), seed=len(merge_mappings))
    for mapping in reversed(merge_mappings):
        components = _relabel(mapping, "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return checkpoint(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_edges = edges.select(
        xxhash64(lit(seed), "a"), "a", xxhash64(lit(seed), "b"), "b"
    )
    node_type = dict(edges.dtypes)["a"]
    roots = hashed_edges.mapInPandas(
        _find_partition_roots, f"node {node_type}, priority bigint, root {node_type}"
    )
    return checkpoint(
        roots.groupBy("node").agg(
            F.min(struct("priority", "root"))["root"].alias("component")
        )
    )


def _find_partition_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on one partition's edges, representing each node as a (priority, ID) tuple."""
    parents = {}

    def find_root(node: tuple) -> tuple:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for edge in batch.itertuples(index=False, name=None):
            min_root, max_root = sorted((find_root(edge[:2]), find_root(edge[2:])))
            parents[max_root] = min_root
    yield pd.DataFrame(
        [(node[1], *find_root(node)) for node in parents],
        columns=["node", "priority", "root"],
    )


def _relabel(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``col_name`` with its merge target, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df,
        mapping.select(col("node").alias(col_name), col("component").alias("target")),
        [col_name],
        "left",
    )
    return joined.withColumn(col_name, coalesce("target", col_name)).select(*df.columns)
