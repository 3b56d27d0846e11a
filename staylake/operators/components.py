"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame

from staylake.functions.sql import aliased_columns
from staylake.operators.joins import lookup
from staylake.sources.folders import Scratch


def connected_components(graph_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign a ``component`` label to each non-isolated ``node`` in the edge list ``(a, b)``.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. The graph shrinks by a constant factor in expectation, so even a path graph takes
    O(log n) progressively cheaper iterations. Neighbours are aggregated, never collected, so
    high-degree nodes cause no skew. The result is backed by ``scratch`` and shares its lifetime.
    """
    edges_df = scratch.keep(_simplify_edges(graph_df))
    mappings = []
    for seed in count():
        mappings.append(scratch.keep(_merge_targets(edges_df, seed)))
        edges_df = scratch.keep(
            _simplify_edges(
                _relabel_endpoint(
                    _relabel_endpoint(edges_df, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
        if edges_df.isEmpty():
            break
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        next_targets_df = labels_df.selectExpr("node AS target", "target AS _onward")
        joined_df = lookup(mapping_df, next_targets_df, "target")
        labels_df = joined_df.selectExpr("node", "coalesce(_onward, target) AS target")
    return scratch.keep(labels_df.withColumnRenamed("target", "component"))


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` that it merges into."""
    rank_a, rank_b = (
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS name)"
        for endpoint in "ab"
    )
    return (
        edges_df.select(
            *aliased_columns(
                node="explode(array(a, b))", _least=f"least({rank_a}, {rank_b})"
            )
        )
        .groupBy("node")
        .agg(*aliased_columns(target="min(_least).name"))
    )


def _relabel_endpoint(
    edges_df: DataFrame, endpoint: str, mapping_df: DataFrame
) -> DataFrame:
    targets_df = mapping_df.withColumnRenamed("node", endpoint)
    return (
        lookup(edges_df, targets_df, endpoint, "inner")
        .drop(endpoint)
        .withColumnRenamed("target", endpoint)
    )
