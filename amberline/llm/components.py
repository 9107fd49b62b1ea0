"""Distributed union-find over an edge list, using only DataFrame operations."""

from pyspark.sql import DataFrame

from amberline.functions.sql import alias_exprs, explode_entries
from amberline.llm.shuffles import join_skewed, settle


def union_find(edges: DataFrame) -> DataFrame:
    """Find the connected components of the edges (`node`, `other`) and return each non-root `node` with its `root`.

    The root is the smallest node in its component, and every other node points to a smaller parent. Path
    compression and union alternate until every tree is a star, which takes a logarithmic number of iterations
    even for chains (Kiveris et al., "Connected Components in MapReduce and Beyond"). No step collects a node's
    adjacency list.
    """
    directed_edges = edges.select(
        *alias_exprs(parent="least(node, other)", node="greatest(node, other)")
    )
    forest = settle(directed_edges.where("node != parent").distinct())
    while not _is_star_forest(forest):
        forest = settle(_union_parents(_compress_paths(forest)))
    return forest.select("node", *alias_exprs(root="parent"))


def _min_parents(forest: DataFrame) -> DataFrame:
    return forest.groupBy("node").agg(*alias_exprs(lowest="min(parent)"))


def _compress_paths(forest: DataFrame) -> DataFrame:
    grandparents = _min_parents(forest).withColumnRenamed("node", "parent")
    joined = join_skewed(forest, grandparents, ["parent"], "left")
    return joined.select("node", *alias_exprs(parent="coalesce(lowest, parent)"))


def _union_parents(forest: DataFrame) -> DataFrame:
    edges_to_min_parent = explode_entries(
        {"node": endpoint, "parent": "lowest"} for endpoint in ("node", "parent")
    )
    joined = join_skewed(forest, _min_parents(forest), ["node"])
    return joined.select(edges_to_min_parent).where("node != parent").distinct()


def _is_star_forest(forest: DataFrame) -> bool:
    endpoints = forest.select(
        explode_entries(
            [{"node": "node", "is_child": "1"}, {"node": "parent", "is_child": "0"}]
        )
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_exprs(is_child="max(is_child)", links="count(*)")
    )
    return degrees.where("is_child = 1 AND links > 1").count() == 0
