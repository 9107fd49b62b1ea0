"""Connect similar members within groups of any size without materializing all pairs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amberline.functions.sql import alias_exprs
from amberline.llm.batches import map_groups
from amberline.llm.shuffles import join_skewed, settle

NUM_HUBS = 8

# Takes a batch of members and returns a function mapping (row, candidate rows) to a mask of the similar candidates.
Comparer = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def find_spanning_edges(
    members: DataFrame, comparer: Comparer, block_weight: int
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as an all-pairs comparison per group.

    `members` is a materialized DataFrame with `group`, `node`, `weight` and any columns the comparer reads. Each
    group is split into blocks of about `block_weight`, and no task holds more than two blocks.

    A few hub nodes are replicated to every block of their group, so a group of near-duplicates is connected in one
    linear pass. Only members left outside the group's largest tree are then compared against all of its blocks.
    """
    large_groups = (
        members.groupBy("group")
        .agg(
            *alias_exprs(size="count(*)", blocks=f"ceil(sum(weight) / {block_weight})")
        )
        .where("blocks > 1 AND size > 2")
    )
    large_groups = settle(large_groups)
    if large_groups.isEmpty():
        return _link_tiles(
            members, members.columns, "array(0)", "false", comparer
        ).drop("group")

    is_hub = f"coalesce(pmod(xxhash64(group, node), size) < {NUM_HUBS}, false)"
    blocks_expr = f"if({is_hub}, sequence(0, blocks - 1), array(pmod(xxhash64(node), coalesce(blocks, 1))))"
    with_sizes = join_skewed(members, large_groups, ["group"], "left")
    edges = settle(
        _link_tiles(with_sizes, members.columns, blocks_expr, is_hub, comparer)
    )

    tree_nodes = _largest_trees(join_skewed(edges, large_groups, ["group"], "semi"))
    flagged = settle(
        join_skewed(members, large_groups, ["group"], "semi").join(
            tree_nodes, ["group", "node"], "left"
        )
    )
    return edges.union(
        _link_non_tree_nodes(flagged, members.columns, comparer, block_weight)
    ).drop("group")


def _largest_trees(edges: DataFrame) -> DataFrame:
    tree_sizes = edges.groupBy("group", "other").count()
    largest = tree_sizes.groupBy("group").agg(
        *alias_exprs(other="max(struct(count, other)).other")
    )
    nodes = join_skewed(edges, largest, ["group", "other"]).selectExpr(
        "group", "explode(array(node, other)) AS node"
    )
    return nodes.distinct().selectExpr("*", "true AS in_tree")


def _link_non_tree_nodes(
    members: DataFrame, columns: list[str], comparer: Comparer, block_weight: int
) -> DataFrame:
    """Compare each block of non-tree nodes with every other block in its group. Non-tree blocks are numbered first."""
    layout = members.groupBy("group").agg(
        *alias_exprs(
            outside=f"ceil(sum(if(in_tree, 0, weight)) / {block_weight})",
            inside=f"ceil(sum(if(in_tree, weight, 0)) / {block_weight})",
        )
    )
    block_expr = "if(in_tree, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    assigned = join_skewed(members, layout.where("outside > 0"), ["group"]).select(
        "*", *alias_exprs(block=block_expr)
    )
    paired_blocks = (
        "array_remove(sequence(0, outside + if(in_tree, 0, inside) - 1), block)"
    )
    tiles_expr = f"transform({paired_blocks}, partner -> array(least(block, partner), greatest(block, partner)))"
    return _link_tiles(assigned, columns, tiles_expr, "false", comparer)


def _link_tiles(
    members: DataFrame,
    columns: list[str],
    tiles_expr: str,
    is_hub: str,
    comparer: Comparer,
) -> DataFrame:
    """Replicate members to their tiles and link each to its component's root: the lowest hub, else the lowest node."""

    def build_edges(tile: pa.RecordBatch) -> dict:
        nodes = tile["node"].to_numpy()
        order = np.lexsort([nodes, ~tile["is_hub"].to_numpy(zero_copy_only=False)])
        roots = nodes[_find_component_roots(order, comparer(tile))]
        is_child = roots != nodes
        return {
            "group": tile["group"].to_numpy()[is_child],
            "node": nodes[is_child],
            "other": roots[is_child],
        }

    exploded = members.select(
        *columns, *alias_exprs(is_hub=is_hub, part=f"explode({tiles_expr})")
    )
    exploded = exploded.select(
        *columns, "is_hub", *alias_exprs(tile="xxhash64(group, part)")
    )
    return map_groups(
        exploded, "tile", build_edges, "group long, node long, other long"
    )


def _find_component_roots(
    order: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each row's root, the first row of its component in `order`. Visited rows are never retested."""
    roots, unvisited = np.arange(len(order)), order
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_similar(frontier.pop(), unvisited)
            roots[unvisited[is_neighbor]] = root
            frontier.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
    return roots
