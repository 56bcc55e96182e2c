"""Root finding and connected components, with an iteration count logarithmic in graph depth.

No step collects a whole component or a node's neighbours in one place, and joins on nodes with a
high in-degree are salted. Each iteration is materialised to truncate lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from fevertrace.functions.moments import varies
from fevertrace.operators.joins import Lookup
from fevertrace.operators.reshape import union_by_name
from fevertrace.sources.folders import materialise, materialise_with_metrics

# Extra pointer jumps against a broadcast table need no shuffle and save whole iterations.
JUMPS_WHEN_BROADCAST = 5


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` edges, at most one per node, to find each node's root.

    Adds ``root``, the ancestor that has no parent, and the node's ``depth`` below it. Both are
    null for nodes that are in a cycle or lead into one.

    Uses pointer jumping: each node's ancestor pointer is replaced with that ancestor's pointer, so
    the distance covered at least doubles with every iteration.
    """
    initial_state = {
        "ancestor": col("parent"),
        "depth": lit(1).cast("bigint"),
        "arrived": lit(False),
    }
    is_resolved = col("arrived")
    resolved_dfs = []
    paths, pointers = _materialise_paths(edges.withColumns(initial_state))
    while _can_reach_root(pointers):
        resolved_dfs.append(paths.where(is_resolved))
        unresolved = paths.where(~is_resolved)
        # A path only ever jumps to another path's ancestor, so all other entries can be pruned.
        pruned = pointers.narrowed_to(unresolved)
        paths, advanced = _materialise_paths(_advance_pointers(unresolved, pruned))
        # No nodes are added, so the known sizes give an upper bound for the next table.
        size_bounds = {
            metric: min(
                advanced.summary[metric] + pruned.summary[metric],
                pointers.summary[metric],
            )
            for metric in ("n_rows", "n_bytes")
        }
        combined = union_by_name([advanced.table, pruned.table.where("next_arrived")])
        pointers = advanced.like(combined, **size_bounds)
    return union_by_name([*resolved_dfs, paths]).select(
        *edges.columns,
        when(is_resolved, col("ancestor")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def _materialise_paths(paths: DataFrame) -> tuple[DataFrame, Lookup]:
    """Materialise the paths and return them with a pointer lookup to join on ``ancestor``."""
    is_resolved = col("arrived")
    depth = col("depth")
    progress_metrics = [
        zeroifnull(F.max(when(is_resolved, depth))).alias("deepest"),
        F.min(when(~is_resolved, depth)).alias("reach"),
    ]
    lookup = Lookup(paths, ["node"], statistics=progress_metrics)
    next_cols = [
        col(name).alias(f"next_{name}") for name in ("ancestor", "depth", "arrived")
    ]
    pointers = lookup.table.select(col("node").alias("ancestor"), *next_cols)
    return lookup.table, lookup.like(pointers, ["ancestor"])


def _can_reach_root(pointers: Lookup) -> bool:
    """Return whether any unresolved path might still reach a root.

    All unresolved paths have the same length. If one of them leads to a root, the node on that
    chain whose depth is one less than this length is already resolved.
    """
    path_length = pointers.summary.reach
    return path_length is not None and pointers.summary.deepest == path_length - 1


def _advance_pointers(paths: DataFrame, pointers: Lookup) -> DataFrame:
    # An ancestor with no match in the lookup is a root.
    updates = {
        "ancestor": coalesce("next_ancestor", "ancestor"),
        "depth": col("depth") + zeroifnull("next_depth"),
        "arrived": coalesce("next_arrived", lit(True)),
    }
    updated_cols = [updates.get(name, col(name)).alias(name) for name in paths.columns]
    for _ in range(JUMPS_WHEN_BROADCAST if pointers.is_small else 1):
        paths = pointers.attach(paths, "left").select(*updated_cols)
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node linked to another in a two-column edge list.

    A component's ID is its smallest node. Each iteration makes a node's smallest neighbour its
    parent, if that neighbour is smaller than the node, and contracts the resulting trees to their
    roots. Every two iterations at least halve the number of nodes that still have an edge.
    """
    root_mappings = []
    while edges is not None:
        roots, edges = _contract_trees(edges)
        root_mappings.append(roots)

    # Later mappings are smaller, so propagate the roots from the last iteration back to the first.
    labels = root_mappings.pop()
    for mapping in reversed(root_mappings):
        label_lookup = Lookup(labels, ["node"])
        labels = label_lookup.table.union(
            _replace_with_roots(mapping.toDF("member", "node"), label_lookup)
        )
    roots = labels.select("root").distinct()
    return labels.union(roots.select("root", "root")).toDF("node", "component")


def _contract_trees(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return ``node, root`` for non-root nodes, and the edges between trees (None if none remain)."""
    src, dst = map(col, edges.columns)
    oriented_edges = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    parent_edges = oriented_edges.groupBy("node").agg(
        F.min("neighbour").alias("parent"), varies(col("neighbour")).alias("forks")
    )
    trees = find_roots(parent_edges)
    roots = trees.select("node", "root")

    # If a node has only one smaller neighbour, that is its parent, so the edge stays in the tree.
    branching_nodes = Lookup(
        trees.where("forks").select("node", "root"), ["node"], is_stored=True
    )
    if branching_nodes.summary.n_rows == 0:
        return roots, None
    candidate_edges = materialise(
        branching_nodes.attach(oriented_edges).select("root", "neighbour").distinct()
    )
    root_edges = candidate_edges.toDF("start", "node")
    dst_roots = Lookup(roots, ["node"], is_stored=True).narrowed_to(root_edges)
    cross_tree_edges, metrics = materialise_with_metrics(
        _replace_with_roots(root_edges, dst_roots).where("start != node"),
        count("*").alias("n_edges"),
    )
    return roots, cross_tree_edges if metrics.n_edges else None


def _replace_with_roots(rows: DataFrame, roots: Lookup) -> DataFrame:
    """Replace ``node`` with its root, leaving unmatched nodes unchanged."""
    relabelled = roots.attach(rows, "left").withColumn("node", coalesce("root", "node"))
    return relabelled.select(*rows.columns)
