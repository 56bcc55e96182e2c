"""Tests for root finding and connected components against pure-Python reference implementations."""

import random
import re
from unittest.mock import Mock

import pytest

from fevertrace.operators import graph
from fevertrace.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from fevertrace.sources.folders import get_shared_folder
from tests.support import assert_rows, create_df, get_physical_plan

LINK_SCHEMA = "node int, parent int"


def walk_to_root(parents, node):
    for depth in range(len(parents) + 1):
        if node not in parents:
            return node, depth
        node = parents[node]
    return None, None


def assert_roots_match_reference(spark, parents):
    expected = [
        (node, parent, *walk_to_root(parents, node)) for node, parent in parents.items()
    ]
    assert_rows(
        graph.find_roots(create_df(spark, LINK_SCHEMA, parents.items())), expected
    )


def test_find_roots_handles_chains_stars_and_cycles(spark, at_any_size):
    chain = {node: node + 1 for node in range(37)}
    star = dict.fromkeys(range(100, 200), 20)
    cycle_with_tail = {300: 301, 301: 302, 302: 300, 303: 302, 304: 303}
    assert_roots_match_reference(spark, chain | star | cycle_with_tail | {400: 400})


def test_find_roots_resolves_remaining_paths_of_large_graph_with_filtered_lookup(
    spark, as_if_large
):
    spark.conf.set(BROADCAST_LIMIT_CONFIG_KEY, "5000")
    pairs = {node: -node for node in range(1000, 1400)}
    assert_roots_match_reference(
        spark, pairs | {node + 1: node for node in range(80)} | {-1: -2, -2: -1}
    )


@pytest.mark.parametrize("length", [0, 1, 5, 6, 7])
def test_cycle_does_not_truncate_chain_ending_near_iteration_boundary(spark, length):
    assert_roots_match_reference(
        spark, {node + 1: node for node in range(length)} | {-1: -2, -2: -1}
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materialise_spy = Mock(wraps=graph.materialise)
    monkeypatch.setattr(graph, "materialise", materialise_spy)
    assert_roots_match_reference(spark, {node + 1: node for node in range(1000)})
    assert materialise_spy.call_count <= 5


def test_find_roots_result_depends_only_on_files_in_shared_folder(spark):
    roots_df = graph.find_roots(create_df(spark, LINK_SCHEMA, [(2, 1), (1, 0)]))
    assert not re.search(
        "ExistingRDD|InMemoryRelation|Exchange", get_physical_plan(roots_df)
    )
    assert {
        get_shared_folder(spark).split(":")[-1] in file
        for file in roots_df.inputFiles()
    } == {True}


def find_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels.items()


def test_connected_components_are_labelled_by_minimum_node_id(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(500, 560)]]
    edges += [tuple(rng.sample(range(100, 200), 2)) for _ in range(70)]
    degenerate_edges = [(1000, 1000), (7, None), edges[0], edges[0][::-1]]
    actual_df = graph.connected_components(
        create_df(spark, "a int, b int", edges + degenerate_edges)
    )
    assert_rows(actual_df, find_connected_components(edges))


def test_connected_components_without_broadcast(spark, as_if_large):
    edges = [(9, 1), (9, 2), (9, 3), (3, 8), (8, 4), (20, 21), (21, 22), (22, 20)]
    actual_df = graph.connected_components(create_df(spark, "a int, b int", edges))
    assert_rows(actual_df, find_connected_components(edges))
