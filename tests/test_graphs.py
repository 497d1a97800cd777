"""Tests for graph operators against brute-force references. Low per-task limits force the distributed code paths."""

import random
from collections import defaultdict

import numpy as np
import pytest

from starshelf.operators import propagation
from starshelf.operators.chains import resolve_chain_ends
from starshelf.operators.components import component_roots
from starshelf.operators.pagerank import pagerank
from starshelf.sources.tables import create_local_df
from tests.compare import assert_rows


def make_edges_df(spark, edges):
    return create_local_df(spark, edges, "source bigint, target bigint").repartition(3)


def reference_components(edges):
    components = {}
    for source, target in edges:
        if source != target:
            merged = components.get(source, frozenset([source])) | components.get(
                target, frozenset([target])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("max_task_edges", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, max_task_edges):
    rng = random.Random(0)
    chain_edges = [(n, n + 1) for n in range(80)]
    star_edges = [(n, 100) for n in range(101, 160)]
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (500, 500), (1, 0), (1, 0)]
    nodes_by_root = defaultdict(list)
    for node, root in component_roots(
        make_edges_df(spark, edges), max_task_edges
    ).collect():
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(root in nodes for root, nodes in nodes_by_root.items())


@pytest.mark.parametrize(
    ("iterations", "n_edges"), [(1, 60), (7, 60), (13, 60), (3, 0)]
)
def test_pagerank_matches_power_iteration(spark, iterations, n_edges):
    n, rng = 30, random.Random(0)
    edges = rng.sample(
        [(a, b) for a in range(20) for b in range(25) if a != b], n_edges
    )
    adjacency = np.zeros((n, n), int)
    for edge in edges:
        adjacency[edge] = 1
    out_degree = adjacency.sum(axis=1)
    scores = np.full(n, 1 / n)
    for _ in range(iterations):
        contributions = (scores / np.maximum(out_degree, 1)) @ adjacency
        scores = 0.3 / n + 0.7 * (contributions + scores[out_degree == 0].sum() / n)

    ranks_df = pagerank(
        spark.range(n).toDF("node"),
        make_edges_df(spark, edges),
        iterations,
        damping=0.7,
    )
    assert_rows(
        ranks_df,
        zip(range(n), adjacency.sum(axis=0).tolist(), out_degree.tolist(), scores),
    )


def spread(seeds, edges):
    values, rows = dict(seeds), []
    for level in range(1, len(edges) + 2):
        messages_by_node = defaultdict(list)
        for source, target in edges:
            if source not in values and target in values:
                messages_by_node[source].append(values[target])
        values.update(
            {
                source: sum(messages) / len(messages)
                for source, messages in messages_by_node.items()
            }
        )
        rows += [(source, values[source], level) for source in messages_by_node]
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_propagate_means_matches_breadth_first_reference(spark, monkeypatch, seed):
    monkeypatch.setattr(propagation, "WAVES_PER_TABLE", 2)
    rng = random.Random(seed)
    seeds = [(0, 0.0), (100, 8.0), (200, 1.0), (201, 2.0), (202, 6.0)]
    chain_edges = [(start + n + 1, start + n) for start in (0, 100) for n in range(10)]
    random_edges = [
        (rng.randrange(203, 240), rng.randrange(200, 245)) for _ in range(70)
    ]
    unreachable_edges = [(300, 301), (301, 300), (302, 302), (303, 999)]
    # Cover chains that merge at the same BFS level and at different levels, plus one that continues past a merge.
    merge_edges = [
        (400, 5),
        (400, 105),
        (400, 105),
        (401, 9),
        (401, 103),
        (402, 400),
        (402, 999),
        (403, 402),
    ]
    edges = [
        *chain_edges,
        *merge_edges,
        *random_edges,
        *random_edges[:20],
        *unreachable_edges,
    ]
    seeds_df = create_local_df(spark, seeds, "node bigint, value double")
    result_df = propagation.propagate_means(seeds_df, make_edges_df(spark, edges))
    assert_rows(result_df, spread(seeds, edges))


def test_long_chain_uses_logarithmic_number_of_joins(spark, caplog):
    caplog.set_level("INFO", "starshelf")
    seeds_df = create_local_df(spark, [(0, 4.0)], "node bigint, value double")
    result_df = propagation.propagate_means(
        seeds_df, make_edges_df(spark, [(n + 1, n) for n in range(5000)])
    )
    assert_rows(result_df, [(n, 4.0, n) for n in range(1, 5001)])
    assert 1 <= len(caplog.records) <= 14
    assert "Arrow" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_resolve_chain_ends_handles_merges_and_excludes_cycles(spark):
    edges = [(1, 0), (2, 1), (3, 1), (4, 3), (10, 11), (11, 10), (12, 10), (20, 20)]
    ends_df = resolve_chain_ends(make_edges_df(spark, edges).toDF("node", "next"))
    assert_rows(ends_df, [(1, 0, 1), (2, 0, 2), (3, 0, 2), (4, 0, 3)])
