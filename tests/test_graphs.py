"""Test product families, upgrades and PageRank against reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import day, table
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    fetch_reference_rows,
)
from wishlens.operators import graphs, journeys
from wishlens.plans import market, sql
from wishlens.plans.dataset import Dataset


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for u, v in edges:
        merged = components[u] | components[v]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def solve_page_rank(edges) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for origin, target, weight in edges:
        weights[nodes.index(origin), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
            ),
        )
    )


@pytest.mark.parametrize("edges_per_shard", [2, 100_000])
def test_connected_components_handles_long_shuffled_chain_and_hub(
    spark, edges_per_shard
):
    chain = [f"c{i:03}" for i in random.Random(3).sample(range(60), 60)]
    edges = [
        *zip(chain, chain[1:]),
        *(("z", f"h{i}") for i in range(30)),
        ("x", "y"),
        ("y", "x"),
        ("x", "x"),
    ]
    edges_df = table(spark, "node string, other string", edges)
    result = graphs.connected_components(edges_df, edges_per_shard=edges_per_shard)
    assert dict(result.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_product_families_are_components_linked_by_shared_reviews(spark, data_dir):
    reviews = connect(data_dir).sql(
        "SELECT product_id, author_id, submission_time, review_text FROM raw_reviews"
    )
    rows = [row for row in reviews.fetchall() if row[0] is not None]
    product_by_review = {row[1:]: row[0] for row in rows if None not in row}
    families = reference_connected_components(
        {row[0] for row in rows},
        {(row[0], product_by_review[row[1:]]) for row in rows if None not in row},
    )
    sizes = Counter(families.values())
    review_counts = Counter(families[product] for product in product_by_review.values())

    expected = [
        (product, family, sizes[family], review_counts[family])
        for product, family in families.items()
    ]
    assert max(sizes.values()) > 1
    assert_same_rows(market.product_families(spark, data_dir).collect(), expected)


def test_page_rank_handles_dangling_nodes_cycles_and_sharded_hub(spark):
    hub_edges = [("hub", f"end{i}", i + 1) for i in range(9)]
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "hub", 2), *hub_edges]
    result = graphs.page_rank(
        table(spark, "origin string, target string, weight bigint", edges),
        edges_per_shard=4,
    )
    assert dict(result.collect()) == pytest.approx(solve_page_rank(edges), abs=1e-9)


def test_switching_rank_matches_page_rank_of_upgrade_graph(spark, data_dir):
    assert_matches_sql(
        journeys.upgrades(Dataset(spark, data_dir).ratings()),
        sql.build_query("upgrades"),
        data_dir,
    )
    edges = fetch_reference_rows("upgrades", data_dir)

    rows = market.product_switching_rank(spark, data_dir).collect()

    assert {row.product_id: row.score for row in rows} == pytest.approx(
        solve_page_rank(edges.to_numpy()), abs=1e-9
    )
    for product, in_weight, out_weight, _ in rows:
        assert in_weight == edges.weight[edges.target == product].sum()
        assert out_weight == edges.weight[edges.origin == product].sum()


def test_upgrades_are_detected_within_and_across_same_day_buckets(spark):
    history = [
        ("aa1", "A", 1),
        ("aa2", "B", 2),
        ("aa3", "C", 3),
        ("ab1", "D", 4),
        ("f01", "E", 5),
        ("f02", "F", 1),
    ]
    ratings = table(
        spark,
        "review_id string, product_id string, rating int, author_id string, review_date date",
        [(*row, "shared", day("2024-01-01")) for row in history]
        + [("000", "G", 2, "shared", day("2024-01-02"))],
    )
    assert_same_rows(
        journeys.upgrades(ratings).collect(),
        [(*edge, 1) for edge in ("AB", "BC", "CD", "DE", "FG")],
    )
