"""Tests that NN-descent finds the same similarity edges as a brute-force pairwise comparison."""

from dataclasses import replace
from math import inf, nan

import numpy as np

from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillmart.llm import neighbours
from tillmart.llm.neighbours import (
    NNDescentSettings,
    group_near_duplicate_embeddings,
    find_links,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_test_vectors():
    """Generate random vectors plus near-duplicates, a clique, a near-threshold cluster, a chain and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((900, 32))

    def add_noise(centres, scale):
        return centres + scale * rng.standard_normal(np.shape(centres))

    chain = [
        np.cos(step / 6) * np.eye(32)[0] + np.sin(step / 6) * np.eye(32)[1]
        for step in range(12)
    ]
    groups = [
        add_noise(base_vectors[:150], 0.15),
        add_noise([base_vectors[200]] * 120, 0.05),
        add_noise([base_vectors[201]] * 100, 0.13),
    ]
    vectors = np.vstack([base_vectors, *groups, chain, [base_vectors[200]] * 500])
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(rng.permutation(vectors))
    ]
    return rows + [
        (5000 + i, vector.tolist(), 1) for i, vector in enumerate(base_vectors[:50])
    ]


def test_degrees_and_components_match_brute_force(spark):
    rows = make_test_vectors()
    expected = brute_force.cosine_groups(rows)
    actual = group_near_duplicate_embeddings(
        create_df(spark, rows, EMBEDDINGS_SCHEMA),
        NNDescentSettings(leaf_size=32, tile_size=40),
    ).collect()
    assert len(actual) == len(rows) and all(
        row.n_links <= expected[row.vec_id][0] for row in actual
    )
    assert (
        np.mean(
            [(row.n_links, row.component_id) == expected[row.vec_id] for row in actual]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                row.n_links / expected[row.vec_id][0]
                for row in actual
                if expected[row.vec_id][0]
            ]
        )
        > 0.99
    )
    assert all(
        row.kept == (row.vec_id == row.component_id) and row.audited_recall >= 0.99
        for row in actual
    )


def test_audit_reports_low_initial_recall_and_nn_descent_recovers(spark, caplog):
    rng = np.random.default_rng(1)
    clique = [
        (vec_id, (1 + 0.02 * rng.standard_normal(16)).tolist(), 0)
        for vec_id in range(60)
    ]
    embeddings_df = create_df(spark, clique, EMBEDDINGS_SCHEMA)
    low_recall_settings = NNDescentSettings(projections=3, leaf_size=7, list_size=2)
    initial_rows = group_near_duplicate_embeddings(
        embeddings_df, replace(low_recall_settings, max_passes=0)
    ).collect()
    assert np.isclose(
        initial_rows[0].audited_recall,
        np.mean([row.n_links for row in initial_rows]) / 59,
    )
    assert initial_rows[0].audited_recall < 0.4 and "audited recall" in caplog.text
    converged_df = group_near_duplicate_embeddings(
        embeddings_df, replace(low_recall_settings, sample_size=8, min_recall=1.0)
    )
    assert collect_sorted_rows(
        converged_df.select("n_links", "component_id").distinct()
    ) == [(59, 0)]


def test_large_clusters_have_exact_degrees_without_storing_all_pairs(
    spark, monkeypatch
):
    def make_unit_vector(angle):
        return [np.cos(angle), np.sin(angle)]

    def spy_find_links(nodes, settings):
        graphs.append(find_links(nodes, settings))
        return graphs[-1]

    # Two dense clusters connected only at their closest ends, plus an outlier next to one of them.
    angles = [*np.linspace(0, 0.05, 700), *np.linspace(0.25, 0.3, 300), 0.499]
    rows = [(vec_id, make_unit_vector(angle), 0) for vec_id, angle in enumerate(angles)]
    graphs = []
    monkeypatch.setattr(neighbours, "find_links", spy_find_links)
    actual = group_near_duplicate_embeddings(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), NNDescentSettings(tile_size=200)
    ).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in actual
    } == brute_force.cosine_groups(rows)
    assert {row.component_id for row in actual} == {0} and graphs[
        0
    ].links.count() <= 64 * len(rows)


def test_dense_cluster_degrees_are_computed_without_comparing_all_pairs(
    spark, monkeypatch
):
    def spy_in_tiles(queries, nodes, settings):
        tiles_df = original_in_tiles(queries, nodes, settings)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    # A hub that appears in every neighbour list, a dense cluster around it, exact duplicates,
    # and boundary points connected to only part of the cluster.
    rng = np.random.default_rng(2)
    cluster, boundary = (
        1 + scale * rng.standard_normal((size, 48))
        for size, scale in [(3000, 0.03), (20, 0.19)]
    )
    vectors = np.vstack(
        [np.ones(48), cluster, cluster[:5], 1e150 * cluster[5:10], boundary]
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    original_in_tiles = neighbours._in_tiles
    tile_row_counts = []
    monkeypatch.setattr(neighbours, "_in_tiles", spy_in_tiles)
    actual = group_near_duplicate_embeddings(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), NNDescentSettings(tile_size=50)
    ).collect()

    expected = brute_force.cosine_groups(rows)
    assert all(
        0 <= expected[row.vec_id][0] - row.n_links <= 1
        for row in actual
        if row.vec_id <= len(cluster)
    )
    partially_connected = [
        row for row in actual if 64 <= expected[row.vec_id][0] < len(cluster)
    ]
    assert partially_connected and all(
        (row.n_links, row.component_id) == expected[row.vec_id]
        for row in partially_connected
    )
    # An all-pairs comparison would replicate every vector across 60 tiles.
    assert max(tile_row_counts) < 10 * len(rows)


def test_large_clusters_connected_by_single_edge_form_one_component(spark):
    # Each label has two clusters just under the threshold angle apart, so only members with the same offset connect.
    rng, vectors = np.random.default_rng(3), []
    for label in range(4):
        offsets = 0.011 * rng.standard_normal((2, 500, 62))
        offsets[1, 0] = offsets[0, 0]
        for angle, cluster_offsets in zip([0, 0.199], offsets):
            vectors += [
                (np.append([np.cos(angle), np.sin(angle)], offset).tolist(), label)
                for offset in cluster_offsets
            ]
    rows = [(vec_id, *vector) for vec_id, vector in enumerate(vectors)]
    actual = group_near_duplicate_embeddings(
        create_df(spark, rows, EMBEDDINGS_SCHEMA),
        NNDescentSettings(leaf_size=32, tile_size=200),
    ).collect()
    assert {row.component_id for row in actual} == {0, 1000, 2000, 3000}
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in actual
    } == brute_force.cosine_groups(rows)


def test_audited_recall_counts_all_edges_and_is_not_inflated_by_easy_probes(spark):
    # A leaf size of 50 finds a sixth of the edges in the 300-vector cluster, but all edges of the uniquely labelled pairs.
    rng = np.random.default_rng(4)
    labels = [0] * 300 + [1 + i // 2 for i in range(600)]
    rows = [
        (vec_id, (1 + 0.02 * rng.standard_normal(16)).tolist(), label)
        for vec_id, label in enumerate(labels)
    ]
    low_recall_settings = NNDescentSettings(projections=1, leaf_size=50, max_passes=0)
    actual = group_near_duplicate_embeddings(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), low_recall_settings
    ).collect()
    assert {row.n_links for row in actual} == {49, 1} and np.isclose(
        actual[0].audited_recall, 49 / 299
    )


def test_search_continues_while_probe_has_neighbour_in_another_component(
    spark, monkeypatch
):
    def omit_node_on_first_seed(nodes, seed, settings):
        return original_projected_offers(
            nodes if seed else nodes.filter("node != 1"), seed, settings
        )

    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 0.1], 0), (2, [0.0, 1.0], 0)]
    original_projected_offers = neighbours._projected_offers
    monkeypatch.setattr(neighbours, "_projected_offers", omit_node_on_first_seed)
    result_df = group_near_duplicate_embeddings(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), NNDescentSettings(min_recall=0)
    )
    assert collect_sorted_rows(
        result_df.select("vec_id", "n_links", "component_id")
    ) == [(0, 1, 0), (1, 1, 0), (2, 0, 2)]


def test_invalid_and_incomparable_vectors_have_no_edges(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    incomparable = [
        ([1.0, 1.0], None),
        ([1.0, 1.0], None),
        ([1.0, 1.0], 1),
        ([1.0, 1.0, 0.0], 0),
    ]
    isolated = [(vector, 0) for vector in invalid_vectors * 2] + incomparable
    connected = [
        (100, [1.0, 1.0], 0),
        (100, [1.0, 1.0], 0),
        (101, [1e300, 1e300], 0),
        (102, [1.0, 1.0], 0),
    ]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(isolated)),
        *connected,
        (None, [1.0, 1.0], 0),
    ]
    actual = collect_sorted_rows(
        group_near_duplicate_embeddings(
            with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
        ).drop("audited_recall")
    )
    assert actual.pop(0) == (None, 0, None, True)
    assert actual[: len(isolated)] == [
        (vec_id, 0, vec_id, True) for vec_id in range(len(isolated))
    ]
    assert actual[len(isolated) :] == [
        (100, 2, 100, True),
        (101, 2, 100, False),
        (102, 2, 100, False),
    ]
