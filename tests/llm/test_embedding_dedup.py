"""Test projection forest deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from cohortlens.llm import embedding_dedup
from cohortlens.llm.embedding_dedup import find_near_duplicate_vectors
from cohortlens.llm.projection_forest import ProjectionForest, ForestSettings
from tests.llm import plain
from tests.llm.corpus import create_dataframe, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def crowd():
    """Return singletons, pairs either side of the threshold, a chain, exact duplicates and two concentric clusters."""
    rng = np.random.default_rng(8)
    base_vectors = normalize_vectors(rng.normal(size=(300, 32)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(make_vectors_with_similarity(rng, chain[-1], 0.93))
    neighbors = [
        make_vectors_with_similarity(rng, base_vectors[10:60], 0.9001),
        make_vectors_with_similarity(rng, base_vectors[60:110], 0.8999),
    ]
    clusters = [
        make_vectors_with_similarity(rng, np.tile(base_vectors[1], (size, 1)), cosine)
        for size, cosine in [(350, 0.995), (120, 0.94)]
    ]
    return rng.permutation(
        np.vstack(
            [base_vectors, chain, *neighbors, *clusters, np.tile(chain[5], (200, 1))]
        )
    )


@pytest.mark.parametrize(
    ("leaf_size", "branch_bytes", "sample_size"),
    [(2048, 2**26, 2048), (40, 0, 200), (60, 0, 0), (20, 2**15, 200), (20, 2**26, 0)],
)
def test_links_and_components_match_brute_force(
    spark, crowd, leaf_size, branch_bytes, sample_size
):
    adjacency = crowd @ crowd.T >= 0.9
    roots = plain.find_connected_components(
        range(len(crowd)), np.argwhere(adjacency).tolist()
    )
    settings = ForestSettings(leaf_size, recall=0.99999, branch_bytes=branch_bytes)
    result_df = find_near_duplicate_vectors(
        create_dataframe(spark, enumerate(crowd.tolist()), VECTORS_SCHEMA),
        0.9,
        settings,
        sample_size,
    )
    assert sorted(result_df.collect()) == [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()
    ]


@pytest.mark.parametrize("rows", [10**4, 10**8])
def test_pairs_at_threshold_meet_target_recall(rows):
    rng = np.random.default_rng(9)
    left = normalize_vectors(rng.normal(size=(2000, 64)))
    forest = ProjectionForest.sized_for(rows, 0.9, ForestSettings(recall=0.95))
    sides = (left, make_vectors_with_similarity(rng, left, 0.9))
    recalled_rows = set()
    for tree in range(forest.trees):
        left_assignments, right_assignments = (
            set(zip(*forest.route(side, tree))) for side in sides
        )
        recalled_rows |= {row for row, _ in left_assignments & right_assignments}
        assert len(left_assignments) > len(left)
    assert len(recalled_rows) / len(left) > 0.935


def test_routing_via_branches_matches_full_tree_routing():
    vectors = normalize_vectors(np.random.default_rng(13).normal(size=(5000, 16)))
    forest = ProjectionForest(2, 3, 1, 5, 0.1, 42)
    leaf_assignments = []
    for trunk in range(forest.trunks):
        rows, branches = forest.branches(vectors, trunk)
        for branch in np.unique(branches).tolist():
            branch_rows = rows[branches == branch]
            leaf_assignments += [
                (row, leaf)
                for leaf, members in forest.leaves_of(branch, vectors[branch_rows])
                for row in branch_rows[members]
            ]
    assert sorted(leaf_assignments) == sorted(
        pair
        for tree in range(forest.trees)
        for pair in zip(*forest.route(vectors, tree))
    )


@pytest.mark.parametrize("rows", [5 * 10**4, 5 * 10**6, 10**9])
def test_shared_trunks_reduce_shuffled_rows_by_more_than_half(rows):
    vectors = normalize_vectors(np.random.default_rng(14).normal(size=(200, 64)))
    forest = ProjectionForest.sized_for(rows, 0.9, ForestSettings(), dimensions=64)
    shuffled_row_count = sum(
        len(forest.branches(vectors, trunk)[0]) for trunk in range(forest.trunks)
    )
    assert 2 * shuffled_row_count < sum(
        len(forest.route(vectors, tree)[0]) for tree in range(forest.trees)
    )


def test_blocks_cover_non_clique_pairs_once_and_skip_most_clique_pairs():
    clique = np.repeat([-1, 0, 1], [700, 4000, 30])
    members = np.arange(len(clique))
    pair_counts = np.zeros((len(clique), len(clique)), np.int8)
    for left, right in embedding_dedup._iter_pair_blocks(
        members, members, clique, one_stripe=True
    ):
        pair_counts[np.ix_(left, right)] += 1
    same_clique = (clique[:, None] == clique) & (clique >= 0)
    assert (pair_counts[np.triu(~same_clique, 1)] == 1).all()
    assert pair_counts[np.triu(same_clique, 1)].mean() < 0.2


def test_leaves_stay_small_for_anisotropic_vectors():
    rng = np.random.default_rng(11)
    vectors = make_vectors_with_similarity(
        rng, np.tile(normalize_vectors(rng.normal(size=64)), (20_000, 1)), 0.75
    )
    settings = ForestSettings(200)

    def weighted_mean_leaf_size(forest):
        sizes = np.concatenate(
            [
                np.unique(forest.route(vectors, tree)[1], return_counts=True)[1]
                for tree in range(6)
            ]
        )
        return np.average(sizes, weights=sizes)

    cosines = embedding_dedup._cosines_below_threshold([vectors[:300]], 0.9)
    assert (
        weighted_mean_leaf_size(
            ProjectionForest.sized_for(len(vectors), 0.9, settings, cosines)
        )
        < 2 * settings.leaf_size
    )
    assert (
        weighted_mean_leaf_size(ProjectionForest.sized_for(len(vectors), 0.9, settings))
        > 4 * settings.leaf_size
    )


def test_skips_comparisons_within_dense_cluster(spark):
    rng = np.random.default_rng(10)
    base_vectors = normalize_vectors(rng.normal(size=(20, 32)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_with_similarity(
                rng, np.tile(base_vectors[0], (3000, 1)), 0.999
            ),
        ]
    )
    distinct_df = create_dataframe(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    ).selectExpr("embedding", "vec_id AS node")
    forest = ProjectionForest.sized_for(
        len(vectors), 0.9, ForestSettings(50, branch_bytes=0)
    )
    points_df = embedding_dedup._assign_cliques(
        distinct_df, 0.9, embedding_dedup._sample_unit_vectors(distinct_df, 100)
    )
    tiles_df = embedding_dedup._assign_tiles(
        points_df, forest, range(forest.trunks), 50
    )
    assert (
        tiles_df.groupBy("branch", "low", "high")
        .count()
        .filter("count > 200")
        .isEmpty()
    )
    assert (
        tiles_df.filter("node >= 20")
        .groupBy("branch", "node")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1024])
def test_quantization_respects_error_bound_and_preserves_routing(dimensions):
    vectors = normalize_vectors(
        np.random.default_rng(15).standard_cauchy((1000, dimensions))
    )
    forest = ProjectionForest(1, 1, 2, 6, 0.1, 42)
    dequantized = embedding_dedup._dequantize(embedding_dedup._encode(vectors))
    assert np.abs(
        dequantized @ dequantized.T - vectors @ vectors.T
    ).max() <= embedding_dedup._cosine_error_bound(dimensions)
    assert np.array_equal(forest.route(dequantized, 0), forest.route(vectors, 0))


def test_borderline_pairs_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(16)
    cosines = [
        0.9 + sign * gap for gap in np.geomspace(1e-12, 1e-2, 100) for sign in (1, -1)
    ]
    base_vectors = normalize_vectors(rng.normal(size=(len(cosines), 64)))
    vectors = np.vstack(
        [
            base_vectors,
            [
                make_vectors_with_similarity(rng, base_vector, cosine)
                for base_vector, cosine in zip(base_vectors, cosines)
            ],
        ]
    )
    vectors_df = create_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = sorted(
        find_near_duplicate_vectors(
            vectors_df, settings=ForestSettings(50, recall=0.99999)
        ).collect()
    )
    assert [row.n_links for row in actual] == 2 * [
        int(cosine > 0.9) for cosine in cosines
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e300, -0.0],
        [1e-320, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *enumerate(valid_vectors, start=20),
        (20, [1.0, 0.0]),
        (20, None),
        (None, [1.0, 0.0]),
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(create_dataframe(spark, rows, VECTORS_SCHEMA))
    ).collect()
    singletons = [(n, 0, n, True) for n in (*range(12), 23, 24)]
    expected = {
        *singletons,
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (None, 0, None, False),
    }
    assert (len(actual), set(actual)) == (len(expected), expected)


def test_duplicate_id_resolves_to_same_vector_regardless_of_row_order(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0])]
    input_dfs = [
        create_dataframe(spark, rows, VECTORS_SCHEMA),
        create_dataframe(spark, rows[::-1], VECTORS_SCHEMA),
    ]
    actual, actual_reversed = (
        sorted(find_near_duplicate_vectors(df).collect()) for df in input_dfs
    )
    expected_if_first = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    expected_if_second = [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False)]
    assert actual == actual_reversed and actual in (
        expected_if_first,
        expected_if_second,
    )


def test_vectors_with_null_elements_do_not_collide_with_valid_vectors(spark):
    vectors = [
        [1.0, None, 2.0],
        [None, 1.0, 2.0],
        [1.0, 2.0],
        [1.0, 2.1],
        [1.0, 2.0, None],
    ]
    result_df = find_near_duplicate_vectors(
        create_dataframe(spark, enumerate(vectors), VECTORS_SCHEMA)
    )
    assert sorted(result_df.filter("n_links > 0").collect()) == [
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]


def test_handles_high_dimensional_vectors(spark):
    rng = np.random.default_rng(12)
    base_vector = normalize_vectors(rng.normal(size=8192))
    vectors = [
        base_vector,
        make_vectors_with_similarity(rng, base_vector, 0.91),
        make_vectors_with_similarity(rng, base_vector, 0.89),
    ]
    result_df = find_near_duplicate_vectors(
        create_dataframe(
            spark, enumerate(vector.tolist() for vector in vectors), VECTORS_SCHEMA
        )
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]
