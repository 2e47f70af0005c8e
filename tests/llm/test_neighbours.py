import math
from collections import defaultdict

import numpy as np
import pytest

from termwise.llm import queries
from termwise.llm.kdtree import KdTree, PointIndex
from termwise.llm.neighbours import NeighbourSearch, chi_square_quantile
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, read_rows, get_sample_folder, collect_tuples


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<float>", rows)
    )


def compute_recall(result_df, vectors, query_ids, k=20):
    """Validate ranks, ordering and scores, then return recall@k against the exact neighbours."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_tuples(result_df):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], abs=1e-12
        )
    assert list(neighbours_by_query) == list(query_ids) and all(
        len(neighbours) == k and neighbours == sorted(neighbours)
        for neighbours in neighbours_by_query.values()
    )
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        exact_ranking = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(exact_ranking[exact_ranking != query_id][:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.95, 16),
        chi_square_quantile(0.5, 7),
    ]
    assert actual == pytest.approx([3.8415, 26.2962, 6.3458], abs=1e-4)


def test_nearest_first_yields_points_by_distance_within_search_radius():
    points = np.random.default_rng(0).standard_normal((5000, 3))
    squared_distances = ((points - 0.3) ** 2).sum(axis=1)
    visited = np.concatenate(
        list(PointIndex(points).nearest_first(np.full(3, 0.3), lambda: 2.0))
    )
    assert (
        visited.tolist()
        == np.argsort(squared_distances)[: (squared_distances <= 2).sum()].tolist()
    )


def test_kd_tree_prunes_only_distant_leaves():
    points = np.random.default_rng(0).standard_normal((5000, 3))
    tree = KdTree.fit(points, 64)
    nearby_leaves = set(tree.leaf_of(points[((points - 1) ** 2).sum(axis=1) <= 0.5]))
    assert (
        nearby_leaves <= set(candidate_leaves := tree.leaves_within(np.ones(3), 0.5))
        and len(candidate_leaves) < 20
    )


def test_query_meets_recall_target(spark):
    data_dir = get_sample_folder("sf0.1")
    vectors = np.array(
        [row["embedding"] for row in read_rows(data_dir, "embeddings", "vec_id")]
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, data_dir),
            vectors,
            range(0, len(vectors), 20),
        )
        >= 0.95
    )


def test_recall_with_many_shards_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 40))
    vectors = centres[rng.integers(30, size=3000)] + 0.3 * rng.standard_normal(
        (3000, 40)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = NeighbourSearch(shard_rows=100, sample_rows=1000).search(
        df, df.filter("vec_id % 20 = 0")
    )
    assert compute_recall(result_df, vectors, range(0, 3000, 20)) >= 0.95


def test_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_rows = [
        *enumerate([None, [0, 0], [1, None], [math.nan, 1], [math.inf, 1], []], 10),
        (None, [9, 9]),
    ]
    df = embeddings(
        spark,
        [(0, [1, 1]), (3, [2, 0]), (2, [2]), (2, [2]), (1, [-1, 0]), *invalid_rows],
    )
    result_df = NeighbourSearch().search(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert collect_tuples(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1])])
    for vectors_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert NeighbourSearch().search(vectors_df, query_df).isEmpty()
