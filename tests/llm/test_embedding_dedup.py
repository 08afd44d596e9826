import math

import numpy as np
import pytest

from offblock.llm import queries
from offblock.llm.embedding_dedup import find_similar_vector_groups
from offblock.plans.small_tables import literal_table
from tests.building import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns
from tests.llm.test_components import reference_components

NEAR_CERTAIN_PROBABILITY = 1 - 1e-12


def embeddings(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, "vec_id long, embedding array<float>, label int")
    )


def brute_force_dedup(rows):
    ids, vectors, labels = zip(*rows)
    vectors = np.array(vectors, np.float32).astype(float)
    labels = np.array(labels)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_components(ids, np.array(ids)[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, int(n), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]


def make_pairs_with_cosine(cosine, n_pairs):
    rng = np.random.default_rng(0)
    for _ in range(n_pairs):
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        yield from (
            base.tolist(),
            (3 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)).tolist(),
        )


@pytest.mark.parametrize("lane_rows", [7, 512])
def test_dense_cluster_chain_and_duplicates_match_brute_force(spark, lane_rows):
    rng = np.random.default_rng(0)
    cluster = rng.standard_normal(8) + 0.25 * rng.standard_normal((120, 8))
    chain = [[math.cos(step / 3), math.sin(step / 3), *[0.0] * 6] for step in range(9)]
    vectors = [
        *cluster.tolist(),
        *chain,
        *[cluster[0].tolist()] * 30,
        *rng.standard_normal((50, 8)).tolist(),
    ]
    rows = [
        (vec_id, vec, vec_id % 5 // 4)
        for vec_id, vec in zip(rng.permutation(len(vectors)).tolist(), vectors)
    ]
    actual = find_similar_vector_groups(
        embeddings(spark, rows), recall=NEAR_CERTAIN_PROBABILITY, lane_rows=lane_rows
    )
    assert_same_rows(actual, brute_force_dedup(rows))


def test_splitting_skewed_bucket_and_hot_vector_preserves_results(spark, tight_limits):
    rng = np.random.default_rng(1)
    near_dups = rng.standard_normal(16) + 0.01 * rng.standard_normal((40, 16))
    vectors = [
        *near_dups.tolist(),
        *[rng.standard_normal(16).tolist()] * 40,
        *rng.standard_normal((40, 16)).tolist(),
    ]
    rows = [(vec_id, vec, 0) for vec_id, vec in enumerate(vectors)]
    assert_same_rows(
        find_similar_vector_groups(embeddings(spark, rows), lane_rows=7),
        brute_force_dedup(rows),
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rows = [
        (vec_id, vec, 0)
        for vec_id, vec in enumerate(make_pairs_with_cosine(0.9301, 500))
    ]
    rows += [
        (vec_id, vec, 1)
        for vec_id, vec in enumerate(make_pairs_with_cosine(0.9299, 500), 1000)
    ]
    matched = [
        row.vec_id
        for row in find_similar_vector_groups(embeddings(spark, rows))
        .where("n_links > 0")
        .collect()
    ]
    assert len(matched) >= 980 and max(matched) < 1000


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vec, 1) for vec_id, vec in enumerate(invalid_vectors, 10)] + [
        (30, [1.0], None),
        (31, [1.0], None),
    ]
    similar_rows = [
        (1, [1e38, 1e38], 1),
        (2, [1e-38, 1e-38, 0.0], 1),
        (2, [1e-38, 1e-38, 0.0], 1),
    ]
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]
    actual = find_similar_vector_groups(
        embeddings(spark, [*rows, *similar_rows, (None, [1.0, 1.0], 1)])
    )
    assert_same_rows(actual, expected + [(row[0], 0, row[0], True) for row in rows])


def test_empty_table(spark):
    assert find_similar_vector_groups(embeddings(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [tuple(row.values()) for row in read_table(tiny_dir, "embeddings")]
    assert_same_rows(queries.embedding_groups(spark, tiny_dir), brute_force_dedup(rows))
