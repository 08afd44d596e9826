import math

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import pivot_search, queries
from offblock.llm.pivot_search import PivotIndex, quantize
from offblock.plans.small_tables import literal_table
from tests.comparing import assert_matches_sql, assert_same_rows, plan_of
from tests.llm.corpus import with_clashing_columns


def brute_force_top_k(rows, query_rows, k):
    def filter_valid(pairs):
        return [
            (vec_id, vector)
            for vec_id, vector in pairs
            if vector is not None and None not in [vec_id, *vector]
        ]

    def score(left, right):
        return max(-(2**63), min(sum(x * y for x, y in zip(left, right)), 2**63 - 1))

    candidates = filter_valid(rows)
    for query_id, query in {
        (vec_id, tuple(vector)) for vec_id, vector in filter_valid(query_rows)
    }:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def clusters(size):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-300, 300, (8, 6))
    return list(
        enumerate(
            (
                centroids[rng.integers(8, size=size)] + rng.integers(-9, 9, (size, 6))
            ).tolist()
        )
    )


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, "vec_id long, vector array<long>")
    )


EDGE_CASE_VECTORS = [
    (900, None),
    (901, [1, None]),
    (None, [5] * 6),
    (902, []),
    (903, [0] * 6),
    (904, [700]),
    (904, [700]),
]
LARGE_MAGNITUDE_VECTORS = [
    (1, [2**40, 1]),
    (2, [2**20, 3]),
    (3, [2**20, 2]),
    (4, [2**62, 2**62]),
    (5, [-(2**62), 7]),
    (6, [-(2**63), 0]),
]
CASES = {
    "clusters": clusters(500) + EDGE_CASE_VECTORS,
    "ties": list(
        enumerate(
            np.random.default_rng(1).integers(-1, 2, (300, 3)).tolist()
            + [[1, 1, 1]] * 200,
            -50,
        )
    ),
    "huge": LARGE_MAGNITUDE_VECTORS,
    "fewer than k": [(1, [1]), (2, [-1])],
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_search_matches_brute_force(spark, case):
    rows = CASES[case]
    query_rows = rows[::9] + rows[-7:]
    index = PivotIndex.build(
        make_vectors_df(spark, rows), cell_rows=40, annulus_rows=4, sample_rows=100
    )
    actual = index.search(make_vectors_df(spark, query_rows), k=4, block_rows=30)
    assert_same_rows(actual, list(brute_force_top_k(rows, query_rows, 4)))
    assert "Cartesian" not in plan_of(actual) and "NestedLoop" not in plan_of(actual)


def test_bounds_prune_candidates(monkeypatch):
    angles = np.linspace(0, 3, 2000)
    points = np.rint(10_000 * np.column_stack([np.cos(angles), np.sin(angles)]))
    keys = {
        "distance": np.linalg.norm(points - points[0], axis=1),
        "norm": np.linalg.norm(points, axis=1),
    }
    rows = list(enumerate(points.astype(int).tolist()))
    cell = pa.table(
        {"vec_id": range(len(rows)), "vector": [vector for _, vector in rows], **keys}
    )
    query_block = pa.table(
        {
            "query_id": [700],
            "asked": [0],
            "vector": [rows[700][1]],
            "to_beat": [-math.inf],
        }
    )
    scored = []
    original_fn = pivot_search._inner_products
    monkeypatch.setattr(
        pivot_search,
        "_inner_products",
        lambda lhs, rhs: scored.extend(rhs) or original_fn(lhs, rhs),
    )
    actual = pivot_search._search_cell(cell, query_block, points[0], 3, 20)
    assert actual["vec_id"].to_pylist() == [
        row[2] for row in brute_force_top_k(rows, [rows[700]], 3)
    ]
    assert len(scored) <= 100


def test_quantize_handles_edge_cases(spark):
    rows = [
        ([0.999, -0.001],),
        (None,),
        ([None],),
        ([math.nan],),
        ([-math.inf],),
        ([1e38],),
    ]
    actual = (
        literal_table(spark, rows, "embedding array<float>")
        .select(quantize("embedding"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [255, -1],
        None,
        None,
        None,
        None,
        [2**63 - 1],
    ]


def test_query_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, tiny_dir), tiny_dir, queries.NEAREST_VECTORS_SQL
    )
