import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import packing, queries
from offblock.llm.packing import (
    materialize_batches,
    find_optimal_boundaries,
    pack_documents,
    plan_batches,
)
from offblock.plans.small_tables import literal_table
from tests.building import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def padding(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


def assert_valid_packing(plan, token_counts, max_length, n_buckets, token_budget):
    """Assert that each token is packed once, padding is minimal, and each bucket has at most one partial batch."""
    expected = [
        (doc_id, start, min(n_tokens - start, max_length))
        for doc_id, n_tokens in token_counts
        for start in range(0, max(n_tokens, 1), max_length)
    ]
    assert_same_rows(
        [(row.doc_id, row.token_start, row.n_tokens) for row in plan], expected
    )
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in plan)
    histogram = Counter(row.n_tokens for row in plan if row.n_tokens)
    assert sum(row.padding for row in plan) == padding(
        histogram, find_optimal_boundaries(histogram, n_buckets)
    )

    batches = defaultdict(list)
    partial_batch_buckets = []
    for row in filter(lambda row: row.n_tokens, plan):
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for rows in batches.values():
        (length,) = {row.bucket_length for row in rows} | {
            row.n_tokens + row.padding for row in rows
        }
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert len(rows) * length <= token_budget
        partial_batch_buckets += [length] * (len(rows) < token_budget // length)
    assert len(set(partial_batch_buckets)) == len(partial_batch_buckets)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_match_brute_force(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = [
        (*splits, longest)
        for size in range(n_buckets)
        for splits in combinations(shorter, size)
    ]
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert tuple(boundaries) in candidates
    assert padding(histogram, boundaries) == min(
        padding(histogram, candidate) for candidate in candidates
    )


def test_plan_with_skew_and_edge_cases_is_independent_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(0)
    rows = [(n, rng.choice([17, 17, rng.randint(1, 200)])) for n in range(600)]
    rows += [
        (None, 5),
        (None, 5),
        (1, 64),
        (1, 128),
        (700, 0),
        (701, None),
        (702, -4),
        (703, 20_000),
    ]
    lengths = literal_table(spark, rows, "doc_id long, n_tokens long").selectExpr(
        "*", "0 AS lane", "0 AS total"
    )
    plan = plan_batches(lengths, 64, 4, 300).collect()
    assert_valid_packing(
        plan, [(doc_id, max(n_tokens or 0, 0)) for doc_id, n_tokens in rows], 64, 4, 300
    )
    monkeypatch.setattr(packing, "_SEQUENCES_PER_LANE", 10)
    assert_same_rows(plan_batches(lengths.repartition(7), 64, 4, 300), plan)


def test_materialized_batches_contain_every_token(spark, vocabulary, library_ids):
    rows = list(enumerate([*EDGE_CASE_TEXTS, *map(prose, range(10))]))
    docs = documents(spark, rows)
    batches = materialize_batches(
        pack_documents(docs, vocabulary, 100, 3, 400), docs, vocabulary, pad_id=-1
    ).collect()
    actual = [
        sequence
        for batch in batches
        for sequence in zip(batch.doc_ids, batch.lengths, batch.token_ids)
    ]
    assert all(len(set(map(len, batch.token_ids))) == 1 for batch in batches)
    assert all(set(ids[length:]) <= {-1} for _, length, ids in actual)
    encoded = [(doc_id, library_ids(text)) for doc_id, text in rows]
    expected = [
        (doc_id, ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    ]
    assert_same_rows(
        [(doc_id, ids[:length]) for doc_id, length, ids in actual], expected
    )


def test_empty_table_and_invalid_token_budget(spark):
    empty_df = literal_table(spark, [], "doc_id long, n_tokens long")
    assert plan_batches(empty_df, 8, 2, 8).isEmpty()
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(empty_df, 9, 2, 8)


def test_query_packs_every_token(spark, tiny_dir, library_ids):
    token_counts = [
        (row["doc_id"], len(library_ids(row["text"])))
        for row in read_table(tiny_dir, "documents")
    ]
    assert_valid_packing(
        queries.training_batches(spark, tiny_dir).collect(),
        token_counts,
        2048,
        16,
        32_768,
    )
