import random
import re
from itertools import combinations

import pytest
import xxhash

from offblock.llm import queries
from offblock.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from offblock.plans.joins import SizedTable
from offblock.plans.small_tables import literal_table
from tests.building import read_table
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.llm.test_components import reference_components


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_dedup(rows):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = reference_components(
        hashes,
        (
            pair
            for pair in combinations(hashes, 2)
            if distance(*map(hashes.get, pair)) <= 4
        ),
    )
    return [(doc_id, hashes[doc_id], roots[doc_id]) for doc_id, _ in rows]


@pytest.mark.parametrize("max_distance", [0, 2, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(600):
        bits = rng.sample(rng.choice([range(64), range(52, 64)]), rng.randint(1, 6))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    fingerprint_table = SizedTable.of(
        literal_table(spark, zip(fingerprints), "fingerprint long")
    )
    edges = find_fingerprint_edges(fingerprint_table, max_distance).collect()
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert len(set(edges)) == len(edges) <= len(similar_pairs)
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_edge_case_and_long_texts_with_broadcast_disabled(spark, tight_limits):
    variants = [prose(1, 900) + f" extra {i}" for i in range(5)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "ONE",
                "one two three",
                *variants,
                *[prose(2)] * 20,
                prose(3, 70_000),
            ],
            -3,
        )
    )
    groups = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows + rows[:3]))
    )
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in groups.collect()
    ]
    assert_same_rows(actual, brute_force_dedup(rows + rows[:3]))


def test_dedup_keeps_one_row_per_group(spark):
    rows = [
        (5, prose(1)),
        (3, prose(1)),
        (3, prose(1)),
        (None, prose(1)),
        (None, prose(2)),
        (None, prose(2)),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (3, prose(3)), (8, None), (9, "")])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "text"),
        [(3, prose(1)), (None, prose(2)), (3, prose(3)), (8, None)],
    )


def test_dedup_shuffles_text_once(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(
        drop_near_duplicates(queries.table(session, tiny_dir, "documents")), "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*\brow\b", plan)) == 1


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(tiny_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in brute_force_dedup(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, tiny_dir), expected)
