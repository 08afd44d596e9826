import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from offblock.llm import queries, substring_dedup
from offblock.llm.substring_dedup import remove_duplicate_substrings
from tests.building import read_table
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def brute_force_dedup(rows, width=50):
    """Yield each row's ID, removed spans and retained bytes, using a dictionary of all sliding windows."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - width + 1):
            if min_id_by_window[data[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def make_overlapping_docs(seed, n_docs=60):
    """Build documents from slices of a few sources, so matches overlap, are adjacent or just miss the minimum width."""
    rng = random.Random(seed)
    sources = [prose(i) for i in range(4)] + ["z" * 300]

    def sample_slice():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([10, 45, 48, 49, 50, 51, 60, 150])]

    return [
        (
            rng.randrange(-20, 40),
            "".join(sample_slice() for _ in range(rng.randrange(6))),
        )
        for _ in range(n_docs)
    ]


def assert_matches_brute_force(spark, rows, width=50, **settings):
    result = remove_duplicate_substrings(documents(spark, rows), width, **settings)
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.removed)), row.kept)
            for row in result.collect()
        ],
        list(brute_force_dedup(rows, width)),
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"shard_bytes": 700},
        {"crowded_windows": 40},
        {"crowded_windows": 0},
        {"width": 8},
        {"width": 23},
    ],
)
def test_overlapping_matches_ties_and_edge_case_rows(spark, settings):
    rows = make_overlapping_docs(len(str(settings))) + list(
        enumerate(EDGE_CASE_TEXTS * 2, 100)
    )
    assert_matches_brute_force(
        spark, rows + rows[:9] + [(None, text) for _, text in rows[:9]], **settings
    )


def test_chunked_bucket_merge_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_MERGED_AT_ONCE", 64)
    monkeypatch.setattr(substring_dedup, "_RUN_WINDOWS", 16)
    assert_matches_brute_force(spark, make_overlapping_docs(7), shard_bytes=1500)


def test_ignores_matches_spanning_documents_and_repeats_within_a_document(spark):
    passage = prose(1)[:60].encode("ascii", "replace").decode()
    rows = [
        (1, passage[:30]),
        (2, passage[30:]),
        (3, passage * 3),
        (4, passage[:49]),
        (5, passage[:50]),
    ]
    actual = dict(
        remove_duplicate_substrings(documents(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert actual == {
        doc_id: b"" if doc_id == 5 else text.encode() for doc_id, text in rows
    }


def test_very_long_texts(spark):
    long_text = prose(3, 40_000)
    assert_matches_brute_force(
        spark,
        [(1, long_text), (2, "x" + long_text[5:] + "a" * 70_000), (3, "a" * 100_000)],
    )


def test_whole_characters_option_respects_utf8_boundaries(spark):
    shared = "x" * 60
    docs = documents(spark, [(1, f"é{shared}東"), (2, f"<©{shared}杯>")])
    assert (
        remove_duplicate_substrings(docs).where("doc_id = 2").first().kept
        == b"<\xc2\xaf>"
    )
    assert (
        remove_duplicate_substrings(docs, whole_characters=True)
        .where("doc_id = 2")
        .first()
        .kept
        == b"<>"
    )


def test_preserves_other_columns_and_shuffles_text_once(spark):
    docs = with_clashing_columns(documents(spark, [(1, prose(1)), (2, prose(1))]))
    result = remove_duplicate_substrings(docs)
    rows = sorted(result.collect())
    assert sorted(result.columns) == sorted(docs.columns)
    assert [row.kept for row in rows] == [prose(1).encode(), b""]
    assert {(row.shard, row["odd.name"]) for row in rows} == {("own", "own")}
    assert plan_of(result).count("ReusedExchange") == 2


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, "x" * 60)], [(1, "short"), (2, "short")]]
)
def test_tables_without_eligible_windows(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_phrase_in_every_document_does_not_skew_buckets():
    rng = random.Random(0)
    texts = [
        f"{rng.randbytes(4).hex()}{prose(0)[:40]}{rng.randbytes(4).hex()}"
        for _ in range(500)
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    docs = pa.table({"shard": [0] * len(rows), "row": rows})

    def get_max_bucket_fraction(skew_threshold):
        steps = substring_dedup._DedupSteps(50, False, 32, skew_threshold)
        anchors = steps.list_anchors(docs)
        two_shard_stats = steps.take_census(pa.concat_tables([anchors, anchors]))[
            : len(anchors)
        ]
        runs = steps.sort_shard(docs, two_shard_stats).drop_null()
        bucket_sizes = sum(
            (Counter({run["bucket"]: len(run["order"])}) for run in runs.to_pylist()),
            Counter(),
        )
        return max(bucket_sizes.values()) / bucket_sizes.total()

    assert get_max_bucket_fraction(10**9) > 0.3
    assert get_max_bucket_fraction(100) < 0.06


def test_sharding_colocates_small_duplicate_groups_and_splits_large_ones(spark):
    rows = [(doc_id, prose(int(doc_id < 3))) for doc_id in range(1000)]
    assignments = (
        substring_dedup._assign_shards(documents(spark, rows), 8, lane_bytes=2000)
        .select("shard", "row.doc_id")
        .collect()
    )
    assert len({shard for shard, doc_id in assignments if doc_id < 3}) == 1
    assert max(Counter(shard for shard, _ in assignments).values()) < 200


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(tiny_dir, "documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (_, text), (doc_id, spans, deduped) in zip(rows, brute_force_dedup(rows))
    ]
    assert_same_rows(queries.repeated_passages(spark, tiny_dir), expected)
