"""Tests for the toxicity classifier. All insults are made-up words."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from offblock.llm import queries
from offblock.llm.arrays import lengths_to_offsets
from offblock.llm.block_max import BlockMaxIndex, SparseRows
from offblock.llm.terms import extract_terms
from offblock.llm.toxicity import ToxicityModel, _select_discriminative_terms
from offblock.plans import joins
from offblock.plans.small_tables import literal_table
from tests.comparing import plan_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

INSULTS = ["zorbag", "wixnut", "yarpling", "vexwit", "zug"]


def make_toxic_text(seed):
    return f"{prose(seed)} {' '.join(random.Random(seed).choices(INSULTS, k=4))}"


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def reference_term_counts(text):
    words = [word.lower()[:64] for word in regex.findall(r"[\p{L}\p{N}]+", text or "")]
    return Counter(
        words
        + [f"{word[:n]}-" for word in words for n in (4, 5, 6, 7) if len(word) >= n]
    )


def to_sparse_rows(matrix):
    return SparseRows(
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
        lengths_to_offsets((matrix > 0).sum(axis=1)),
    )


CORPUS = [
    (doc_id, make_toxic_text(doc_id) if doc_id % 4 == 0 else prose(doc_id))
    for doc_id in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    edge_cases = [(None, 1), (1, None), (2, 7), (999, 1), *label_rows[:5]]
    return ToxicityModel.fit(
        with_clashing_columns(documents(spark, CORPUS)),
        labels(spark, label_rows + edge_cases),
    )


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_index_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    examples, query_vectors = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) * 1.0
        for n in (700, 60)
    )
    index = BlockMaxIndex.of(to_sparse_rows(examples), 30, block_size=8)
    for row, dot_products in enumerate(query_vectors @ examples.T):
        expected = sorted(np.flatnonzero(dot_products), key=lambda i: -dot_products[i])[
            :k
        ]
        actual, scores = index.search(*to_sparse_rows(query_vectors).row(row), k)
        assert (actual.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_index_search_skips_blocks(monkeypatch):
    index = BlockMaxIndex.of(to_sparse_rows(np.arange(1.0, 3201)[:, None]), 1)
    scanned = []
    score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex, "_score", lambda *args: scanned.extend(args[1]) or score(*args)
    )
    assert index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [3199, 3198]
    assert len(scanned) == 2


def test_terms_are_words_and_stems():
    texts = [None, "", "?!", "Straße, STRASSE; straßen 12½ a", "x" * 100, "é"]
    vocabulary, term_matrix = extract_terms(pa.array(texts))
    for row, text in enumerate(texts):
        terms, counts = term_matrix.row(row)
        assert dict(
            zip(vocabulary.take(terms).to_pylist(), counts)
        ) == reference_term_counts(text)


def test_evidence_matches_nearest_neighbours_by_tf_idf_cosine(spark, model):
    counts = {doc_id: reference_term_counts(text) for doc_id, text in CORPUS}
    features = model.vocabulary.filter(model.voters.idf > 0).to_pylist()
    idf = {
        term: 1 + math.log(301 / (1 + sum(term in tf for tf in counts.values())))
        for term in features
    }

    def vectorize(doc_id):
        weights = np.array(
            [
                (1 + math.log(n)) * idf[term] if (n := counts[doc_id][term]) else 0
                for term in features
            ]
        )
        n_words = sum(n for term, n in counts[doc_id].items() if not term.endswith("-"))
        weights = np.append(weights, 2 * (1 + math.log(n_words)) * weights.any())
        return weights / (np.linalg.norm(weights) or 1)

    examples = np.array([vectorize(doc_id) for doc_id in range(240)])
    for row in model.score(documents(spark, CORPUS[240:])).collect():
        cosines = examples @ vectorize(row.doc_id)
        assert [hit.cosine for hit in row.evidence] == pytest.approx(
            sorted(cosines[cosines > 0])[::-1][:10]
        )
        assert all(
            hit.cosine == pytest.approx(cosines[hit.doc_id]) for hit in row.evidence
        )
        assert (row.score >= 0.7) == (row.doc_id % 4 == 0)


def test_knn_votes_alone_distinguish_single_insult_from_toxic_text(spark):
    def make_hard_negative(seed):
        return f"{prose(seed)} {INSULTS[seed // 16 % len(INSULTS)]}"

    rows = [
        (
            n,
            (
                make_toxic_text(n)
                if n % 4 == 0
                else make_hard_negative(n) if n % 16 == 1 else prose(n)
            ),
        )
        for n in range(1000)
    ]
    model = ToxicityModel.fit(
        documents(spark, rows),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(800)]),
    )
    assert model.coefficients[-1] > 0
    for row in model.score(documents(spark, rows[800:])).collect():
        votes = Counter({True: 0.5, False: 0.5})
        for hit in row.evidence:
            votes[hit.toxic] += 1 / (math.sqrt(max(2 - 2 * hit.cosine, 0)) + 0.1)
        logit = model.coefficients @ [
            not row.evidence,
            bool(row.evidence),
            math.log(votes[True] / votes[False]),
        ]
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
        assert bool(row.evidence) == (row.doc_id % 4 == 0 or row.doc_id % 16 == 1)
        assert (row.score >= 0.7) == (row.doc_id % 4 == 0)


def test_edge_case_rows_and_long_text_with_toxic_suffix(spark, model):
    clean = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = with_clashing_columns(
        documents(
            spark, [*clean, (1, "word " * 1_000_000 + make_toxic_text(900).upper())]
        )
    )
    scores = [row.score for row in model.score(docs).select("score").collect()]
    assert len(set(scores[:-1])) == 1 and 0 <= scores[0] < 0.1 and 0.9 < scores[-1] <= 1
    assert model.keep_clean(docs).collect() == docs.where("doc_id IS NULL").collect()


@pytest.mark.parametrize(
    ("n_docs", "label", "least", "most"),
    [(0, 1, 0.5, 0.5), (20, 0, 0, 0.1), (20, 1, 0.9, 1)],
)
def test_empty_or_single_class_training_set(spark, n_docs, label, least, most):
    model = ToxicityModel.fit(
        documents(spark, CORPUS[:n_docs]),
        labels(spark, [(n, label) for n in range(20)]),
    )
    assert least <= model.score(documents(spark, CORPUS[:1])).first().score <= most
    assert model.score(documents(spark, [])).isEmpty()


def test_knn_votes_affect_score_with_too_few_examples_to_calibrate(spark, tiny_dir):
    rows = queries.toxicity_scores(spark, tiny_dir).collect()
    toxic_evidence_scores = [
        row.score
        for row in rows
        if row.evidence and all(hit.toxic for hit in row.evidence)
    ]
    assert (
        min(toxic_evidence_scores)
        > 0.5
        > max(row.score for row in rows if not row.evidence)
    )


def test_fit_respects_max_examples_and_max_terms(spark):
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)])
    model = ToxicityModel.fit(
        documents(spark, CORPUS), labels_df, max_examples=150, max_terms=3
    )
    assert (len(model.voters.ids), len(model.vocabulary)) == (150, 3)


def test_near_duplicates_of_long_toxic_text_do_not_lower_held_out_recall(spark, model):
    def predict_toxic_ids(classifier):
        return {
            row.doc_id
            for row in classifier.score(documents(spark, CORPUS[240:])).collect()
            if row.score >= 0.7
        }

    words = f"{prose(1000, 4000)} zug zug zug zug".split()
    near_dups = [
        (1000 + n, " ".join([*words[: 13 * n], f"edit{n}", *words[13 * n + 1 :]]))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (doc_id, 1) for doc_id, _ in near_dups
    ]
    model_with_dups = ToxicityModel.fit(
        documents(spark, CORPUS + near_dups), labels(spark, label_rows)
    )
    assert (
        predict_toxic_ids(model_with_dups)
        == predict_toxic_ids(model)
        == set(range(240, 300, 4))
    )
    assert sorted(model_with_dups.voters.ids) == [*range(240), 1000]


def test_vocabulary_includes_all_discriminative_terms(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(2500)]
    rows = [
        (n, " ".join(rng.sample(insults, 1200)) if n % 4 == 0 else prose(n))
        for n in range(240)
    ]
    model = ToxicityModel.fit(
        documents(spark, rows),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(240)]),
    )
    assert model.keep_clean(documents(spark, list(enumerate(insults)))).count() == 0
    clean_terms = reference_term_counts(" ".join(text for n, text in rows if n % 4))
    assert set(reference_term_counts(" ".join(insults))) - set(clean_terms) <= set(
        model.vocabulary.to_pylist()
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["few candidates", "too many"]
)
def test_term_selection_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    rates = {
        f"w{n}": {True: rng.uniform(0, 0.3), False: rng.uniform(-0.01, 0.03)}
        for n in range(300)
    }

    def make_text(toxic):
        return "".join(
            f"{word} " * rng.randint(1, 6)
            for word, rate in rates.items()
            if rng.random() < rate[toxic]
        )

    texts = [make_text(n % 4 == 0) for n in range(200)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    rows = [(n // 2, text, n % 4 == 0, n % 5) for n, text in enumerate(texts)]
    doc_counts = [
        (reference_term_counts(text), toxic, fold) for _, text, toxic, fold in rows
    ]

    def is_selected(term, held_out_fold):
        counts_by_class = toxic, clean = [
            [
                min(counts[term], 4)
                for counts, label, fold in doc_counts
                if label == is_toxic and fold != held_out_fold
            ]
            for is_toxic in (True, False)
        ]
        pooled_mean = np.mean(toxic + clean)
        g_stat = 2 * sum(
            sum(freqs) * math.log(np.mean(freqs) / pooled_mean)
            for freqs in counts_by_class
            if any(freqs)
        )
        return (
            np.count_nonzero(toxic) >= 3
            and np.mean(toxic) >= 8 * np.mean(clean)
            and g_stat >= 20
        )

    expected = {
        term: [is_selected(term, fold) for fold in range(6)]
        for term in reference_term_counts(" ".join(texts))
    }
    examples = literal_table(
        spark, rows, "doc_id long, text string, toxic boolean, fold long"
    )
    terms, masks = _select_discriminative_terms(examples, None)
    assert dict(zip(terms.to_pylist(), masks.tolist())) == {
        term: mask for term, mask in expected.items() if any(mask)
    }
    assert 0 < len(terms) < len(expected) and not masks.all()


def test_fit_does_not_shuffle_clean_texts_or_clean_only_terms(spark, monkeypatch):
    docs = documents(
        spark,
        [
            (n, make_toxic_text(n) if n % 4 == 0 else f"{prose(n)} harmless")
            for n in range(240)
        ],
    )
    count_dfs = []
    map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda *args: count_dfs.append(map_in_arrow(*args)) or count_dfs[-1],
    )
    ToxicityModel.fit(docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(240)]))
    emitted_terms = {row.term for df in count_dfs for row in df.collect()}
    assert "zorbag" in emitted_terms and "harmless" not in emitted_terms
    (clean_plan,) = (plan for plan in map(plan_of, count_dfs) if "NOT toxic" in plan)
    assert "hashpartitioning" not in clean_plan


def test_fit_keeps_near_duplicates_with_different_labels_and_distinct_texts_with_same_id(
    spark,
):
    article = prose(1000, 4000)
    rows = [
        (1, article),
        (2, f"{article} more"),
        (3, f"{article} zorbag"),
        (4, prose(4)),
        (4, prose(5)),
    ]
    examples = ToxicityModel.fit(
        documents(spark, rows), labels(spark, [(1, 0), (2, 0), (3, 1), (4, 0)])
    ).voters
    assert sorted(zip(examples.ids, examples.toxic)) == [
        (1, False),
        (3, True),
        (4, False),
        (4, False),
    ]


def test_held_out_accuracy_and_calibration(spark, small_dir):
    scores = queries.toxicity_scores(spark, small_dir)
    held_out = (
        scores.where("held_out")
        .join(queries.table(spark, small_dir, "labels"), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out)
    assert true_positives >= 0.75 * sum(row.toxic for row in held_out)
    assert np.mean([(row.score - row.toxic) ** 2 for row in held_out]) < 0.04
