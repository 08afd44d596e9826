"""Toxicity scoring with k-nearest neighbours (kNN) over exact TF-IDF cosine similarity.

Abuse is often a few words in a long text, so over the full vocabulary a text's neighbours would only
share its language and topic. As is usual for kNN text classification (Yang and Pedersen, 1997),
vectors therefore keep only the terms significantly associated with the label, plus a wildcard term
that matches every word. The wildcard separates one insult in a long text from a dozen in a short one.

Neighbours are retrieved from a block-max index, and the score depends only on their inverse-distance
weighted votes. Logistic regression calibrates the votes into a probability. It is fitted on
out-of-fold examples, held out from both term selection and the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import (
    iter_chunk_slices,
    from_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_text_chunks,
    to_lists,
    unpack,
    to_contiguous_array,
)
from offblock.llm.block_max import BlockMaxIndex, SparseRows
from offblock.llm.frames import with_struct_fields
from offblock.llm.simhash import find_near_duplicate_groups
from offblock.llm.terms import extract_terms, term_frequencies
from offblock.plans.checkpoints import materialize, scratch_folder
from offblock.plans.crowds import num_shuffle_tasks
from offblock.plans.joins import SizedTable

_FOLDS = 5

# A selected term must reach this G statistic and this lift (frequency in toxic texts relative to clean ones).
_G_STATISTIC_THRESHOLD = 20.0
_MIN_LIFT = 8.0

# Require a term to occur in several toxic texts and cap its count in each, so that no single text dominates.
_MIN_DOC_FREQUENCY = 3
_MAX_TERM_FREQUENCY = 4

# Fixed inverse document frequency for the wildcard term, which matches every word.
_ANY_WORD_IDF = 2.0

# Votes are weighted by 1 / (distance + _NEAREST), so that an exact match does not override the other neighbours.
_NEAREST = 0.1
_PRIOR_VOTE = 0.5

# Calibration coefficients: an intercept for texts without neighbours, one for the rest, and a slope for the vote log-odds.
# With little data the fit shrinks towards these values, under which a score is just the toxic fraction of the votes.
_DEFAULT_COEFFICIENTS = (0.0, 0.0, 1.0)
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50
_TERM_COUNT_CHUNK_BYTES = 1024 * 1024

_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>, terms array<string>"


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN toxicity classifier: the selected terms, the example index and the calibration coefficients."""

    vocabulary: pa.StringArray
    voters: _KnnIndex
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        k: int = 10,
        max_examples: int = 30_000,
        max_terms: int | None = None,
    ) -> ToxicityModel:
        """Fit on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        At most ``max_examples`` labelled ids are sampled by hash, so the data collected and broadcast
        scales with their texts rather than the corpus. Every term that passes the G-test is kept, unless
        ``max_terms`` limits the vocabulary to the top terms. Document frequencies use all ``docs``.

        Null ids and other labels are ignored. Exact duplicates become one example with their majority
        label, and ties count as toxic. Near duplicates with the same label are also deduplicated. If no
        term is discriminative, every text scores roughly the fraction of toxic examples.
        """
        texts = docs.select(F.col("doc_id").cast("long"), _valid_text())
        examples = _deduplicate_examples(
            _select_labelled_texts(texts, labels, max_examples)
        )
        vocabulary, term_masks = _select_discriminative_terms(examples, max_terms)
        idf = _inverse_document_frequencies(texts, vocabulary)
        ids, toxic, folds, n_words, frequencies = _collect_examples(
            examples, vocabulary
        )

        features = np.zeros((len(ids), len(_DEFAULT_COEFFICIENTS)))
        for fold in range(_FOLDS):
            held_out, train = folds == fold, folds != fold
            knn = _KnnIndex.of(
                ids[train],
                toxic[train],
                frequencies.only(train, term_masks[:, fold]),
                n_words[train],
                idf,
                k,
            )
            features[held_out] = knn.poll(
                frequencies.only(held_out, term_masks[:, fold]), n_words[held_out]
            )[0]
        all_frequencies = frequencies.only(
            np.ones(len(ids), bool), term_masks[:, _FOLDS]
        )
        knn = _KnnIndex.of(
            ids, toxic, all_frequencies, n_words, idf * term_masks[:, _FOLDS], k
        )
        return cls(vocabulary, knn, _calibrate(features, toxic))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``evidence`` (the nearest examples) and the matched ``terms``, using only ``text``.

        All rows are kept, and existing columns with those names are replaced. A text that is null, empty
        or matches no terms has no neighbours, and gets the score calibrated on such training examples.
        """
        return with_struct_fields(docs, self._verdict())

    def keep_clean(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, with the schema unchanged."""
        return docs.where(self._verdict()["score"] < threshold)

    def _verdict(self) -> Column:
        vocabulary = self.vocabulary
        knn = self.voters
        coefficients = self.coefficients

        def predict_chunk(texts: pa.Array) -> pa.Array:
            frequencies, n_words = term_frequencies(texts, vocabulary)
            frequencies = frequencies.only(np.ones(len(texts), bool), knn.idf > 0)
            features, evidence = knn.poll(frequencies, n_words)
            terms = to_lists(vocabulary.take(frequencies.terms), frequencies.offsets)
            columns = [_sigmoid(features @ coefficients), evidence, terms]
            return pa.StructArray.from_arrays(columns, ["score", "evidence", "terms"])

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    predict_chunk(texts[rows])
                    for rows in iter_chunk_slices(unpack(texts)[1])
                ]
            )

        return predict_toxicity(_valid_text())


@dataclass(frozen=True)
class _KnnIndex:
    """A nearest-neighbour index over the L2-normalized TF-IDF vectors of labelled examples."""

    ids: np.ndarray
    toxic: np.ndarray
    index: BlockMaxIndex
    idf: np.ndarray
    k: int

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        toxic: np.ndarray,
        frequencies: SparseRows,
        n_words: np.ndarray,
        idf: np.ndarray,
        k: int,
    ) -> _KnnIndex:
        return cls(
            ids,
            toxic,
            BlockMaxIndex.of(
                build_tfidf_vectors(frequencies, n_words, idf), len(idf) + 1
            ),
            idf,
            k,
        )

    def poll(
        self, frequencies: SparseRows, n_words: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's calibration features (the last is the vote log-odds) and its nearest neighbours."""
        vectors = build_tfidf_vectors(frequencies, n_words, self.idf)
        neighbours = np.zeros((vectors.count, self.k), np.int64)
        cosines = np.zeros((vectors.count, self.k))
        for row in np.flatnonzero(np.diff(vectors.offsets)):
            hits, dot_products = self.index.search(*vectors.row(row), self.k)
            neighbours[row, : len(hits)], cosines[row, : len(hits)] = hits, dot_products

        is_match = cosines > 0
        text_indices = np.nonzero(is_match)[0]
        neighbours = neighbours[is_match]
        cosines = cosines[is_match]
        toxic = self.toxic[neighbours]
        weights = 1 / (np.sqrt(np.maximum(2 - 2 * cosines, 0)) + _NEAREST)
        toxic_votes, clean_votes = (
            np.bincount(text_indices, weights * mask, vectors.count) + _PRIOR_VOTE
            for mask in (toxic, ~toxic)
        )
        features = np.column_stack(
            [~is_match[:, 0], is_match[:, 0], np.log(toxic_votes / clean_votes)]
        )
        evidence = pa.StructArray.from_arrays(
            [self.ids[neighbours], toxic, cosines], ["doc_id", "toxic", "cosine"]
        )
        return features, to_lists(evidence, lengths_to_offsets(is_match.sum(axis=1)))


def build_tfidf_vectors(
    frequencies: SparseRows, n_words: np.ndarray, idf: np.ndarray
) -> SparseRows:
    """Build L2-normalized (1 + ln tf) * idf vectors. Every non-empty vector ends with the wildcard term."""
    sizes = np.diff(frequencies.offsets)
    ends = frequencies.offsets[1:][sizes > 0]
    offsets = lengths_to_offsets(sizes + (sizes > 0))
    terms = np.insert(frequencies.terms, ends, len(idf))
    counts = np.insert(frequencies.values, ends, n_words[sizes > 0])
    weights = (1 + np.log(counts)) * np.append(idf, _ANY_WORD_IDF)[terms]
    row_ids = offsets_to_segment_ids(offsets)
    return SparseRows(
        terms, weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids], offsets
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def _select_labelled_texts(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled ids and return ``doc_id``, ``text`` and ``toxic`` per distinct text."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("double")).where(
        "toxic IN (0, 1)"
    )
    labels_by_id = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    # Pre-filter so that only about twice the limit reach the single task that picks the lowest hashes.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = (
        labels_by_id.where(sample_key * labels_by_id.count() <= 2 * limit + 100)
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    by_text = texts.join(F.broadcast(sampled), "doc_id").groupBy("text")
    labelled = by_text.agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).alias("toxic")
    )
    spark = texts.sparkSession
    path = scratch_folder(texts.sparkSession)
    labelled.write.parquet(path)
    return spark.read.parquet(path)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep the first text per SimHash group and label, and assign one ``fold`` per group.

    Counted separately, near duplicates of a toxic text would associate all its ordinary words with the label.
    Deduplication is per label because a few insults make a long clean text toxic, yet leave it a near duplicate.
    """
    # Different texts may share an id.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), "toxic")
    groups = find_near_duplicate_groups(labelled.select(key.alias("doc_id"), "text"))
    representatives = groups.groupBy("component_id", "doc_id.toxic").agg(
        F.min("doc_id").alias("first")
    )
    folds = materialize(
        representatives.select(
            "first", F.pmod("component_id.text_hash", F.lit(_FOLDS)).alias("fold")
        )
    )
    return labelled.join(F.broadcast(folds), key == F.col("first")).drop("first")


def _select_discriminative_terms(
    examples: DataFrame, limit: int | None
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the terms that pass the G-test on any training set, and a mask of the sets on which they pass.

    The mask has a column per held-out fold, and a final column for the full set of examples.

    Occurrences in clean texts can only weaken a term, so toxic examples are counted first. Clean examples
    then only need to shuffle counts for the candidates: the terms that pass with no clean occurrences.
    """

    def count_terms(
        batches: Iterator[pa.RecordBatch], term_filter: pa.StringArray | None = None
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _TERM_COUNT_CHUNK_BYTES):
            terms, frequencies = extract_terms(chunk["text"])
            row_ids = offsets_to_segment_ids(frequencies.offsets)
            toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[row_ids]
            bins = chunk["fold"].to_numpy()[row_ids] * len(terms) + frequencies.terms
            capped_tf = np.minimum(frequencies.values, _MAX_TERM_FREQUENCY)
            counts = [
                np.bincount(bins, weights, _FOLDS * len(terms))
                for weights in (toxic, capped_tf * toxic, capped_tf * ~toxic)
            ]
            columns = (
                np.concatenate(counts).astype(np.int64).reshape(len(count_cols), -1)
            )
            batch = pa.record_batch([terms, *columns], ["term", *count_cols])
            yield (
                batch
                if term_filter is None
                else batch.filter(pc.is_in(terms, term_filter))
            )

    measures = ("toxic_texts", "toxic_uses", "clean_uses")
    count_cols = [f"{measure}_{fold}" for measure in measures for fold in range(_FOLDS)]
    sizes = {
        (fold, toxic): size
        for fold, toxic, size in examples.groupBy("fold", "toxic").count().collect()
    }
    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])

    def statistic_excluding(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        totals = (
            sum(F.col(f"{measure}_{fold}") for fold in folds) for measure in measures
        )
        return _g_statistic(
            *totals,
            *(
                sum(sizes.get((fold, toxic), 0) for fold in folds)
                for toxic in (True, False)
            ),
        )

    statistics = F.array(*map(statistic_excluding, range(_FOLDS + 1)))

    def filter_significant(partial_counts: DataFrame) -> DataFrame:
        counts = partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        scored = counts.withColumn("statistics", statistics)
        return scored.withColumn("strongest", F.array_max("statistics")).where(
            F.col("strongest") >= _G_STATISTIC_THRESHOLD
        )

    # A task holds every term of its toxic examples, so repartition them over a proportional share of the shuffle tasks.
    toxic_fraction = sum(size for (_, toxic), size in sizes.items() if toxic) / max(
        1, sum(sizes.values())
    )
    n_partitions = 1 + int(toxic_fraction * num_shuffle_tasks(examples.sparkSession))
    toxic_counts = (
        examples.where("toxic")
        .repartition(n_partitions, "doc_id")
        .mapInArrow(count_terms, schema)
    )
    candidates = materialize(
        filter_significant(toxic_counts).select("term", *count_cols)
    )

    candidate_terms = SizedTable.of(candidates.select("term"))
    term_filter = (
        to_contiguous_array(candidate_terms.rows.toArrow()["term"])
        if candidate_terms.is_small
        else None
    )
    clean_counts = examples.where("NOT toxic").mapInArrow(
        partial(count_terms, term_filter=term_filter), schema
    )
    significant = filter_significant(candidates.unionByName(clean_counts)).select(
        "term", "statistics", "strongest"
    )
    top_terms = significant.toArrow().sort_by(
        [("strongest", "descending"), ("term", "ascending")]
    )[:limit]
    return (
        to_contiguous_array(top_terms["term"]),
        from_lists(top_terms["statistics"])[0].to_numpy().reshape(-1, _FOLDS + 1)
        >= _G_STATISTIC_THRESHOLD,
    )


def _g_statistic(
    toxic_doc_count: Column,
    toxic_tf: Column,
    clean_tf: Column,
    n_toxic: int,
    n_clean: int,
) -> Column:
    """Return a term's G statistic against a uniform rate per example; 0 below the minimum lift or document frequency."""
    if not n_toxic or not n_clean:
        return F.lit(0.0)
    expected_rate = (toxic_tf + clean_tf) / (n_toxic + n_clean)
    class_counts = [(toxic_tf, n_toxic), (clean_tf, n_clean)]
    statistic = 2 * sum(
        F.when(tf > 0, tf * F.log(tf / n / expected_rate)).otherwise(0.0)
        for tf, n in class_counts
    )
    indicates_toxicity = (toxic_doc_count >= _MIN_DOC_FREQUENCY) & (
        toxic_tf / n_toxic >= _MIN_LIFT * clean_tf / n_clean
    )
    return F.when(indicates_toxicity, statistic).otherwise(0.0)


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: pa.StringArray
) -> np.ndarray:
    """Compute the smoothed IDF: 1 + ln((1 + documents) / (1 + documents with the term)).

    The total document count is aggregated as one extra term.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            counts += np.bincount(
                term_frequencies(chunk["text"], vocabulary)[0].terms,
                minlength=len(counts),
            )
            counts[-1] += len(chunk)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["term", "n"]
        )

    counts = np.zeros(len(vocabulary) + 1)
    for term, n in (
        texts.select("text")
        .mapInArrow(count_documents, "term long, n long")
        .groupBy("term")
        .sum("n")
        .collect()
    ):
        counts[term] = n
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _collect_examples(examples: DataFrame, vocabulary: pa.StringArray) -> tuple:
    """Collect ids, labels, folds, word counts and term frequencies, sorted so that similar examples share index blocks."""

    def to_struct(frequencies: SparseRows, n_words: np.ndarray) -> pa.Array:
        columns = [
            to_lists(frequencies.terms, frequencies.offsets),
            to_lists(frequencies.values, frequencies.offsets),
            n_words,
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "counts", "n_words"])

    @F.arrow_udf("terms array<long>, counts array<long>, n_words long")
    def vectorize(texts: pa.Array) -> pa.Array:
        chunk_results = (
            term_frequencies(texts[rows], vocabulary)
            for rows in iter_chunk_slices(unpack(texts)[1])
        )
        return pa.concat_arrays([to_struct(*result) for result in chunk_results])

    vectors = examples.withColumn("found", vectorize("text"))
    first_term = F.try_element_at("found.terms", F.lit(1)).alias("leading")
    table = vectors.select(
        "doc_id",
        "toxic",
        "fold",
        "found.*",
        first_term,
        F.xxhash64("text").alias("draw"),
    ).toArrow()
    table = table.sort_by([("leading", "ascending"), ("draw", "ascending")])
    terms, offsets = from_lists(table["terms"])
    counts = SparseRows(
        terms.to_numpy(), from_lists(table["counts"])[0].to_numpy(), offsets
    )
    return (
        *(table[name].to_numpy() for name in ("doc_id", "toxic", "fold", "n_words")),
        counts,
    )


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the calibration, refitting with a zero slope if more toxic votes would otherwise lower the score."""
    coefficients = _fit_logistic_regression(features, toxic)
    return (
        coefficients
        if coefficients[-1] >= 0
        else np.append(_fit_logistic_regression(features[:, :-1], toxic), 0)
    )


def _fit_logistic_regression(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit coefficients with Newton's method. A ridge penalty keeps them finite when the classes are separable."""
    prior = np.array(_DEFAULT_COEFFICIENTS[: features.shape[1]])
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - toxic) + _RIDGE_PENALTY * (
            coefficients - prior
        )
        hessian = features.T * (
            scores * (1 - scores)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return coefficients


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
