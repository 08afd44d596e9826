"""Count tokens per document without materializing token ids.

A document's token count is the sum, over its distinct pre-tokens, of frequency times number of BPE
pieces. Pieces are therefore counted once per distinct pre-token in the corpus and joined to the frequencies.

Word frequencies are heavily skewed, so the join is split in two. Common pre-tokens are broadcast in a
lookup table of bounded size. The frequencies of all others are shuffled to the bucket that counts
their pieces. The result is the same whichever path a pre-token takes.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm import pretokens
from offblock.llm.arrays import (
    lengths_to_offsets,
    pack,
    offsets_to_segment_ids,
    run_offsets,
    mix64,
    iter_text_chunks,
    unpack,
    to_contiguous_array,
)
from offblock.llm.bpe import Tokenizer
from offblock.llm.frames import (
    choose_group_count,
    repartition_and_group,
    count_text_bytes,
)

# Longer pre-tokens are counted map-side, which bounds the broadcast table's size in bytes.
_MAX_SHARED_PRETOKEN_BYTES = 64
_MIN_BUCKETS = 256
_TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024
_MIN_BUCKET_BYTES = 256 * 1024


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_words: int = 400_000,
    sample_bytes: int = 24 * 1024 * 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full ``text``. A special token counts as one token.

    Null or empty text counts as 0. Rows with the same integer ``doc_id``, including null, are summed as
    one document. Other columns are ignored. At most ``max_broadcast_words`` pre-tokens of up to
    64 bytes are broadcast; they are selected from a sample of about ``sample_bytes`` of text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = count_text_bytes(texts)
    n_buckets = max(
        choose_group_count(texts, total_bytes, _TEXT_BYTES_PER_BUCKET),
        min(_MIN_BUCKETS, total_bytes // _MIN_BUCKET_BYTES),
    )
    lookup = _find_frequent_pretokens(
        texts.sample(min(1.0, sample_bytes / max(total_bytes, 1)), seed=0),
        tokenizer,
        max_broadcast_words,
    )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _count_pretokens(chunk, tokenizer, lookup, n_buckets)
            for chunk in iter_text_chunks(batches)
        )

    def join_piece_counts(blocks: pa.Table) -> pa.Table:
        return _join_token_counts(blocks, tokenizer, n_buckets)

    block_schema = "bucket long, unnamed boolean, doc_ids binary, amounts binary"
    frequencies = texts.mapInArrow(
        count_frequencies, f"{block_schema}, words binary, lengths binary"
    )
    partial_counts = repartition_and_group(
        frequencies, n_buckets, "bucket"
    ).applyInArrow(join_piece_counts, block_schema)
    token_counts = repartition_and_group(
        partial_counts, n_buckets, "bucket"
    ).applyInArrow(_aggregate_token_counts, "doc_id long, n_tokens long")
    byte_counts = texts.select("doc_id", F.octet_length("text").alias("n_bytes"))
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_bytes", "n_tokens")
    )
    return (
        byte_counts.unionByName(token_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*totals)
    )


def _find_frequent_pretokens(
    sample: DataFrame, tokenizer: Tokenizer, limit: int
) -> pa.Table:
    """Return the sample's most frequent pre-tokens (``word``) and their piece counts (``pieces``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, _ = pretokens.split(chunk["text"], tokenizer.specials)
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    @F.arrow_udf("long")
    def count_pieces(words: pa.Array) -> pa.Array:
        return pa.array(tokenizer.count_pieces(words))

    word_counts = (
        sample.select("text")
        .mapInArrow(count_words, "word binary, n long")
        .where(F.length("word") <= _MAX_SHARED_PRETOKEN_BYTES)
    )
    repeated = word_counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    return (
        repeated.withColumn("pieces", count_pieces("word"))
        .orderBy(F.desc("n"))
        .limit(limit)
        .drop("n")
        .toArrow()
    )


def _count_pretokens(
    docs: pa.RecordBatch, tokenizer: Tokenizer, lookup: pa.Table, n_buckets: int
) -> pa.RecordBatch:
    """Return blocks of (document, pre-token, frequency) entries.

    Token counts resolved map-side are emitted as one partial sum per document, with no pre-token.
    """
    words, offsets = pretokens.split(docs["text"], tokenizer.specials)
    words = words.dictionary_encode()
    pairs, frequency = np.unique(
        offsets_to_segment_ids(offsets) << 32 | words.indices.to_numpy(),
        return_counts=True,
    )
    doc_idx = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    distinct = words.dictionary

    piece_counts = (
        to_contiguous_array(lookup["pieces"])
        .take(pc.index_in(distinct, to_contiguous_array(lookup["word"])))
        .fill_null(0)
        .to_numpy()
        .copy()
    )
    if len(
        long_idx := np.flatnonzero(
            pc.binary_length(distinct).to_numpy() > _MAX_SHARED_PRETOKEN_BYTES
        )
    ):
        piece_counts[long_idx] = tokenizer.count_pieces(distinct.take(long_idx))
    partial_counts = np.bincount(doc_idx, frequency * piece_counts[word_ids], len(docs))

    word_buckets = np.zeros(len(distinct), np.int64)
    rare_idx = np.flatnonzero(piece_counts == 0)
    word_buckets[rare_idx] = (
        np.fromiter(
            map(zlib.crc32, distinct.take(rare_idx).to_numpy(zero_copy_only=False)),
            np.int64,
        )
        % n_buckets
    )
    unresolved = piece_counts[word_ids] == 0
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()
    is_null_id = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
    doc_idx = np.concatenate([doc_idx[unresolved], np.arange(len(docs))])
    buckets = np.concatenate(
        [word_buckets[word_ids[unresolved]], _bucket_of(doc_ids, n_buckets)]
    )
    order, block_offsets, columns = _pack_bucket_blocks(
        buckets,
        is_null_id[doc_idx],
        doc_ids[doc_idx],
        np.concatenate([frequency[unresolved], partial_counts]),
    )

    word_ids = np.concatenate([word_ids[unresolved], np.full(len(docs), -1)])[order]
    data, word_offsets = unpack(distinct.take(pa.array(word_ids, mask=word_ids < 0)))
    word_columns = {
        "words": pack(data, word_offsets[block_offsets]),
        "lengths": pack(np.diff(word_offsets).astype(np.uint8), block_offsets),
    }
    return pa.record_batch(columns | word_columns)


def _join_token_counts(
    blocks: pa.Table, tokenizer: Tokenizer, n_buckets: int
) -> pa.Table:
    """Count the pieces of a bucket's distinct pre-tokens and return partial token counts, bucketed by document."""
    lengths, _ = unpack(blocks["lengths"])
    words = pack(
        unpack(blocks["words"])[0], lengths_to_offsets(lengths)
    ).dictionary_encode()
    piece_counts = tokenizer.count_pieces(words.dictionary)[words.indices.to_numpy()]
    is_null_id, doc_ids, sums = _sum_by_document(
        blocks, np.where(lengths > 0, piece_counts, 1)
    )
    return pa.table(
        _pack_bucket_blocks(_bucket_of(doc_ids, n_buckets), is_null_id, doc_ids, sums)[
            2
        ]
    )


def _aggregate_token_counts(blocks: pa.Table) -> pa.Table:
    is_null_id, doc_ids, sums = _sum_by_document(blocks, np.int64(1))
    return pa.table({"doc_id": pa.array(doc_ids, mask=is_null_id), "n_tokens": sums})


def _sum_by_document(
    blocks: pa.Table, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's null-id flag, id, and weighted sum of ``amounts``."""
    doc_ids, offsets = unpack(blocks["doc_ids"], np.int64)
    is_null_id = np.repeat(blocks["unnamed"].to_numpy(), np.diff(offsets))
    order = np.argsort(doc_ids)
    order = order[np.argsort(is_null_id[order], kind="stable")]
    starts = run_offsets(is_null_id[order], doc_ids[order])[:-1]
    sums = np.add.reduceat(
        (unpack(blocks["amounts"], np.int64)[0] * weights)[order], starts
    )
    return is_null_id[order[starts]], doc_ids[order[starts]], sums


def _pack_bucket_blocks(
    buckets: np.ndarray, is_null_id: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Pack entries into one block per bucket and null-id flag. Returns the sort order, block offsets and columns."""
    order = (
        np.sort((2 * buckets + is_null_id) << 32 | np.arange(len(doc_ids))) & 0xFFFFFFFF
    )
    block_offsets = run_offsets(buckets[order], is_null_id[order])
    first_idx = order[block_offsets[:-1]]
    packed = {
        "doc_ids": pack(doc_ids[order], block_offsets),
        "amounts": pack(counts[order].astype(np.int64), block_offsets),
    }
    return (
        order,
        block_offsets,
        {"bucket": buckets[first_idx], "unnamed": is_null_id[first_idx], **packed},
    )


def _bucket_of(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash-partition ids, keeping nearby ids together so that a block's ids differ in few bytes and compress well."""
    return (mix64(doc_ids >> 8) % np.uint64(n_buckets)).astype(np.int64)
