"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer, the smallest
hash of its n-grams, so equal windows have equal anchors and adjacent windows usually share one.
Documents are partitioned into shards of a few megabytes, and then:

1. A global count of anchors tells each shard which of its windows are duplicate candidates. Hashes are
   only used to filter and partition windows; every removal is verified by comparing bytes.
2. Each shard builds a suffix array over its candidate text and groups equal windows by longest common
   prefix (LCP). Windows outside a group's earliest document are marked as duplicates. However often
   a substring occurs, each shard therefore shuffles it from only one document.
3. The suffix arrays are split into sorted runs by anchor, and each bucket of anchors merges its runs
   from all shards by binary search. Each shard is thus merged once rather than pairwise with every
   other shard. Windows with a skewed ("crowded") anchor are partitioned by their own hash.
4. The duplicate windows are shuffled back to their source shard and removed from the texts.

Texts are shuffled once. Each shard sorts its documents first, so offsets are stable across task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offblock.llm.arrays import (
    iter_chunk_slices,
    lengths_to_offsets,
    pack,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    to_lists,
    unpack,
    to_contiguous_array,
)
from offblock.llm.frames import (
    choose_group_count,
    repartition_and_group,
    count_text_bytes,
    unnest_row,
)
from offblock.llm.suffix_arrays import (
    compute_lcp_array,
    merge_runs,
    build_suffix_array,
    sliding_words,
)
from offblock.plans.joins import SizedTable, lookup_join

_ALONE, _SHARED, _CROWDED = 0, 1, 2
_OPENING_BYTES = 48
_LANES_PER_SHARD = 16

# Window counts per anchor are quantized to this unit, so that most are zero and compress well.
_LOAD_UNIT = 32

# Batch sizes, in windows, for hashing (sized to fit the CPU cache) and for merging.
_HASHED_AT_ONCE = 1 << 15
_MERGED_AT_ONCE = 1 << 19

# Indices within a run are serialized as 16-bit integers.
_RUN_WINDOWS = 1 << 15

_ANCHORS = "bucket long, shard long, anchors binary, loads binary"
_CENSUS = "bucket long, shard long, kinds binary"
_RUNS = "bucket long, shard long, starts binary, counts binary, owners binary, text binary, `order` binary"
_LOST = "shard long, starts binary, counts binary"
_CUT = "removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = 4 * 1024 * 1024,
    crowded_windows: int = 1_000_000,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns every row with two added columns, which replace any of the same name: ``removed``, the
    maximal removed spans as ``start`` and exclusive ``end`` in the UTF-8 bytes of ``text``, and ``kept``,
    the remaining bytes. With ``whole_characters``, spans are extended so that ``kept`` is valid UTF-8.

    Matches are found in the original input and never cross document boundaries. Null text is treated
    as empty. Rows with equal ids are not deduplicated against each other, and rows with a null id are
    excluded from matching. A task needs up to a hundred times ``shard_bytes``, or the longest text, in
    memory. ``crowded_windows`` is the window count threshold for treating an anchor as skewed. Neither
    setting changes the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    n_shards = choose_group_count(docs, count_text_bytes(docs), shard_bytes)
    steps = _DedupSteps(min_bytes, whole_characters, n_shards, crowded_windows)
    shards = repartition_and_group(
        _assign_shards(docs, n_shards, shard_bytes // _LANES_PER_SHARD),
        n_shards,
        "shard",
    )

    def group_by(key: str, blocks: DataFrame) -> GroupedData:
        return repartition_and_group(blocks, n_shards, key)

    # Wrap the methods: Spark inspects function signatures and would mistake ``self`` for the grouping key.
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return steps.merge_shards(batches)

    anchors = shards.applyInArrow(lambda rows: steps.list_anchors(rows), _ANCHORS)
    anchor_kinds = group_by("bucket", anchors).applyInArrow(
        lambda blocks: steps.take_census(blocks), _CENSUS
    )
    runs = shards.cogroup(group_by("shard", anchor_kinds)).applyInArrow(
        lambda rows, kinds: steps.sort_shard(rows, kinds), _RUNS
    )
    duplicates = group_by("bucket", runs).applyInArrow(merge, _LOST)
    schema = StructType([StructField("row", docs.schema), *StructType.fromDDL(_CUT)])
    return unnest_row(
        shards.cogroup(group_by("shard", duplicates)).applyInArrow(
            lambda rows, ranges: steps.cut(rows, ranges), schema
        )
    )


def _assign_shards(docs: DataFrame, n_shards: int, lane_bytes: int) -> DataFrame:
    """Assign each ``row`` a ``shard`` by text prefix, salting frequent prefixes into groups of about ``lane_bytes``.

    Any partitioning gives the same result. This one colocates most duplicates, so they need no cross-shard merge.
    """
    prefix_hash = F.xxhash64(
        F.substring(F.col("text").cast("binary"), 1, _OPENING_BYTES)
    ).alias("opening")
    n_salts = F.ceil(F.sum(F.octet_length("text")) / lane_bytes).alias("lanes")
    frequent_prefixes = SizedTable.of(
        docs.groupBy(prefix_hash).agg(n_salts).where("lanes > 1")
    )
    rows = lookup_join(
        docs.select(prefix_hash, F.struct("*").alias("row")),
        frequent_prefixes,
        ["opening"],
    )
    salt = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.col("lanes"))
    return rows.select(
        F.pmod(F.xxhash64("opening", salt), F.lit(n_shards)).alias("shard"), "row"
    )


class _Shard:
    """A shard's texts concatenated in id order. A *passage* is a range of consecutive windows with one anchor."""

    def __init__(self, docs: pa.Table):
        self.number = docs["shard"][0].as_py()
        rows = to_contiguous_array(docs["row"])
        fields = {
            field.name.lower(): column
            for field, column in zip(rows.type, rows.flatten())
        }
        keys = pa.table(
            {"doc_id": fields["doc_id"].cast(pa.int64()), "text": fields["text"]}
        )
        order = pc.sort_indices(keys, [("doc_id", "ascending"), ("text", "ascending")])
        self.rows = rows.take(order)
        keys = keys.take(order)
        self.ids = keys["doc_id"].drop_null().to_numpy()
        self.data, self.offsets = unpack(keys["text"])

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def passages(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's start, window count and anchor. Texts with a null id sort last and are skipped."""
        offsets = self.offsets[: len(self.ids) + 1]
        anchors = _window_minimizers(self.data[: offsets[-1]], width)
        bounds = np.sort(
            np.concatenate([run_offsets(anchors), np.minimum(offsets, len(anchors))])
        )
        starts = bounds[:-1][np.diff(bounds) > 0]
        ends = bounds[1:][np.diff(bounds) > 0]
        counts = (
            np.minimum(ends, offsets[self.documents_at(starts) + 1] - width + 1)
            - starts
        )
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        return starts, counts, mix64(anchors[starts])


class _Windows(NamedTuple):
    """Windows being merged: their bytes, document ids, and locations packed as ``shard << 32 | offset``."""

    strings: np.ndarray
    owners: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side logic for each deduplication step."""

    width: int
    whole_characters: bool
    n_buckets: int
    crowded_windows: int

    def list_anchors(self, docs: pa.Table) -> pa.Table:
        """Return a shard's distinct anchors, one block per bucket. Within a bucket, 32-bit hashes are sufficient."""
        shard = _Shard(docs)
        _, counts, anchors = shard.passages(self.width)
        distinct, inverse = np.unique(anchors, return_inverse=True)
        loads = (np.bincount(inverse, counts) // _LOAD_UNIT).astype(np.uint32)
        buckets = self._bucket_of(distinct)
        offsets = run_offsets(buckets)
        keys = {
            "bucket": buckets[offsets[:-1]],
            "shard": np.full(len(offsets) - 1, shard.number),
        }
        return pa.table(
            keys
            | {
                "anchors": pack(distinct.astype(np.uint32), offsets),
                "loads": pack(loads, offsets),
            }
        )

    def take_census(self, blocks: pa.Table) -> pa.Table:
        """Classify each block's anchors as local to one shard, shared between shards, or skewed."""
        anchors, offsets = unpack(blocks["anchors"], np.uint32)
        _, inverse, shard_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        window_counts = (
            np.bincount(inverse, unpack(blocks["loads"], np.uint32)[0] + 1) * _LOAD_UNIT
        )
        kinds = np.select(
            [window_counts > self.crowded_windows, shard_counts > 1],
            [_CROWDED, _SHARED],
            _ALONE,
        ).astype(np.uint8)
        return blocks.select(["bucket", "shard"]).append_column(
            "kinds", pack(kinds[inverse], offsets)
        )

    def sort_shard(self, docs: pa.Table, anchor_kinds: pa.Table) -> pa.Table:
        """Return a shard's suffix array runs, plus a row with null text for duplicates found within the shard."""
        shard = _Shard(docs)
        positions, anchors, kinds = self._candidates(
            shard, unpack(anchor_kinds.sort_by("bucket")["kinds"])[0]
        )
        suffix_order, group_offsets = self._group_equal(shard.data, positions)
        doc_ids = np.repeat(
            shard.ids,
            np.diff(np.searchsorted(positions, shard.offsets[: len(shard.ids) + 1])),
        )
        is_duplicate = np.empty(len(positions), bool)
        ranks = np.empty(len(positions), np.int32)
        is_duplicate[suffix_order], ranks[suffix_order] = _has_smaller_id_in_group(
            doc_ids[suffix_order], group_offsets
        ), np.arange(len(positions))

        local_duplicates = _build_duplicate_ranges(
            shard.number << 32 | positions[is_duplicate]
        )
        local_duplicates = local_duplicates.add_column(
            0, "bucket", local_duplicates["shard"]
        )
        to_merge = np.flatnonzero(~is_duplicate & (kinds != _ALONE))
        buckets = self._route(
            shard.data, positions[to_merge], anchors[to_merge], kinds[to_merge]
        )
        runs = self._runs(shard, positions[to_merge], buckets, ranks[to_merge])
        return pa.concat_tables(
            [runs, pa.table(local_duplicates)], promote_options="default"
        )

    def merge_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a bucket's runs in bounded chunks and yield duplicates, retaining only the earliest of equal windows."""
        earliest = _Windows(
            np.empty(0, f"S{self.width}"), np.empty(0, np.int64), np.empty(0, np.int64)
        )
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).select(
                ["shard", "starts", "counts"]
            )
            runs = batch.filter(batch["text"].is_valid())
            for chunk_slice in iter_chunk_slices(
                unpack(runs["order"], np.uint16)[1], _MERGED_AT_ONCE
            ):
                incoming, offsets = self._read_runs(runs[chunk_slice])
                suffix_order = merge_runs(incoming.strings, offsets)
                merged = _Windows(
                    *(
                        np.concatenate([old, new.take(suffix_order)])
                        for old, new in zip(earliest, incoming)
                    )
                )
                if n_retained := len(earliest.owners):
                    suffix_order = merge_runs(
                        merged.strings, np.array([0, n_retained, len(merged.owners)])
                    )
                    merged = _Windows(*(column.take(suffix_order) for column in merged))
                is_duplicate = _has_smaller_id_in_group(
                    merged.owners, run_offsets(merged.strings)
                )
                yield _build_duplicate_ranges(np.sort(merged.places[is_duplicate]))
                earliest = _Windows(*(column[~is_duplicate] for column in merged))

    def cut(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge a shard's duplicate windows into spans and remove them from the texts."""
        shard = _Shard(docs)
        starts = unpack(duplicates["starts"], np.uint32)[0].astype(np.int64)
        ends = starts + unpack(duplicates["counts"], np.uint32)[0] + self.width - 1
        starts, ends = np.sort(starts), np.sort(ends)
        doc_idx = shard.documents_at(starts)
        for _ in range(3 if self.whole_characters else 0):
            starts -= (starts > shard.offsets[doc_idx]) & (
                shard.data[starts] & 0xC0 == 0x80
            )
            ends += (ends < shard.offsets[doc_idx + 1]) & (
                shard.data.take(ends, mode="clip") & 0xC0 == 0x80
            )
        span_offsets = run_offsets(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[span_offsets[:-1]]
        ends = ends[span_offsets[1:] - 1]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
        )
        kept = shard.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        first_span = np.searchsorted(starts, shard.offsets)
        doc_starts = shard.offsets[doc_idx[span_offsets[:-1]]]
        removed = to_lists(
            pa.StructArray.from_arrays(
                [starts - doc_starts, ends - doc_starts], ["start", "end"]
            ),
            first_span,
        )
        kept_offsets = shard.offsets - lengths_to_offsets(ends - starts)[first_span]
        return pa.table(
            {"row": shard.rows, "removed": removed, "kept": pack(kept, kept_offsets)}
        )

    def _candidates(
        self, shard: _Shard, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, anchor and anchor kind of each window whose anchor repeats within or across shards."""
        starts, counts, anchors = shard.passages(self.width)
        _, inverse, anchor_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        counts = counts * ((kinds != _ALONE) | (anchor_counts > 1))[inverse]
        return (
            concat_ranges(starts, counts),
            np.repeat(anchors, counts),
            np.repeat(kinds[inverse], counts),
        )

    def _route(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        anchors: np.ndarray,
        kinds: np.ndarray,
    ) -> np.ndarray:
        """Assign each window a merge bucket by its anchor, or by a hash of all its bytes if the anchor is skewed."""
        hashes = anchors.copy()
        skewed = np.flatnonzero(kinds == _CROWDED)
        words = sliding_words(data, "<u8")
        for offset in _word_offsets(self.width):
            hashes[skewed] = mix64(hashes[skewed] + words[positions[skewed] + offset])
        return self._bucket_of(hashes)

    def _group_equal(
        self, data: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices in suffix array order and the offsets of each group of equal windows."""
        range_offsets = run_offsets(
            np.cumsum(np.diff(positions, prepend=0) > self.width)
        )
        starts = positions[range_offsets[:-1]]
        lengths = positions[range_offsets[1:] - 1] - starts + self.width
        text = data[concat_ranges(starts, lengths)]
        window_at = np.full(len(text), -1, np.int32)
        shift = np.repeat(
            lengths_to_offsets(lengths)[:-1] - starts, np.diff(range_offsets)
        )
        window_at[positions + shift] = np.arange(len(positions))

        suffix_array = build_suffix_array(text, self.width)
        group_ids = np.cumsum(
            compute_lcp_array(text, suffix_array, self.width) < self.width
        )
        window_idx = window_at[suffix_array]
        return window_idx[window_idx >= 0], run_offsets(group_ids[window_idx >= 0])

    def _runs(
        self,
        shard: _Shard,
        positions: np.ndarray,
        buckets: np.ndarray,
        ranks: np.ndarray,
    ) -> pa.Table:
        """Serialize each run as a row with its window ranges, their text, and the windows' suffix order.

        The text dominates the largest shuffle. Spark's own codec compresses these short fragments poorly,
        so they are compressed here with Zstandard, which uses entropy coding.
        """
        bucket_order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
        positions = positions[bucket_order]
        buckets = buckets[bucket_order]
        ranks = ranks[bucket_order]
        offsets = run_offsets(buckets, np.arange(len(buckets)) // _RUN_WINDOWS)
        run_ids = offsets_to_segment_ids(offsets)
        range_offsets = run_offsets(run_ids, positions - np.arange(len(positions)))
        starts = positions[range_offsets[:-1]]
        counts = np.diff(range_offsets)
        lengths = counts + self.width - 1
        first_range = np.searchsorted(range_offsets, offsets)
        texts = pack(
            shard.data[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[first_range],
        )
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "shard": np.full(len(offsets) - 1, shard.number),
                "starts": pack(starts.astype(np.uint32), first_range),
                "counts": pack(counts.astype(np.uint16), first_range),
                "owners": pack(shard.ids[shard.documents_at(starts)], first_range),
                "text": pa.array(
                    map(zstandard.ZstdCompressor(level=1).compress, texts.to_pylist()),
                    pa.binary(),
                ),
                "order": pack(
                    (np.argsort(run_ids << 32 | ranks) - offsets[run_ids]).astype(
                        np.uint16
                    ),
                    offsets,
                ),
            }
        )

    def _read_runs(self, runs: pa.RecordBatch) -> tuple[_Windows, np.ndarray]:
        """Deserialize runs, returning their windows (in suffix order within each run) and the run offsets."""
        starts, first_range = unpack(runs["starts"], np.uint32)
        counts = unpack(runs["counts"], np.uint16)[0].astype(np.int64)
        order, offsets = unpack(runs["order"], np.uint16)
        order = order + np.repeat(offsets[:-1], np.diff(offsets))
        text_positions = concat_ranges(
            lengths_to_offsets(counts + self.width - 1)[:-1], counts
        )
        text = b"".join(
            map(zstandard.ZstdDecompressor().decompress, runs["text"].to_pylist())
        )
        strings = sliding_words(np.frombuffer(text, np.uint8), f"S{self.width}")[
            text_positions[order]
        ]
        doc_ids = np.repeat(unpack(runs["owners"], np.int64)[0], counts)
        locations = concat_ranges(
            np.repeat(runs["shard"].to_numpy(), np.diff(first_range)) << 32 | starts,
            counts,
        )
        return _Windows(strings, doc_ids[order], locations[order]), offsets

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition hashes into buckets, so that sorted hashes are also sorted by bucket."""
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.n_buckets) >> np.uint64(32)
        ).astype(np.int64)


def _window_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, where n is two fifths of ``width`` and at least 8."""
    ngram_size = max(8, 2 * width // 5)
    ngrams_per_window = width - ngram_size + 1
    words = sliding_words(data, "<u8")
    anchors = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for start in range(0, len(anchors), _HASHED_AT_ONCE):
        chunk = anchors[start : start + _HASHED_AT_ONCE]
        word_hashes = mix64(words[start : start + len(chunk) + width - 8])
        hashes = np.zeros(len(chunk) + ngrams_per_window - 1, np.uint64)
        for offset in _word_offsets(ngram_size):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= np.uint64(0xBF58476D1CE4E5B9)
        covered = 1
        while step := min(covered, ngrams_per_window - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        chunk[:] = hashes
    return anchors


def _word_offsets(length: int) -> list[int]:
    """Return the start offsets of the 8-byte words that cover a string of ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _has_smaller_id_in_group(
    owners: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the document ids that are greater than their group's minimum."""
    return owners > np.repeat(
        np.minimum.reduceat(owners, group_offsets[:-1]), np.diff(group_offsets)
    )


def _build_duplicate_ranges(locations: np.ndarray) -> pa.RecordBatch:
    """Collapse sorted locations into ranges of consecutive windows, with one row per shard."""
    range_offsets = run_offsets(locations - np.arange(len(locations)))
    range_starts = locations[range_offsets[:-1]]
    shard_offsets = run_offsets(range_starts >> 32)
    starts = pack(range_starts.astype(np.uint32), shard_offsets)
    counts = pack(np.diff(range_offsets).astype(np.uint32), shard_offsets)
    return pa.record_batch(
        {
            "shard": range_starts[shard_offsets[:-1]] >> 32,
            "starts": starts,
            "counts": counts,
        }
    )
