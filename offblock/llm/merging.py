"""Vectorized byte-pair encoding (BPE) merges over pre-tokens batched into padded matrices."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from offblock.llm.arrays import concat_ranges, mix64

PADDING = -1
_NO_MERGE = np.iinfo(np.int32).max
_EMPTY_KEY = np.iinfo(np.int64).min

# Row widths of the length buckets. Merge cost is quadratic in the width, so longer pre-tokens use a heap.
_WIDTHS = np.array([2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024])
_MATRIX_CELLS = 1 << 17


@dataclass(frozen=True)
class MergeTable:
    """An open-addressing hash table from token id pairs to merge ranks, plus the merged token id for each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(
        cls, ranks: Mapping[tuple[int, int], int], merged_ids: np.ndarray
    ) -> MergeTable:
        capacity = 1 << (4 * len(ranks)).bit_length()
        table = cls(
            np.full(capacity, _EMPTY_KEY),
            np.full(capacity, _NO_MERGE, np.int32),
            merged_ids.astype(np.int32),
        )
        keys = _pack_pair_keys(*np.array(list(ranks), np.int64).reshape(-1, 2).T)
        values = np.array(list(ranks.values()), np.int32)
        slots = table._slots(keys)
        while len(keys):
            is_empty = table.keys[slots] == _EMPTY_KEY
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = table.keys[slots] == keys
            table.ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs with no merge rule get ``_NO_MERGE``, which sorts last."""
        keys = _pack_pair_keys(left, right).ravel()
        slots = self._slots(keys)
        slot_keys = self.keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_KEY))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & (len(self.keys) - 1)
            slot_keys = self.keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_KEY)]
        return self.ranks[slots].reshape(left.shape)

    def merge(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply all merges to each slice of ``ids``, yielding (slice indices, padded rows) as slices finish."""
        buckets = np.searchsorted(_WIDTHS, lengths)
        for bucket, width in enumerate(_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            batch_size = _MATRIX_CELLS // width
            for offset in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[offset : offset + batch_size]
                # A padding column on either side gives every pair two neighbours.
                matrix = np.full((len(rows), width + 2), PADDING, np.int32)
                matrix[:, 1:-1][np.arange(width) < lengths[rows, None]] = ids[
                    concat_ranges(starts[rows], lengths[rows])
                ]
                yield from self._merge_matrix(rows, matrix)
        if len(long_rows := np.flatnonzero(buckets == len(_WIDTHS))):
            is_occupied = self.keys != _EMPTY_KEY
            ranks = dict(
                zip(self.keys[is_occupied].tolist(), self.ranks[is_occupied].tolist())
            )
            for row in long_rows:
                yield row[None], self._merge_by_heap(
                    ids[starts[row] : starts[row] + lengths[row]], ranks
                )[None]

    def _merge_matrix(
        self, rows: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Repeatedly merge each row's leftmost lowest-rank pair, shrinking the matrix by one column per pass."""
        ranks = self.lookup(ids[:, :-1], ids[:, 1:])
        while True:
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            active = min_ranks != _NO_MERGE
            if not active.all():
                yield rows[~active], ids[~active]
                if not active.any():
                    return
                rows = rows[active]
                ids = ids[active]
                ranks = ranks[active]
                merge_pos = merge_pos[active]
                min_ranks = min_ranks[active]
            prefix_mask = np.arange(ranks.shape[1]) <= merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            merged_ids = self.products[min_ranks]
            ids[row_idx, merge_pos] = merged_ids
            ranks[row_idx, merge_pos - 1] = self.lookup(
                ids[row_idx, merge_pos - 1], merged_ids
            )
            ranks[row_idx, merge_pos] = self.lookup(
                merged_ids, ids[row_idx, merge_pos + 1]
            )

    def _merge_by_heap(
        self, pretoken: np.ndarray, ranks: Mapping[int, int]
    ) -> np.ndarray:
        """Merge one long pre-token in O(n log n), in the same order as ``_merge_matrix``. Removed tokens become padding."""
        ids = [PADDING, *pretoken.tolist(), PADDING]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(1, len(pretoken))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos] = int(self.products[rank]), PADDING
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return np.array(ids, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys).view(np.int64) & (len(self.keys) - 1)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into an int64 key. If either id is padding, the key is negative and never matches."""
    return left.astype(np.int64) << 32 | right
