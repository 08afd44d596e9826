"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted suffixes across shards."""

import numpy as np

from offblock.llm.arrays import offsets_to_segment_ids, concat_ranges, run_offsets

_INITIAL_DEPTH = 7
_PACKED_BITS = 63
_KASAI_WALKERS = 4096


def sliding_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value at each byte offset, including the end offset. The data is zero-padded."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling of Larsson and Sadakane (2007). Suffixes with the same h-byte prefix form
    a group, ranked by its last index. Sorting a group by the ranks h bytes further on doubles h.
    Singleton groups are already sorted and are skipped in later rounds.
    """
    size = len(data)
    bits = size.bit_length()
    indices = np.arange(size, dtype=np.int32)
    ranks = np.zeros(size + 1, np.int32)
    # The initial key is a 7-byte prefix followed by its unpadded length, so shorter suffixes sort first on ties.
    keys = sliding_words(data, ">u8")[:size] & ~np.uint64(0xFF) | np.minimum(
        size - indices, _INITIAL_DEPTH
    ).astype(np.uint8)
    suffix_array = suffixes = np.argsort(keys).astype(np.int32)
    keys, sorted_depth = np.sort(keys), _INITIAL_DEPTH
    while len(indices) and sorted_depth < depth:
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = new_ranks = np.repeat(
            indices[group_offsets[1:] - 1] + 1, group_sizes
        )
        unsorted = concat_ranges(
            group_offsets[:-1][group_sizes > 1], group_sizes[group_sizes > 1]
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = new_ranks[unsorted].astype(np.int64) << bits | ranks.take(
            suffixes + sorted_depth, mode="clip"
        )
        keys, suffixes = _sort_pairs(keys, suffixes, bits)
        suffix_array[indices], sorted_depth = suffixes, 2 * sorted_depth
    return suffix_array


def _sort_pairs(
    keys: np.ndarray, suffixes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key, then suffix. This is several times faster when a pair fits in one integer."""
    if 3 * bits > _PACKED_BITS:
        order = np.lexsort((suffixes, keys))
        return keys[order], suffixes[order]
    pairs = np.sort(keys << bits | suffixes)
    return pairs >> bits, (pairs & ((1 << bits) - 1)).astype(np.int32)


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``depth`` bytes.

    Kasai et al. (2001) scan the text and reuse each length, minus one, at the next position. Here the
    scan is vectorized over many chunks of the text. Suffixes with the same first ``depth`` bytes may not
    be fully sorted, so a length of ``depth`` is reused only if the pair is still adjacent one byte later.
    """
    size = len(data)
    words = sliding_words(data, "<u8")
    predecessors, lcp = np.empty((2, size), np.int32)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    chunk_size = size // _KASAI_WALKERS + 1
    pos = np.arange(0, size, chunk_size)
    length, pred_pos = np.zeros((2, len(pos)), np.int64)
    for _ in range(chunk_size):
        pos, length, expected_pos = (
            pos[pos < size],
            length[pos < size],
            pred_pos[pos < size] + 1,
        )
        pred_pos = predecessors[pos]
        length = np.maximum(length - 1, 0) * (
            (length < depth) | (pred_pos == expected_pos)
        )
        limit = np.minimum(size - np.maximum(pos, pred_pos), depth)
        active = np.flatnonzero(length < limit)
        while len(active):
            n_matched = length[active]
            diff_bits = (
                words[pos[active] + n_matched] ^ words[pred_pos[active] + n_matched]
            )
            length[active] = n_matched = n_matched + (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            active = active[(diff_bits == 0) & (n_matched < limit[active])]
        lcp[pos] = length = np.minimum(length, limit)
        pos = pos + 1
    return lcp[suffix_array]


def merge_runs(strings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that sort fixed-width ``strings``. Each run between ``offsets`` must already be sorted.

    Runs are merged pairwise: binary search finds each right-run string's insertion point in the left run.
    Prefixing every string with its pair id lets a single search handle all pairs.
    """
    run_ids = offsets_to_segment_ids(offsets)
    order = np.arange(len(strings))
    tagged = np.empty(len(strings), [("pair", ">u4"), ("string", strings.dtype)])
    tagged["string"] = strings
    keys = tagged.view(f"S{tagged.itemsize}")
    while len(run_ids) and run_ids[-1]:
        in_right_run = (run_ids & 1).astype(bool)
        tagged["pair"] = run_ids = run_ids >> 1
        left = order[~in_right_run]
        right = order[in_right_run]
        from_right = np.zeros(len(order), bool)
        from_right[
            np.searchsorted(keys.take(left), keys.take(right)) + np.arange(len(right))
        ] = True
        order[from_right], order[~from_right] = right, left
    return order
