"""Pre-tokenization of UTF-8 text for byte-level BPE. Merges never cross pre-token boundaries."""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack

# The standard pre-tokenization regex for byte-level BPE. ``split`` is a vectorized implementation of it.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
_ASCII_CLASS_PATTERN = re.compile(rb"([A-Za-z])|([0-9])|(\s)|(.)", re.DOTALL)
_ASCII_CLASSES = bytes(
    _ASCII_CLASS_PATTERN.match(bytes([code])).lastindex for code in range(256)
)


def split(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the matches of ``PATTERN`` in all texts, and the offsets of each text's matches.

    Each special token becomes its own pre-token and acts as an end of input for the preceding text.
    """
    data, offsets = unpack(texts)
    special_starts, special_ends = _find_special_tokens(special_tokens, data, offsets)
    is_segment_boundary = np.zeros(len(data) + 1, bool)
    is_segment_boundary[np.concatenate([offsets, special_starts, special_ends])] = True

    classes = classify_characters(data)
    is_split = is_segment_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]
    _detach_last_spaces(is_split, is_segment_boundary, data, classes == SPACE)
    _join_contractions(is_split, is_segment_boundary, data)
    is_split[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )

    starts = np.flatnonzero(is_split)
    return pack(data, starts), np.searchsorted(starts, offsets)


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte, according to Arrow's Unicode tables."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0).astype(np.int64) + (data[lead_idx] >= 0xF0)
    widths = np.minimum(widths, len(data) - lead_idx)
    positions = concat_ranges(lead_idx, widths)
    multibyte_chars = pack(
        data[positions], lengths_to_offsets(widths)
    ).dictionary_encode()
    distinct_chars = pa.array(
        [
            char.decode(errors="replace")
            for char in multibyte_chars.dictionary.to_pylist()
        ],
        pa.string(),
    )
    masks = [
        np.asarray(predicate(distinct_chars))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    classes[positions] = np.repeat(
        np.select(masks, [LETTER, NUMBER, SPACE], OTHER)[
            multibyte_chars.indices.to_numpy()
        ],
        widths,
    )
    return classes


def _find_special_tokens(
    special_tokens: Collection[bytes], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of special tokens, using leftmost-longest matching."""
    spans = []
    if special_tokens:
        search = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        ).finditer
        text, bounds = data.tobytes(), offsets.tolist()
        spans = [
            match.span()
            for start, end in zip(bounds, bounds[1:])
            for match in search(text, start, end)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _detach_last_spaces(
    is_split: np.ndarray,
    is_segment_boundary: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last character of a whitespace run followed by text. An ASCII space joins the next pre-token."""
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1:-1]
    is_split[:-2] |= is_last_space & (data[:-1] < 0x80)
    is_split[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    is_split[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True


def _join_contractions(
    is_split: np.ndarray, is_segment_boundary: np.ndarray, data: np.ndarray
) -> None:
    """Join an apostrophe that starts a pre-token to its contraction suffix, and split after the suffix."""
    apostrophes = np.flatnonzero(is_split[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
