"""Extract and count the terms used to compare texts: lowercased words and their stems."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.arrays import pack, offsets_to_segment_ids, unpack
from offblock.llm.block_max import SparseRows
from offblock.llm.pretokens import NUMBER, classify_characters

# Stems are fixed-length word prefixes, a language-independent way to match inflected forms.
_STEM_LENGTHS = (4, 5, 6, 7)

# Words are truncated to this many characters to bound the vocabulary's size in bytes.
_MAX_TERM_LENGTH = 64


def extract_terms(texts: pa.Array) -> tuple[pa.StringArray, SparseRows]:
    """Return the vocabulary and per-text term frequencies of ``texts``, which must be valid UTF-8."""
    forms, word_ids, offsets = _extract_word_forms(texts)
    encoded = forms.dictionary_encode()
    return encoded.dictionary, _count_terms(encoded.indices, word_ids, offsets)


def term_frequencies(
    texts: pa.Array, vocabulary: pa.StringArray
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's term frequencies over ``vocabulary`` and its word count. Texts must be valid UTF-8."""
    forms, word_ids, offsets = _extract_word_forms(texts)
    return _count_terms(pc.index_in(forms, vocabulary), word_ids, offsets), np.diff(
        offsets
    )


def _extract_word_forms(
    texts: pa.Array,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the word forms (distinct words, then their stems of each length), word ids and per-text offsets."""
    data, offsets = unpack(texts)
    in_word = classify_characters(data) <= NUMBER
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = in_word[bounds[:-1]]
    words = pack(data, bounds).filter(is_word).dictionary_encode()

    lower = pc.utf8_slice_codeunits(
        pc.utf8_lower(words.dictionary.cast(pa.string())), 0, _MAX_TERM_LENGTH
    )
    lengths = pc.utf8_length(lower)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_replace_slice(lower, n, _MAX_TERM_LENGTH, "-"),
            None,
        )
        for n in _STEM_LENGTHS
    )
    return (
        pa.concat_arrays([lower, *stems]),
        words.indices.to_numpy(),
        np.searchsorted(bounds[:-1][is_word], offsets),
    )


def _count_terms(
    form_term_ids: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
) -> SparseRows:
    word_term_ids = (
        form_term_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1).T
    )
    matched_idx = np.flatnonzero((word_term_ids >= 0).any(axis=1)[word_ids])
    pairs = (
        offsets_to_segment_ids(offsets)[matched_idx, None] << 32
        | word_term_ids[word_ids[matched_idx]]
    )
    pairs, counts = np.unique(pairs[pairs >= 0], return_counts=True)
    return SparseRows(
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs >> 32, np.arange(len(offsets))),
    )
