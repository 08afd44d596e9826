"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

None of these operators shuffle. The vocabulary (a few megabytes) is sent to every task. Each task
processes a few megabytes of text at a time, applying merges to the distinct pre-tokens (see ``merging``).
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm import pretokens
from offblock.llm.arrays import (
    CHUNK_BYTES,
    iter_chunk_slices,
    from_lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    to_lists,
    unpack,
)
from offblock.llm.frames import with_struct_fields
from offblock.llm.merging import PADDING, MergeTable

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer holding the bytes of each token id, the merge table and the special tokens.

    ``outright`` lists the ids of tokens that bypass merging when a pre-token matches them exactly.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    merges: MergeTable
    outright: np.ndarray
    specials: Mapping[bytes, int]

    def with_specials(self, strings: Iterable[str]) -> Tokenizer:
        """Return a copy with these strings as special tokens. New ones get the next available ids."""
        added = [
            token
            for token in dict.fromkeys(string.encode() for string in strings)
            if token not in self.specials
        ]
        ids = np.arange(len(self.tokens), len(self.tokens) + len(added), dtype=np.int32)
        return replace(
            self,
            tokens=pa.concat_arrays([self.tokens, pa.array(added, pa.binary())]),
            outright=np.concatenate([ids, self.outright]),
            specials={**self.specials, **dict(zip(added, ids.tolist()))},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return pa.concat_arrays(
            [
                self._encode_chunk(texts[rows])
                for rows in iter_chunk_slices(unpack(texts)[1])
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        chunks = iter_chunk_slices(from_lists(ids)[1], CHUNK_BYTES // 4)
        return pa.concat_arrays([self._decode_chunk(ids[rows]) for rows in chunks])

    def count_pieces(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        counts = np.zeros(len(words), np.int64)
        for rows, matrix in self._pieces(words):
            counts[rows] = (matrix != PADDING).sum(axis=1)
        return counts

    def _encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = pretokens.split(texts, self.specials)
        words = words.dictionary_encode()
        encoded_batches = list(self._pieces(words.dictionary))
        counts = np.zeros(len(words.dictionary), np.int64)
        for rows, matrix in encoded_batches:
            counts[rows] = (matrix != PADDING).sum(axis=1)
        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for rows, matrix in encoded_batches:
            ids[concat_ranges(offsets[rows], counts[rows])] = matrix[matrix != PADDING]
        ordered_ids, id_offsets = from_lists(to_lists(ids, offsets).take(words.indices))
        return to_lists(ordered_ids, id_offsets[word_offsets])

    def _decode_chunk(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids, offsets = from_lists(id_lists)
        ids = ids.fill_null(PADDING).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        data, byte_offsets = unpack(tokens.fill_null(_REPLACEMENT_BYTES))
        return pack(data, byte_offsets[offsets])

    def _pieces(self, words: pa.BinaryArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of pre-token indices with a padded matrix of their token ids."""
        matches = (
            pc.index_in(words, self.tokens.take(self.outright)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(matches >= 0)
        unmatched = np.flatnonzero(matches < 0)
        yield matched, self.outright[matches[matched], None]
        data, offsets = unpack(words)
        for rows, matrix in self.merges.merge(
            self.byte_ids[data], offsets[unmatched], np.diff(offsets)[unmatched]
        ):
            yield unmatched[rows], matrix


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a byte-level BPE tokenizer from a local ``.tiktoken`` rank file or ``.json`` config.

    Both are assumed to pre-tokenize with ``pretokens.PATTERN``. Other tokenizer types raise ``ValueError``.
    """
    path = Path(path)
    if path.suffix == ".tiktoken":
        lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
        return _tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
    if path.suffix == ".json" and _is_plain_byte_level(
        config := json.loads(path.read_bytes())
    ):
        return _tokenizer_from_config(config)
    raise ValueError(f"{path} is neither a rank file nor a plain byte-level BPE")


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` without truncation into ``token_ids``, replacing any existing column of that name.

    All rows are preserved, including duplicates. Null or empty text produces an empty array.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    return docs.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, replacing any existing column of that name.

    The result is binary because a slice of ids may end mid-character. A null array decodes to empty
    bytes, and a null or unknown id decodes to the Unicode replacement character.
    """

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, for writing training files and verifying that they are lossless.

    Adds ``packed_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.
    """

    @F.arrow_udf("packed_ids binary, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        id_lists = tokenizer.encode(texts)
        ids, offsets = from_lists(id_lists)
        packed = pack(ids.to_numpy().astype("<i4", copy=False), offsets)
        return pa.StructArray.from_arrays(
            [packed, tokenizer.decode(id_lists)], ["packed_ids", "decoded"]
        )

    return with_struct_fields(docs, round_trip_udf("text"))


def _tokenizer_from_ranks(ids: Mapping[bytes, int]) -> Tokenizer:
    """Build a tokenizer from ranks. Two tokens merge if they concatenate to a third, whose id is the merge rank."""
    ranks = {
        (ids[token[:split_at]], ids[token[split_at:]]): rank
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    }
    return _build_tokenizer(
        ids, MergeTable.of(ranks, np.arange(max(ids.values()) + 1)), ids.values(), {}
    )


def _tokenizer_from_config(config: dict) -> Tokenizer:
    """Build a tokenizer from a config that lists merges by rank and encodes bytes as printable characters."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    byte_decoder = {
        256 + index: byte
        for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    vocabulary = config["model"]["vocab"]
    specials = {
        added["content"].encode(): added["id"] for added in config["added_tokens"]
    }
    ids = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token.encode() not in specials
    }
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    ranks = {
        (vocabulary[left], vocabulary[right]): rank
        for rank, (left, right) in enumerate(pairs)
    }
    merges = MergeTable.of(
        ranks, np.array([vocabulary[left + right] for left, right in pairs])
    )
    return _build_tokenizer(ids, merges, specials.values(), specials)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            added[option]
            for added in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    splits_by_pattern = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return splits_by_pattern and "merges" in model and not any(unsupported_options)


def _build_tokenizer(
    ids: Mapping[bytes, int],
    merges: MergeTable,
    exact_match_ids: Iterable[int],
    specials: dict,
) -> Tokenizer:
    id_to_token = {
        token_id: token for token, token_id in [*ids.items(), *specials.items()]
    }
    tokens = pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
        pa.binary(),
    )
    byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
    return Tokenizer(
        tokens, byte_ids, merges, np.fromiter(exact_match_ids, np.int32), specials
    )
