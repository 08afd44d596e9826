import hashlib
import os
import struct

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import bpe, pretokens, queries
from offblock.plans.small_tables import literal_table
from tests.building import read_table
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

FRAGMENTS = [
    *" \n\t \u0085　\x1c''srtlevmdS1½.é東🙂",
    "  ",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)


@settings(deadline=None, database=None, max_examples=1000)
@given(
    edge_case_texts | st.lists(st.text(st.characters(exclude_categories=["Cn", "Cs"])))
)
def test_pretokenization_matches_regex(texts):
    words, offsets = pretokens.split(pa.array(texts, pa.string()))
    words = [word.decode() for word in words.to_pylist()]
    actual = [words[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(pretokens.PATTERN, text) for text in texts]


@settings(deadline=None, database=None, max_examples=150)
@given(edge_case_texts)
def test_token_ids_match_reference_encoders(
    vocabulary, multilingual, library_ids, tiktoken_ids, texts
):
    for tokenizer, reference_encoder in [
        (vocabulary, library_ids),
        (multilingual, tiktoken_ids),
    ]:
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_encoder, texts)
        )


def test_first_four_unicode_planes_match_tiktoken(multilingual, tiktoken_ids):
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)} "
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert multilingual.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


@pytest.mark.parametrize("length", [1023, 1024, 1025, 30_000])
def test_long_pretokens_match_reference_encoders(
    vocabulary, multilingual, library_ids, tiktoken_ids, length
):
    texts = [char * length for char in ("a", "=", "0")] + [
        prose(0, length).encode("ascii", "ignore").decode()
    ]
    texts = [text.replace(" ", "")[:length] for text in texts]
    for tokenizer, reference_encoder in [
        (vocabulary, library_ids),
        (multilingual, tiktoken_ids),
    ]:
        assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encoder, texts)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.binary()))
def test_round_trip_preserves_invalid_utf8(vocabulary, byte_strings):
    assert (
        vocabulary.decode(
            vocabulary.encode(pa.array(byte_strings, pa.binary()))
        ).to_pylist()
        == byte_strings
    )


def test_encodes_and_decodes_edge_cases_without_shuffle(
    spark, multilingual, tiktoken_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (99, prose(0, 900_000)),
    ]
    result_df = bpe.decode(
        bpe.encode(with_clashing_columns(documents(spark, rows)), multilingual),
        multilingual,
    )
    actual = (
        result_df.select("doc_id", "token_ids", "decoded", "shard")
        .toArrow()
        .to_pylist()
    )
    expected = [
        (doc_id, tiktoken_ids(text), (text or "").encode(), "own")
        for doc_id, text in rows
    ]
    assert [tuple(row.values()) for row in actual] == expected
    assert "Exchange" not in plan_of(result_df)


def test_decode_handles_unknown_and_null_ids(spark, vocabulary):
    df = literal_table(
        spark, [(None,), ([],), ([64, None, -1, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded.decode() for row in bpe.decode(df, vocabulary).collect()] == [
        "",
        "",
        "a���",
    ]


def test_empty_table(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_non_byte_level_tokenizers(name):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_round_trip_query_matches_tiktoken(spark, tiny_dir, tiktoken_ids):
    expected = []
    for row in read_table(tiny_dir, "documents"):
        ids = tiktoken_ids(row["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.token_round_trip(spark, tiny_dir)
    assert_same_rows(result_df, expected)
    assert plan_of(result_df).count("there_and_back") == 1
