import pytest

from offblock.llm import queries
from offblock.llm.token_counts import count_tokens
from tests.building import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


@pytest.mark.parametrize("common_words", [0, 30, 100_000])
def test_counts_are_independent_of_broadcast_size(
    spark, vocabulary, library_ids, common_words
):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *map(prose, range(30)),
                prose(0, 100_000),
                "the " * 70_000,
            ],
            -5,
        )
    )
    counts = count_tokens(
        with_clashing_columns(documents(spark, rows)), vocabulary, common_words
    )
    assert_same_rows(
        counts,
        [
            (doc_id, len((text or "").encode()), len(library_ids(text)))
            for doc_id, text in rows
        ],
    )


def test_counts_are_summed_per_doc_id(spark, vocabulary):
    rows = [
        (0, "one two"),
        (0, "one two"),
        (None, "one"),
        (None, None),
        (2**63 - 1, "one"),
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), vocabulary),
        [(0, 14, 4), (None, 3, 1), (2**63 - 1, 3, 1)],
    )


def test_empty_table_and_null_text(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()
    assert count_tokens(documents(spark, [(1, None)]), vocabulary).collect() == [
        (1, 0, 0)
    ]


def test_query_matches_reference_tokenizer(spark, tiny_dir, library_ids):
    rows = [
        (row["doc_id"], row["text"], len(library_ids(row["text"])))
        for row in read_table(tiny_dir, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text, n_tokens in rows
    ]
    assert_same_rows(queries.document_token_counts(spark, tiny_dir), expected)
