import pytest

import corpus_pipeline
from offblock.plans.small_tables import literal_table
from tests.llm.corpus import prose, with_clashing_columns
from tests.llm.test_toxicity import CORPUS, make_toxic_text, labels

PASSAGE = prose(500, 60)
SYNTHETIC_DOCS = [
    (1000, prose(1000, 2000)),
    (1001, prose(1000, 2000)),
    (1002, prose(1000, 2000) + " more"),
    (1003, f"{prose(1003)}.{PASSAGE}"),
    (1004, f"{prose(1004)}!{PASSAGE}"),
    (1005, PASSAGE[:80]),
    (1006, make_toxic_text(1006)),
    (1007, None),
    (1008, ""),
]


def data_folder(spark, path, rows):
    doc_rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    docs = literal_table(
        spark,
        doc_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    with_clashing_columns(docs).write.parquet(f"{path}/documents.parquet")
    labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in CORPUS]
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_removes_expected_documents(spark, tmp_path, library_ids):
    data_dir = data_folder(
        spark, tmp_path, CORPUS + SYNTHETIC_DOCS + SYNTHETIC_DOCS[:1]
    )
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = [{1006, *range(0, 300, 4)}, {1001, 1002, 1008}, {1005}]
    texts = dict(CORPUS + SYNTHETIC_DOCS)
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs.schema == input_docs.schema
        assert {row.doc_id for row in docs.collect()} == set(texts)

    texts[1004] = f"{prose(1004)}!"
    actual = sorted(docs.select("doc_id", "text", "n_chars", "kept").collect())
    assert actual == [
        (doc_id, text, text and len(text), "own") for doc_id, text in texts.items()
    ]
    token_counts = (
        corpus_pipeline.pack(spark, docs, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts.collect()) == {
        doc_id: len(library_ids(text)) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "one two")]])
def test_runs_on_empty_or_minimal_input(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, data_folder(spark, tmp_path, rows)
    ).count() == len(rows)
