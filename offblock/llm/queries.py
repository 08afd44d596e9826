"""Queries that run each operator on a full table in a data directory. Each takes ``(spark, data_dir)``.

Queries return digests and counts instead of large outputs, so that runs are easy to compare.
Tokenizer files are read from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm import bpe
from offblock.llm.embedding_dedup import find_similar_vector_groups
from offblock.llm.html_text import extract_text
from offblock.llm.packing import pack_documents
from offblock.llm.pivot_search import PivotIndex, quantize
from offblock.llm.simhash import find_near_duplicate_groups
from offblock.llm.substring_dedup import remove_duplicate_substrings
from offblock.llm.token_counts import count_tokens
from offblock.llm.toxicity import ToxicityModel

TRAINING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(
    name: str = TRAINING_VOCABULARY, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    return bpe.load_tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates 50-byte substrings of earlier ones, and hash the remainder."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_duplicate_substrings(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its component, linking at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        table(spark, data_dir, "documents"), tokenizer(MULTILINGUAL_VOCABULARY)
    ).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantized inner product for every 50th embedding."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return PivotIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


# Brute-force equivalent of ``nearest_vectors``, in DuckDB SQL.
NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id))::INT AS rank
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0 QUALIFY rank <= 5"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_text(table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings connected by cosine similarity >= 0.93, and identify the one kept per group."""
    return find_similar_vector_groups(table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 1,024-token context window."""
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to every sequence of every document."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. A third of the labels are held out for evaluation."""
    docs = table(spark, data_dir, "documents")
    return (
        ToxicityModel.fit(docs, training_labels(spark, data_dir))
        .score(docs)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            "evidence",
            "terms",
        )
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return table(spark, data_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
