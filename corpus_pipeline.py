"""Build training batches from raw documents: filter toxicity, deduplicate documents and substrings, then pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``
and ``labels``. Every stage except the last returns the same columns as ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.packing import pack_documents
from offblock.llm.queries import TOXICITY_THRESHOLD, table, tokenizer, training_labels
from offblock.llm.simhash import drop_near_duplicates
from offblock.llm.substring_dedup import remove_duplicate_substrings
from offblock.llm.toxicity import ToxicityModel
from offblock.plans.checkpoints import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score, based on their nearest labelled neighbours, is below 0.7."""
    return ToxicityModel.fit(docs, training_labels(spark, sf_dir)).keep_clean(
        docs, TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and recompute ``n_chars``.

    A multi-byte character that would be split is removed entirely. Documents emptied by deduplication
    are dropped; those that were already null or empty are unchanged.
    """
    metadata = F.struct("*").dropFields("text").alias("row")
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata), whole_characters=True
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    retained_df = deduped_df.where((F.length("kept") > 0) | (F.size("removed") == 0))
    updates = {"text": text, "n_chars": F.length(text).cast("long")}
    return retained_df.select(
        *(
            updates.get(name, F.col("row").getField(name)).alias(name)
            for name in docs.columns
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence a length bucket, batch and slot. Documents without tokens get no batch."""
    return pack_documents(docs, tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each is written as Parquet under ``spark.checkpoint.dir`` and read again."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
