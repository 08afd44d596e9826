"""CLI for ``python -m offblock.llm COMMAND ...``. Each command reads Parquet and prints or saves a table."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.cli.commands import CommandRegistry, argument, result_options
from offblock.llm import (
    bpe,
    chat,
    embedding_dedup,
    html_text,
    packing,
    simhash,
    substring_dedup,
    token_counts,
)
from offblock.llm.pivot_search import PivotIndex, quantize
from offblock.llm.toxicity import ToxicityModel

commands = CommandRegistry()

_DOCS = argument("docs", "documents: doc_id, text")
_EMBEDDINGS = argument("embeddings", "embeddings: vec_id, embedding, label")
_TOKENIZER = argument("tokenizer", "local .tiktoken or .json file of a byte-level BPE")


@commands.add(argument("pages", "web pages: html"), result_options)
def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text from web pages and drop the HTML."""
    return html_text.extract_text(spark.read.parquet(args.pages)).drop("html")


@commands.add(
    _DOCS, argument("labels", "labels of some documents: doc_id, toxic"), result_options
)
def score_toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score document toxicity from the nearest labelled examples, with supporting evidence."""
    docs = spark.read.parquet(args.docs)
    return ToxicityModel.fit(docs, spark.read.parquet(args.labels)).score(docs)


@commands.add(
    _DOCS,
    argument("--max-distance", "bits in which copies may differ", type=int, default=4),
    result_options,
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove near-duplicate documents using SimHash, keeping one per group."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(args.docs), max_distance=args.max_distance
    )


@commands.add(
    _DOCS,
    argument("--min-bytes", "length of the shortest repeat", type=int, default=50),
    result_options,
)
def cut_repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove substrings that already appear in an earlier document."""
    deduped = substring_dedup.remove_duplicate_substrings(
        spark.read.parquet(args.docs), args.min_bytes, whole_characters=True
    )
    return deduped.withColumn("text", F.col("kept").cast("string")).drop("kept")


@commands.add(_DOCS, _TOKENIZER, result_options)
def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode text as token ids and drop the text."""
    return bpe.encode(
        spark.read.parquet(args.docs), bpe.load_tokenizer(args.tokenizer)
    ).drop("text")


@commands.add(argument("encoded", "rows with token_ids"), _TOKENIZER, result_options)
def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode token ids to text and drop the ids."""
    decoded = bpe.decode(
        spark.read.parquet(args.encoded), bpe.load_tokenizer(args.tokenizer)
    )
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    ).drop("token_ids", "decoded")


@commands.add(_DOCS, _TOKENIZER, result_options)
def count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the bytes and tokens of each document."""
    return token_counts.count_tokens(
        spark.read.parquet(args.docs), bpe.load_tokenizer(args.tokenizer)
    )


@commands.add(
    _DOCS,
    _TOKENIZER,
    argument("--max-length", "tokens in the longest sequence", type=int, default=2048),
    argument("--buckets", "number of padded lengths", type=int, default=16),
    argument(
        "--budget", "tokens in a batch, padding included", type=int, default=32_768
    ),
    argument(
        "--pad-id", "fill the batches with token ids, padded with this one", type=int
    ),
    result_options,
)
def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack all tokens into batches, minimizing padding."""
    docs = spark.read.parquet(args.docs)
    tokenizer = bpe.load_tokenizer(args.tokenizer)
    plan = packing.pack_documents(
        docs, tokenizer, args.max_length, args.buckets, args.budget
    )
    return (
        plan
        if args.pad_id is None
        else packing.materialize_batches(plan, docs, tokenizer, args.pad_id)
    )


@commands.add(
    argument("turns", "turns of conversations: conv_id, turn, role, text"),
    _TOKENIZER,
    result_options,
)
def format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert conversations to formatted text, token ids and loss masks."""
    return chat.format_conversations(
        spark.read.parquet(args.turns), bpe.load_tokenizer(args.tokenizer)
    )


@commands.add(
    _EMBEDDINGS,
    argument("queries", "embeddings to search for"),
    argument("-k", "results for each query", type=int, default=5),
    result_options,
)
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the exact top-k matches for each query by inner product of quantized embeddings."""
    tables = map(spark.read.parquet, [args.embeddings, args.queries])
    vectors, queries = (
        df.select("vec_id", quantize("embedding").alias("vector")) for df in tables
    )
    return PivotIndex.build(vectors).search(queries, args.k)


@commands.add(
    _EMBEDDINGS,
    argument("--cosine", "least cosine of a link", type=float, default=0.93),
    result_options,
)
def group_embeddings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag one per group to keep."""
    return embedding_dedup.find_similar_vector_groups(
        spark.read.parquet(args.embeddings), args.cosine
    )


def main(argv: list[str] | None = None) -> None:
    commands.run("offblock.llm", "Training data for language models on Spark.", argv)
