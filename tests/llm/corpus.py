"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.plans.small_tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "It's  ÄÖÜ straße, İstanbul'll 12½ 東京 🙂🙂   x\x00y\x1c\x85z  ",
    "a<|endoftext|> b <|endoftext|><|endoftext| ",
    "ab" * 3000,
    " " * 1500 + "x",
]

_SYLLABLES = "an be co di el fu ga hö in jo ka lu mé no op qu ri sa te ul".split()


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and internal columns."""
    names = "row added shard bucket key copy root node kept removed fingerprint component_id score evidence"
    extra_names = "token_ids decoded n_tokens part pivot cell content lane odd.name"
    return df.select(
        "*", *(F.lit("own").alias(name) for name in f"{names} {extra_names}".split())
    )
