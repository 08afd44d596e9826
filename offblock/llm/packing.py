"""Build training batches of equal-length sequences, minimizing padding for a given number of length buckets."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.bpe import Tokenizer, encode
from offblock.llm.frames import choose_group_count
from offblock.llm.token_counts import count_tokens
from offblock.plans.checkpoints import materialize
from offblock.plans.joins import SizedTable
from offblock.plans.small_tables import literal_table

_SEQUENCES_PER_LANE = 1_000_000


def pack_documents(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32_768,
) -> DataFrame:
    """Count each document's tokens with ``count_tokens`` and assign them to batches with ``plan_batches``."""
    return plan_batches(
        count_tokens(docs_df, tokenizer), max_length, n_buckets, token_budget
    )


def plan_batches(
    lengths: DataFrame,
    max_length: int,
    n_buckets: int,
    token_budget: int,
    seed: int = 0,
) -> DataFrame:
    """Assign every token in ``lengths`` (``doc_id``, ``n_tokens``) to a batch, returning one row per sequence.

    Each document is split into sequences of ``max_length`` tokens plus a remainder. A sequence covers
    ``n_tokens`` tokens from ``token_start`` and gets ``padding`` up to its ``bucket_length``. Bucket
    lengths minimize total padding across the corpus. Each batch holds as many padded sequences from
    one bucket as fit in ``token_budget``; only a bucket's last batch may be partial. ``batch_id`` and
    ``slot`` are zero-based. The order is pseudorandom, determined by ``seed`` and independent of partitioning.

    A document with a null, zero or negative count produces one row with no tokens and a null ``batch_id``.
    Duplicate rows and null ids are treated like any others. Other columns are ignored.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and max_length must lie between 1 and token_budget"
        )
    spark = lengths.sparkSession
    docs_df = materialize(
        lengths.select(
            "doc_id", F.greatest("n_tokens", F.lit(0)).cast("long").alias("total")
        )
    )
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    sequences_df = docs_df.withColumn(
        "token_start", F.explode(start_offsets)
    ).withColumn(
        "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    )

    # Safe to collect and broadcast: the histogram and its lookup table have one row per length up to max_length.
    histogram = dict(
        sequences_df.where("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    buckets_df = literal_table(
        spark,
        _build_bucket_rows(
            histogram, find_optimal_boundaries(histogram, n_buckets), token_budget
        ),
        "n_tokens long, bucket_length long, batch_size long, first_batch long",
    )
    n_ranges = choose_group_count(lengths, sum(histogram.values()), _SEQUENCES_PER_LANE)
    positioned_df = _with_position(
        sequences_df.join(F.broadcast(buckets_df), "n_tokens"), n_ranges, seed
    )
    return positioned_df.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket_length",
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
        F.expr("first_batch + position div batch_size").alias("batch_id"),
        F.expr("position % batch_size").alias("slot"),
    )


def materialize_batches(
    plan_df: DataFrame, docs_df: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Build training batches from a plan, returning ``batch_id``, ``doc_ids``, ``lengths`` and padded ``token_ids``.

    ``docs_df`` must have one row for each ``doc_id`` in the plan. Each output row stays within the token budget.
    """
    sequences_df = plan_df.where("batch_id IS NOT NULL").withColumnRenamed(
        "doc_id", "planned_id"
    )
    encoded_df = encode(docs_df.select("doc_id", "text"), tokenizer).drop("text")
    padded_ids = F.concat(
        F.slice(
            "token_ids",
            (F.col("token_start") + 1).cast("int"),
            F.col("n_tokens").cast("int"),
        ),
        F.array_repeat(F.lit(pad_id), F.col("padding").cast("int")),
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    )
    by_batch = sequences_df.join(
        encoded_df, F.col("planned_id").eqNullSafe(F.col("doc_id"))
    ).groupBy("batch_id")
    return by_batch.agg(sorted_rows.alias("rows")).selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.ids AS token_ids",
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket lengths that minimize total padding.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of all sequences with the first j
    lengths, given the buckets so far. A new bucket covering lengths i+1 to j adds its sequence count
    times length j.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *map(histogram.get, lengths)])
    cost = cumulative_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cost), np.int64)]
    for _ in range(1, min(n_buckets, len(lengths))):
        next_cost = cost.copy()
        splits = np.zeros(len(cost), np.int64)
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                cost[:end] + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            splits[end] = candidate_costs.argmin()
            next_cost[end] = candidate_costs[splits[end]]
        cost = next_cost
        backpointers.append(splits)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _build_bucket_rows(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[tuple]:
    """Build lookup rows mapping each sequence length to its bucket's length, batch size and first batch id."""
    rows, first_batch = [(0, 0, None, None)], 0
    for prev_boundary, boundary in zip([0, *boundaries], boundaries):
        lengths, batch_size = [
            length for length in histogram if prev_boundary < length <= boundary
        ], token_budget // boundary
        rows += [(length, boundary, batch_size, first_batch) for length in lengths]
        first_batch += -(-sum(map(histogram.get, lengths)) // batch_size)
    return rows


def _with_position(sequences_df: DataFrame, n_ranges: int, seed: int) -> DataFrame:
    """Add each sequence's zero-based ``position`` within its bucket, ordered by a seeded hash.

    The window is partitioned by hash range so that each bucket is numbered in parallel across tasks.
    """
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "token_start")
    hashed_df = sequences_df.withColumns(
        {"draw": sort_hash, "lane": F.shiftright(sort_hash, 64 - n_ranges.bit_length())}
    )
    partition_cols = ["bucket_length", "lane"]
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("bucket_length").orderBy("lane")
    )
    range_offsets = SizedTable.of(
        hashed_df.groupBy(*partition_cols).agg(
            (running_count - F.count("*")).alias("earlier")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            "draw", "doc_id", "token_start", "n_tokens"
        )
    )
    return hashed_df.join(range_offsets.join_side(), partition_cols).withColumn(
        "position", F.col("earlier") + row_number - 1
    )
