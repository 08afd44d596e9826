"""Shared DataFrame helpers for sizing shuffles, joining and adding columns."""

import math
import sys

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from offblock.plans import crowds
from offblock.plans.checkpoints import materialize
from offblock.plans.joins import SizedTable, lookup_join

_GROUPS_PER_TASK = 64


def count_text_bytes(docs_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_group_count(df: DataFrame, total_size: int, group_size: int) -> int:
    """Return the number of groups needed for a target ``group_size``, with at least one per shuffle task."""
    return max(
        crowds.num_shuffle_tasks(df.sparkSession), math.ceil(total_size / group_size)
    )


def repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count derived from ``n_groups``.

    Spark would otherwise size partitions by bytes, which is a poor estimate of the compute cost.
    """
    return df.repartition(
        choose_group_count(df, n_groups, _GROUPS_PER_TASK), *keys
    ).groupBy(*keys)


def skew_aware_left_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    most_per_key: float = math.inf,
) -> DataFrame:
    """Left join to a lookup table that has one row per key and grows with the corpus, broadcasting only hot keys.

    Adaptive query execution cannot split a hot key when the other side is an aggregate, as lookups often are.
    ``most_per_key`` is a known upper bound on fact rows per key; a low bound skips hot key detection.
    """
    if most_per_key <= crowds.GROUP_ROWS:
        return facts_df.join(lookup_df, join_key, "left")
    return lookup_join(
        facts_df,
        SizedTable(materialize(lookup_df), sys.maxsize, sys.maxsize),
        [join_key],
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a column for each field of ``struct``, replacing existing columns with the same names."""
    return unnest_row(
        df.select(F.struct("*").alias("row"), struct.alias("added")).select(
            "row", "added.*"
        )
    )


def unnest_row(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct used to protect the caller's columns from name collisions.

    Top-level columns take precedence over struct fields with the same name.
    """
    added_cols = [name for name in df.columns if name != "row"]
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in original_cols),
        *added_cols
    )


def is_finite_vector(vector_col: str) -> Column:
    """Return a predicate that is false for null arrays and arrays with a null, NaN or infinite element."""
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )
