"""Skew-aware window functions over groups of any size.

A standard window sorts a whole group in one task. Here a skewed group is split into consecutive
chunks by range partitioning. Each chunk gets a standard window, and a table with one row per
chunk carries totals and boundary values between chunks. If no group is skewed, the plan is just
the standard window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.plans.checkpoints import materialize
from offblock.plans.crowds import HotKeyBuckets, num_shuffle_tasks
from offblock.plans.joins import SizedTable

_CHUNK_COL = "_piece"
_UNSPLIT_CHUNK = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order``, which is unique within a group."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        at_most: float = math.inf,
        **tie_aggs: Column,
    ) -> OrderedGroups:
        """Detect skewed groups and split them into chunks. Materialize ``df`` first if it is costly to compute.

        If ``order_by`` has ties, pass an aggregate for each remaining column in ``tie_aggs`` to merge
        the tied rows. Skew detection is skipped if ``at_most``, an upper bound on the row count, is small.
        """
        hot_buckets = HotKeyBuckets.of(df, keys, at_most=at_most)
        result, skewed = hot_buckets.separate(df)
        if tie_aggs:
            skewed = skewed.groupBy(*keys, *order_by).agg(
                *(agg.alias(name) for name, agg in tie_aggs.items())
            )
        if hot_buckets:
            partitioned = skewed.repartitionByRange(
                num_shuffle_tasks(df.sparkSession), *keys, *order_by
            )
            # Range bounds vary between evaluations, so materialize to keep the chunk IDs stable.
            chunks = materialize(
                partitioned.withColumn(_CHUNK_COL, F.spark_partition_id())
            )
            result = result.withColumn(_CHUNK_COL, F.lit(_UNSPLIT_CHUNK)).unionByName(
                chunks
            )
        groups = cls(result, tuple(keys), tuple(order_by))
        return groups._with_ties_merged(tie_aggs) if tie_aggs else groups

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_CHUNK_COL)

    def with_sums(self, **values: Column) -> OrderedGroups:
        """Add a running sum ``<name>_so_far`` and a group total ``<name>_total`` for each non-null value."""
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing
        chunk_window = self._within_piece()
        group_window = self._across_pieces()
        chunk_sums, offsets = {}, {}
        for name, value in values.items():
            for suffix, end in {"so_far": Window.currentRow, "total": last}.items():
                chunk_sums[f"{name}_{suffix}"] = F.sum(value).over(
                    chunk_window.rowsBetween(first, end)
                )
                offsets[f"{name}_{suffix}"] = F.sum(F.sum(value)).over(
                    group_window.rowsBetween(first, end)
                ) - F.sum(value)
        if not self._is_cut:
            return replace(self, _rows=self._rows.withColumns(chunk_sums))

        df = self._with_carry(
            F.struct(*(value.alias(name) for name, value in offsets.items()))
        )
        group_sums = {
            name: subtotal + F.coalesce(f"_carry.{name}", F.lit(0))
            for name, subtotal in chunk_sums.items()
        }
        return replace(self, _rows=df.withColumns(group_sums).drop("_carry"))

    def with_previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of the preceding row's ``columns``; null on the group's first row."""
        value = F.struct(*columns)
        previous = F.lag(value).over(self._within_piece())
        if not self._is_cut:
            return replace(self, _rows=self._rows.withColumn(name, previous))

        carry = F.lag(F.max_by(value, F.struct(*self.order))).over(
            self._across_pieces()
        )
        df = self._with_carry(carry).withColumn(name, F.coalesce(previous, "_carry"))
        return replace(self, _rows=df.drop("_carry"))

    @property
    def _is_cut(self) -> bool:
        return _CHUNK_COL in self._rows.columns

    def _within_piece(self) -> WindowSpec:
        chunk_keys = [*self.keys, _CHUNK_COL] if self._is_cut else self.keys
        return Window.partitionBy(*chunk_keys).orderBy(*self.order)

    def _across_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_CHUNK_COL)

    def _with_ties_merged(self, tie_aggs: Mapping[str, Column]) -> OrderedGroups:
        """Merge tied rows using a window, so that later windows reuse the same shuffle and sort."""
        window = self._within_piece()
        tie_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        merged_cols = {name: agg.over(tie_window) for name, agg in tie_aggs.items()}
        df = self._rows.withColumns(
            merged_cols
            | {"_leads": F.rank().over(window) == F.row_number().over(window)}
        )
        return replace(self, _rows=df.where("_leads").drop("_leads"))

    def _with_carry(self, carry: Column) -> DataFrame:
        """Join ``carry``, a window expression over per-chunk aggregates, onto the rows of each chunk."""
        chunk_keys = [*self.keys, _CHUNK_COL]
        carries = (
            self._rows.where(F.col(_CHUNK_COL) != _UNSPLIT_CHUNK)
            .groupBy(*chunk_keys)
            .agg(carry.alias("_carry"))
        )
        joined = self._rows.join(SizedTable.of(carries).join_side(), chunk_keys, "left")
        return joined.select(*self._rows.columns, "_carry")
