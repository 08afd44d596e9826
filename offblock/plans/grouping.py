"""Aggregations with map-side combining, so that a hot key shuffles only one row per task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_grouping_sets(
    df: DataFrame,
    reports: Mapping[str, Sequence[str]],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute several reports in one scan, identified by a ``report`` column.

    Each report groups by ``by`` and its own dimensions; unused dimensions are null. The
    ``measures`` must be counts or sums: they are computed once at the finest grain, and only those
    partial aggregates are expanded into the grouping sets. A report with no grouping columns has
    exactly one row, even for empty input.
    """
    columns = list(
        dict.fromkeys([*by, *(name for dims in reports.values() for name in dims)])
    )
    partial_aggs = df.groupBy(*columns).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    totals = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]

    grouping_sets = {
        report: [*by, *dims] for report, dims in reports.items() if by or dims
    }
    cases = " ".join(
        f"WHEN {_grouping_id(columns, dims)} THEN '{report}'"
        for report, dims in grouping_sets.items()
    )
    result = partial_aggs.groupingSets(list(grouping_sets.values()), *columns).agg(
        F.expr(f"CASE grouping_id() {cases} END AS report"), *totals
    )
    for report in reports.keys() - grouping_sets.keys():
        grand_total = partial_aggs.agg(F.lit(report).alias("report"), *totals)
        result = result.unionByName(grand_total, allowMissingColumns=True)
    return result


def _grouping_id(columns: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Compute SQL's ``grouping_id()`` for a grouping set: one bit per column, set if the column is excluded."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(columns))
        if name not in grouping_set
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, along with any ``extra_aggs``.

    Nulls sort first. The remaining columns break ties, so the result does not depend on input order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    # Sort-based aggregation is fast only when prefixes differ. Key prefixes rarely do, so group by a hash first.
    return (
        df.groupBy(F.xxhash64(*keys), *keys)
        .agg(
            F.max(F.struct(*order_by, *other_cols)).alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .select(*keys, "_latest.*", *extra_aggs)
    )
