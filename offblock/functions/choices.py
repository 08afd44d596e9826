"""Column expressions for conditional selection and deterministic hash bucketing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    (name, condition), *remaining = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr


def draw(columns: Sequence[str], num_buckets: int, seed: int, salt: str) -> Column:
    """Hash the given columns to a uniformly distributed bucket in ``range(num_buckets)``.

    Unlike ``rand``, this is deterministic across repartitioning and task retries. Identical rows get
    the same bucket, and different salts give independent assignments.
    """
    return F.pmod(
        F.xxhash64(F.lit(seed), F.lit(salt), *columns), F.lit(num_buckets)
    ).cast("int")
