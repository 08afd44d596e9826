"""Vocabularies and one-hot encoding for the four categorical features."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from offblock.defaults import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from offblock.functions.flights import has_features
from offblock.functions.literals import sql_literal
from offblock.plans.checkpoints import materialize
from offblock.plans.joins import SizedTable, lookup_join
from offblock.plans.ordered import OrderedGroups
from offblock.schemas import FLIGHT

# A vocabulary up to this size is inlined in the query plan, which avoids four joins per batch.
_INLINE_BYTES = 64 * 1024


def category_counts(
    flights: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    weight: str | None = None,
) -> DataFrame:
    """Return the row count or total weight ``n`` per ``feature`` and non-null ``category`` (cast to string)."""
    n = F.count("*") if weight is None else F.sum(weight)
    combinations = flights.groupBy(*features).agg(n.alias("n"))
    return (
        _unpivot_categories(combinations, features, "n")
        .groupBy("feature", "category")
        .agg(F.sum("n").alias("n"))
    )


def category_indexes(flights: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, breaking ties in code point order."""
    counts = materialize(category_counts(flights).withColumn("rarity", -F.col("n")))
    ranked = OrderedGroups.of(counts, ["feature"], ["rarity", "category"]).with_sums(
        values=F.lit(1)
    )
    return ranked.rows.selectExpr(
        "feature", "category", "int(values_so_far - 1) AS category_index", "n"
    )


def find_unseen_categories(
    training: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the categories in each named source of flights that do not appear in ``training``."""
    counts = (
        category_counts(df).withColumn("source", F.lit(name))
        for name, df in sources.items()
    )
    return (
        reduce(DataFrame.union, counts)
        .join(category_counts(training), ["feature", "category"], "left_anti")
        .select("source", "feature", "category", "n")
    )


@dataclass(frozen=True)
class Vocabulary:
    """The ``category_counts`` of the training flights, kept as a table to support any cardinality."""

    counts: SizedTable

    @classmethod
    def learn(cls, flights: DataFrame, weight: str | None = None) -> Vocabulary:
        return cls(SizedTable.of(category_counts(flights, weight=weight)))

    def flag_unseen(self, flights: DataFrame) -> DataFrame:
        """Add ``unseen``: whether any of a flight's categories is null or out of vocabulary."""
        if self.counts.is_small and self.counts.n_bytes <= _INLINE_BYTES:
            return flights.withColumn("unseen", self._is_unlisted)
        unseen = F.expr(
            " OR ".join(f"_{name}_n IS NULL" for name in CATEGORICAL_FEATURES)
        )
        return look_up_categories(flights, self.counts, "n").select(
            *flights.columns, unseen.alias("unseen")
        )

    def known(self, flights: DataFrame) -> DataFrame:
        """Return the flights whose categories are all in the vocabulary."""
        return self.flag_unseen(flights).where("NOT unseen").drop("unseen")

    def lacks_a_feature(self) -> bool:
        return self.counts.rows.select("feature").distinct().count() < len(
            CATEGORICAL_FEATURES
        )

    @cached_property
    def _is_unlisted(self) -> Column:
        literals_by_feature = {name: ["NULL"] for name in CATEGORICAL_FEATURES}
        for row in self.counts.rows.collect():
            literals_by_feature[row.feature].append(sql_literal(row.category))
        is_known = " AND ".join(
            f"string({name}) IN ({', '.join(literals)})"
            for name, literals in literals_by_feature.items()
        )
        return F.expr(f"({is_known}) IS NOT TRUE")


@dataclass(frozen=True)
class FeatureSlot:
    """One position of the feature vector: a numeric feature, or a one-hot indicator for ``category``."""

    feature: str
    category: str | None = None


@dataclass(frozen=True)
class OneHotEncoding:
    """A lookup table of ``feature``, ``category`` and ``slot``, plus the slot count of each feature that has any.

    Slots are ordered by descending frequency. A feature's rarest category is dropped and encodes
    as all zeros, as do null and unseen values.
    """

    slots: SizedTable
    widths: Mapping[str, int]

    @classmethod
    def of(
        cls, vocabulary: Vocabulary, examples: DataFrame | None = None
    ) -> OneHotEncoding:
        """Build the encoding. Given ``examples``, drop slots that are zero in all of them, since no model could use those."""
        categories = vocabulary.counts.rows.withColumn(
            "rarity", -F.col("n")
        ).withColumn("wanted", F.lit(1))
        if examples is not None:
            used_categories = (
                _unpivot_categories(examples).distinct().withColumn("wanted", F.lit(1))
            )
            categories = (
                categories.drop("wanted")
                .join(used_categories, ["feature", "category"], "left")
                .fillna(0, ["wanted"])
            )
        by_frequency = OrderedGroups.of(
            categories,
            ["feature"],
            ["rarity", "category"],
            at_most=vocabulary.counts.n_rows,
        )
        ranked = by_frequency.with_sums(values=F.lit(1), slots=F.col("wanted")).rows
        selected = ranked.where("wanted = 1 AND values_so_far < values_total")
        observation = Observation()
        counts = (
            F.count_if(F.col("feature") == name).alias(name)
            for name in CATEGORICAL_FEATURES
        )
        observed = selected.observe(observation, *counts)
        slots = materialize(
            observed.selectExpr("feature", "category", "int(slots_so_far - 1) AS slot")
        )
        return cls(
            vocabulary.counts.bounding(slots),
            {name: width for name, width in observation.get.items() if width},
        )

    def encode(
        self, flights: DataFrame, numeric_exprs: Sequence[str] = NUMERIC_FEATURES
    ) -> DataFrame:
        """Add the sparse vector ``features``: one-hot categories, then ``numeric_exprs``, which may be any SQL."""
        index_cols = {f"_{name}_index": name for name in self.widths}
        numeric_cols = {
            f"_number_{position}": expr for position, expr in enumerate(numeric_exprs)
        }
        inputs = look_up_categories(flights, self.slots, "slot", self.widths).select(
            "*",
            *(
                F.expr(self._index_sql(name)).alias(
                    column, metadata=nominal(self.widths[name] + 1)
                )
                for column, name in index_cols.items()
            ),
            *(F.expr(expr).alias(column) for column, expr in numeric_cols.items()),
        )
        one_hot_cols = [f"{column}_hot" for column in index_cols]
        if one_hot_cols:
            inputs = (
                OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)
                .fit(inputs)
                .transform(inputs)
            )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *numeric_cols],
            outputCol="features",
            handleInvalid="keep",
        )
        return assembler.transform(inputs).select(*flights.columns, "features")

    def encode_as_arrays(self, flights: DataFrame) -> DataFrame:
        """Like ``encode``, but add ``features`` as an array column."""
        one_hot_exprs = [
            f"slice(array_insert(array_repeat(0D, {width}), {self._index_sql(name)} + 1, 1D), 1, {width})"
            for name, width in self.widths.items()
        ]
        features = F.concat(
            *map(F.expr, one_hot_exprs), F.array(*NUMERIC_FEATURES)
        ).alias("features")
        return look_up_categories(flights, self.slots, "slot", self.widths).select(
            *flights.columns, features
        )

    def positions(self) -> DataFrame:
        """Return the vector ``position`` of each ``feature`` and ``category`` that has a slot."""
        offsets = zip(self.widths, accumulate(self.widths.values(), initial=0))
        position = sum(
            (
                F.when(F.col("feature") == name, offset).otherwise(0)
                for name, offset in offsets
            ),
            F.col("slot"),
        )
        return self.slots.rows.select("feature", "category", position.alias("position"))

    def meanings(self, positions: Collection[int]) -> dict[int, FeatureSlot]:
        """Map vector positions, such as those a tree splits on, to their slots. Only the given positions are collected."""
        categorical_slots = (
            self.positions().where(F.col("position").isin(list(positions))).collect()
        )
        numeric_slots = enumerate(
            map(FeatureSlot, NUMERIC_FEATURES), sum(self.widths.values())
        )
        return {
            position: FeatureSlot(feature, category)
            for feature, category, position in categorical_slots
        } | dict(numeric_slots)

    def _index_sql(self, feature: str) -> str:
        return f"coalesce(_{feature}_slot, {self.widths[feature]})"


def look_up_categories(
    flights: DataFrame,
    table: SizedTable,
    column: str,
    features: Iterable[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Add ``_<feature>_<column>`` from a lookup table keyed by ``feature`` and ``category``; null if unmatched."""
    for name in features:
        join_key = F.col("category").try_cast(FLIGHT[name].dataType).alias(name)
        lookup = table.rows.where(F.col("feature") == name).select(
            join_key, F.col(column).alias(f"_{name}_{column}")
        )
        flights = lookup_join(flights, table.bounding(lookup), [name])
    return flights


def nominal(n_values: int) -> dict:
    """Return column metadata that declares the cardinality, so Spark ML does not scan the data to infer it."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def build_feature_arrays(flights: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each flight's ``features`` as an array; null if a feature is missing or a category is unseen."""
    encoded = OneHotEncoding.of(vocabulary).encode_as_arrays(
        vocabulary.flag_unseen(flights)
    )
    return encoded.select(
        "flight_id",
        F.when(has_features() & ~F.col("unseen"), F.col("features")).alias("features"),
    )


def _unpivot_categories(
    flights: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    *passthrough_cols: str,
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', string({name})" for name in features)
    stacked = flights.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, category)",
        *passthrough_cols,
    )
    return stacked.where("category IS NOT NULL")
