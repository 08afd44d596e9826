"""Checks on the archive and the keyed table: what is missing, impossible or ambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.choices import first_matching_condition
from offblock.functions.flights import (
    KEY_SEPARATOR,
    ONTIME_KEY,
    flight_key,
    parse_iso_date,
    iso_weekday,
)
from offblock.functions.numbers import nan_to_null
from offblock.operators.cleaning import MISSING_PREDICATES
from offblock.plans.crowds import filter_duplicate_candidates
from offblock.plans.small_tables import fill_missing_groups
from offblock.schemas import DATE, DOUBLE, INT, ONTIME, TEXT


def count_code_variants(records: DataFrame) -> DataFrame:
    """Each carrier and airport code in lower case, with its rows and its number of spellings."""
    fields = ["carrier", "origin", "dest"]
    routes = records.groupBy(*fields).count()
    spellings = (
        routes.unpivot("count", fields, "field", "spelling")
        .dropna(subset="spelling")
        .groupBy("field", "spelling")
        .agg(F.sum("count").alias("n_rows"))
    )
    # The root collation makes the result independent of each executor's locale.
    code = F.collate(F.lower(F.collate("spelling", "UNICODE")), "UTF8_BINARY")
    return spellings.groupBy("field", code.alias("code")).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_spellings")
    )


def column_profile(records: DataFrame) -> DataFrame:
    """For each on-time column: missing values, exact distinct values and range, from one scan.

    ``n_only_missing`` counts the rows that cleaning loses to this column alone.
    """
    # Each value becomes a cell of a text and a number, with a dummy in the half that it does not use.
    as_cell = {
        TEXT: "{}, 0D",
        DATE: "'', double(unix_date({}))",
        INT: "'', double({})",
        DOUBLE: "'', nanvl({}, NULL)",
    }
    cells = [
        f"{position}, {as_cell[field.dataType].format(field.name)}"
        for position, field in enumerate(ONTIME)
    ]
    gaps = " + ".join(f"int{missing}" for missing in MISSING_PREDICATES.values())
    values = (
        records.withColumn("one_gap", F.expr(f"{gaps} = 1"))
        .selectExpr(
            "one_gap",
            f"stack({len(cells)}, {', '.join(cells)}) AS (position, text, number)",
        )
        .groupBy("position", "text", "number")
        .agg(F.count("*").alias("n"), F.count_if("one_gap").alias("n_one_gap"))
    )

    numeric = [
        position
        for position, field in enumerate(ONTIME)
        if field.dataType in (INT, DOUBLE)
    ]
    ranged = F.when(F.col("position").isin(numeric), F.col("number"))
    missing = F.col("text").isNull() | F.col("number").isNull()
    profile = values.groupBy(F.get(F.lit(ONTIME.names), "position").alias("field")).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(missing, F.col("n"))).alias("n_missing"),
        F.sum(F.when(missing, F.col("n_one_gap"))).alias("n_only_missing"),
        F.count_if(~missing).alias("n_distinct"),
        F.min(ranged).alias("min_value"),
        F.max(ranged).alias("max_value"),
    )
    counts = ["n_rows", "n_missing", "n_only_missing", "n_distinct"]
    return fill_missing_groups(profile, "field", ONTIME.names).fillna(0, counts)


def count_invalid_values(records: DataFrame) -> DataFrame:
    """Per carrier, the rows with values that cannot be true but would pass cleaning."""

    def off_the_clock(name: str) -> Column:
        return ~F.col(name).between(0, 2400) | (F.col(name) % 100 > 59)

    rules = {
        "bad_weekday": F.col("day_of_week") != iso_weekday("fl_date"),
        "bad_day": F.col("day_of_month") != F.dayofmonth("fl_date"),
        "bad_clock": off_the_clock("crs_dep_time") | off_the_clock("crs_arr_time"),
        "negative_delay": (F.col("dep_delay_new") < 0) | (F.col("arr_delay_new") < 0),
        "bad_length": (F.col("crs_elapsed_time") <= 0) | (F.col("distance") <= 0),
        "same_airport": F.col("origin") == F.col("dest"),
    }
    return records.groupBy("carrier").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(broken).alias(name) for name, broken in rules.items()),
    )


def conflicting_keys(records: DataFrame) -> DataFrame:
    """Flight keys that several records share, and in how many different versions."""
    keyed = records.dropna(subset=list(ONTIME_KEY)).withColumn(
        "flight_id", flight_key(*ONTIME_KEY)
    )
    # A key spells out its five columns. They can tell its versions apart only if a code contains the separator.
    ambiguous = F.concat("carrier", "origin", "dest", "fl_num").contains(KEY_SEPARATOR)
    narrow = keyed.withColumn(
        "key_columns", F.when(ambiguous, F.struct(*ONTIME_KEY))
    ).drop(*ONTIME_KEY)
    versions = (
        filter_duplicate_candidates(narrow, "flight_id")
        .groupBy(*narrow.columns)
        .count()
    )
    delay = nan_to_null("dep_delay_new")
    return (
        versions.groupBy("flight_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min(delay).alias("min_depdelay"),
            F.max(delay).alias("max_depdelay"),
        )
        .where(F.col("n_rows") > 1)
    )


def find_invalid_keys(scored: DataFrame) -> DataFrame:
    """Stored flights whose key is malformed or contradicts their columns, with the first problem."""
    piece = F.col("pieces")
    day = parse_iso_date(F.get(piece, 1))
    problem = first_matching_condition(
        {
            "shape": (F.size(piece) != len(ONTIME_KEY)) | F.array_contains(piece, ""),
            "date": day.isNull(),
            "carrier": ~F.get(piece, 0).eqNullSafe(F.col("carrier")),
            "origin": ~F.get(piece, 2).eqNullSafe(F.col("origin")),
            "dest": ~F.get(piece, 3).eqNullSafe(F.col("dest")),
            "weekday": ~iso_weekday(day).eqNullSafe(F.col("dofw")),
        }
    )
    # As a generator's output, the key is split once and not again for each rule.
    split = scored.withColumn(
        "pieces", F.explode(F.array(F.split("flight_id", KEY_SEPARATOR)))
    )
    return split.select("flight_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def distinct_flight_estimates(records: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct flights and flight numbers per origin, and overall under a null origin.

    A theta sketch keeps the ``2 ** lg_entries`` smallest hashes. It is exact up to that count, has
    a standard error of 0.8% beyond it by default, and does not depend on repeats or partitioning.
    """
    counted = {"flights": ONTIME_KEY, "flight_numbers": ("carrier", "fl_num")}
    sketches = (
        F.theta_sketch_agg(F.xxhash64(*key), lg_entries).alias(name)
        for name, key in counted.items()
    )
    origins = (
        records.dropna(subset=list(ONTIME_KEY))
        .groupBy("origin")
        .agg(F.count("*").alias("n"), *sketches)
    )
    each = origins.select(
        "origin",
        F.col("n").alias("n_rows"),
        *(F.theta_sketch_estimate(name).alias(name) for name in counted),
    )
    overall = origins.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, lg_entries)).alias(name)
            for name in counted
        ),
    )
    return each.unionByName(overall, allowMissingColumns=True)
