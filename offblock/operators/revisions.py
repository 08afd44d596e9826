"""Change detection, archive backfills, reconciliation and version history for stored flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.choices import first_matching_condition
from offblock.functions.flights import ONTIME_KEY, delay_label, flight_key
from offblock.functions.numbers import is_at_least, is_finite
from offblock.operators.archive_reports import with_archive_delay
from offblock.operators.cleaning import DEFAULT_SCOPE, Scope
from offblock.operators.messages import decode_keyed_messages
from offblock.plans.checkpoints import materialize
from offblock.plans.grouping import latest_per_key
from offblock.plans.joins import SizedTable, lookup_join
from offblock.plans.ordered import OrderedGroups
from offblock.schemas import MESSAGE_ORDER, SCORED

_VALUE_COLUMNS = [name for name in SCORED.names if name != "flight_id"]


def compare_with_stored(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each flight's latest decoded message with the stored classes and the merge ``action``.

    ``stored`` must include the revision columns. The action is ``inserted``, ``unchanged`` or
    ``updated``; or ``stale`` if the message is no newer than the stored row, which is then kept.
    """
    order_by = MESSAGE_ORDER.names
    latest = latest_per_key(
        messages.select(*SCORED.names, *order_by),
        ["flight_id"],
        order_by,
        n_messages=F.count("*"),
    )
    existing = stored.select(
        "flight_id",
        F.struct(*_VALUE_COLUMNS).alias("old"),
        F.struct(*order_by).alias("old_revision"),
    )
    is_newer = F.col("old").isNull() | (F.struct(*order_by) > F.col("old_revision"))
    action = first_matching_condition(
        {
            "inserted": F.col("old").isNull(),
            "unchanged": F.col("old") == F.struct(*_VALUE_COLUMNS),
            "stale": ~is_newer,
        }
    ).otherwise("updated")
    return latest.join(existing, "flight_id", "left").select(
        *latest.columns,
        is_newer.alias("is_newer"),
        action.alias("action"),
        F.col("old.label").alias("old_label"),
        F.col("old.pred_dtree").alias("old_pred"),
    )


def merge_report(changes: DataFrame) -> DataFrame:
    """Report each flight's merge action with its old and new label and prediction."""
    return changes.select(
        "flight_id",
        "action",
        "n_messages",
        "old_label",
        F.col("label").alias("new_label"),
        "old_pred",
        F.col("pred_dtree").alias("new_pred"),
    )


def lookup_missing_labels(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the unlabelled stored flights with ``depdelay`` and ``label`` backfilled from the archive."""
    unlabelled = stored.where(F.col("label").isNull())
    joined = with_archive_delay(
        unlabelled, records.where(is_at_least("dep_delay_new", 0))
    )
    return joined.withColumn("label", delay_label())


def with_route_distance(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``dist``: the most frequent finite, positive distance of the flight's route, the smallest on a tie."""
    route_keys = ["origin", "dest"]
    counts = (
        records.where(is_finite("distance") & (F.col("distance") > 0))
        .groupBy(*route_keys, "distance")
        .count()
    )
    modal_distance = F.min_by("distance", F.struct(-F.col("count"), "distance")).alias(
        "dist"
    )
    return lookup_join(
        stored,
        SizedTable.of(counts.groupBy(*route_keys).agg(modal_distance)),
        route_keys,
    )


def find_discrepancies(
    stored: DataFrame, records: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Reconcile the table with the archive, returning each mismatched key and its ``problem``.

    The problem is ``not_stored`` (although cleaning would keep the flight), ``not_in_archive``, or
    ``label_differs`` (from the label of its longest archived delay). The archive is aggregated to
    one row per key before the join, so a hot key cannot skew it.
    """
    archived = (
        records.dropna(subset=list(ONTIME_KEY))
        .groupBy(flight_key(*ONTIME_KEY).alias("flight_id"))
        .agg(
            F.count("*").alias("n_records"),
            F.max(delay_label("dep_delay_new")).alias("archive_label"),
            F.bool_or(scope.keeps()).alias("in_scope"),
        )
    )
    problem = first_matching_condition(
        {
            "not_stored": F.col("is_stored").isNull() & F.col("in_scope"),
            "not_in_archive": F.col("n_records") == 0,
            "label_differs": F.col("stored_label") != F.col("archive_label"),
        }
    )
    stored_labels = stored.selectExpr(
        "flight_id", "label AS stored_label", "true AS is_stored"
    )
    joined = stored_labels.join(archived, "flight_id", "full").fillna(0, ["n_records"])
    compared = joined.select(
        "flight_id",
        problem.alias("problem"),
        "n_records",
        "stored_label",
        "archive_label",
    )
    return compared.where(F.col("problem").isNotNull())


def version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a flight's messages with the same label and prediction."""
    tracked_cols = ("label", "pred_dtree")
    order_by = MESSAGE_ORDER.names
    keyed = decode_keyed_messages(messages, *tracked_cols)
    # Materializing five narrow columns is cheaper than decoding the payloads again to size the groups.
    events = materialize(keyed.select("flight_id", *order_by, *tracked_cols))
    starts_version = ~F.col("before").eqNullSafe(F.struct(*tracked_cols))
    versioned = (
        OrderedGroups.of(events, ["flight_id"], order_by)
        .with_previous("before", *tracked_cols)
        .with_sums(versions=starts_version.cast("int"))
        .rows
    )
    # Copy each version's first message into the previous version to set that version's valid_to.
    closes_previous = F.explode(
        F.when(starts_version, F.lit([False, True])).otherwise(F.lit([False]))
    )
    exploded = versioned.withColumn("closes", closes_previous)
    belongs_to_version = ~F.col("closes")
    return (
        exploded.withColumn(
            "version",
            (F.col("versions_so_far") - F.col("closes").cast("int")).cast("int"),
        )
        .where(F.col("version") > 0)
        .groupBy("flight_id", "version")
        .agg(
            *(
                F.max(F.when(belongs_to_version, F.col(name))).alias(name)
                for name in tracked_cols
            ),
            F.min("sent_at").alias("valid_from"),
            F.max(F.when(~belongs_to_version, F.col("sent_at"))).alias("valid_to"),
            F.count_if(belongs_to_version).alias("n_messages"),
        )
    )
