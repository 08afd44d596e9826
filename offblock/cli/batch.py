"""CLI commands for batch jobs."""

import sys
from argparse import ArgumentParser, Namespace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from offblock import defaults
from offblock.cli.commands import (
    ARCHIVE,
    EXPORTS,
    FLIGHTS,
    MODEL,
    OUTPUT,
    TABLE,
    TOPICS,
    TRAIN,
    Argument,
    CommandRegistry,
    argument,
    comma_separated,
    output_result,
    result_options,
    scope_from_args,
    scope_options,
)
from offblock.jobs import cleaning, modelling, tables
from offblock.ml.model import ModelStore
from offblock.ml.training import TrainingSettings
from offblock.operators import delay_reports, lookups, prediction_reports
from offblock.operators.messages import decode_messages
from offblock.operators.revisions import find_discrepancies
from offblock.operators.views import register_flights, register_predictions
from offblock.queries import named_queries
from offblock.schemas import FLIGHT, SCORED
from offblock.sources.files import read_flights, read_ontime
from offblock.sources.keyed_table import read_scored, scored_table
from offblock.sources.origin_layout import is_clustered_by_origin, read_by_origin
from offblock.sources.topics import read_topics

commands = CommandRegistry()

_DELAY_REPORTS = {
    "delayed": delay_reports.delay_reports,
    "weekday-means": delay_reports.average_by_weekday,
    "origin-ranks": delay_reports.rank_origins,
    "thresholds": delay_reports.threshold_sweep,
}
_PREDICTION_REPORTS = {
    "predictions": prediction_reports.prediction_reports,
    "confusion": prediction_reports.confusion_metrics,
    "segments": prediction_reports.segment_confusion,
    "days": prediction_reports.daily_accuracy,
}
_LOOKUPS = {
    "first": (lookups.first_by_key, {"n": int}),
    "origins": (lookups.origins, {}),
    "from": (lookups.departures, {"origin": str}),
    "late-from": (lookups.late_departures, {"origin": str}),
    "late-at": (lookups.late_by_airport, {"airport": str}),
    "late-route": (lookups.late_by_route, {"start": str, "end": str}),
    "late-carrier": (lookups.late_by_carrier, {"carrier": str}),
    "late-weekday": (lookups.late_by_weekday, {"origin_prefix": str, "weekday": int}),
}
_RECORD_SCHEMAS = {"flight": FLIGHT, "scored": SCORED}
_BY = argument("--by", "show only this breakdown", choices=prediction_reports.REPORTS)
_ANY_MODEL = argument("model", "folder of model versions, or a table of tree nodes")
_TARGET = argument(
    "--target", "keyed table to write instead of TABLE; needed if that is plain Parquet"
)


def _add_sampling_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--on-time-percent",
        type=int,
        default=defaults.ON_TIME_PERCENT,
        help="share to keep",
    )
    parser.add_argument(
        "--seed", type=int, default=defaults.SEED, help="seed of the random draws"
    )


def _add_tuning_options(parser: ArgumentParser) -> None:
    _add_sampling_options(parser)
    parser.add_argument(
        "--depths",
        type=comma_separated(int),
        default=defaults.DEPTHS,
        help="depths to compare",
    )
    parser.add_argument(
        "--folds", type=int, default=defaults.FOLDS, help="cross-validation folds"
    )


def _settings_from_args(args: Namespace) -> TrainingSettings:
    return TrainingSettings(args.on_time_percent, args.seed, args.depths, args.folds)


def _report_argument(reports: dict) -> Argument:
    return argument(
        "--report",
        "what to show (default: %(default)s)",
        choices=reports,
        default=next(iter(reports)),
    )


def _filter_report(report_df: DataFrame, args: Namespace) -> DataFrame:
    return (
        prediction_reports.select_report(report_df, args.by) if args.by else report_df
    )


def _add_lookup_subparsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="kind", required=True)
    for name, (lookup_fn, param_types) in _LOOKUPS.items():
        subparser = subparsers.add_parser(
            name, help=lookup_fn.__doc__.replace("``", "")
        )
        for param_name, param_type in param_types.items():
            subparser.add_argument(param_name, type=param_type)
        result_options(subparser)


@commands.add(EXPORTS, OUTPUT)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into a typed table without dropping any records."""
    cleaning.load_exports(spark, args.exports, args.output)


@commands.add(EXPORTS, OUTPUT, scope_options)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Write complete records for the selected airports and carriers as JSON lines."""
    cleaning.clean_exports(spark, args.exports, args.output, scope_from_args(args))


@commands.add(EXPORTS, OUTPUT, scope_options)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the lines rejected during cleaning, with their rejection reasons."""
    cleaning.quarantine_rejects(spark, args.exports, args.output, scope_from_args(args))


@commands.add(
    argument("cleaned", "JSON lines written by the clean command"),
    OUTPUT,
    argument("--set-aside", "folder for unreadable lines (default: OUTPUT.unreadable)"),
)
def key(spark: SparkSession, args: Namespace) -> None:
    """Add the composite key to cleaned flights."""
    cleaning.write_keyed_flights(spark, args.cleaned, args.output, args.set_aside)


@commands.add(ARCHIVE, OUTPUT, scope_options)
def prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean on-time records and add the composite key in a single pass."""
    cleaning.prepare_archive(spark, args.archive, args.output, scope_from_args(args))


@commands.add(FLIGHTS, _report_argument(_DELAY_REPORTS), _BY, result_options)
def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the observed delays of keyed flights."""
    return _filter_report(
        _DELAY_REPORTS[args.report](read_flights(spark, args.flights)), args
    )


@commands.add(FLIGHTS, OUTPUT, _add_sampling_options)
def sample(spark: SparkSession, args: Namespace) -> None:
    """Write all delayed flights and a downsampled set of on-time flights."""
    modelling.write_balanced_sample(
        spark, args.flights, args.output, args.on_time_percent, args.seed
    )


@commands.add(
    TRAIN,
    argument("test", "held-out flights"),
    MODEL,
    _add_tuning_options,
    result_options,
)
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune and save the delay model, and report its predictions on the test set."""
    modelling.train_model(
        spark, args.train, args.test, args.model, _settings_from_args(args)
    )
    return (
        ModelStore(spark, args.model)
        .report("test_predictions")
        .sort(*prediction_reports.REPORT_GROUP_COLUMNS)
    )


@commands.add(
    EXPORTS,
    argument("work", "folder for the training and test flights of each run"),
    MODEL,
    argument(
        "--months",
        "months that train, as 1,2",
        type=comma_separated(int),
        default=modelling.TRAINING_MONTHS,
    ),
    scope_options,
    _add_tuning_options,
)
def train_from_csv(spark: SparkSession, args: Namespace) -> None:
    """Train and save a delay model directly from CSV exports."""
    modelling.train_from_exports(
        spark,
        args.exports,
        args.work,
        args.model,
        args.months,
        scope_from_args(args),
        _settings_from_args(args),
    )


@commands.add(
    MODEL,
    argument("--importances", "show these and not the nodes", action="store_true"),
    result_options,
)
def describe_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the current model's tree nodes or feature importances."""
    model = ModelStore(spark, args.model).load()
    return (
        model.importance_table(spark)
        if args.importances
        else model.tree.to_table(spark)
    )


@commands.add(
    TRAIN,
    TOPICS,
    argument(
        "serving", "the model in service: a folder of versions or a table of tree nodes"
    ),
    argument("output", "folder of model versions that gets the winner; may be SERVING"),
    _add_tuning_options,
    result_options,
)
def promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a candidate model and promote it if it outperforms the serving model on live outcomes."""
    modelling.promote_if_better(
        spark,
        args.train,
        args.topics,
        args.serving,
        args.output,
        _settings_from_args(args),
    )
    return ModelStore(spark, args.output).report("contest")


@commands.add(
    _ANY_MODEL, argument("output", "folder that gets the pipeline as its next version")
)
def export_model(spark: SparkSession, args: Namespace) -> None:
    """Save the model as a standard Spark ML pipeline, and print the path for PipelineModel.load."""
    print(modelling.export_model(spark, args.model, args.output))


@commands.add(MODEL, ARCHIVE, OUTPUT)
def score_archive(spark: SparkSession, args: Namespace) -> None:
    """Write predictions for every on-time record that the saved model can score."""
    modelling.score_archive(spark, args.model, args.archive, args.output)


@commands.add(argument("topic", "topic to publish to"), argument("files", "text files"))
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each line of the input files as a message."""
    tables.publish_lines(spark, args.topic, args.files)


@commands.add(
    TOPICS,
    argument("--decode", "also decode the payloads", choices=_RECORD_SCHEMAS),
    result_options,
)
def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read topics from the earliest to the latest offset."""
    messages_df = read_topics(spark, args.topics)
    return (
        decode_messages(messages_df, _RECORD_SCHEMAS[args.decode])
        if args.decode
        else messages_df
    )


@commands.add(TABLE, _report_argument(_PREDICTION_REPORTS), _BY, result_options)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on stored predictions and their accuracy."""
    return _filter_report(
        _PREDICTION_REPORTS[args.report](read_scored(spark, args.table)), args
    )


@commands.add(
    argument("table", "keyed table, or its copy arranged by origin"),
    _add_lookup_subparsers,
)
def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up stored flights by origin, key or weekday."""
    lookup_fn, param_types = _LOOKUPS[args.kind]
    kwargs = {name: getattr(args, name) for name in param_types}
    if is_clustered_by_origin(spark, args.table):
        return lookup_fn(
            read_by_origin(spark, args.table, kwargs.get("origin")), **kwargs
        )
    return lookup_fn(read_scored(spark, args.table), **kwargs)


@commands.add(
    argument(
        "statement",
        "SQL over the views; without one, each line of standard input is run",
        nargs="?",
    ),
    argument("--flights", "keyed flights to offer as the view 'flights'"),
    argument("--predictions", "keyed table to offer as the view 'predictions'"),
    result_options,
)
def sql(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run ad hoc SQL on the flights and predictions views, which are cached in interactive sessions."""
    is_interactive = args.statement is None
    if args.flights:
        register_flights(read_flights(spark, args.flights), cache=is_interactive)
    if args.predictions:
        register_predictions(read_scored(spark, args.predictions), cache=is_interactive)
    if not is_interactive:
        return spark.sql(args.statement)
    for statement in filter(str.strip, sys.stdin):
        try:
            output_result(spark.sql(statement), args)
        except PySparkException as exc:
            print(exc, file=sys.stderr)
    return None


@commands.add(
    TOPICS,
    TABLE,
    argument("set_aside", "folder for skipped messages"),
    _TARGET,
    result_options,
)
def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a backlog of scored messages into the keyed table and show the changes."""
    return tables.merge_backlog(
        spark, args.topics, args.table, args.set_aside, args.target
    )


@commands.add(TABLE, ARCHIVE, _TARGET, result_options)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill labels for flights that were stored before departure."""
    return tables.fill_labels(spark, args.table, args.archive, args.target)


@commands.add(_ANY_MODEL, TABLE, ARCHIVE, _TARGET, result_options)
def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rescore stored flights with another model, replacing their predictions."""
    return tables.rescore(spark, args.model, args.table, args.archive, args.target)


@commands.add(TABLE, ARCHIVE, scope_options, result_options)
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """List flights with discrepancies between the keyed table and the archive."""
    return find_discrepancies(
        read_scored(spark, args.table),
        read_ontime(spark, args.archive),
        scope_from_args(args),
    )


@commands.add(TABLE)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the keyed table's pending upserts and print the superseded directories."""
    table = scored_table(spark, args.table)
    table.compact()
    print(*table.superseded(), sep="\n")


@commands.add(TABLE, OUTPUT)
def cluster(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the keyed table clustered by origin."""
    tables.arrange_by_origin(spark, args.table, args.output)


@commands.add(TABLE, OUTPUT)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the keyed table as JSON lines."""
    tables.export_json(spark, args.table, args.output)


@commands.add(
    argument("name", "one of: %(choices)s", choices=named_queries(), metavar="name"),
    argument("data_dir", "folder of the standard tables"),
    result_options,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a data directory."""
    return named_queries()[args.name](spark, args.data_dir)
