"""CLI commands for streaming jobs, which run until interrupted or, with ``--catch-up``, until input is exhausted."""

from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offblock.cli.commands import (
    ARCHIVE,
    TABLE,
    TOPICS,
    TRAIN,
    CommandRegistry,
    argument,
    result_options,
    scope_from_args,
    scope_options,
)
from offblock.defaults import BATCH_INTERVAL
from offblock.sources.topics import BatchLimit
from offblock.streaming import (
    confusion,
    ingest,
    monitors,
    outcomes,
    relays,
    scorers,
    serving,
)
from offblock.streaming.runner import DeadLetters, TriggerConfig

commands = CommandRegistry()

_MONITORS = {
    "counts": (monitors.start_counting, monitors.read_counts),
    "reports": (monitors.start_reporting, monitors.read_reports),
    "windows": (monitors.start_origin_windows, monitors.read_origin_windows),
    "episodes": (monitors.start_episodes, monitors.read_episodes),
    "confusion": (confusion.start_confusion, confusion.read_confusion),
    "outcomes": (outcomes.start_matching, outcomes.read_pairs),
}
_READERS = {name: reader for name, (_, reader) in _MONITORS.items()} | {
    "dead-letters": lambda spark, job_dir: DeadLetters(spark, job_dir).read(),
    "flights": lambda spark, table_path: ingest.flight_table(spark, table_path).read(),
}
_SCORERS = {
    "saved": scorers.saved_model,
    "newest": scorers.newest_model,
    "tree": scorers.supplied_tree,
}

_OUTPUT_TOPIC = argument("output_topic", "topic to publish to")


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "folder", help="the job's own folder, for its checkpoint and what it keeps"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop when no input is left"
    )
    parser.add_argument(
        "--interval",
        default=BATCH_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--max-files", type=int, default=BatchLimit.files, help="input files per batch"
    )


def _add_scorer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "model", help="folder of model versions, or a table of tree nodes"
    )
    parser.add_argument(
        "--use",
        choices=_SCORERS,
        default="saved",
        help="the model as saved at the start (default), the newest at each batch, or a tree table",
    )


def _trigger_config_from_args(args: Namespace) -> TriggerConfig:
    return TriggerConfig(
        None if args.catch_up else args.interval, BatchLimit(files=args.max_files)
    )


def _scorer_from_args(spark: SparkSession, args: Namespace) -> scorers.ScorerProvider:
    return _SCORERS[args.use](spark, args.model)


@commands.add(_add_scorer_options, TOPICS, _OUTPUT_TOPIC, _add_stream_options)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score flight messages and publish them to the output topic."""
    scorer = _scorer_from_args(spark, args)
    serving.start_scoring(
        spark,
        scorer,
        args.topics,
        args.output_topic,
        args.folder,
        _trigger_config_from_args(args),
    ).awaitTermination()


@commands.add(
    TOPICS,
    TABLE,
    _add_stream_options,
    argument("--seed-table", "table to copy if TABLE is new"),
)
def store(spark: SparkSession, args: Namespace) -> None:
    """Upsert scored messages into the keyed table."""
    serving.store(
        spark,
        args.topics,
        args.table,
        args.folder,
        _trigger_config_from_args(args),
        args.seed_table,
    )


@commands.add(
    _add_scorer_options,
    TOPICS,
    _OUTPUT_TOPIC,
    TABLE,
    _add_stream_options,
    argument(
        "--report-seconds",
        "time between reports",
        type=int,
        default=serving.REPORT_INTERVAL_SECONDS,
    ),
)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Run the full serving pipeline: score, publish, upsert and report."""
    scorer = _scorer_from_args(spark, args)
    trigger = _trigger_config_from_args(args)
    serving.serve(
        spark,
        scorer,
        args.topics,
        args.output_topic,
        args.table,
        args.folder,
        trigger,
        args.report_seconds,
    )


@commands.add(TOPICS, TRAIN, _OUTPUT_TOPIC, _add_stream_options)
def screen(spark: SparkSession, args: Namespace) -> None:
    """Forward valid flight messages and route invalid ones to the dead-letter store."""
    query = relays.start_validating(
        spark,
        args.topics,
        args.train,
        args.output_topic,
        args.folder,
        _trigger_config_from_args(args),
    )
    query.awaitTermination()


@commands.add(TOPICS, _OUTPUT_TOPIC, _add_stream_options)
def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate messages and publish them to the output topic."""
    relays.start_deduplicating(
        spark,
        args.topics,
        args.output_topic,
        args.folder,
        _trigger_config_from_args(args),
    ).awaitTermination()


@commands.add(TOPICS, ARCHIVE, _OUTPUT_TOPIC, _add_stream_options)
def add_history(spark: SparkSession, args: Namespace) -> None:
    """Enrich flights with the carrier's historical performance on the route and publish them."""
    query = relays.start_enriching_with_history(
        spark,
        args.topics,
        args.archive,
        args.output_topic,
        args.folder,
        _trigger_config_from_args(args),
    )
    query.awaitTermination()


@commands.add(
    argument("exports", "folder in which CSV exports arrive"),
    TABLE,
    _add_stream_options,
    scope_options,
)
def watch_exports(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV exports as they arrive and upsert them into a table with one current row per flight."""
    query = ingest.start_ingesting(
        spark,
        args.exports,
        args.table,
        args.folder,
        _trigger_config_from_args(args),
        scope_from_args(args),
    )
    query.awaitTermination()


@commands.add(
    argument("figures", "what to keep", choices=_MONITORS), TOPICS, _add_stream_options
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Continuously update metrics from topics; view them with the show command."""
    start_monitor, _ = _MONITORS[args.figures]
    start_monitor(
        spark, args.topics, args.folder, _trigger_config_from_args(args)
    ).awaitTermination()


@commands.add(
    argument("figures", "what to show", choices=_READERS),
    argument("folder", "the stream's folder; for flights, the table of watch-exports"),
    argument(
        "--since",
        "reports of batches from this time on, as 2024-08-01T06:00",
        type=datetime.fromisoformat,
    ),
    argument(
        "--until",
        "reports of batches before this time; both are in UTC by default",
        type=datetime.fromisoformat,
    ),
    argument("--latest", "reports of the latest batch only", action="store_true"),
    result_options,
)
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a streaming job's stored output, whether or not the job is running."""
    has_time_range = args.since or args.until
    if not (has_time_range or args.latest):
        return _READERS[args.figures](spark, args.folder)
    if args.figures != "reports" or (has_time_range and args.latest):
        raise ValueError(
            "only reports can be narrowed, and by either a time range or --latest"
        )
    if args.latest:
        return monitors.read_latest_reports(spark, args.folder)
    return monitors.read_reports(spark, args.folder, args.since, args.until)
