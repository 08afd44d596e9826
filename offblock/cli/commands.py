"""Command registration and dispatch, plus shared CLI arguments."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offblock.defaults import AIRPORTS, CARRIERS
from offblock.operators.cleaning import Scope
from offblock.session import build_session
from offblock.sources.json_records import encode_json
from offblock.sources.storage import Location

Argument = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]


@dataclass(frozen=True)
class Command:
    name: str
    arguments: Sequence[Argument]
    run: CommandHandler


class CommandRegistry(list[Command]):
    def add(self, *arguments: Argument) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a command of the same name, using its docstring as help text."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(handler.__name__.replace("_", "-"), arguments, handler))
            return handler

        return register

    def run(self, program: str, description: str, argv: Sequence[str] | None) -> None:
        """Run the selected command, logging counts and progress, and print or save any DataFrame it returns."""
        args = self._parser(program, description).parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("offblock").setLevel(logging.INFO)
        spark = build_session(f"{program} {args.command}")
        try:
            result_df = args.run(spark, args)
            if result_df is not None:
                output_result(result_df, args)
        except (
            AnalysisException,
            FileExistsError,
            FileNotFoundError,
            ValueError,
        ) as exc:
            raise SystemExit(f"{program} {args.command}: {exc}") from exc

    def _parser(self, program: str, description: str) -> ArgumentParser:
        parser = ArgumentParser(prog=program, description=description)
        subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        for command in self:
            help_text = inspect.getdoc(command.run)
            subparser = subparsers.add_parser(
                command.name, help=help_text.splitlines()[0], description=help_text
            )
            subparser.set_defaults(run=command.run)
            for add_argument in command.arguments:
                add_argument(subparser)
        return parser


def argument(name: str, help_text: str, **options: object) -> Argument:
    return lambda parser: parser.add_argument(name, help=help_text, **options)


def comma_separated(item_type: Callable[[str], object] = str) -> Callable[[str], tuple]:
    def parse_list(text: str) -> tuple:
        return tuple(map(item_type, text.split(",")))

    return parse_list


def result_options(parser: ArgumentParser) -> None:
    """Add the output options shared by all commands that return a DataFrame."""
    parser.add_argument(
        "--rows", type=int, default=1000, help="rows to print (default: %(default)s)"
    )
    parser.add_argument(
        "--json", action="store_true", help="print JSON documents instead of a table"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet instead"
    )


def output_result(df: DataFrame, args: Namespace) -> None:
    """Print or save a DataFrame according to the ``result_options`` arguments."""
    if args.save:
        Location(df.sparkSession, args.save).write_parquet(df)
    elif args.json:
        json_rows = df.select(encode_json(df.schema)).take(args.rows + 1)
        for (json_line,) in json_rows[: args.rows]:
            print(json_line)
        if len(json_rows) > args.rows:
            print(
                f"only showing the first {args.rows} rows; raise --rows or use --save",
                file=sys.stderr,
            )
    else:
        df.show(args.rows, truncate=False)


def scope_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--airports",
        type=comma_separated(),
        default=AIRPORTS,
        help="codes to keep, as A,B",
    )
    parser.add_argument(
        "--carriers",
        type=comma_separated(),
        default=CARRIERS,
        help="codes to keep, as A,B",
    )


def scope_from_args(args: Namespace) -> Scope:
    return Scope(args.airports, args.carriers)


EXPORTS = argument("exports", "CSV export files")
ARCHIVE = argument("archive", "on-time records: a Parquet table or CSV exports")
FLIGHTS = argument("flights", "keyed flights: JSON lines or a Parquet table")
TRAIN = argument("train", "training flights: JSON lines or a Parquet table")
MODEL = argument("model", "folder of model versions")
TABLE = argument("table", "keyed table")
TOPICS = argument("topics", "comma-separated topics: folders or kafka://host:port/name")
OUTPUT = argument("output", "folder to write, which must not exist")
