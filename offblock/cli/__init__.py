"""Command-line interface: ``python -m offblock COMMAND ...``, with one subcommand per job."""

from collections.abc import Sequence

from offblock.cli import batch, streams
from offblock.cli.commands import CommandRegistry


def main(argv: Sequence[str] | None = None) -> None:
    CommandRegistry([*batch.commands, *streams.commands]).run(
        "offblock", "Flight-delay analytics on Spark.", argv
    )
