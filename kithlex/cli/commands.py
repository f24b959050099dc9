"""CLI subcommand registration."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# A command either writes its own output or returns a DataFrame. Its docstring is its help text.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


class CommandRegistry:
    """Registry of a parser's subcommands. The selected handler is exposed as `args.run`."""

    def __init__(self, parser: ArgumentParser):
        self._choices = parser.add_subparsers(required=True, metavar="command")

    def add(self, name: str, handler: Command, *arguments: str) -> ArgumentParser:
        """Add a command with the given positional arguments."""
        subparser = self._choices.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    def add_printing(
        self, name: str, handler: Command, *arguments: str
    ) -> ArgumentParser:
        """Add a command that returns a DataFrame, which is printed as JSON lines by default."""
        subparser = self.add(name, handler, *arguments)
        subparser.add_argument(
            "--output", help="a new folder for the rows as Parquet, at any size"
        )
        return subparser
