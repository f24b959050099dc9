"""Command-line interface: `python -m kithlex <command> ...`."""

import json
import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from kithlex.cli import batch, stored
from kithlex.cli.commands import CommandRegistry
from kithlex.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = ArgumentParser(prog="kithlex")
    registry = CommandRegistry(parser)
    batch.register_commands(registry)
    stored.add_to(registry)
    args = parser.parse_args(argv)
    try:
        result = args.run(build_session("kithlex"), args)
        if result is not None:
            _write_result(result, args.output)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"kithlex: {error}", file=sys.stderr)
        return 1
    return 0


def _write_result(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
        return
    # A downstream process such as `head` may close the pipe early.
    with suppress(BrokenPipeError):
        for row in result.toLocalIterator():
            print(json.dumps(row.asDict(), ensure_ascii=False, default=str))
