"""Run moodwire's jobs, streams and reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from moodwire.cli.commands import COMMANDS
from moodwire.cli.options import InvalidOptionError
from moodwire.session import build_session
from moodwire.sources.word_lists import MalformedWordListError
from moodwire.streaming.batches import StreamingQueryGroup


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="moodwire", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter, option in command.options.items():
            option.add_to(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Streams run until caught up or, with ``--live``, until stopped."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)

    command = COMMANDS[args["command"]]
    spark = build_session(f"moodwire {args['command']}")
    try:
        job_kwargs = {
            name: o.resolve(spark, args[name]) for name, o in command.options.items()
        }
    except (AnalysisException, InvalidOptionError, MalformedWordListError) as error:
        raise SystemExit(f"moodwire: {error}") from None
    result = command.job(**job_kwargs)
    if isinstance(result, StreamingQuery | StreamingQueryGroup):
        result.awaitTermination()
