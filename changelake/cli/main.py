"""Parse CLI arguments, run the selected command and output its result."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changelake.cli import loads, publishing, reports, streams, upkeep
from changelake.cli.arguments import UsageError, setting
from changelake.cli.commands import CheckFailedError
from changelake.session import build_session
from changelake.storage.table import MissingTableError

logger = logging.getLogger("changelake")

COMMANDS = {
    name: entry
    for module in (streams, loads, publishing, reports, upkeep)
    for name, entry in module.command.by_name.items()
}
_SHOWN_ROWS = 20


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="changelake", description="Change-data capture jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(run=handler, result_folder=None)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a check fails or a table is missing, 0 on success."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = args.run(
            build_session(f"changelake {args.command}", dict(args.conf or ())), args
        )
    except UsageError as error:
        parser.error(str(error))
    except (CheckFailedError, MissingTableError) as error:
        logger.error("%s", error)
        return 1

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.result_folder:
        result.write.parquet(args.result_folder)
    elif isinstance(result, DataFrame):
        result.show(_SHOWN_ROWS, truncate=False)
    elif result is not None:
        print(result)
    return 0
