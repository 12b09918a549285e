"""Parse command-line arguments, run the selected command and print or write its result."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from patchfirst.cli.commands import AUDITS, COMMANDS, METADATA_REPORTS, STREAM_JOBS
from patchfirst.cli.parameters import get_query_parameters
from patchfirst.plans.refresh import LAYERS
from patchfirst.registry import discover_queries
from patchfirst.runtime.scratch import materialize
from patchfirst.runtime.session import build_session, sized_shuffles
from patchfirst.sinks.table import SchemaDriftError

_INPUT_ARGUMENTS = ("landing", "lakehouse", "inbox", "data")


def _print_queries() -> None:
    for name, query in discover_queries().items():
        summary = inspect.getdoc(query).splitlines()[0]
        print(f"{name}({', '.join(get_query_parameters(query))})\n    {summary}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    kv_options = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_parser.add_argument("--conf", help="a Spark setting", **kv_options)
    common_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    common_parser.add_argument(
        "--show", type=int, default=40, help="else print this many rows"
    )
    common_parser.add_argument(
        "--fail-if-any", action="store_true", help="exit with 1 if there are rows"
    )
    lakehouse_parser = ArgumentParser(add_help=False)
    lakehouse_parser.add_argument(
        "--lakehouse", required=True, help="the folder of the tables"
    )
    lakehouse_parser.add_argument(
        "--namespace", default="patchfirst", help="the prefix of their schemas"
    )
    lakehouse_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="ISO time of the run, in UTC unless it has a zone; by default now",
    )

    parser = ArgumentParser(
        prog="patchfirst", description="Decide what to patch first."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries and their parameters")

    def add_command(
        name: str, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[*parents, common_parser]
        )
        subparser.set_defaults(run=COMMANDS[name])
        return subparser

    refresh = add_command(
        "refresh", "publish the eight tables from landed files", lakehouse_parser
    )
    refresh.add_argument("landing", help="the folder that holds kev/ and epss/")
    mode_group = refresh.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--incremental", action="store_true", help="read only new files"
    )
    mode_group.add_argument(
        "--layers", nargs="+", choices=LAYERS, default=LAYERS, help="rebuild these"
    )
    refresh.add_argument(
        "--keep-unknown",
        action="store_true",
        help="keep unexpected columns in a full refresh too",
    )

    add_command(
        "history", "bring the entry and score histories up to date", lakehouse_parser
    )

    stream = add_command(
        "stream", "catch up a table with a stream of raw records", lakehouse_parser
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "inbox", help="the folder in whose kev/ and epss/ Parquet files arrive"
    )

    replay = add_command(
        "replay-fixes", "repair quarantined catalog records", lakehouse_parser
    )
    replay.add_argument("fixes", help="a Parquet table of corrections")

    describe = add_command("describe", "show what a lakehouse holds", lakehouse_parser)
    describe.add_argument("subject", choices=METADATA_REPORTS)

    sql = add_command(
        "sql", "run a Spark SQL statement on a lakehouse's tables", lakehouse_parser
    )
    sql.add_argument("statement")

    audit = add_command("audit", "check the files in a landing folder")
    audit.add_argument("subject", choices=AUDITS)
    audit.add_argument("landing", help="the folder that holds kev/ and epss/")

    query = add_command("query", "answer a named query")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data", help="the folder of a lakehouse or a data extract")
    query.add_argument("--set", help="a parameter of the query", **kv_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_queries()
        return
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    with sized_shuffles(
        spark, [getattr(args, name) for name in _INPUT_ARGUMENTS if name in args]
    ):
        _run_command(spark, args)


def _run_command(spark: SparkSession, args: Namespace) -> None:
    try:
        result_df = args.run(spark, args)
    except (FileNotFoundError, SchemaDriftError) as error:
        raise SystemExit(str(error)) from error
    if args.fail_if_any:
        result_df = materialize(result_df)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    if args.fail_if_any and not result_df.isEmpty():
        raise SystemExit("The result has rows, although none were expected")
