"""Command-line interface. See ``python -m footfall --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall import commands
from footfall.plans.catalog import PLANS
from footfall.session import build_session
from footfall.sources import save_table

DEFAULT_REPORT = "route_traffic"

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report, batch job or streaming job."""
    run_command(_build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the command selected by ``argv`` and await any streaming queries it starts."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    command = options.pop("run")
    spark = SparkSession.getActiveSession() or build_session()
    queries = command(spark, **options)
    if queries:
        _await_all(queries if isinstance(queries, list) else [queries])


def add_subcommands(
    add_parser: Callable[..., argparse.ArgumentParser],
    functions: Sequence[Callable],
    argument_help: Mapping[str, str],
) -> None:
    """Register each function as a subcommand. ``argument_help`` maps parameters to help text."""
    for command in functions:
        name = command.__name__.replace("_", "-")
        _add_arguments(
            add_parser(name, help=_get_docstring_summary(command)),
            command,
            argument_help,
        )


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``12h`` or ``14d``."""
    if text[-1:] not in _UNITS:
        raise ValueError(f"{text!r} must end in one of {', '.join(_UNITS)}")
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def _report(
    spark: SparkSession,
    tables: str,
    name: str,
    output: str | None,
    rows: int,
    as_of: datetime | None,
) -> None:
    plan = PLANS[name]
    if as_of and "as_of" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{name} has no cut-off, so it doesn't take --as-of")
    report_df = plan(spark, tables, as_of=as_of) if as_of else plan(spark, tables)
    if output:
        save_table(report_df, output, name)
    else:
        report_df.orderBy(*report_df.columns).show(rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Spark analytics for a web site."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report_parser = subparsers.add_parser(
        "report",
        help="Show or save a ready-made query.",
        epilog="\n".join(
            f"{name:26}{_get_docstring_summary(plan)}"
            for name, plan in sorted(PLANS.items())
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument("tables", help="the folder of the site's tables")
    report_parser.add_argument(
        "name", nargs="?", choices=PLANS, default=DEFAULT_REPORT, metavar="name"
    )
    report_parser.add_argument(
        "--output", help="save the whole result as a table in this folder"
    )
    report_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    report_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the query's cut-off, in UTC"
    )
    report_parser.set_defaults(run=_report)

    add_subcommands(subparsers.add_parser, commands.COMMANDS, commands.ARGUMENT_HELP)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable, argument_help: Mapping[str, str]
) -> None:
    """Add a CLI argument for each parameter after ``spark``. Those with defaults become options."""
    converters = {
        datetime: datetime.fromisoformat,
        timedelta: duration,
        timedelta | None: duration,
        int | None: int,
    }
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        converter = converters.get(parameter.annotation, str)
        help_text = argument_help[parameter.name]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter, help=help_text)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
    parser.description = inspect.getdoc(command)
    parser.set_defaults(run=command)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, stopping the others as soon as one fails."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
