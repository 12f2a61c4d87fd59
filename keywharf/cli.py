"""Spark jobs that turn raw tables and landed JSON into keyed tables, reports and message feeds."""

import argparse
import datetime as dt
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException

from keywharf import commands
from keywharf.config import Config, ConfigError
from keywharf.files import plain_name
from keywharf.operators.counting import InvalidRowsError
from keywharf.plans.messages.publish import ARTISTS_TOPIC
from keywharf.plans.workflows.jobs import LOADS
from keywharf.plans.workflows.progress import WAIT_TIMEOUT_SECONDS
from keywharf.registry import discover_queries


def year_and_month(text: str) -> dt.date:
    """Parse ``YYYY-MM`` into the first day of that month."""
    return dt.datetime.strptime(text, "%Y-%m").date()


def utc_time(text: str) -> dt.datetime:
    """Parse an ISO date or timestamp into a naive UTC datetime. Input without an offset is assumed to be UTC."""
    timestamp = dt.datetime.fromisoformat(text)
    return (
        timestamp.astimezone(dt.UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def name_and_value(text: str) -> tuple[str, object]:
    """Parse ``name=value``. The value is read as TOML (number, date, list or quoted string), or else as raw text."""
    name, value = text.split("=", 1)
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keywharf", description=__doc__)
    parser.add_argument("--config", type=Path, help="a TOML file of settings")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_cmd(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_cmd("report", commands.report)
    report.add_argument("--month", type=year_and_month, metavar="YYYY-MM")
    report.add_argument(
        "--require-station-id", action="store_true", help="leave out trips without one"
    )

    add_cmd("restate", commands.restate).add_argument(
        "cutoff", type=dt.date.fromisoformat, help="the last day covered"
    )
    add_cmd("fetch", commands.fetch).add_argument(
        "service", choices=("music", "weather")
    )

    load = add_cmd("load", commands.load)
    load.add_argument(
        "job_id", type=plain_name, help="a name for this execution, such as its date"
    )
    load.add_argument("--only", nargs="+", choices=LOADS, default=list(LOADS))
    load.add_argument(
        "--runs-from",
        type=utc_time,
        metavar="TIME",
        help="skip the runs before this time",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail instead of setting invalid rows aside",
    )
    load.add_argument(
        "--to-database",
        action="store_true",
        help="also bring the database's tables up to date",
    )

    add_cmd("load-weather-runs", commands.load_weather_runs)

    publish_loaded = add_cmd("publish-loaded", commands.publish_loaded)
    publish_loaded.add_argument("job_id", type=plain_name)
    publish_loaded.add_argument(
        "--wait", type=float, default=WAIT_TIMEOUT_SECONDS, metavar="SECONDS"
    )
    mode = publish_loaded.add_mutually_exclusive_group()
    mode.add_argument(
        "--changes-only",
        action="store_true",
        help="send only the rows that the load added or changed",
    )
    mode.add_argument(
        "--from-database",
        action="store_true",
        help="wait for the job's database copy and send that",
    )

    publish = add_cmd("publish", commands.publish)
    publish.add_argument("table")
    publish.add_argument(
        "--key", default="id", help="the column that becomes the message key"
    )
    publish.add_argument("--from-database", action="store_true")
    publish.add_argument(
        "--split-column",
        help="the column by which to divide the database read, if not the key",
    )

    add_cmd("resend", commands.resend)

    stream = add_cmd("stream", commands.stream)
    stream.add_argument("job", choices=("publish", *commands.STREAM_TABLES))
    stream.add_argument("folder", help="the folder in which Parquet files land")
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )

    add_cmd("fold", commands.fold).add_argument("job", choices=commands.LIVE_TABLES)
    add_cmd("list", commands.list_queries)

    query = add_cmd("query", commands.query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query.add_argument(
        "--data-dir", help="a folder of tables to read instead of the configured ones"
    )
    query.add_argument("--output", help="a new folder for the result, as Parquet")

    extract = add_cmd("extract", commands.extract)
    extract.add_argument("table")
    extract.add_argument("sql")
    extract.add_argument("output", help="a new folder for the result, as Parquet")

    add_cmd("superseded", commands.superseded)

    for subparser in (publish_loaded, publish, stream):
        subparser.add_argument("--topic", default=ARTISTS_TOPIC)
    for subparser in (query, extract):
        subparser.add_argument(
            "--set",
            dest="parameters",
            type=name_and_value,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On a user-correctable error, print a message and exit with status 1."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    handler = options.pop("run")
    config_file = options.pop("config")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keywharf").setLevel(logging.INFO)
    try:
        handler(Config.read(config_file), **options)
    except (
        AnalysisException,
        ConfigError,
        InvalidRowsError,
        TimeoutError,
        FileExistsError,
    ) as exc:
        parser.exit(1, f"keywharf: {str(exc).strip().splitlines()[0]}\n")
