"""The command line: one command for each job, and ``query`` for the ready-made analyses."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException

from wardtally import commands
from wardtally.functions.times import HOUR, MINUTE, to_utc
from wardtally.plans import catalog
from wardtally.schemas import TARGET_DEPARTMENTS
from wardtally.session import build_session
from wardtally.sources.csv_files import CSV_GLOB
from wardtally.sources.topics import topic_at

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_LOCATION_HELP = {
    "archive": "an archive table, or a Parquet export of one",
    "csv_folder": "a folder of UTF-8 CSV files",
    "folder": "where the job keeps its checkpoint and tables; give the same one to resume",
    "messages": "a Parquet table of messages",
    "output": "where to write the result",
    "table": "a table that one of the jobs keeps",
    "topic": "kafka://host:port/name, jsonl:folder or a folder of Parquet files",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Bad input ends the process with a message and a status other than 0."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    run = arguments.pop("run")
    try:
        run(build_session(f"wardtally {run.__name__}"), **arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"wardtally: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. Each passes its arguments by name to one of ``commands``."""
    parser = argparse.ArgumentParser(
        "wardtally", description="Emergency-department analytics."
    )
    group = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *locations: str) -> argparse.ArgumentParser:
        text = inspect.getdoc(run)
        name = run.__name__.replace("_", "-")
        command = group.add_parser(name, help=text.splitlines()[0], description=text)
        command.set_defaults(run=run)
        for location in locations:
            read = topic_at if location == "topic" else str
            command.add_argument(location, type=read, help=_LOCATION_HELP[location])
        if "csv_folder" in locations:
            command.add_argument(
                "--pattern", default=CSV_GLOB, help="of names (default: *.csv)"
            )
        return command

    _add_ingestion_commands(add)
    _add_reporting_commands(add)
    _add_maintenance_commands(add)
    return parser


def duration(text: str) -> timedelta:
    """A length of time written like ``10s``, ``5m``, ``1h`` or ``3d``."""
    match = re.fullmatch(r"([1-9]\d*)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a length like 10s, 5m, 1h or 3d: {text!r}"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def moment(text: str) -> datetime:
    """An ISO 8601 time; one without a zone is in UTC."""
    return to_utc(datetime.fromisoformat(text))


def setting(text: str) -> tuple[str, datetime | int]:
    """A query's parameter written as ``name=value``, whose value is a whole number or a time."""
    name, _, value = text.partition("=")
    return name, int(value) if value.isdigit() else moment(value)


def _add_ingestion_commands(add: Callable) -> None:
    load = add(commands.load, "csv_folder", "topic")
    load.add_argument("--at", type=moment, help="the load time to stamp (default: now)")

    consume = add(commands.consume, "topic", "folder")
    consume.add_argument(
        "--archive", help="the archive table (default: FOLDER/archive)"
    )
    consume.add_argument("--metrics", help="the counters (default: FOLDER/metrics)")
    consume.add_argument(
        "--wall-clock", action="store_true", help="stamp the time of processing"
    )
    _add_interval_option(consume)

    live = add(commands.live, "topic", "folder")
    store = "the path of a table, or connector:FORMAT?option=value&..."
    live.add_argument("--documents", required=True, help=f"the document store: {store}")
    live.add_argument("--cache", required=True, help=f"the key-value cache: {store}")
    _add_interval_option(live)

    stream = add(commands.stream, "topic", "folder")
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument("--archive", help="the history, for the jobs that build on it")
    stream.add_argument(
        "--cutover", type=moment, help="where the history ends, for the same jobs"
    )
    _add_interval_option(stream)

    _add_window_options(add(commands.files_to_report, "csv_folder", "folder"))
    dashboard = add(commands.files_to_dashboard, "csv_folder", "folder")
    _add_targets_option(dashboard)
    _add_interval_option(dashboard)


def _add_reporting_commands(add: Callable) -> None:
    _add_window_options(add(commands.report, "archive", "output"))

    sliding = add(commands.sliding_report, "archive", "output")
    sliding.add_argument(
        "--length", type=duration, default=HOUR, help="of a window (default: 1h)"
    )
    sliding.add_argument(
        "--period", type=duration, default=MINUTE, help="(default: 1m)"
    )
    _add_targets_option(sliding)

    dashboard = add(commands.dashboard, "output")
    counters = dashboard.add_mutually_exclusive_group(required=True)
    counters.add_argument("--metrics", help="the counters that a consumer keeps")
    counters.add_argument(
        "--readings", help="a Parquet table of readings from counter stores"
    )
    _add_targets_option(dashboard)

    add(commands.show, "table")

    query = add(commands.query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run)}" for name, run in catalog().items()
    )
    query.add_argument(
        "name", choices=catalog(), metavar="name", help="one of those listed below"
    )
    query.add_argument("dataset", help="the folder with the input tables")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument(
        "--set",
        dest="settings",
        metavar="NAME=VALUE",
        type=setting,
        action="append",
        default=[],
    )


def _add_maintenance_commands(add: Callable) -> None:
    add(commands.partition_archive, "archive", "table")
    add(commands.repair_headers, "archive", "output")
    add(commands.remove_replays, "archive", "output")
    merge = add(commands.merge_topic, "messages", "table")
    merge.add_argument(
        "--quarantine", required=True, help="the table for undecodable messages"
    )
    rebuild = add(commands.rebuild_counters, "archive", "output")
    rebuild.add_argument(
        "--metrics", help="a stopped consumer's counters, to replace as well"
    )
    add(commands.republish, "archive", "topic")
    compact = add(commands.compact_archive, "table")
    compact.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    compact.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    add(commands.expired, "table")


def _add_window_options(command: argparse.ArgumentParser) -> None:
    now = datetime.now(timezone.utc)
    command.add_argument("--as-of", type=moment, default=now, help="(default: now)")
    command.add_argument("--length", type=duration, default=HOUR, help="(default: 1h)")
    _add_targets_option(command)


def _add_targets_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--targets",
        nargs="+",
        default=TARGET_DEPARTMENTS,
        help="the departments to show, in order",
    )


def _add_interval_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every",
        type=duration,
        help="keep running, a batch this often (default: catch up, end)",
    )
