"""Command-line interface with one command per query, plus operational commands for the daily run.

Options are derived from each function's signature, keeping `--help` in sync with the Python API.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from indexwarden.actions.deliveries import load_drop_folder
from indexwarden.plans.restart import resume_daily_validation
from indexwarden.registry import get_all_queries
from indexwarden.session import build_session
from indexwarden.settings import Settings
from indexwarden.sources.database import extract_tables
from indexwarden.streaming.live import MONITORS, run_monitor


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return a mapping of command names to their functions."""
    operations = (
        extract_tables,
        load_drop_folder,
        resume_daily_validation,
        run_monitor,
    )
    return {
        **{function.__name__: function for function in operations},
        **get_all_queries(),
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run the selected command, then print its first rows or write the full result to Parquet."""
    options = vars(_build_parser(offered or get_commands()).parse_args(argv))
    function, result_dir, n_preview_rows = (
        options.pop(key) for key in ("function", "result", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("indexwarden").setLevel(logging.INFO)

    result = function(SparkSession.getActiveSession() or build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(n_preview_rows, truncate=False)
    return 0


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="indexwarden", description="Checks on index data."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    option_specs = _get_option_specs()
    for name, function in offered.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in inspect.signature(function).parameters.values():
            if option := option_specs.get(parameter.name):
                required = (
                    parameter.default is parameter.empty and "default" not in option
                )
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, required=required, **option)
        subparser.add_argument(
            "--result", default=None, help="new folder to store the result in"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        subparser.set_defaults(function=function)
    return parser


def _get_option_specs() -> dict[str, dict]:
    now = datetime.now()
    return {
        "data_dir": {"help": "folder of the input tables, as NAME.parquet"},
        "provider_dir": {"help": "folder of sector_facts.parquet, if it is another"},
        "drop_dir": {"help": "live drop folder"},
        "monitor": {"choices": list(MONITORS)},
        "inbox": {"help": "folder in which new rows and files arrive"},
        "every": {"help": "keep running at this interval, such as '1 minute'"},
        "file_date": {
            "type": date.fromisoformat,
            "help": "only the files of this date",
        },
        "snapshot_day": {"type": date.fromisoformat, "help": "rebuild only this day"},
        "out_dir": {"help": "where the job's outputs are kept"},
        "as_of": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "default: today",
        },
        "check_time": {
            "type": time.fromisoformat,
            "default": now.time(),
            "help": "default: now",
        },
        "settings": {
            "type": _settings_file,
            "help": "TOML file of limits and rules to override",
        },
    }


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
