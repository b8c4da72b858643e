"""CLI entry point: ``python -m foldwise JOB --data FOLDER [--result FOLDER] [job options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from foldwise.catalog import Job, discover_jobs
from foldwise.runtime import get_session
from foldwise.sources.store import VersionedTable

OPTION_TYPES = {"int": int, "float": float, "str": str}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="input folders, first match wins",
    )
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="store the returned rows as a table in this folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many returned rows to print",
    )
    parser.add_argument("--master", help="Spark master URL, such as local[8]")
    for name, param in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        type_name = param.annotation.removesuffix(" | None")
        if name == "output_dir":
            parser.add_argument(
                "--output",
                dest=name,
                metavar="FOLDER",
                help="where the job keeps its tables",
            )
        elif type_name == "bool":
            parser.add_argument(flag, action="store_true")
        elif type_name == "Sequence[str]":
            parser.add_argument(flag, nargs="+", default=param.default)
        elif type_name in OPTION_TYPES and param.default is param.empty:
            parser.add_argument(flag, type=OPTION_TYPES[type_name], required=True)
        elif type_name in OPTION_TYPES:
            parser.add_argument(
                flag,
                type=OPTION_TYPES[type_name],
                default=param.default,
                help="default: %(default)s",
            )


def build_arg_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing parameters of simple types as options."""
    parser = argparse.ArgumentParser(
        "foldwise", description="Run one job. See JOB --help for its options."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line, print its result and optionally write it to a table."""
    available = available or discover_jobs()
    parser = build_arg_parser(available)
    options = vars(parser.parse_args(argv))
    name, data, result_dir, master, n_rows = (
        options.pop(key) for key in ("job", "data", "result", "master", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)

    job, spark = available[name], get_session(master)
    try:
        result_df = job(spark, data, **options)
    except FileNotFoundError as exc:
        parser.exit(1, f"{exc}\n")
    if result_dir:
        result_df = VersionedTable(spark, result_dir).replace(result_df).read()
    result_df.show(n_rows, truncate=40)


if __name__ == "__main__":
    main()
