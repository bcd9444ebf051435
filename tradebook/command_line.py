"""Command-line interface generated from job signatures and docstrings."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tradebook.plans.catalog import get_all_jobs, returns_table
from tradebook.session import build_session

# argparse settings for options that default to None, so their type cannot be inferred from the default.
_OPTIONS = {
    "out": {
        "help": "folder to write below; default: a new one below spark.checkpoint.dir"
    },
    "start": {"help": "first day, YYYY-MM-DD"},
    "end": {"help": "last day, YYYY-MM-DD"},
    "dates": {
        "nargs": "+",
        "help": "days to run, YYYY-MM-DD; default: all with orders",
    },
    "symbols": {"nargs": "+", "help": "symbols to give a column each"},
    "run_tag": {"type": int, "help": "number to record in each manifest"},
    "every_minutes": {
        "type": int,
        "help": "minutes of the session between two valuations",
    },
    "state_partitions": {
        "type": int,
        "help": "partitions of the streaming state; default: shuffle partitions",
    },
    "sessions": {
        "nargs": "+",
        "help": "session lengths in minutes, such as Fri=210 or 2025-07-03=210",
    },
}


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter after ``data_dir``."""
    parser = argparse.ArgumentParser(
        prog="tradebook", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job, save=None)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        if returns_table(job):
            subparser.add_argument(
                "--save",
                help="write the result to this new Parquet folder instead of showing it",
            )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_build_option_kwargs(parameter),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to the trading jobs."""
    options = vars(build_parser(jobs or get_all_jobs()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tradebook").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (ValueError, FileExistsError) as exc:
        raise SystemExit(f"tradebook: {exc}") from exc
    if not isinstance(result, DataFrame):
        print(*result, sep="\n")
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show()


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if default is parameter.empty:
        return {"required": True}
    if default is False:
        return {"action": "store_true"}
    if default is None:
        return _OPTIONS.get(parameter.name, {})
    return {"default": default, "type": type(default), "help": "default: %(default)s"}
