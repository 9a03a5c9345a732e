"""Command-line interface: ``python -m millrace JOB --input DIR [--output DIR] [--result DIR]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from millrace.jobs import JOBS
from millrace.plans.tables.classification import Settings
from millrace.session import get_or_create_session
from millrace.sources.mapped_csv import Layouts

_PATH_OPTIONS = {
    "data_dir": ("--input", "the folder that holds the input"),
    "output_dir": (
        "--output",
        "the folder in which the job stores its tables and files",
    ),
}


def _names(text: str) -> list[str]:
    return text.split(",")


def _numbers(text: str) -> list[int]:
    return list(map(int, _names(text)))


_OPTION_TYPES = {
    **{option_type: option_type for option_type in (int, float, str, bool)},
    str | None: str,
    **dict.fromkeys((Sequence[str], Sequence[str] | None), _names),
    **dict.fromkeys((Sequence[int], Sequence[int] | None), _numbers),
    **dict.fromkeys((Layouts, Settings), json.loads),
}


def _flag_name(name: str) -> str:
    return (
        _PATH_OPTIONS[name][0]
        if name in _PATH_OPTIONS
        else f"--{name.replace('_', '-')}"
    )


def _option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.name in _PATH_OPTIONS:
        return {
            "required": True,
            "metavar": "DIR",
            "help": _PATH_OPTIONS[parameter.name][1],
        }
    option_type = _OPTION_TYPES[parameter.annotation]
    if option_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"type": option_type, "required": True}
    return {
        "type": option_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def _add_job_subcommand(subparsers: argparse.Action, job: Callable) -> None:
    """Add a subcommand with the job's supported parameters as options and its docstring as help."""
    parameters = inspect.signature(job).parameters.values()
    cli_parameters = [
        parameter for parameter in parameters if parameter.annotation in _OPTION_TYPES
    ]
    description = inspect.getdoc(job).replace("``", "'")
    for parameter in cli_parameters:
        description = description.replace(
            f"`{parameter.name}`", _flag_name(parameter.name)
        )

    summary = description.partition("\n")[0]
    parser = subparsers.add_parser(job.__name__, help=summary, description=description)
    parser.set_defaults(job=job)
    for parameter in cli_parameters:
        parser.add_argument(
            _flag_name(parameter.name), dest=parameter.name, **_option_kwargs(parameter)
        )
    result_help = (
        "store the returned table here as Parquet instead of showing its first rows"
    )
    parser.add_argument("--result", metavar="DIR", help=result_help)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the job named on the command line, then write its result as Parquet or show it."""
    parser = argparse.ArgumentParser(prog="millrace", description="Run one Spark job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        _add_job_subcommand(subparsers, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    result_df = job(get_or_create_session(job.__name__), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
