"""Command-line interface: one subcommand per job, with options generated from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any, get_args, get_origin

from wellstar.errors import InputError
from wellstar.jobs import JOBS, Jobs
from wellstar.reporting import Selection
from wellstar.session import build_session

log = logging.getLogger(__name__)

NULL_VALUE = "null"


class _SelectionAction(argparse.Action):
    """Parses `--include region=Nord Sud` and `--exclude status=null` into a `Selection`."""

    def __call__(
        self, parser: Any, namespace: Any, words: Any, option_string: str | None = None
    ) -> None:
        dimension, _, first_value = words[0].partition("=")
        values = [
            None if token == NULL_VALUE else token
            for token in (first_value, *words[1:])
        ]
        selection = getattr(namespace, self.dest, Selection())
        apply_filter = (
            selection.exclude if option_string == "--exclude" else selection.include
        )
        try:
            setattr(namespace, self.dest, apply_filter(**{dimension: values}))
        except ValueError as error:
            parser.error(str(error))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    type_hint = parameter.annotation
    if type_hint is Selection:
        filter_kwargs = {
            "dest": parameter.name,
            "nargs": "+",
            "metavar": ("DIMENSION=VALUE", "VALUE"),
        }
        parser.add_argument(
            "--include",
            action=_SelectionAction,
            help="keep these values",
            **filter_kwargs,
        )
        parser.add_argument(
            "--exclude",
            action=_SelectionAction,
            help="leave these out",
            **filter_kwargs,
        )
    elif type_hint is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction)
    else:
        value_type = (get_args(type_hint) or [type_hint])[0]
        parser.add_argument(
            flag,
            type=date.fromisoformat if value_type is date else value_type,
            nargs="*" if get_origin(type_hint) is Sequence else None,
            help=f"default: {parameter.default}",
        )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wellstar", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "data_dir", help="folder of raw inputs, or a published warehouse"
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--sort", nargs="+", default=[], metavar="COLUMN", help="order to print in"
        )
        subparser.add_argument(
            "--save", default=None, metavar="FOLDER", help="write the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, num_rows, sort_columns, output_path = (
        options.pop(name) for name in ("job", "show", "sort", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wellstar").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = jobs[job_name](spark, **options)
    except (InputError, ValueError) as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.schema(result.schema).parquet(output_path)
    (result.orderBy(*sort_columns) if sort_columns else result).show(
        num_rows, truncate=False
    )
    return 0
