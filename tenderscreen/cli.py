"""Command-line interface that exposes each job in :mod:`tenderscreen.plans` as a subcommand."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tenderscreen.plans import (
    affiliation,
    bidding,
    competition,
    contracts,
    loading,
    monitoring,
    prices,
    quality,
    review,
)
from tenderscreen.session import build_session, temporary_steps
from tenderscreen.sources.reports import write_csv, write_json, write_table

PLAN_MODULES = (
    loading,
    quality,
    monitoring,
    contracts,
    prices,
    bidding,
    competition,
    affiliation,
    review,
)
WRITERS = {"csv": write_csv, "json": write_json}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in PLAN_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_option_kwargs(default: object) -> dict:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    if isinstance(default, Mapping):
        return {"type": json.loads}
    if isinstance(default, date):
        return {"type": date.fromisoformat}
    return {"type": str if default is None else type(default)}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: required job parameters are positional, those with defaults are options."""
    parser = argparse.ArgumentParser(
        "tenderscreen", description="Screen procurement data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
                continue
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_option_kwargs(parameter.default),
            )
        subparser.add_argument(
            "--save", help="write the result here: .csv, .json or else Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid input or a failed quality gate, exit with a message and status 1."""
    arguments = vars(build_parser().parse_args(argv))
    job = get_jobs()[arguments.pop("job")]
    path = arguments.pop("save")
    spark = build_session()
    with temporary_steps(spark):
        try:
            result = job(spark, **arguments)
        except (ValueError, FileNotFoundError) as error:
            raise SystemExit(f"tenderscreen: {error}") from error
        if path:
            WRITERS.get(path.rsplit(".", 1)[-1].lower(), write_table)(result, path)
        else:
            result.show()
