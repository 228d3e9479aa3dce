"""Command-line interface: `python -m fareloom JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from fareloom.plans import (
    archives,
    collection,
    distances,
    features,
    linear_models,
    prices,
    quality,
    quotes,
    streams,
    study,
    tree_models,
)
from fareloom.session import build_session
from fareloom.sources.saved import VersionedTable

_JOB_MODULES = (
    collection,
    quotes,
    archives,
    quality,
    prices,
    distances,
    features,
    linear_models,
    tree_models,
    study,
    streams,
)

# Maps a job parameter's type annotation to the parser for its command-line option.
_OPTION_TYPES = {
    "int": int,
    "float": float,
    "str": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `fareloom.plans` modules, keyed by job name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in `argv`, looked up in `offered` (the fare jobs by default)."""
    offered = offered or discover_jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job_name = options.pop("job")
    num_rows = options.pop("show")
    save_to = options.pop("save_to")
    logging.basicConfig()
    logging.getLogger("fareloom").setLevel(logging.INFO)
    spark = build_session(f"fareloom {job_name}", options.pop("local_cores"))
    result_df = offered[job_name](spark, **options)
    if save_to:
        result_df = VersionedTable(spark, save_to, job_name).replace(result_df)
    result_df.show(num_rows, truncate=False)


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("fareloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--local-cores", type=int, help="run locally, on so many cores"
        )
        subparser.add_argument(
            "--save-to", help="save the result as a table in this folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if option_type := _OPTION_TYPES.get(
                parameter.annotation.removesuffix(" | None")
            ):
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=option_type,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser
