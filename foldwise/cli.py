"""Run any job from the command line. Options are derived from the job's signature."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise import plans, streaming
from foldwise.session import build_session
from foldwise.sources.tables import write_table
from foldwise.storage import removing_scratch_tables


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(plans.JOBS.items()))


class _TablePath(str):
    """A path argument that is loaded as a DataFrame once the Spark session is available."""


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` kwargs for a job parameter. Dataclasses, such as learners, accept JSON overrides."""
    required = parameter.default is inspect.Parameter.empty
    kwargs = {"required": required, "default": None if required else parameter.default}
    origin = typing.get_origin(parameter.annotation)
    type_args = typing.get_args(parameter.annotation)
    if dataclasses.is_dataclass(parameter.default):
        kwargs["type"] = lambda text: dataclasses.replace(
            parameter.default, **json.loads(text)
        )
    elif parameter.annotation is DataFrame:
        kwargs |= {"type": _TablePath, "help": "a Parquet table"}
    elif parameter.annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif origin is Mapping:
        kwargs["type"] = json.loads
    elif origin is Sequence:
        kwargs |= {"type": type_args[0], "nargs": "+"}
    else:
        kwargs["type"] = type_args[0] if type_args else parameter.annotation
    return (
        kwargs
        if kwargs["default"] is None
        else {**kwargs, "help": "default: %(default)r"}
    )


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldwise", description="Run a job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the job's result; else its first rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one of ``jobs``, which defaults to the registered feature, model and streaming jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("foldwise").setLevel(logging.INFO)
        spark = build_session(job.__name__)
    tables = {
        name: spark.read.parquet(str(path))
        for name, path in options.items()
        if isinstance(path, _TablePath)
    }
    with removing_scratch_tables(spark):
        result = job(spark, **(options | tables))
        if result_path:
            write_table(result, result_path)
        else:
            result.show()
