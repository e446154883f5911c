"""Command line: `python -m riskframe JOB INPUT_FOLDER [--output FOLDER] [--set NAME=VALUE ...]`."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from riskframe import jobs
from riskframe.session import (
    MAX_LEVELS,
    MAX_MODEL_ROWS,
    build_session,
    configure_shuffle_partitions,
)
from riskframe.sources.folders import Folder, publish

Job = Callable[..., DataFrame]

_LIMITS = {"--max-levels": MAX_LEVELS, "--max-model-rows": MAX_MODEL_ROWS}


def discover_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Find public functions in `modules` (default: `riskframe.jobs.*`) that take `spark` and `data_dir` first."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    )
    modules = modules or [
        import_module(name) for name in module_names if not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _parameter(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe",
        description="Credit-risk features, models and scoring on Spark.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        params = [
            param
            for param in inspect.signature(job).parameters
            if param not in ("spark", "data_dir", "output")
        ]
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument("--output", help="folder for the job's results")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parameter,
            metavar="NAME=VALUE",
            help=", ".join(params),
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="result rows to print (default 20)",
        )
        for flag, limit in _LIMITS.items():
            subparser.add_argument(
                flag,
                dest=limit.setting,
                type=int,
                metavar="N",
                help=f"default {limit.default:,}",
            )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    parser = _build_parser(modules)
    args = parser.parse_args(argv)
    signature = inspect.signature(args.job)
    job_kwargs = dict(args.set)
    writes_output = "output" in signature.parameters
    if writes_output:
        job_kwargs["output"] = args.output
    try:
        signature.bind(None, args.data_dir, **job_kwargs)
    except TypeError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = build_session()
    for limit in _LIMITS.values():
        if value := getattr(args, limit.setting):
            spark.conf.set(limit.setting, value)
    configure_shuffle_partitions(spark, Folder(spark, args.data_dir).size())
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.output and not writes_output:
        with publish(spark, args.output) as run:
            result_df = run.write_table("result", result_df)
    if args.show:
        result_df.show(args.show)
