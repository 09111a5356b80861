"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import typing
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from lineloom.jobs import Job, all_jobs, file_jobs
from lineloom.operators.expectations import suite_from_config
from lineloom.operators.facet_specs import spec_from_config
from lineloom.session import build_session
from lineloom.sinks.delivery import sinks_from_config
from lineloom.sources.command_rules import rules_from_config
from lineloom.sources.extractors import extractors_from_config

# Parameters passed as JSON files, mapped to the loader that builds the argument from the parsed config.
CONFIG_LOADERS = {
    "suite": suite_from_config,
    "spec": spec_from_config,
    "sinks": sinks_from_config,
    "extra_rules": rules_from_config,
    "custom": extractors_from_config,
    "profile": dict,
}

_HELP = {
    "data_dir": "folder that holds the input tables as NAME.parquet",
    "input_path": "files to read; may be a pattern",
    "output_dir": "folder for the job's tables and its saved position; use the same one to resume",
    "every": "keep running, and start a batch at this interval, such as '1 minute'",
    "max_files": "most input files in one batch",
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("result", None)
    result = job(spark or build_session(), **arguments)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser whose namespace contains the `job` and only the explicitly supplied arguments."""
    parser = argparse.ArgumentParser(
        "lineloom", description="Lineage and data-quality jobs over execution metadata."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or file_jobs() | all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            option,
            required=parameter.default is parameter.empty,
            **_argument_kwargs(parameter),
        )
    subparser.add_argument(
        "--result",
        metavar="PATH",
        help="store the result as Parquet in this new folder",
    )
    subparser.set_defaults(job=job)


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Infer the `add_argument` keyword arguments from a parameter's name and annotation."""

    def json_file(path: str):
        return CONFIG_LOADERS[parameter.name](
            json.loads(Path(path).read_text(encoding="utf-8"))
        )

    if parameter.name in CONFIG_LOADERS:
        return {"type": json_file, "metavar": "JSON_FILE"}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(parameter.annotation) is Sequence:
        return {"nargs": "*", "help": f"(default: {' '.join(parameter.default)})"}
    arg_type = int if parameter.annotation in (int, int | None) else str
    default_help = (
        ""
        if parameter.default in (None, parameter.empty)
        else f"(default: {parameter.default})"
    )
    return {
        "type": arg_type,
        "help": f"{_HELP.get(parameter.name, '')} {default_help}".strip(),
    }
