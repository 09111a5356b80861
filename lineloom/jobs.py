"""Discover jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lineloom import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the jobs that read a directory of tables, identified by a `data_dir` parameter."""
    return _jobs_with_parameter("data_dir")


def file_jobs() -> dict[str, Job]:
    """Return the jobs that read raw files, identified by an `input_path` parameter."""
    return _jobs_with_parameter("input_path")


def jobs_in(module: ModuleType) -> dict[str, Job]:
    """Return the functions defined in `module` that are decorated with `session.job`."""
    return {
        name: func
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and hasattr(func, "is_job")
    }


def _jobs_with_parameter(parameter: str) -> dict[str, Job]:
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= jobs_in(importlib.import_module(module_info.name))
    return {
        name: job
        for name, job in jobs.items()
        if parameter in inspect.signature(job).parameters
    }
