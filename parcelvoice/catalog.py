"""Registry of jobs that can be run by name.

A job is a function that takes ``spark`` and ``data_dir`` and returns a DataFrame. Any other parameters are job options,
and the first line of its docstring is the job description.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

JOB_PACKAGES = ("plans", "reports", "models", "streaming")
_jobs: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Register a function from one of the ``JOB_PACKAGES`` under its own name and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def get_jobs() -> dict[str, Job]:
    """Discover and return all jobs, sorted by package, module and definition order."""
    module_names = []
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        module_names += [
            module.name
            for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        ]
    for module_name in module_names:
        importlib.import_module(module_name)
    return dict(
        sorted(_jobs.items(), key=lambda item: module_names.index(item[1].__module__))
    )


def get_docstring_summary(function: Job) -> str:
    return inspect.getdoc(function).partition("\n")[0]
