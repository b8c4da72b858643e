"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, data_dir, ...)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from foldwise import plans, streaming

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, in definition order."""
    jobs = {}
    for name, obj in vars(module).items():
        is_public_function = (
            inspect.isfunction(obj)
            and obj.__module__ == module.__name__
            and not name.startswith("_")
        )
        if is_public_function and list(inspect.signature(obj).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = obj
    return jobs


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by their defining module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs
