"""Job discovery. A job is a public function in reports, plans or streaming whose first parameter is ``spark``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from tillhouse import plans, reports, streaming


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def get_all_jobs() -> dict[str, Callable]:
    """Return all report, plan and streaming jobs, keyed by name."""
    jobs = {}
    for package in (reports, plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
