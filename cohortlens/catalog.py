"""Discovery of the library's job and report entry points."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cohortlens import plans

EntryPoint = Callable[..., DataFrame]


def public_functions(module: ModuleType) -> dict[str, EntryPoint]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_entry_points() -> dict[str, EntryPoint]:
    """Collect the public functions from the ``queries`` modules of the plan and streaming packages."""
    packages = [
        package.name
        for package in pkgutil.iter_modules(plans.__path__, "cohortlens.plans.")
        if package.ispkg
    ]
    modules = [
        importlib.import_module(f"{package}.queries")
        for package in (*packages, "cohortlens.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in public_functions(module).items()
    }


def writes_own_output(entry_point: EntryPoint) -> bool:
    """Return True for a job or stream that writes its tables to an ``output`` directory, False for a report."""
    return "output" in inspect.signature(entry_point).parameters
