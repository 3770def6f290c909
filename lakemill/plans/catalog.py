"""Discovery of the built-in runs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lakemill import plans

Run = Callable[..., DataFrame]


def discover_runs() -> dict[str, Run]:
    """Return the runs from every plan package's ``queries`` module, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{package}.queries")
        for package in packages
    )
    return {
        name: run for module in modules for name, run in get_module_runs(module).items()
    }


def get_module_runs(module: ModuleType) -> dict[str, Run]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
