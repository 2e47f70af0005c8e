"""Registry of the enrollment queries that run on a data directory, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from termwise import plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name.

    Each function takes ``(spark, data_dir)`` and may accept additional optional arguments.
    """
    packages = (plans, streaming)
    module_names = (
        module.name
        for package in packages
        for module in walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in (
            import_module(name) for name in module_names if name.endswith(".queries")
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
