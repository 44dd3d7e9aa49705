"""Predefined jobs for a data portal covering susceptibility tests, resistance elements and genes.

Each job takes a SparkSession and the portal's data directory and returns a DataFrame. Jobs that
write output also take ``out_dir``, which defaults to a new scratch directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's job modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name not in ("portal", "sql"):
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = function
    return jobs
