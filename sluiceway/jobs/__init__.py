"""Built-in jobs over the gateway's tables.

Every job takes a session and the directory containing the tables, and returns a DataFrame. Jobs
that write data take an ``output`` directory or a ``database`` and by default create a new one in
shared scratch space. The ``..._SQL`` constant next to each job is the DuckDB reference query that
the tests compare its result against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job in this package, keyed by function name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        jobs |= {
            name: obj for name, obj in vars(module).items() if _is_job(obj, module)
        }
    return jobs


def _is_job(obj: object, module: ModuleType) -> bool:
    if not inspect.isfunction(obj) or inspect.getmodule(obj) is not module:
        return False
    param_names = list(inspect.signature(obj).parameters)
    return param_names[:2] == ["spark", "data_dir"] and not obj.__name__.startswith("_")
