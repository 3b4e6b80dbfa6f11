"""Job discovery and reference SQL loading."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from voltlake import plans, sources

Job = Callable[..., DataFrame]

# Views shared by the reference queries, stored in voltlake.sources. Each may use earlier ones.
SHARED_VIEWS = (
    "message_members",
    "decoded_messages",
    "checked_readings",
    "valid_readings",
    "complete_samples",
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions under ``voltlake.plans`` that take ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module that take ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_reference_sql(job: Job, name: str | None = None) -> str | None:
    """Return the DuckDB SQL that reproduces the job's result from the archived tables, if any.

    Pass ``name`` to load a query that covers only part of the result or computes its bounds.
    """
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    return (
        _with_shared_views(path.read_text(encoding="utf-8")) if path.is_file() else None
    )


def _with_shared_views(query: str) -> str:
    ctes = []
    for name in reversed(SHARED_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            view_sql = (files(sources) / f"{name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS (\n{view_sql})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
