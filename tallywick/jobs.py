"""Job discovery and lookup by name."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

from tallywick import plans, streaming

_PACKAGES = (plans, streaming)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every function exported via ``__all__`` by a module in the job packages, sorted by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return dict(
        sorted(
            (name, getattr(module, name))
            for module in modules
            for name in getattr(module, "__all__", ())
        )
    )


def equivalent_sql() -> dict[str, str]:
    """Return the reference DuckDB query for each job expressible in SQL. Tests validate job output against it."""
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in _PACKAGES
        for entry in sorted(
            files(package).joinpath("sql").iterdir(), key=lambda entry: entry.name
        )
        if entry.name.endswith(".sql")
    }
