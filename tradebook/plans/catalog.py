"""Job registry used by the CLI and schedulers to look up jobs by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

JOB_CATEGORIES = (
    "daily",
    "orders",
    "books",
    "risk",
    "execution",
    "market",
    "clients",
    "archive",
    "live",
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` that take a ``data_dir`` parameter."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_all_jobs() -> dict[str, Callable]:
    """Return the jobs from all categories, keyed by name."""
    return discover_jobs(
        *(
            import_module(f"tradebook.plans.{category}.jobs")
            for category in JOB_CATEGORIES
        )
    )


def returns_table(job: Callable) -> bool:
    """Check whether a job is annotated as returning a DataFrame."""
    return inspect.signature(job).return_annotation is DataFrame


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that produce a DataFrame, keyed by name."""
    return {name: job for name, job in get_all_jobs().items() if returns_table(job)}
