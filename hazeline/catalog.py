"""Job registry. A job is a public function whose first parameters are spark and data_dir."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from hazeline import plans, streaming


def _discover_jobs() -> dict[str, Callable]:
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = _discover_jobs()


def get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def get_table_jobs() -> dict[str, Callable]:
    """Return the jobs that produce a table and have no required options."""
    return {
        name: job
        for name, job in JOBS.items()
        if inspect.signature(job).return_annotation is not None
        and all(option.default is not option.empty for option in get_job_options(job))
    }
