"""Job discovery.

A job is a public function in one of `PACKAGES` whose first parameters are `spark` and `data_dir`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "catalog",
    "install",
    "loading",
    "marketing",
    "notebooks",
    "release",
    "runs",
    "streaming",
    "usage",
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for name in PACKAGES:
        package = importlib.import_module(f"demoyard.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the jobs defined in `module`, keyed by name."""
    public_members = {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_")
    }
    return {
        name: member
        for name, member in public_members.items()
        if _is_job(member, module.__name__)
    }


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
