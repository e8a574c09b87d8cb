"""Batch job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from crashmart import models, plans

type Job = Callable[..., DataFrame]

# String parser for each supported option type.
_OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: lambda text: bool(["false", "true"].index(text)),
    Fraction: Fraction,
    date: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir)`` functions in the job packages, keyed by name in module order."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, models)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, _is_job)
        if member.__module__ == module.__name__
    }


def get_option_parsers(job: Job) -> dict[str, Callable[[str], object]]:
    """Return a parser for each optional job parameter that can be parsed from a string."""
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: _OPTION_PARSERS[param.annotation]
        for param in optional_params
        if param.annotation in _OPTION_PARSERS
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
