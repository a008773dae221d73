"""Job discovery by name, for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

SUBJECTS = (
    "retail",
    "send_time",
    "value",
    "churn",
    "scores",
    "media",
    "offers",
    "search",
)


def _requires_only_data_dir(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def discover_batch_jobs() -> dict[str, Callable]:
    """Return the public jobs whose only required arguments are ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(f"patronage.{subject}.jobs") for subject in SUBJECTS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _requires_only_data_dir(function)
    }
