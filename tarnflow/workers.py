"""Serialization helper for shipping Python task functions to executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
