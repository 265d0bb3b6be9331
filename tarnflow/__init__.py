"""Bronze, silver and gold layers for JSON feeds, built on vanilla Spark."""

from tarnflow.datasets import POSTS, Dataset
from tarnflow.plans.medallion import Layers, run_layers
from tarnflow.session import build_session
from tarnflow.sources.api import api_source
from tarnflow.sources.raw_log import DayRange, RawLog
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.table import Table

__all__ = [
    "POSTS",
    "Dataset",
    "DayRange",
    "KeyedTable",
    "Layers",
    "RawLog",
    "Table",
    "api_source",
    "build_session",
    "run_layers",
]
