"""Registry of all queries: functions that take a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.features import queries as features
from riskloom.models import queries as models
from riskloom.network import queries as network
from riskloom.plans import queries as plans
from riskloom.reports import queries as reports
from riskloom.streaming import queries as streaming

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, features, reports, streaming, network, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_description(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]


def accepts_output_dir(query: Query) -> bool:
    """Return whether the query takes an ``output_dir`` parameter for persisting its outputs."""
    return "output_dir" in inspect.signature(query).parameters
