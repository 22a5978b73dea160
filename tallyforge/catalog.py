"""Catalog of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans import publishing
from tallyforge.plans.articles import queries as articles
from tallyforge.plans.football import queries as football
from tallyforge.plans.power import queries as power
from tallyforge.plans.sales import queries as sales
from tallyforge.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that match the query signature, keyed by name."""
    return {
        name: function
        for module in (sales, football, articles, power, streams, publishing)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and inspect.get_annotations(function) == _QUERY_SIGNATURE
    }
