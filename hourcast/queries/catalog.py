"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourcast.queries import (
    accuracy,
    cleaning,
    diagnostics,
    features,
    incidents,
    modelling,
    volumes,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        accuracy,
        cleaning,
        diagnostics,
        features,
        incidents,
        modelling,
        volumes,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if "data_dir" in inspect.signature(function).parameters
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    query = QUERIES[name]
    if "as_of" in inspect.signature(query).parameters:
        return query(spark, data_dir, as_of)
    return query(spark, data_dir)
