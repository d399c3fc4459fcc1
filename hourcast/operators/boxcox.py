"""Fit Box-Cox parameters for all series at once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.kernels.likelihood import fit_exponents
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.settings import BY_SERIES

# The columns that `boxcox` and `inverse_boxcox` take as shift, exponent and unit.
BOXCOX_PARAMETERS = ("const", "best_lambda", "unit")

_BINS = 4096
_SERIES_PER_SEARCH = 64


def fit_shift(facts: DataFrame, keys: Sequence[str] = BY_SERIES) -> DataFrame:
    """Compute the per-series shift `const = abs(min(fact)) + 1`, which makes all facts positive."""
    return facts.groupBy(*keys).agg(F.expr("abs(min(fact)) + 1 AS const"))


def fit_boxcox(
    facts: DataFrame, keys: Sequence[str] = BY_SERIES, weight: str = "1"
) -> DataFrame:
    """Fit each series' shift `const` and maximum-likelihood exponent `best_lambda` in [-5, 5].

    Also returns `n`, the `least` and `greatest` fact, and `unit`, the minimum shifted fact. Series
    flagged `is_constant` get exponent 1. `weight` is the number of hours each row represents.

    An iterative search over the rows would rescan them at every step. Instead, Spark aggregates
    each series once into at most 4,097 log-scale bins, and the search represents each bin as two
    points with the bin's exact weight, mean and variance. Every fact contributes, the exponent
    stays well within 0.01 of the exact value, and task input size is independent of series length.
    """
    facts = facts.selectExpr(*keys, "fact", f"{weight} AS weight")
    bounds = materialize_with_join_hint(
        facts.groupBy(*keys)
        .agg(
            *map(
                F.expr,
                ["sum(weight) AS n", "min(fact) AS least", "max(fact) AS greatest"],
            )
        )
        .selectExpr("*", "abs(least) + 1 AS const", "least = greatest AS is_constant")
        .selectExpr("*", "greatest(least + const, 1) AS unit")
        .selectExpr("*", f"log1p((greatest - least) / unit) / {_BINS} AS width")
    )
    bins = (
        facts.join(bounds, list(keys))
        .selectExpr(
            "*", "coalesce(try_divide(log1p((fact - least) / unit), width), 0) AS place"
        )
        .selectExpr("*", "floor(place) AS bin", "place - floor(place) AS inset")
        .groupBy(*keys, "width", "bin")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * inset) / sum(weight) AS mean"),
            F.expr("sum(weight * inset * inset) / sum(weight) AS mean_square"),
        )
    )
    summary_expr = """sort_array(collect_list(struct(
        (bin + mean) * width AS centre,
        sqrt(greatest(mean_square - mean * mean, 0)) * width AS spread,
        weight)))"""
    search_udf = F.arrow_udf(_search_exponents, "double")
    return (
        bins.groupBy(*keys)
        .agg(F.expr(summary_expr).alias("summary"))
        .join(bounds, list(keys))
        .withColumn(
            "best_lambda",
            F.when(F.col("is_constant"), 1.0).otherwise(search_udf("summary")),
        )
        .select(
            *keys,
            "n",
            "const",
            "is_constant",
            "best_lambda",
            "unit",
            "least",
            "greatest",
        )
    )


def _search_exponents(summaries: pa.Array) -> pa.Array:
    exponents = []
    for start in range(0, len(summaries), _SERIES_PER_SEARCH):
        batch = summaries.slice(start, _SERIES_PER_SEARCH)
        mean, std, weight = (field.to_numpy() for field in batch.flatten().flatten())
        log_values = np.column_stack([mean - std, mean + std]).ravel()
        sizes = 2 * batch.value_lengths().to_numpy()
        exponents.extend(fit_exponents(log_values, weight.repeat(2), sizes))
    return pa.array(exponents, pa.float64())
