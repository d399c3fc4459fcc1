"""Unit-root tests on each process's time-ordered facts, ignoring gaps."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourcast.kernels.unit_root import (
    choose_lag,
    build_design_matrix,
    adf_statistic,
    max_lag,
    p_value,
    triangular_factor,
)
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.ordering import CHUNK_ROWS, order_by_time

SIGNIFICANCE = 0.05

# The 5% critical value of the Dickey-Fuller statistic for a regression with a constant.
CRITICAL_TAU = -2.86

_MAX_SERIES_HOURS = 10_000 * 366 * 24

_FACTORS_SCHEMA = pa.schema(
    {
        "series_id": pa.string(),
        "chunk": pa.int64(),
        "n": pa.int64(),
        "head": pa.list_(pa.float64()),
        "factor": pa.list_(pa.float64()),
    }
)
_TEST_RESULTS_SCHEMA = pa.schema(
    {
        "series_id": pa.string(),
        "n": pa.int64(),
        "used_lag": pa.int32(),
        "tau": pa.float64(),
        "p_value": pa.float64(),
    }
)


def augmented_dickey_fuller(
    facts: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Run the augmented Dickey-Fuller test per process, selecting the lag order by AIC.

    Each chunk of a series is reduced to a small triangular matrix, and only those matrices are
    combined for the fit. Constant, very short and perfectly regular series get null results.
    """
    overlap = max_lag(_MAX_SERIES_HOURS) + 1
    rows, _ = order_by_time(facts, before=overlap, after=overlap, chunk_rows=chunk_rows)
    return (
        rows.select("series_id", "chunk", "length", "position", "owned", "fact")
        .groupBy("series_id", "chunk")
        .applyInArrow(_reduce_chunk, from_arrow_schema(_FACTORS_SCHEMA))
        .groupBy("series_id")
        .applyInArrow(_test_series, from_arrow_schema(_TEST_RESULTS_SCHEMA))
        .withColumn("stationary", F.col("p_value") < SIGNIFICANCE)
    )


def dickey_fuller_after_differencing(
    facts: DataFrame,
    lags: Sequence[int] = (0, 1, 24, 168),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Run the plain Dickey-Fuller test on each series after differencing at each of `lags`.

    A lag of 0 means no differencing.
    """
    rows, window = order_by_time(facts, before=max(lags) + 1, chunk_rows=chunk_rows)

    def lag_fact(offset: int) -> Column:
        return F.lag("fact", offset).over(window) if offset else F.col("fact")

    def difference(lag: int, offset: int) -> Column:
        return lag_fact(offset) - lag_fact(offset + lag) if lag else lag_fact(offset)

    pairs = [
        F.struct(
            F.lit(lag).alias("lag_diff"),
            difference(lag, 1).alias("level"),
            (difference(lag, 0) - difference(lag, 1)).alias("change"),
        )
        for lag in lags
    ]
    # Subtract the series minimum so that moments of large, low-variance levels stay accurate.
    minimums = materialize_with_join_hint(
        facts.groupBy("series_id").agg(F.min("fact").alias("least"))
    )
    regression_stats = (
        rows.withColumn("pairs", F.array(*pairs))
        .where("owned")
        .join(minimums, "series_id")
        .select("series_id", "least", F.inline("pairs"))
        .withColumn("level", F.expr("IF(lag_diff = 0, level - least, level)"))
        .groupBy("series_id", "lag_diff")
        .agg(
            F.count("change").alias("n_pairs"),
            F.expr("min(level) < max(level) AND min(change) < max(change) AS varies"),
            F.expr("regr_sxx(change, level) AS sxx"),
            F.expr("regr_sxy(change, level) AS sxy"),
            F.expr("regr_syy(change, level) AS syy"),
        )
    )
    tau = """IF(n_pairs > 2 AND varies AND sxx * syy > sxy * sxy,
        sxy * sqrt((n_pairs - 2) / (sxx * syy - sxy * sxy)), NULL) AS tau"""
    return regression_stats.selectExpr(
        "series_id", "lag_diff", "n_pairs", tau
    ).withColumn("stationary", F.col("tau") < CRITICAL_TAU)


def _reduce_chunk(rows: pa.Table) -> pa.Table:
    """Factorize the design matrix of a chunk's owned rows, centring levels on its first value."""
    rows = rows.sort_by("position")
    (first_row,) = rows.slice(0, 1).to_pylist()
    n_lags = max(max_lag(first_row["length"]), 0)
    owned_indices = np.flatnonzero(rows["owned"].to_numpy())
    values = rows["fact"].to_numpy()
    start = max(owned_indices[0] - n_lags - 1, 0)
    design = build_design_matrix(
        values[start : owned_indices[-1] + 1], n_lags, values[start]
    )
    reduced = {
        **first_row,
        "n": first_row["length"],
        "head": values[start : start + n_lags + 1],
        "factor": triangular_factor(design).ravel(),
    }
    return pa.Table.from_pylist([reduced], _FACTORS_SCHEMA)


def _test_series(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    (result,) = chunks.select(["series_id", "n"]).slice(0, 1).to_pylist()
    n = result["n"]
    lag_limit = max_lag(n)
    if lag_limit >= 0:
        heads = chunks["head"].to_numpy()
        centres = np.array([head[0] for head in heads])
        factors = np.stack(chunks["factor"].to_numpy()).reshape(
            -1, lag_limit + 3, lag_limit + 3
        )
        # Shift all chunks' levels to a common centre by adding a multiple of the constant column.
        factors[:, :, 1] += (centres - centres[0])[:, None] * factors[:, :, 0]
        merged_factor = triangular_factor(*factors)
        lag = choose_lag(merged_factor, n - 1 - lag_limit)
        # A shorter lag makes more of the initial observations usable, so include them in the refit.
        refit_factor = triangular_factor(
            merged_factor[:, [*range(lag + 2), -1]],
            build_design_matrix(heads[0], lag, centres[0]),
        )
        tau = adf_statistic(refit_factor, n - 1 - lag)
        if tau is not None:
            result.update(used_lag=lag, tau=tau, p_value=p_value(tau))
    return pa.Table.from_pylist([result], _TEST_RESULTS_SCHEMA)
