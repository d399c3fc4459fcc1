"""Exact quantiles for groups that are too large to process in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.settings import BY_SERIES

# Values within about 1% of each other share a band.
_BANDS_PER_E_FOLD = 100


def exact_quantiles(
    frequencies: DataFrame,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = BY_SERIES,
) -> DataFrame:
    """Compute `n` and the named, linearly interpolated quantiles per group from value frequencies.

    To avoid sorting entire groups, values are binned into bands. Cumulative counts identify the
    bands containing the target ranks, and only those are sorted.
    """
    binned = frequencies.withColumn(
        "band", F.expr(f"floor(asinh(fact) * {_BANDS_PER_E_FOLD})")
    )
    group_window = Window.partitionBy(*keys)
    ranks = {name: f"({p!r}D * (n - 1))" for name, p in probabilities.items()}
    contains_target_rank = " OR ".join(
        f"(below <= ceil({rank}) AND floor({rank}) < below + size)"
        for rank in ranks.values()
    )
    target_bands = (
        binned.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - F.col("size")
        )
        .withColumn("n", F.sum("size").over(group_window))
        .filter(contains_target_rank)
    )
    band_window = Window.partitionBy(*keys, "band").orderBy("fact")
    ranked = binned.join(
        materialize_with_join_hint(target_bands), [*keys, "band"]
    ).withColumn("through", F.col("below") + F.sum("weight").over(band_window))

    def interpolation_sql(rank: str) -> str:
        lower = f"min(IF(through > floor({rank}), fact, NULL))"
        upper = f"min(IF(through > ceil({rank}), fact, NULL))"
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    quantiles = [
        F.expr(interpolation_sql(rank)).alias(name) for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys, "n").agg(*quantiles)
