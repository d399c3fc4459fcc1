"""Histograms and kernel densities of each process's volumes, computed from value frequencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.boxcox import fit_boxcox
from hourcast.operators.lookup import materialize_with_join_hint
from hourcast.operators.ordering import CHUNK_ROWS, dealt
from hourcast.operators.quantiles import exact_quantiles
from hourcast.operators.series import value_frequencies
from hourcast.session import materialize

DENSITY_POINTS = 200

# Upper bound on the total error from truncating kernels, as a fraction of a single kernel's peak.
_NEGLIGIBLE_DENSITY = 1e-17


def histogram(facts: DataFrame) -> DataFrame:
    """Count facts in equal-width bins, omitting empty bins. Boundary values go to the upper bin.

    The bin count is the larger of the Sturges and Freedman-Diaconis estimates.
    """
    frequencies = materialize(value_frequencies(facts))
    sturges = "length(bin(n - 1)) + 1"
    freedman_diaconis = "ceil(try_divide((hi - lo) * cbrt(n), 2 * (q75 - q25)))"
    bin_params = exact_quantiles(
        frequencies, {"lo": 0.0, "q25": 0.25, "q75": 0.75, "hi": 1.0}
    ).selectExpr(
        "series_id",
        "lo",
        "hi - lo AS extent",
        f"IF(hi = lo, 1, greatest({sturges}, {freedman_diaconis})) AS n_bins",
    )
    bin_number = (
        "least(floor(try_divide((fact - lo) * n_bins, extent)), n_bins - 1) AS bin"
    )
    return (
        frequencies.join(materialize_with_join_hint(bin_params), "series_id")
        .groupBy(*bin_params.columns, F.expr(bin_number))
        .agg(F.sum("weight").alias("n_rows"))
        .selectExpr(
            "series_id",
            "bin",
            "n_bins",
            "lo + bin * extent / n_bins AS bin_start",
            "lo + (bin + 1) * extent / n_bins AS bin_end",
            "n_rows",
        )
    )


def density(facts: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Estimate a Gaussian kernel density at `points` evenly spaced values over each series' range.

    Uses Scott's bandwidth. A process with a single distinct value has no density and is omitted.
    """
    return _weighted_density(materialize(value_frequencies(facts)), points)


def transformed_density(facts: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Estimate the density after a per-process Box-Cox transform and min-max scaling to [0, 1]."""
    frequencies = materialize(value_frequencies(facts))
    boxcox_params = materialize_with_join_hint(
        fit_boxcox(frequencies, weight="weight").filter("NOT is_constant")
    )

    def boxcox_offset_expr(column: str) -> str:
        log_expr = f"log1p(({column} - least) / unit)"
        return f"IF(best_lambda = 0, {log_expr}, expm1(best_lambda * {log_expr}))"

    rescaled = frequencies.join(boxcox_params, "series_id").selectExpr(
        "series_id",
        f"{boxcox_offset_expr('fact')} / {boxcox_offset_expr('greatest')} AS fact",
        "weight",
    )
    return (
        _weighted_density(rescaled, points)
        .join(boxcox_params, "series_id")
        .select("series_id", "point_no", "n", "const", "best_lambda", "density")
    )


def _weighted_density(frequencies: DataFrame, points: int) -> DataFrame:
    """Evaluate each value's kernel at the grid points within its cutoff radius and sum per point.

    A task holds the full grid for every process in its partition, so values are first
    repartitioned by process, with a salt that splits long series across several partitions.
    """
    last_index = points - 1
    grids = materialize_with_join_hint(_density_grids(frequencies))
    # The minimum value's kernel covers the full grid, so points far from any value still get a row.
    radius = (
        f"IF(fact = lo, extent, bandwidth * sqrt(2 * ln(n / {_NEGLIGIBLE_DENSITY!r})))"
    )
    points_in_radius = f"""explode(sequence(
        CAST(greatest(floor((fact - lo - {radius}) * {last_index} / extent), 0) AS INT),
        CAST(least(ceil((fact - lo + {radius}) * {last_index} / extent), {last_index}) AS INT))) AS point_no"""
    x = f"lo + point_no * extent / {last_index}"
    salt = F.expr(f"pmod(xxhash64(fact), ceil(n / {CHUNK_ROWS}))")
    n_rows = frequencies.count() + points * grids.count()
    return (
        dealt(frequencies.join(grids, "series_id"), n_rows, "series_id", salt)
        .selectExpr("*", points_in_radius)
        .selectExpr("series_id", "point_no", "weight", f"({x} - fact) / bandwidth AS z")
        .groupBy("series_id", "point_no")
        .agg(F.expr("sum(weight * exp(-z * z / 2)) / sqrt(2 * pi()) AS total"))
        .join(grids, "series_id")
        .selectExpr(
            "series_id", "point_no", f"{x} AS x", "total / (n * bandwidth) AS density"
        )
    )


def _density_grids(frequencies: DataFrame) -> DataFrame:
    """Compute the count, range and bandwidth per process, using two-pass variance for accuracy."""
    stats = frequencies.groupBy("series_id").agg(
        F.expr("sum(weight) AS n"),
        F.expr("min(fact) AS lo"),
        F.expr("max(fact) - min(fact) AS extent"),
        F.expr("sum(weight * fact) / sum(weight) AS mean"),
    )
    sum_of_squares = (
        "sum(weight * pow(fact - mean, 2)) - pow(sum(weight * (fact - mean)), 2) / n"
    )
    return (
        frequencies.join(
            materialize_with_join_hint(stats.filter("extent > 0")), "series_id"
        )
        .groupBy("series_id", "n", "lo", "extent")
        .agg(F.expr(f"sqrt(({sum_of_squares}) / (n - 1)) * pow(n, -0.2D) AS bandwidth"))
    )
