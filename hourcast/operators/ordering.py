"""Time-ordered windows that split long series across partitions.

Frames are row-based rather than time-based, so they can cross gaps of any length and a series
cannot simply be partitioned by date. Instead, facts are counted per time span, cumulative counts
give each span its row positions, and spans are assigned to chunks of consecutive positions that
overlap enough to cover the frame. Series that fit in a single chunk are not split.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourcast.functions.clock import to_epoch_hours
from hourcast.operators.lookup import materialize_with_join_hint

# Close to four years of hourly facts.
CHUNK_ROWS = 32_768
_SPANS_PER_CHUNK = 32

# Spark sizes tasks by compressed bytes, but sorting facts takes over ten times as much memory.
ROWS_PER_TASK = 500_000


class OrderedFacts(NamedTuple):
    """Chunked facts and the window spec to evaluate over them.

    `rows` includes each row's zero-based `position` in its series and the series `length`. Rows
    near a `chunk` boundary are replicated in the adjacent chunk: evaluate window expressions
    first, then filter on `owned` to drop the replicas.
    """

    rows: DataFrame
    window: WindowSpec


def order_by_time(
    facts: DataFrame, before: int = 0, after: int = 0, chunk_rows: int = CHUNK_ROWS
) -> OrderedFacts:
    """Prepare facts for window frames of up to `before` preceding and `after` following rows."""
    max_length, n_rows = count_longest_and_total(facts)
    if max_length <= chunk_rows:
        return _order_whole_series(dealt(facts, n_rows, "series_id"))
    return _order_in_chunks(facts, n_rows, before, after, chunk_rows)


def with_trailing_sum(ordered: OrderedFacts, length: int) -> DataFrame:
    """Add `total`, the rolling sum of the last `length` facts, or null until the frame is full.

    Spark recomputes a sliding frame for every row. Combining partial sums over short frames cuts
    the per-row cost to about `2 * sqrt(length)` and, unlike subtracting cumulative sums, loses no
    precision after a very large value.
    """
    df, window = ordered
    step = math.isqrt(length)
    covered = length // step * step
    subtotals: list[Column] = [
        F.lag("part", lag).over(window) for lag in range(step, covered, step)
    ]
    if covered < length:
        subtotals.append(F.sum("fact").over(window.rowsBetween(1 - length, -covered)))
    return (
        df.withColumn("part", F.sum("fact").over(window.rowsBetween(1 - step, 0)))
        .withColumn(
            "total",
            F.when(F.col("position") >= length - 1, sum(subtotals, F.col("part"))),
        )
        .drop("part")
    )


def count_longest_and_total(facts: DataFrame) -> tuple[int, int]:
    """Return the row count of the longest series and the total row count."""
    lengths = facts.groupBy("series_id").count()
    return tuple(lengths.agg(F.max("count"), F.sum("count")).fillna(0).first())


def dealt(df: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` with a partition count based on `n_rows`, unless one task is enough."""
    if n_rows <= ROWS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), parallelism), *keys)


def _order_whole_series(facts: DataFrame) -> OrderedFacts:
    window = Window.partitionBy("series_id").orderBy("ts")
    columns = {
        "chunk": F.lit(0),
        "position": F.row_number().over(window).cast("long") - 1,
        "length": _row_count(window),
        "owned": F.lit(True),
    }
    return OrderedFacts(facts.withColumns(columns), window)


def _order_in_chunks(
    facts: DataFrame, n_rows: int, before: int, after: int, chunk_rows: int
) -> OrderedFacts:
    """Split long series into overlapping chunks. Short ones have no layout rows and use chunk 0."""
    span_hours = math.ceil(chunk_rows / _SPANS_PER_CHUNK)
    binned = facts.withColumn("span", F.floor(to_epoch_hours() / span_hours))
    layout = materialize_with_join_hint(
        _build_long_series_layout(binned, before, after, chunk_rows)
    )
    window = Window.partitionBy("series_id", "chunk").orderBy("ts")
    chunk_start = F.coalesce(F.first("first").over(window), F.lit(0))
    chunk = F.expr("explode(coalesce(chunks, array(0L)))")
    replicated = binned.join(layout, ["series_id", "span"], "left").withColumn(
        "chunk", chunk
    )
    chunked = (
        dealt(replicated, n_rows, "series_id", "chunk")
        .select(
            *facts.columns,
            "chunk",
            (chunk_start + F.row_number().over(window) - 1).alias("position"),
            F.coalesce("length", _row_count(window)).alias("length"),
        )
        .withColumn("owned", F.expr(f"position div {chunk_rows} = chunk"))
    )
    return OrderedFacts(chunked, window)


def _row_count(window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.count("*").over(unbounded_window)


def _build_long_series_layout(
    binned: DataFrame, before: int, after: int, chunk_rows: int
) -> DataFrame:
    """Map each span of a long series to its `first` row position and the `chunks` that need it."""
    series_window = Window.partitionBy("series_id")
    span_counts = binned.groupBy("series_id", "span").agg(F.count("*").alias("n"))
    span_offsets = span_counts.withColumns(
        {
            "length": F.sum("n").over(series_window),
            "first": F.sum("n").over(series_window.orderBy("span")) - F.col("n"),
        }
    )
    chunks_sql = f"""sequence(
        greatest(first - {after}, 0) div {chunk_rows},
        least(first + n - 1 + {before}, length - 1) div {chunk_rows}) AS chunks"""
    return span_offsets.filter(F.col("length") > chunk_rows).selectExpr(
        "series_id", "span", "length", "first", chunks_sql
    )
