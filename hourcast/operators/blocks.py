"""Pack hourly rows into arrays and slice out the window around each forecast origin."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.clock import to_epoch_hours, from_epoch_hours
from hourcast.session import materialize
from hourcast.settings import BY_SERIES, ForecastSpec

_MIN_BLOCK_HOURS = 32 * 24


@dataclass(frozen=True)
class HourBlocks:
    """One row per series and block of about a month, with overlap to cover each origin's window.

    Partial aggregation runs before the shuffle, groups stay small, and a long series is spread
    across many tasks. Offsets are measured in clock hours: a missing hour drops every origin whose
    window includes it, rather than shifting adjacent values into the wrong lag.
    """

    packed: DataFrame
    shape: ForecastSpec
    values: Sequence[str]
    keys: Sequence[str]
    block_hours: int

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        spec: ForecastSpec,
        values: Sequence[str] = ("fact",),
        keys: Sequence[str] = BY_SERIES,
        sparse_cols: Sequence[str] = (),
    ) -> "HourBlocks":
        """Pack hourly rows into overlapping blocks.

        `sparse_cols` are mostly null columns. Each block collects their distinct values, excluding
        rows in the overlap.
        """
        block_hours = max(_MIN_BLOCK_HOURS, 4 * (spec.history_hours + spec.horizons))
        block_expr = f"""explode(sequence(
            floor((hour - {max(spec.horizons - 1, 0)}) / {block_hours}),
            floor((hour + {spec.history_hours}) / {block_hours}))) AS block"""
        points = F.sort_array(F.collect_list(F.struct("hour", *values))).alias("points")
        is_in_block = F.expr(f"floor(hour / {block_hours}) = block")
        packed = (
            df.select(*keys, to_epoch_hours().alias("hour"), *values, *sparse_cols)
            .selectExpr("*", block_expr)
            .groupBy(*keys, "block")
            .agg(
                points,
                *(
                    F.collect_set(F.when(is_in_block, F.col(c))).alias(c)
                    for c in sparse_cols
                ),
            )
        )
        return cls(packed, spec, values, keys, block_hours)

    def materialized(self) -> "HourBlocks":
        return replace(self, packed=materialize(self.packed))

    def hours(self) -> DataFrame:
        """Unpack the blocks into hourly rows, dropping duplicates from the overlap."""
        return (
            self.packed.select(*self.keys, "block", F.inline("points"))
            .filter(f"floor(hour / {self.block_hours}) = block")
            .select(*self.keys, from_epoch_hours("hour").alias("ts"), *self.values)
        )

    def windows(self) -> DataFrame:
        """Return one row per origin with a complete window, with each value column as an array.

        Arrays are in chronological order, from the first hour of history to the last horizon.
        """
        history_hours = self.shape.history_hours
        window_size = history_hours + self.shape.horizons
        origins = (
            self.packed.select("*", F.posexplode("points.hour").alias("index", "first"))
            .withColumn("origin", F.col("first") + history_hours)
            .filter(f"floor(origin / {self.block_hours}) = block")
        )
        if self.shape.origin_hour is not None:
            origins = origins.filter(f"pmod(origin, 24) = {self.shape.origin_hour}")
        return origins.filter(
            f"get(points, index + {window_size - 1}).hour = first + {window_size - 1}"
        ).select(
            *self.keys,
            from_epoch_hours("origin").alias("origin"),
            *(
                F.expr(f"slice(points, index + 1, {window_size}).{v} AS {v}")
                for v in self.values
            ),
        )
