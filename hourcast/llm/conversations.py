"""Group conversations into rows of bounded size, for operators that need ordered turns.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Turns are ordered by `turn`
with nulls first, and ties are broken by role and text. A null role or text is treated as empty, and
all rows with a null `conv_id` form one conversation. Duplicate rows are kept as separate turns, and
other columns are ignored.

A conversation within the size limit becomes one row. A longer one, which may account for much of
the table, is distributed across tasks and split at turn boundaries into numbered *parts*.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.distributed import stash, materialize_lookup, with_offsets
from hourcast.llm.documents import text_or_empty

PART_BYTES = 1 << 20
TURN_ORDER = ("turn", "role", "text")

# Per-turn overhead on top of the role and text. This also bounds the number of turns in a part.
_BYTES_PER_TURN = 256


class SplitTurns(NamedTuple):
    """The turns of `ordinary` conversations, partitioned by `conv_id`, and those of `long` ones
    with their `offset` and `part`. `long` is None if no conversation exceeds the size limit.
    """

    ordinary: DataFrame
    long: DataFrame | None


def split_by_size(turns: DataFrame, part_bytes: int = PART_BYTES) -> SplitTurns:
    """Separate conversations larger than `part_bytes` from the rest. A part may exceed the limit
    by less than the size of its last turn, and part numbers may have gaps.
    """
    id_cols = (F.col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    text_cols = (
        F.make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    df = turns.select(*id_cols, *text_cols)
    turn_bytes = (
        F.octet_length("role").cast("long") + F.octet_length("text") + _BYTES_PER_TURN
    )
    sizes = df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(turn_bytes).alias("size")
    )
    long_ids = materialize_lookup(
        sizes.filter(F.col("size") > part_bytes), "long-conversations"
    )
    if long_ids.isEmpty():
        return SplitTurns(df.repartition("conv_id"), None)
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    ordinary, long = (
        df.join(long_ids, join_condition, how) for how in ("anti", "semi")
    )
    long = long.withColumn("conversation", F.struct("conv_id"))
    offsets_df = with_offsets(
        long, ["conversation"], TURN_ORDER, turn_bytes, "offset"
    ).drop("conversation")
    offsets_df = offsets_df.withColumn("part", F.expr(f"offset div {part_bytes}"))
    return SplitTurns(ordinary.repartition("conv_id"), stash(offsets_df, "long-turns"))


def collect_turns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Group either `SplitTurns` DataFrame into `conv_id`, `part`, `is_whole` and sorted `turns`."""
    turns = F.sort_array(F.collect_list(F.struct(*TURN_ORDER, *extra_cols))).alias(
        "turns"
    )
    if "part" in df.columns:
        return df.groupBy("conv_id", "part").agg(F.lit(False).alias("is_whole"), turns)
    return df.groupBy("conv_id").agg(
        F.expr("0L AS part"), F.lit(True).alias("is_whole"), turns
    )


def aggregate_by_conversation(
    parts: DataFrame,
    agg_whole: Callable[[DataFrame], DataFrame],
    agg_split: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate whole and split conversations separately, so only the split ones are shuffled."""
    return agg_whole(parts.filter("is_whole")).unionByName(
        agg_split(parts.filter("NOT is_whole"))
    )


def concat_parts(text_col: str) -> Column:
    """Return an aggregate that concatenates a string column over a conversation's ordered parts."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("part", text_col)))[text_col], ""
    ).alias(text_col)
