"""Lookup joins that check a table's actual size before broadcasting it."""

import math
from collections.abc import Hashable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hourcast.session import run_concurrently, materialize, get_task_count

# About 50 MB of narrow summary rows.
MAX_BROADCAST_ROWS = 500_000

# Lookups can contain strings and arrays of any length, so their limit is in bytes.
MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8

# Fraction of records sampled to estimate key skew. Affects partition balance, never results.
_KEY_SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 4


class Lookup(NamedTuple):
    """A lookup table with its join key and join type (`inner`, `left` or `left_semi`).

    `fits` indicates whether the table can be broadcast, and is None until its size is checked.
    """

    table: DataFrame
    key: str
    how: str = "inner"
    fits: bool | None = None

    def sized(self, max_bytes: int = MAX_BROADCAST_BYTES) -> "Lookup":
        if self.fits is not None:
            return self
        return self._replace(fits=fits_broadcast(self.table, max_bytes))

    def frozen(self) -> "Lookup":
        """Return a materialized, size-checked copy for reuse across micro-batches."""
        return self._replace(table=materialize(self.table)).sized()


def materialize_with_join_hint(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a per-series summary and add a broadcast or merge hint based on its row count.

    Spark estimates an aggregate to be about as large as its input. Without a hint, it would
    shuffle or broadcast all the facts to join a tiny summary. When there are too many series to
    broadcast, skew is not a concern, since each series has at most one fact per hour.
    """
    summary = materialize(summary)
    return (
        F.broadcast(summary) if summary.count() <= max_rows else summary.hint("merge")
    )


def join_lookups(
    records: DataFrame,
    *lookups: Lookup,
    spread_by: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join skewed raw records (a third may share one key) to each lookup in order.

    Lookups of at most `max_bytes` are broadcast to avoid shuffling the records. Larger ones use
    a shuffle join with salted hot keys: their records are distributed across tasks by hashing
    the `spread_by` columns, and only their lookup rows are replicated. Detecting hot keys takes
    an extra scan of `records`, so streams must be joined per micro-batch.
    """
    size_checks = (partial(lookup.sized, max_bytes) for lookup in lookups)
    joined = records
    for lookup in run_concurrently(records.sparkSession, *size_checks):
        if lookup.fits:
            joined = joined.join(F.broadcast(lookup.table), lookup.key, lookup.how)
        else:
            joined = _salted_join(
                joined, lookup, _salts_per_key(records, lookup.key), spread_by
            )
    return joined


def find_hot_keys(records: DataFrame, key: str) -> dict[Hashable, int]:
    """Map each hot key, including null, to a power-of-two salt count based on its frequency.

    A key is hot if its sampled row count exceeds one bucket of an even split. There are therefore
    always fewer hot keys than buckets, regardless of row count or key cardinality.
    """
    n_buckets = _SALTS_PER_TASK * get_task_count(records.sparkSession)
    sample = records.select(key).sample(_KEY_SAMPLE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("n"), F.grouping(key).alias("is_total")
    )
    top_counts = counts.orderBy(F.desc("is_total"), F.desc("n"), key).take(
        n_buckets + 1
    )
    buckets_per_key = {
        row[key]: n_buckets * row.n / top_counts[0].n for row in top_counts[1:]
    }
    return {
        value: 2 ** math.ceil(math.log2(n))
        for value, n in buckets_per_key.items()
        if n > 1
    }


def fits_broadcast(table: DataFrame, max_bytes: int) -> bool:
    """Return whether broadcasting is enabled and the table fits within `max_bytes`.

    The size is computed from the rows, since Spark's file-based estimate can be far too low.
    """
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    variable_bytes = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    fixed_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns))
    (total_bytes,) = table.agg(F.sum(sum(variable_bytes, fixed_bytes))).first()
    return (total_bytes or 0) <= max_bytes


def _salts_per_key(records: DataFrame, key: str) -> Column:
    hot_keys = find_hot_keys(records, key)
    n_salts = F.when(F.col(key).isNull(), hot_keys.pop(None, 1))
    for count in sorted(set(hot_keys.values())):
        n_salts = n_salts.when(
            F.col(key).isin([k for k, n in hot_keys.items() if n == count]), count
        )
    return n_salts.otherwise(1)


def _salted_join(
    records: DataFrame, lookup: Lookup, n_salts: Column, spread_by: Sequence[str]
) -> DataFrame:
    table, key, how, _ = lookup
    if how == "left_semi":
        # Deduplicate first, or every duplicate of a hot key would be replicated for each salt.
        table = table.select(key).distinct()
    # Hash the partition ID too, so that even exact duplicates can get different salts.
    salted = records.withColumn(
        "salt", F.pmod(F.hash(*spread_by, F.spark_partition_id()), n_salts)
    )
    replicated = table.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    # Without the hint, Spark might still broadcast a table that compresses well.
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop("salt")
