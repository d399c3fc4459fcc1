"""DataFrame operations that keep partitions balanced when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.lookup import fits_broadcast
from hourcast.session import new_scratch_path, get_task_count

MAX_BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stash(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch storage, which survives executor loss.

    Spark then knows the table's size, and broadcasts it only if it is small. Upstream shuffle
    files are cleaned up immediately, since nothing will be recomputed from them.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table with `stash` and add a join hint.

    Tables up to `MAX_BROADCAST_BYTES` are broadcast to avoid shuffling the documents they are
    joined to. Larger tables use a sort-merge join, which shuffles both sides.
    """
    rows = stash(rows, label)
    return (
        F.broadcast(rows)
        if fits_broadcast(rows, MAX_BROADCAST_BYTES)
        else rows.hint("merge")
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, salting the key with a hash of `salt_cols`.

    A lookup row is replicated only for the salts that its key uses, so rare keys add no overhead.
    `rows` is scanned twice.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), get_task_count(rows.sparkSession))
    )
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def partition_by_range(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition `rows` by `order_by` into similar sizes, adding the partition id as `part`."""
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "part", F.spark_partition_id()
    )
    return stash(partitioned, "ranges")


def with_offsets(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `amount` within each `group_by` group.

    Group keys must be non-null. Each range partition is summed independently, and only the
    partition totals are combined. `rows` is scanned twice.
    """
    partitioned = partition_by_range(rows, *group_by, *order_by)
    keys = [*group_by, "part"]
    totals = partitioned.groupBy(*keys).agg(F.sum(amount).alias("total"))
    base_offset = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("part")
    ) - F.col("total")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(totals.select(*keys, base_offset.alias("carried")), keys)
        .withColumn(output_col, F.col("carried") + F.sum(amount).over(window) - amount)
        .drop("part", "carried")
    )


def with_file_row_number(rows: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, the zero-based row number in a Parquet table with files ordered by name.

    Rows are numbered without repartitioning. Input not read directly from files is written first.
    """
    columns = F.struct("*").alias("row"), "_metadata.file_path", "_metadata.row_index"
    try:
        rows = rows.select(*columns)
    except AnalysisException:
        rows = stash(rows, "in-order").select(*columns)
    counts = stash(
        rows.groupBy("file_path").agg((F.max("row_index") + 1).alias("n")), "file-sizes"
    )
    offsets = materialize_lookup(
        with_offsets(counts, [], ["file_path"], F.col("n"), "first"), "first-rows"
    )
    return rows.join(offsets, "file_path").select(
        "row.*", F.expr("first + row_index").alias(output_col)
    )
