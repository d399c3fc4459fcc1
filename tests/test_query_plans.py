"""Tests for query plan properties that determine performance at scale."""

import pytest
from pyspark.sql import functions as F
from hourcast.operators.lookup import (
    Lookup,
    find_hot_keys,
    join_lookups,
    materialize_with_join_hint,
)
from hourcast.operators.series import flatten_horizons
from hourcast.queries import cleaning, diagnostics, features
from hourcast.session import materialize
from hourcast.sources.inputs import read_stream
from hourcast.streaming.counting import CountingStream
from hourcast.streaming.volumes import stream_counts
from tests.support import (
    parse_ts,
    temporary_conf,
    get_executed_plan,
    rows,
    write_inputs,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize(
    "query",
    [cleaning.clean_outliers, features.supervised_matrix, diagnostics.moving_average],
)
def test_hourly_facts_are_shuffled_once_and_forecast_column_is_pruned(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("Exchange hashpartitioning(series_id") == 1
    assert "predict" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_latest_points_are_limited_before_shuffle(spark, data_dir):
    assert "168, Partial" in get_executed_plan(
        diagnostics.last_week_points(spark, data_dir)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_key_is_salted_when_lookup_cannot_be_broadcast(spark, how):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 150, 7)) AS key"
    )
    lookup = Lookup(
        spark.range(100).selectExpr("id AS key", "id * 2 AS detail"), "key", how
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookups(skewed_df, lookup, spread_by=["id"])
    )
    with temporary_conf(spark, NO_BROADCAST_CONF):
        joined_df = join_lookups(skewed_df, lookup, spread_by=["id"])
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert rows(joined_df) == rows(skewed_df.join(lookup.table, "key", how))
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.mark.parametrize(
    "max_rows, strategy", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_materialized_df_is_broadcast_only_within_row_limit(spark, max_rows, strategy):
    joined_df = spark.range(100).join(
        materialize_with_join_hint(spark.range(10), max_rows), "id"
    )
    assert strategy in get_executed_plan(joined_df)
    assert joined_df.count() == 10


def test_keys_are_salted_in_proportion_to_row_count(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 12 != 1 THEN id END AS key"
    with temporary_conf(spark, NO_BROADCAST_CONF):
        assert find_hot_keys(spark.range(400_000).selectExpr(key_expr), "key") == {
            -1: 32,
            None: 8,
        }
    assert find_hot_keys(spark.range(0), "id") == {}


def test_stream_salts_key_that_becomes_hot_after_startup(
    spark, store, tmp_path, monkeypatch
):
    inputs = write_inputs(
        spark,
        tmp_path,
        source_config=[(str(i), 0, "count") for i in range(100)],
        operation_parents=[(i, 1) for i in range(100)],
        operation_groups=[(1, 3)],
    )
    source_path = str(tmp_path / "feed")
    sizes_by_batch = []
    for hot_key in (3, 7):
        key_expr = f"IF(id % 10 = 0, id div 10 % 100, {hot_key})"
        ts_expr = f"TIMESTAMP_NTZ '2024-03-0{hot_key}'"
        spark.range(0, 60_000, 1, 1).selectExpr(
            *(
                "id AS event_id",
                f"string({key_expr}) AS series_id",
                f"{key_expr} AS parent_id",
            ),
            *(
                f"{ts_expr} AS ts",
                f"{ts_expr} AS loaded_at",
                "2 AS code",
                "'K' AS kind_id",
            ),
        ).write.mode("append").parquet(source_path)

    def record_partition_sizes(stream, batch_df, folder):
        batch_df = materialize(batch_df)
        sizes_by_batch.append(
            [size for _, size in rows(batch_df.groupBy(F.spark_partition_id()).count())]
        )
        original_post(stream, batch_df, folder)

    original_post = CountingStream._post
    monkeypatch.setattr(CountingStream, "_post", record_partition_sizes)
    with temporary_conf(spark, NO_BROADCAST_CONF):
        operations = read_stream(spark, "operations", source_path, files_per_batch=1)
        stream_counts(operations, inputs.operation_context(), store).awaitTermination()
    assert list(map(sum, sizes_by_batch)) == [60_000, 60_000]
    assert all(max(sizes) < 0.2 * sum(sizes) for sizes in sizes_by_batch)
    assert sum(fact for _, _, fact in rows(store.streamed_counts.read())) == 120_000


def test_frozen_lookup_size_is_not_recomputed(spark):
    lookup = Lookup(spark.range(10), "id").frozen()
    joined_df = join_lookups(spark.range(100), lookup, spread_by=["id"], max_bytes=0)
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert joined_df.count() == 10


def test_broadcast_decision_uses_uncompressed_lookup_size(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.range(200).selectExpr(
        "id", "array(repeat('x', 10000)) AS kinds"
    ).write.parquet(path)
    df = spark.range(300)
    lookup = Lookup(spark.read.parquet(path), "id")
    for max_bytes, expect_shuffle in [(3_000_000, False), (1_000_000, True)]:
        joined_df = join_lookups(df, lookup, spread_by=["id"], max_bytes=max_bytes)
        assert ("SortMergeJoin" in get_executed_plan(joined_df)) == expect_shuffle
        assert joined_df.count() == 200


def test_flatten_horizons_evaluates_array_once_and_skips_empty_arrays(spark):
    forecasts = spark.range(3).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS origin",
        "transform(array_repeat(id, nullif(int(id), 1)), x -> x * 10) AS predictions",
    )
    flattened_df = flatten_horizons(forecasts, [], predict="predictions")
    assert get_executed_plan(flattened_df).count("transform(") == 1
    assert rows(flattened_df, "horizon", "predict") == [(0, 20), (1, 20)]
