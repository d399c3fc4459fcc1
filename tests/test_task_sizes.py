"""Tests that full-history window operations scale by adding tasks while task size stays bounded."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import ordering, windows
from hourcast.operators.distribution import density
from hourcast.operators.stationarity import augmented_dickey_fuller
from hourcast.plans.diagnostics import DIAGNOSTICS
from hourcast.session import materialize
from tests.support import FACTS_SCHEMA, create_df, make_hourly_rows, rows


@pytest.mark.parametrize("chunk_rows", [ordering.CHUNK_ROWS, 20])
def test_partition_count_scales_with_row_count(spark, monkeypatch, chunk_rows):
    values = enumerate(np.random.default_rng(0).normal(size=(60, 30)))
    facts_df = create_df(
        spark,
        FACTS_SCHEMA,
        [row for i, v in values for row in make_hourly_rows(str(i), "2024-01-01", v)],
    )
    expected = rows(augmented_dickey_fuller(facts_df, chunk_rows))

    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 150)
    ordered_df = materialize(
        ordering.order_by_time(facts_df, chunk_rows=chunk_rows).rows
    )
    partition_sizes = [
        size for _, size in rows(ordered_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 60 * 30 and max(partition_sizes) < 3 * 150
    assert rows(augmented_dickey_fuller(facts_df, chunk_rows)) == expected


@pytest.mark.parametrize("table", ["moving_average", "components", "stationarity"])
def test_ordered_diagnostics_repartition_by_row_count(spark, monkeypatch, plans, table):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    operator, _ = DIAGNOSTICS[table]
    materialize(
        operator(
            create_df(
                spark, FACTS_SCHEMA, make_hourly_rows("a", "2024-01-01", range(70))
            )
        )
    )
    assert ", 7), REPARTITION_BY_NUM" in plans[0]


def test_get_latest_facts_sorts_only_recent_rows(spark, monkeypatch, plans):
    def spy_repartition(recent_df, n_rows, *keys):
        sorted_row_counts.append(recent_df.count())
        return ordering.dealt(recent_df, n_rows, *keys)

    long_series = make_hourly_rows("long", "2024-01-01", range(999))
    short_series = make_hourly_rows("short", "2024-01-01", [1, 2])
    sparse_series = make_hourly_rows("sparse", "1969-12-01", range(999))[::50]
    sorted_row_counts = []
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(windows, "dealt", spy_repartition)
    facts_df = create_df(
        spark,
        FACTS_SCHEMA,
        [*long_series, *sparse_series, *short_series, ("short", None, 3.0)],
    )
    latest_df = materialize(windows.get_latest_facts(facts_df, 10))
    assert set(rows(latest_df.drop("recency"))) == {
        *long_series[-10:],
        *sparse_series[-10:],
        *short_series,
        ("short", None, 3.0),
    }
    assert sorted_row_counts[0] < 20 + 10 + 3 and "REPARTITION_BY_NUM" in plans[-1]


def test_density_repartitions_before_exploding_grids(spark, monkeypatch, plans):
    facts_df = create_df(
        spark,
        FACTS_SCHEMA,
        [r for n in "abcdef" for r in make_hourly_rows(n, "2024-01-01", range(30))],
    )
    expected = [value for *_, value in rows(density(facts_df, points=20))]
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 50)
    actual = [value for *_, value in rows(materialize(density(facts_df, points=20)))]
    assert ", 6), REPARTITION_BY_NUM" in plans[-1].partition("Generate")[2]
    assert actual == pytest.approx(expected, rel=1e-12)
