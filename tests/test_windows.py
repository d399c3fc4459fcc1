"""Compare ordered window operations with pandas, on whole series and on much smaller chunks."""

import numpy as np
import pandas as pd
import pytest

from hourcast.operators import windows
from hourcast.operators.decomposition import decompose
from hourcast.operators.ordering import CHUNK_ROWS, order_by_time
from hourcast.operators.series import get_facts_between
from tests.support import (
    FACTS_SCHEMA,
    HOUR,
    parse_ts,
    create_df,
    make_hourly_rows,
    rows,
    to_sorted_pandas,
)

parametrize_chunk_rows = pytest.mark.parametrize("chunk_rows", [CHUNK_ROWS, 100, 7])


def make_sample_facts():
    rng = np.random.default_rng(3)
    values_with_gaps = [
        None if rng.random() < 0.3 else rng.normal(50, 20) for _ in range(600)
    ]
    values_with_gaps[200:330] = [None] * 130
    return (
        make_hourly_rows("gappy", "1969-12-25", values_with_gaps)
        + make_hourly_rows("steady", "2024-01-01", rng.integers(0, 9, 60))
        + make_hourly_rows("short", "2024-01-01", [-1.5, 2])
    )


EXPECTED_FACTS = pd.DataFrame(
    sorted(make_sample_facts()), columns=["series_id", "ts", "fact"]
)
FACTS_BY_SERIES = EXPECTED_FACTS.groupby("series_id").fact


@pytest.fixture(scope="module")
def facts(spark):
    return create_df(spark, FACTS_SCHEMA, make_sample_facts()[::-1])


@parametrize_chunk_rows
def test_row_numbers_are_consecutive(facts, chunk_rows):
    actual = to_sorted_pandas(
        windows.with_row_number(facts, chunk_rows), "series_id", "ts"
    )
    assert actual.row_no.tolist() == (FACTS_BY_SERIES.cumcount() + 1).tolist()


def test_rolling_std_is_accurate_for_large_values_with_low_variance(spark):
    offsets = np.random.default_rng(0).integers(0, 4, 100)
    facts_df = create_df(
        spark, FACTS_SCHEMA, make_hourly_rows("a", "2024-01-01", 1e12 + offsets)
    )
    actual = to_sorted_pandas(windows.rolling_statistics(facts_df), "ts").rolling_std[
        24:
    ]
    np.testing.assert_allclose(
        actual, pd.Series(offsets).rolling(24).std()[23:-1], rtol=1e-7
    )


def test_chunk_size_is_bounded_by_chunk_rows_plus_overlap(facts):
    chunked_df, _ = order_by_time(facts, before=5, after=3, chunk_rows=64)
    assert (
        max(rows(chunked_df.groupBy("series_id", "chunk").count(), "count"))[0]
        <= 64 + 5 + 3 + 2
    )


@parametrize_chunk_rows
def test_rolling_statistics_exclude_the_current_fact(facts, chunk_rows):
    actual = to_sorted_pandas(
        windows.rolling_statistics(facts, 24, chunk_rows), "series_id", "ts"
    )
    for column, statistic in (("rolling_mean", "mean"), ("rolling_std", "std")):
        expected = FACTS_BY_SERIES.transform(
            lambda x, agg_func=statistic: x.rolling(24).agg(agg_func).shift()
        )
        np.testing.assert_allclose(actual[column], expected)


@pytest.mark.parametrize(
    "length, chunk_rows", [(168, CHUNK_ROWS), (168, 100), (11, 7), (1, 7)]
)
def test_moving_average(facts, length, chunk_rows):
    actual = to_sorted_pandas(
        windows.moving_average(facts, length, chunk_rows), "series_id", "ts"
    )
    expected = FACTS_BY_SERIES.transform(lambda x: x.rolling(length).mean())
    np.testing.assert_allclose(actual.moving_avg, expected, atol=1e-12)


def test_moving_average_keeps_precision_after_large_value_leaves_window(spark):
    facts_df = create_df(
        spark, FACTS_SCHEMA, make_hourly_rows("a", "2024-01-01", [1e18] + [0.25] * 20)
    )
    assert rows(windows.moving_average(facts_df, 10), "ts", "moving_avg")[-1][1] == 0.25


@parametrize_chunk_rows
def test_seasonal_difference(facts, chunk_rows):
    actual = to_sorted_pandas(
        windows.seasonal_difference(facts, 24, chunk_rows), "series_id", "ts"
    )
    np.testing.assert_allclose(actual.diff1, FACTS_BY_SERIES.diff(24).dropna())


@pytest.mark.parametrize("period, chunk_rows", [(24, CHUNK_ROWS), (24, 7), (5, 100)])
def test_decomposition(facts, period, chunk_rows):
    actual = to_sorted_pandas(decompose(facts, period, chunk_rows), "series_id", "ts")
    assert set(actual.series_id) == {"gappy", "steady"}
    weights = np.ones(period) if period % 2 else np.r_[0.5, np.ones(period - 1), 0.5]
    for _, series in actual.groupby("series_id"):
        trend = np.convolve(series.fact, weights / period, "valid")
        trend = np.pad(trend, period // 2, constant_values=np.nan)
        detrended = series.fact.to_numpy() - trend
        phase_means = np.array(
            [np.nanmean(detrended[phase::period]) for phase in range(period)]
        )
        seasonal = np.resize(phase_means - phase_means.mean(), len(series))
        expected = np.c_[trend, seasonal, detrended - seasonal]
        np.testing.assert_allclose(
            series[["trend", "seasonal", "residual"]], expected, atol=1e-9
        )


def test_latest_facts(facts):
    actual = to_sorted_pandas(windows.get_latest_facts(facts, 3), "series_id", "ts")
    assert actual.fact.tolist() == FACTS_BY_SERIES.tail(3).tolist()
    assert actual.recency.tolist() == [3, 2, 1, 2, 1, 3, 2, 1]


def test_bounds_are_inclusive_and_optional(spark):
    series_df = create_df(
        spark,
        FACTS_SCHEMA,
        [*make_hourly_rows("a", "2024-01-01", range(4)), ("a", parse_ts("2024-01-02"))],
    )
    start = parse_ts("2024-01-01 01:00")
    end = parse_ts("2024-01-01 02:00")
    assert rows(get_facts_between(series_df, start, end), "fact") == [(1,), (2,)]
    assert rows(get_facts_between(series_df, last=start), "fact") == [(0,), (1,)]
    assert rows(get_facts_between(series_df, first=end), "fact") == [(2,), (3,)]


@pytest.mark.parametrize("chunk_rows", [CHUNK_ROWS, 2])
def test_find_gaps_counts_null_facts_per_gap(spark, chunk_rows):
    start = parse_ts("2024-01-01")
    non_null_rows = [("a", start + hour * HOUR, 0.0) for hour in (1, 3, 4, 900, 902)]
    null_rows = [("a", start + hour * HOUR, None) for hour in (0, 2, 20, 30, 903)]
    assert rows(
        windows.find_gaps(
            create_df(spark, FACTS_SCHEMA, non_null_rows + null_rows), chunk_rows
        )
    ) == [
        ("a", start + first * HOUR, start + last * HOUR, last - first + 1, null_count)
        for first, last, null_count in [(2, 2, 1), (5, 899, 2), (901, 901, 0)]
    ]
