"""Tests for the pipeline from raw records to stored facts."""

from dataclasses import replace
from datetime import date

import pytest
from hourcast.operators.operations import (
    deduplicate_operations,
    filter_qualifying_operations,
)
from hourcast.operators.volumes import count_per_hour, fill_empty_hours
from hourcast.settings import CountingRule
from hourcast.sources.inputs import RULE_OVERRIDES_SCHEMA
from tests.support import (
    FACTS_SCHEMA,
    HOUR,
    parse_ts,
    temporary_conf,
    create_df,
    rows,
    write_inputs,
)

AS_OF = parse_ts("2024-03-08 00:20")


def make_operation(
    ts, event_id=1, series_id="cards", parent_id=10, code=2, kind_id="K"
):
    return event_id, series_id, ts and parse_ts(ts), parent_id, code, kind_id, AS_OF


def sample(ts, value, item_id=7):
    return item_id, int((parse_ts(ts) - parse_ts("1970-01-01")).total_seconds()), value


VALID_OPERATIONS = [
    make_operation("2024-03-06 20:59:59.999"),
    make_operation("2024-03-06 22:10", code=3),
    make_operation("2024-03-06 22:20", kind_id="x"),
    make_operation("2024-03-07 01:05", event_id=None, code=17),
    make_operation("2024-03-07 21:00"),
]
DUPLICATE_OPERATIONS = [
    VALID_OPERATIONS[1],
    make_operation("2024-03-07 01:05", event_id=None),
]
REJECTED_BY_REASON = {
    "not_configured": [
        make_operation(None, series_id="retired"),
        make_operation("2024-03-07", 2, "load"),
    ],
    "no_time": [make_operation(None, code=1)],
    "code": [
        make_operation("2024-03-07", code=170),
        make_operation("2024-03-07", code=None, kind_id=None),
    ],
    "kind": [
        make_operation("2024-03-07", kind_id="X"),
        make_operation("2024-03-07", kind_id=None),
    ],
    "no_parent": [
        make_operation("2024-03-07", parent_id=None),
        make_operation("2024-03-07", parent_id=99),
    ],
    "category": [
        make_operation("2024-03-07", parent_id=11),
        make_operation("2024-03-07", parent_id=12),
    ],
}
HISTORY = [
    ("cards", parse_ts("2024-03-06 23:00"), 50.0, 51.0),
    ("cards", parse_ts("2024-03-07 00:00"), 60.0, 61.0),
    ("cards", parse_ts("2024-03-07 01:00"), 70.0, 71.0),
    ("cards", parse_ts("2024-03-07 02:00"), None, 81.0),
    ("cards", parse_ts("2024-03-07 04:00"), 1.0, None),
    ("load", parse_ts("2024-03-07 05:00"), None, 9.0),
    ("load", parse_ts("2024-03-07 06:00"), 4.0, None),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("inputs"),
        operations=VALID_OPERATIONS
        + DUPLICATE_OPERATIONS
        + [row for group in REJECTED_BY_REASON.values() for row in group],
        operation_parents=[
            (10, 1),
            (10, 1),
            (10, 2),
            (10, 4),
            (11, 2),
            (11, 3),
            (12, None),
        ],
        operation_groups=[(1, 3), (2, 5), (3, None), (4, 3)],
        metric_samples=[
            *[sample("2024-03-07 05:00", 2**40)] * 2,
            sample("2024-03-07 07:59:59", None),
            sample("2024-03-07 05:00", 1, item_id=8),
        ],
        source_config=[
            ("cards", 3, "count", None, ["X", None]),
            ("idle", 0, "count", None, None),
            ("load", None, "sum", 7, None),
            ("no_item", 0, "sum", None, []),
            ("manual", 0, "SUM", 7, None),
        ],
        hourly_series=HISTORY,
    )


@pytest.fixture
def seeded(store, inputs):
    store.hourly_series.overwrite(inputs.series())
    return store


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_only_distinct_qualifying_operations_are_extracted(
    spark, inputs, broadcast_limit
):
    with temporary_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        deduplicated = deduplicate_operations(
            inputs.table("operations"), inputs.operation_context()
        )
        assert rows(deduplicated, "ts", "event_id") == [
            (row[2], row[0]) for row in VALID_OPERATIONS
        ]


def test_missing_hours_between_events_are_zero_filled(spark):
    timestamps = [
        parse_ts("2024-01-01 00:10"),
        parse_ts("2024-01-01 00:50"),
        parse_ts("2024-01-01 03:05"),
        None,
    ]
    events = [("a", ts) for ts in timestamps] + [
        ("b", parse_ts("2023-01-01")),
        ("b", parse_ts("2024-01-01")),
    ]
    hourly_counts = fill_empty_hours(
        count_per_hour(create_df(spark, FACTS_SCHEMA, events))
    )
    assert [fact for _, _, fact in rows(hourly_counts.filter("series_id = 'a'"))] == [
        2,
        0,
        0,
        1,
    ]
    full_year_rows = rows(hourly_counts.filter("series_id = 'b'"), "ts")
    assert full_year_rows == [
        (parse_ts("2023-01-01") + i * HOUR,) for i in range(365 * 24 + 1)
    ]


@pytest.mark.parametrize(
    "common, own, counted_codes",
    [
        (CountingRule((17, 170)), [], [17, 170]),
        (CountingRule(), [("cards", [170], None)], [170]),
        (CountingRule(), [("idle", [170], 5)], [2, 2, 2, 2, 3, 17]),
        (CountingRule((2,)), [("cards", None, 5)], [2, 2, 2, 2, 2]),
    ],
)
def test_per_series_rules_override_default_codes_and_category(
    spark, inputs, common, own, counted_codes
):
    configured_inputs = replace(
        inputs, counting=common, own_rules=create_df(spark, RULE_OVERRIDES_SCHEMA, own)
    )
    qualifying_df = filter_qualifying_operations(
        inputs.table("operations"), configured_inputs.operation_context()
    )
    assert [code for (code,) in rows(qualifying_df.distinct(), "code")] == counted_codes
