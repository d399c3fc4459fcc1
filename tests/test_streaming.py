"""Tests for the streaming jobs. Each query is stopped and restarted between input files."""

import uuid
from collections import Counter
from contextlib import suppress
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hourcast.operators import lookup, metrics
from hourcast.plans.artifacts import publish_models, publish_profile
from hourcast.settings import OutlierRule
from hourcast.sources.inputs import read_stream
from hourcast.sources.table import Table
from hourcast.streaming import archive, monitoring, volumes
from hourcast.streaming.counting import CountingStream
from hourcast.streaming.incidents import stream_incidents
from hourcast.streaming.rolling import run_with_daily_state_eviction
from tests.support import (
    DAY,
    FACTS_SCHEMA,
    create_arrow_table,
    parse_ts,
    generate_business_volumes,
    temporary_conf,
    create_df,
    make_hourly_rows,
    rows,
    make_weekend_rows,
    write_inputs,
)

VERSION = date(2024, 3, 1)


@pytest.fixture
def follow(spark, tmp_path):
    """Return a factory for functions that write a source file and run a job until it catches up."""

    def make_ingest(table_name, job, *args):
        source_dir = tmp_path / table_name
        source_dir.mkdir()

        def ingest(*records, **kwargs):
            pq.write_table(
                create_arrow_table(table_name, records),
                source_dir / f"{uuid.uuid4().hex}.parquet",
            )
            query = job(
                read_stream(spark, table_name, str(source_dir)), *args, **kwargs
            )
            query.awaitTermination()
            return query

        return ingest

    return make_ingest


@pytest.fixture
def stop_after_next_merge(monkeypatch):
    """Fail a job after it writes a batch but before Spark commits the batch to the checkpoint."""
    original_merge = Table.merge

    def merge_then_fail(*args, **kwargs):
        monkeypatch.undo()
        original_merge(*args, **kwargs)
        raise InterruptedError("stopped")

    monkeypatch.setattr(Table, "merge", merge_then_fail)
    return pytest.raises(StreamingQueryException, match="stopped")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("inputs"),
        source_config=[("a", 3, "count"), ("b", 3, "sum", 7), ("c", None, "sum", 7)],
        operation_parents=[(1, 1), (1, 1)],
        operation_groups=[(1, 3)],
        nonworking_days=make_weekend_rows("2024-01-20", 80),
    )


def make_operation_row(event_id, ts, loaded_at):
    return event_id, "a", parse_ts(ts), 1, 2, "K", parse_ts(loaded_at)


def get_state_row_counts(query):
    return [
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    ]


def test_late_events_update_counts_only_within_lookback(inputs, store, follow):
    ingest = follow(
        "operations", volumes.stream_counts, inputs.operation_context(), store
    )
    # The row dated next year must not finalize hourly windows that are still open.
    ingest(
        make_operation_row(None, "2024-03-01 07:10", "2024-03-01 10:11"),
        make_operation_row(9, "2025-01-01 00:00", "2024-03-01 10:12"),
    )
    ingest(
        make_operation_row(None, "2024-03-01 07:10", "2024-03-02 09:00"),
        make_operation_row(2, "2024-03-01 07:20", "2024-03-02 10:00"),
        make_operation_row(3, "2024-03-01 07:30", "2024-03-02 10:00:01"),
    )
    ingest(make_operation_row(9, "2025-01-01 00:00", "2024-03-20 00:00"))
    assert rows(store.streamed_counts.read(), "ts", "fact") == [
        (parse_ts("2024-03-01 10:00"), 2),
        (parse_ts("2025-01-01 03:00"), 1),
    ]


def test_events_from_lagging_source_are_counted_exactly_once(inputs, store, follow):
    ingest = follow(
        "operations", volumes.stream_counts, inputs.operation_context(), store
    )
    first_event = make_operation_row(1, "2024-03-01 07:10", "2024-03-01 10:11")
    ingest(first_event, make_operation_row(2, "2024-03-02 10:10", "2024-03-02 13:11"))
    ingest(make_operation_row(3, "2024-04-01 07:10", "2024-04-01 10:11"))
    ingest(first_event, make_operation_row(4, "2024-03-01 07:20", "2024-03-02 09:59"))
    assert [fact for _, _, fact in rows(store.streamed_counts.read())] == [2, 1, 1]


def test_batch_scans_source_once_and_looks_up_only_its_own_keys(
    inputs, store, follow, plans
):
    ingest = follow(
        "operations", volumes.stream_counts, inputs.operation_context(), store
    )
    events = [
        make_operation_row(i, "2024-03-01 07:10", "2024-03-01 10:11")
        for i in range(5002)
    ]
    ingest(*events[:5000])
    plans.clear()
    query = ingest(*events[-3:])
    assert rows(store.streamed_counts.read(), "fact") == [(5002,)]

    plan = query._jsq.explainInternal(False).split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and plan.count("BroadcastHashJoin") == 2
    assert not any(
        "event_id" in write_plan for write_plan in plans if "FileScan" in write_plan
    )
    count_state, dedup_state = query.lastProgress["stateOperators"]
    assert (count_state["numRowsUpdated"], dedup_state["numRowsUpdated"]) == (1, 2)
    for state_metrics in (count_state["customMetrics"], dedup_state["customMetrics"]):
        assert 0 < state_metrics["rocksdbGetCount"] < 10
        assert state_metrics["rocksdbTotalBytesReadThroughIterator"] == 0


@pytest.mark.parametrize("job", [volumes.stream_facts, volumes.stream_counts])
def test_uses_rocksdb_state_store_regardless_of_session_conf(
    spark, inputs, store, follow, job
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    ingest = follow("operations", job, inputs.operation_context(), store)
    with temporary_conf(spark, {provider_key: spark.conf.get(provider_key)}):
        spark.conf.unset(provider_key)
        query = ingest(make_operation_row(1, "2024-03-01 07:10", "2024-03-01 10:11"))
        assert spark.conf.get(provider_key, None) is None
    operators = query.lastProgress["stateOperators"]
    assert [
        "rocksdbGetCount" in operator["customMetrics"] for operator in operators
    ] == [True] * 2


def test_old_days_are_evicted_from_state_into_compacted_archive(
    inputs, store, follow, monkeypatch
):
    def make_events(day, *ids):
        return [
            make_operation_row(i, f"2024-03-{day:02} 07:10", f"2024-03-{day:02} 10:11")
            for i in ids
        ]

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        file_counts.append(
            len(df.inputFiles()) if table is store.retired_fact_keys else 0
        )
        return df

    file_counts = []
    original_read = Table.read
    distinct_events = set()
    monkeypatch.setattr(Table, "read", spy_read)
    monkeypatch.setattr(archive, "MAX_RUNS", 3)
    ingest = follow(
        "operations", volumes.stream_facts, inputs.operation_context(), store
    )
    for day in range(1, 11):
        # A lagging source keeps sending late events for the first day, including duplicates.
        events = make_events(day, None, 0, 1) + make_events(
            1, None, day, day + 1, day + 1
        )
        query = ingest(*events, retire_before=date(2024, 3, day - day % 3 or 1))
        distinct_events.update(events)
        # State holds at most three active days plus the late keys since the last eviction.
        assert get_state_row_counts(query)[1] <= 3 * 3 + 5
    assert max(file_counts) == 3 and len(store.retired_fact_keys.partitions()) <= 7 + 3
    expected = Counter(ts.day for _, _, ts, *_ in distinct_events)
    assert (
        dict(rows(store.hourly_series.read().selectExpr("day(ts)", "fact"))) == expected
    )


def test_batch_interrupted_before_eviction_is_counted_once(
    inputs, store, follow, request
):
    ingest = follow(
        "operations", volumes.stream_counts, inputs.operation_context(), store
    )
    events = [
        make_operation_row(i, "2024-03-01 07:10", "2024-03-01 10:11") for i in range(3)
    ]
    ingest(events[0], make_operation_row(0, "1969-12-01 00:00", "1969-12-01 00:00"))
    with request.getfixturevalue("stop_after_next_merge"):
        ingest(*events[:2], retire_before=date(2024, 1, 1))
    assert get_state_row_counts(ingest(*events, retire_before=date(2024, 3, 2))) == [
        3,
        3,
    ]
    assert rows(store.streamed_counts.read(), "fact") == [(1,), (3,)]


def test_lookups_can_exceed_broadcast_threshold_between_runs(
    spark, inputs, store, follow, stop_after_next_merge
):
    ingest = follow(
        "operations", volumes.stream_counts, inputs.operation_context(), store
    )
    events = [
        make_operation_row(i, "2024-03-01 07:10", "2024-03-01 10:11") for i in range(4)
    ]
    with stop_after_next_merge:
        ingest(events[0])
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ingest(*events[:2])
        assert rows(store.streamed_counts.read(), "fact") == [(2,)]
        ingest(*events[:3], retire_before=date(2024, 3, 2))
    ingest(*events)
    assert rows(store.streamed_counts.read(), "fact") == [(4,)]


def test_batch_defers_only_keys_that_need_parent_lookup(
    inputs, store, follow, monkeypatch
):
    def spy_apply(stream, batch_df, batch_id):
        deferred_rows.extend(
            batch_df.filter("unjudged IS NOT NULL").select("unjudged.*").collect()
        )
        original_apply(stream, batch_df, batch_id)

    deferred_rows = []
    original_apply = CountingStream._apply
    monkeypatch.setattr(CountingStream, "_apply", spy_apply)
    monkeypatch.setattr(
        lookup, "fits_broadcast", lambda df, _: "parent_id" not in df.columns
    )
    ts = parse_ts("2024-03-01 07:10")
    on_time = parse_ts("2024-03-01 10:11")
    late = parse_ts("2024-03-05")
    follow("operations", volumes.stream_counts, inputs.operation_context(), store)(
        (1, "a", ts, 1, 2, "K", on_time),
        (2, "a", ts, 404, 2, "K", on_time),
        (3, "a", ts, 1, 2, "K", late),
        (4, "a", ts, 1, 2, None, on_time),
        (5, "b", ts, 1, 2, "K", on_time),
    )
    assert (
        sorted(row.event_id for row in deferred_rows) == [1, 2]
        and "kind_id" not in deferred_rows[0]
    )
    assert rows(store.streamed_counts.read()) == [
        ("a", parse_ts("2024-03-01 10:00"), 1)
    ]


def test_long_running_stream_does_not_scan_state_after_initial_eviction(
    spark, inputs, store, follow, tmp_path
):
    context = inputs.operation_context()
    source_dir = tmp_path / "operations"
    old, new, newer = (
        make_operation_row(1, day, day)
        for day in ("2024-03-01", "2024-03-05", "2024-03-06")
    )
    follow("operations", volumes.stream_counts, context, store)(old, new)
    operations_df = read_stream(spark, "operations", str(source_dir))
    query = volumes.stream_counts(
        operations_df, context, store, "0 seconds", 24, date(2024, 3, 4)
    )
    try:
        pq.write_table(
            create_arrow_table("operations", [old, new, newer]),
            source_dir / "_unfinished",
        )
        (source_dir / "_unfinished").rename(source_dir / "next.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    (progress,) = (batch for batch in query.recentProgress if batch["numInputRows"])
    custom_metrics = [
        operator["customMetrics"] for operator in progress["stateOperators"]
    ]
    assert [m["rocksdbTotalBytesReadThroughIterator"] for m in custom_metrics] == [0, 0]
    assert rows(store.streamed_counts.read(), "fact") == [(1,)] * 3


def test_daily_eviction_keeps_state_bounded(spark, inputs, store, tmp_path):
    def start_query(retire_before):
        day = retire_before.isoformat()
        events = [make_operation_row(i, day, day) for i in range(50)]
        # A lagging source sends one new key and one duplicate for the first day.
        events += [
            make_operation_row(i, "2024-03-01", "2024-03-01")
            for i in (0, -retire_before.day)
        ]
        source_args = (
            read_stream(spark, "operations", str(source_dir)),
            inputs.operation_context(),
        )
        queries.append(
            volumes.stream_facts(*source_args, store, "0 seconds", 24, retire_before)
        )
        pq.write_table(
            create_arrow_table("operations", events), source_dir / "_unfinished"
        )
        (source_dir / "_unfinished").rename(source_dir / f"{day}.parquet")
        # The first call may return early if its file listing began before the file existed.
        while not any(batch["numInputRows"] for batch in queries[-1].recentProgress):
            queries[-1].processAllAvailable()
        state_sizes.append(get_state_row_counts(queries[-1])[1])
        if len(queries) == 3:
            queries[-1].stop()
        return queries[-1]

    source_dir = tmp_path / "operations"
    queries = []
    state_sizes = []
    source_dir.mkdir()
    run_with_daily_state_eviction(
        start_query, 0, lambda: date(2024, 3, 1 + len(queries)), poll_seconds=0.1
    )
    assert len(state_sizes) == 3 and max(state_sizes) <= 50 + 2
    assert not any(query.isActive for query in queries)
    facts_df = store.hourly_series.read().selectExpr("day(ts)", "fact")
    assert rows(facts_df) == [(1, 53), (2, 50), (3, 50)]


def test_daily_eviction_does_not_restart_failed_stream(
    spark, inputs, store, tmp_path, stop_after_next_merge
):
    def start_query(retire_before):
        source_args = (
            read_stream(spark, "operations", str(source_dir)),
            inputs.operation_context(),
        )
        query = volumes.stream_counts(
            *source_args, store, "0 seconds", 24, retire_before
        )
        with suppress(StreamingQueryException):
            query.awaitTermination()
        return query

    source_dir = tmp_path / "operations"
    days = iter([date(2024, 3, 1), date(2024, 3, 2)])
    source_dir.mkdir()
    events = create_arrow_table(
        "operations", [make_operation_row(1, "2024-03-01", "2024-03-01")]
    )
    pq.write_table(events, source_dir / "first.parquet")
    with stop_after_next_merge:
        run_with_daily_state_eviction(
            start_query, 2, lambda: next(days), poll_seconds=0.1
        )


def test_stream_facts_is_idempotent_on_batch_replay(
    spark, inputs, store, follow, stop_after_next_merge
):
    existing_rows = [
        ("a", parse_ts("2024-03-01 10:00"), 50.0, 8.0),
        ("a", parse_ts("2024-03-01 11:00"), None, 9.0),
    ]
    store.hourly_series.overwrite(create_df(spark, "hourly_series", existing_rows))
    ingest = follow(
        "operations", volumes.stream_facts, inputs.operation_context(), store
    )
    with stop_after_next_merge:
        ingest(make_operation_row(1, "2024-03-01 07:10", "2024-03-01 10:11"))
    ingest(make_operation_row(2, "2024-03-01 09:00", "2024-03-01 12:01"))
    assert rows(store.hourly_series.read(), "ts", "fact", "predict") == [
        (parse_ts("2024-03-01 10:00"), 1, 8),
        (parse_ts("2024-03-01 11:00"), None, 9),
        (parse_ts("2024-03-01 12:00"), 1, None),
    ]


def test_sums_include_late_samples_and_skip_replayed_batch(
    inputs, store, follow, stop_after_next_merge
):
    ingest = follow("metric_samples", volumes.stream_sums, inputs.config(), store)
    with stop_after_next_merge:
        ingest((7, 10, 5), (7, 365 * 86400, None), (8, 10, 1))
    ingest((7, 10, 5))
    assert rows(store.streamed_sums.read().drop("batch_id")) == [
        ("b", parse_ts("1970-01-01 03:00"), 10, 2),
        ("b", parse_ts("1971-01-01 03:00"), 0, 1),
        ("c", parse_ts("1970-01-01"), 10, 2),
        ("c", parse_ts("1971-01-01"), 0, 1),
    ]


def test_incidents_keep_only_latest_version(spark, store, follow):
    mapping = [
        ("mail", "a"),
        ("mail", "a"),
        ("mail", "b"),
        ("disk", "c"),
        ("disk", None),
    ]
    dependencies_df = create_df(spark, "service_processes", mapping)
    ingest = follow(
        "incidents", stream_incidents, dependencies_df, store, parse_ts("2024-01-01")
    )

    def ingest_and_read(updated_at, *versions):
        ingest(
            *(
                (ticket_id, service, parse_ts(start), None, parse_ts(updated_at))
                for ticket_id, service, start in versions
            )
        )
        return rows(store.process_incidents.read(), "ticket_id", "series_id")

    original = [("t1", "mail", "2024-02-01"), ("t2", "disk", "2024-02-01")]
    updated = [("t1", "disk", "2024-02-01"), ("t2", "disk", "2023-12-01")]
    assert ingest_and_read("2024-02-02", *original) == [
        ("t1", "a"),
        ("t1", "b"),
        ("t2", "c"),
    ]
    assert ingest_and_read("2024-02-03", *updated) == [("t1", "c")]
    assert ingest_and_read("2024-02-02", *original) == [("t1", "c")]


def test_each_incoming_fact_is_classified_once(spark, store, follow, plans):
    rule = OutlierRule(("hour",))
    history = [("a", parse_ts("2024-02-01") + day * DAY, 4.0 + day) for day in range(3)]
    new_rows = [
        ("a", parse_ts("2024-03-01") + i * DAY, v)
        for i, v in enumerate([0.0, 7.0, 7.5, None])
    ]
    publish_profile(create_df(spark, FACTS_SCHEMA, history), None, store, VERSION, rule)
    ingest = follow(
        "hourly_series", monitoring.stream_verdicts, None, store, VERSION, rule
    )
    ingest(*new_rows[2:], *history)
    ingest(*new_rows[:3], new_rows[0], ("b", parse_ts("2024-03-01"), 99.0))
    assert "LeftSemi, BuildRight" in plans[-1]
    assert rows(store.verdicts.read(), "fact", "verdict", "fact_clean") == [
        (0, "low", 5),
        (7, "normal", 7),
        (7.5, "high", 5),
        (99, "unseen", 99),
    ]


def test_day_is_scored_once_all_hours_arrive(spark, store, follow):
    fact_rows = make_hourly_rows(
        "a", "2023-01-01", generate_business_volumes("2023-01-01", 40)
    )
    hourly_rows = [(*row, row[2] + 3) for row in fact_rows]
    shuffled_rows = [
        hourly_rows[i]
        for i in np.random.default_rng(0).permutation(range(1, len(hourly_rows)))
    ]
    ingest = follow("hourly_series", monitoring.stream_daily_scores, store)
    ingest(*shuffled_rows[:500], fact_rows[0])
    ingest(*shuffled_rows[500:])
    assert store.daily_scores.read().count() == 39
    # Redelivering the second day must not duplicate its score.
    assert get_state_row_counts(ingest(hourly_rows[0], *hourly_rows[24:48])) == [0]

    scores_df = store.daily_scores.read()
    forecasts_df = metrics.get_stored_forecasts(
        create_df(spark, "hourly_series", hourly_rows)
    )
    assert rows(scores_df) == rows(
        metrics.with_origin_scores(forecasts_df), *scores_df.columns
    )
