"""Tests for stored tables: merges, interrupted writes and concurrent writers."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourcast.functions.clock import Period
from hourcast.session import run_concurrently
from hourcast.sources.files import Folder
from hourcast.sources.table import Table, WriteConflictError
from tests.support import FACTS_SCHEMA, parse_ts, create_df, rows

FIRST = parse_ts("2024-01-31 23:00")
SECOND = parse_ts("2024-02-01 00:00")
THIRD = parse_ts("2024-02-02 00:00")
STORED_ROWS = [("a", FIRST, 1.0, 10.0), ("a", SECOND, 2.0, 20.0)]


@pytest.fixture
def table(spark, store):
    store.hourly_series.overwrite(create_df(spark, "hourly_series", STORED_ROWS))
    return store.hourly_series


@pytest.fixture
def updates(spark):
    return create_df(spark, FACTS_SCHEMA, [("a", SECOND, None), ("a", THIRD, 3.0)])


def test_unwritten_table_is_empty(store):
    assert store.hourly_series.read().columns == ["series_id", "ts", "fact", "predict"]
    assert rows(store.hourly_series.read()) == []


def test_update_and_upsert_keep_other_columns(table, updates):
    updated_rows = [STORED_ROWS[0], ("a", SECOND, None, 20.0)]
    table.merge(updates, insert=False)
    assert rows(table.read()) == updated_rows
    table.merge(updates)
    assert rows(table.read()) == [*updated_rows, ("a", THIRD, 3.0, None)]


def test_preview_reports_changes_without_writing(table, updates):
    assert rows(table.preview(updates)) == [
        ("a", SECOND, "update", 2.0, None),
        ("a", THIRD, "insert", None, 3.0),
    ]
    assert rows(table.preview(updates, insert=False), "action") == [("update",)]
    assert rows(table.preview(table.read())) == []
    assert rows(table.read()) == STORED_ROWS


def test_merge_rewrites_only_affected_partitions_and_preserves_snapshots(
    table, updates
):
    snapshot_df = table.read()
    table.merge(updates)
    assert [path.rsplit("=")[-1] for path in table.superseded()] == ["2024-02-01"]
    assert [path.rsplit("/")[-1] for path in table.old_pointers()] == ["000000001.json"]
    assert rows(snapshot_df) == STORED_ROWS


def test_read_period_prunes_partitions(table):
    period_df = table.read_period(Period(parse_ts("2024-01-31 12:00"), SECOND))
    assert all("part=2024-01-31" in path for path in period_df.inputFiles())
    assert rows(period_df) == STORED_ROWS[:1]


def test_small_table_is_partitioned_by_day(table, updates):
    table.merge_period(updates, Period(SECOND, parse_ts("2024-02-03")))
    assert table.partitions() == ["2024-01-31", "2024-02-01", "2024-02-02"]
    assert rows(table.read_period(Period(THIRD)), "fact") == [(3.0,)]


def test_finds_latest_pointer_without_full_listing(table, updates, monkeypatch):
    pointers_dir = Path(table.path, "_pointers")
    content = next(pointers_dir.rglob("*.json")).read_text()
    for version in map("{:09d}".format, range(2, 20_000)):
        folder = pointers_dir / version[:5] / version[5:7]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{version}.json").write_text(content)
    # An interrupted commit can leave the next directory without a pointer file.
    (pointers_dir / "00002" / "00").mkdir(parents=True)

    def spy_matching(folder, pattern):
        listings.append(original_matching(folder, pattern))
        return listings[-1]

    listings, original_matching = [], Folder._matching
    monkeypatch.setattr(Folder, "_matching", spy_matching)
    assert rows(table.read()) == STORED_ROWS
    assert sum(map(len, listings)) <= 210
    table.merge(updates)
    assert (
        len(rows(table.read())) == 3
        and (pointers_dir / "00002/00/000020000.json").exists()
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "fact", F.expr("IF(fact = 2, raise_error('lost'), 0)")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(failing_df)
    assert rows(table.read()) == STORED_ROWS


def test_interruption_before_commit_leaves_table_unchanged(table, updates, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Folder, "create_text", interrupt)
        table.merge(updates)
    assert rows(table.read()) == STORED_ROWS
    table.merge(updates)
    assert len(rows(table.read())) == 3


def test_merge_rejects_rows_outside_specified_partitions(table, updates):
    with pytest.raises(ValueError, match="2024-02-01"):
        table.merge(updates, partitions=["2024-02-02"])
    assert rows(table.read()) == STORED_ROWS


def test_concurrent_writes_to_different_partitions_succeed(spark, table):
    daily_dfs = [
        create_df(spark, FACTS_SCHEMA, [("a", parse_ts(f"2024-03-0{day}"), 1.0)])
        for day in range(1, 5)
    ]
    run_concurrently(spark, *(partial(table.merge, df) for df in daily_dfs))
    assert len(rows(table.read())) == len(STORED_ROWS) + len(daily_dfs)


def test_conflicting_write_fails_and_preserves_concurrent_commit(
    spark, table, monkeypatch
):
    original_commit = Table._commit

    def commit_after_concurrent_write(*args):
        monkeypatch.undo()
        table.merge(create_df(spark, FACTS_SCHEMA, [("fast", SECOND, 1.0)]))
        original_commit(*args)

    monkeypatch.setattr(Table, "_commit", commit_after_concurrent_write)
    with pytest.raises(WriteConflictError):
        table.merge(create_df(spark, FACTS_SCHEMA, [("slow", SECOND, 1.0)]))
    assert rows(table.read(), "series_id") == [("a",), ("a",), ("fast",)]
