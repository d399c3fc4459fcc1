"""Queries that aggregate raw operations and metric samples into hourly facts."""

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hourcast.functions.clock import Period
from hourcast.operators import estimates
from hourcast.operators.operations import deduplicate_operations, local_time
from hourcast.operators.volumes import fill_empty_hours, sum_metric_samples
from hourcast.plans import facts
from hourcast.plans.ingestion import template_facts
from hourcast.queries.snapshot import AS_OF, Snapshot
from hourcast.session import run_concurrently
from hourcast.sources.templates import read_templates

# Retention period for raw records in the source systems.
RAW_RETENTION = timedelta(days=9)

EXAMPLE_TEMPLATES = f"file://{Path(__file__).resolve().with_name('templates')}"


def refresh_facts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recompute each process's last 24 complete hours and return that window's stored rows."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    _, measurement = run_concurrently(
        spark,
        lambda: store.hourly_series.overwrite(snapshot.series()),
        lambda: facts.measure_window(snapshot, store, as_of),
    )
    return facts.store_measurement(store, measurement).drop("refreshed")


def refresh_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the hourly refresh and return each process's status and failure reason, if any."""
    snapshot = Snapshot(spark, data_dir, as_of)
    store = snapshot.new_store()
    facts.refresh_facts(snapshot, store, as_of)
    return store.job_status.read().selectExpr(
        "subject AS series_id", "status", "detail"
    )


def extract_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated qualifying operations per process, with source and local timestamps."""
    snapshot = Snapshot(spark, data_dir)
    operations = deduplicate_operations(
        snapshot.table("operations"), snapshot.operation_context()
    )
    return operations.withColumn("local_ts", local_time()).drop("offset_hours")


def audit_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each process's raw rows by outcome: counted, duplicate or rejection reason."""
    snapshot = Snapshot(spark, data_dir)
    return facts.audit_operations(snapshot, snapshot.new_store())


def backfill_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gap-filled hourly counts from all raw operations into a table partitioned by day."""
    snapshot = Snapshot(spark, data_dir)
    return facts.backfill_counts(snapshot, snapshot.new_store())


def backfill_metric_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly sums and sample counts for every process in `sum` mode."""
    snapshot = Snapshot(spark, data_dir)
    return fill_empty_hours(
        sum_metric_samples(snapshot.table("metric_samples"), snapshot.config())
    )


def templated_query_facts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute year-to-date hourly facts for the three processes in the example SQL templates."""
    snapshot = Snapshot(spark, data_dir, as_of)
    templates = read_templates(spark, EXAMPLE_TEMPLATES)
    period = Period(snapshot.year_start, snapshot.today)
    return template_facts(snapshot.new_store(), templates, snapshot.sources(), period)


def update_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing rows with recomputed sums and return the full hourly table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.store_with_history()
    facts.update_summed_facts(snapshot, store)
    return store.hourly_series.read()


def dry_run_fact_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview the fact changes from recomputing every complete day, without writing them."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return facts.preview_fact_changes(
        snapshot, snapshot.series(), Period(end=snapshot.today)
    )


def catch_up_missing_facts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill missing facts within the raw data retention period."""
    snapshot = Snapshot(spark, data_dir, as_of)
    period = Period(snapshot.today - RAW_RETENTION, snapshot.today)
    return facts.catch_up_facts(snapshot, snapshot.store_with_history(), period)


def approx_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly counts with sketches to avoid shuffling raw operations."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.approximate_counts(
        snapshot.table("operations"), snapshot.operation_context()
    )


def approx_metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of raw samples, for setting outlier thresholds before aggregation."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.profile_samples(
        snapshot.table("metric_samples"), snapshot.calendar()
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays per process, including operations missed by the hourly refresh."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.summarize_arrival_delays(
        snapshot.table("operations"), snapshot.config()
    )
