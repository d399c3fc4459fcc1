"""The tables shared between jobs, all stored under one root folder."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.sources import layout
from hourcast.sources.table import HourlyTable, Table


class Store:
    """All tables persisted by the jobs. Each table's folder is created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

        def hourly(name: str, schema: str) -> HourlyTable:
            return HourlyTable(spark, f"{root}/{name}", schema)

        def table(name: str, table_layout: layout.TableLayout) -> Table:
            return Table(spark, f"{root}/{name}", *table_layout)

        self.hourly_series = hourly("hourly_series", layout.HOURLY_SERIES_SCHEMA)
        self.hourly_counts = hourly("hourly_counts", layout.HOURLY_COUNTS_SCHEMA)
        self.streamed_counts = hourly("streamed_counts", layout.HOURLY_COUNTS_SCHEMA)
        self.streamed_sums = hourly("streamed_sums", layout.STREAMED_SUMS_SCHEMA)
        self.streamed_forecasts = hourly(
            "streamed_forecasts", layout.STREAMED_FORECASTS_SCHEMA
        )
        self.verdicts = hourly("verdicts", layout.VERDICTS_SCHEMA)
        self.retired_count_keys = table("retired_count_keys", layout.RETIRED_KEYS)
        self.retired_fact_keys = table("retired_fact_keys", layout.RETIRED_KEYS)
        self.daily_scores = table("daily_scores", layout.DAILY_SCORES)

        self.model_trials = table("model_trials", layout.MODEL_TRIALS)
        self.best_trials = table("best_trials", layout.BEST_TRIALS)
        self.holdout_scores = table("holdout_scores", layout.HOLDOUT_SCORES)
        self.full_fit_scores = table("full_fit_scores", layout.FULL_FIT_SCORES)
        self.live_scores = table("live_scores", layout.LIVE_SCORES)

        self.profiles = table("profiles", layout.PROFILES)
        self.models = table("models", layout.MODELS)
        self.raw_models = table("raw_models", layout.RAW_MODELS)
        self.band_models = table("band_models", layout.BAND_MODELS)
        self.training_sets = table("training_sets", layout.TRAINING_SETS)
        self.training_profiles = table("training_profiles", layout.PROFILES)
        self.training_parameters = table(
            "training_parameters", layout.TRAINING_PARAMETERS
        )

        self.tickets = table("tickets", layout.TICKETS)
        self.process_incidents = table("process_incidents", layout.PROCESS_INCIDENTS)

        self.rejected_operations = table(
            "rejected_operations", layout.REJECTED_OPERATIONS
        )
        self.workbook_rows = table("workbook_rows", layout.WORKBOOK_ROWS)
        self.workbook_rejects = table("workbook_rejects", layout.WORKBOOK_REJECTS)
        self.job_status = table("job_status", layout.JOB_STATUS)

    def tables(self) -> dict[str, Table]:
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def report(
        self,
        job: str,
        run_date: date,
        subjects: DataFrame,
        failure_reason: Column,
        subject: str = "series_id",
        note: Column | None = None,
    ) -> None:
        """Record the run status per process or file: `failed` if `failure_reason` is not null.

        The optional `note` supplies the detail for successful rows. Jobs write their status last,
        so it also serves as the run's completion marker.
        """
        status_df = subjects.select(
            F.lit(job).alias("job"),
            F.lit(_format_run_label(run_date)).alias("run"),
            F.col(subject).alias("subject"),
            F.when(failure_reason.isNull(), "ok").otherwise("failed").alias("status"),
            F.coalesce(failure_reason, F.lit(note)).alias("detail"),
        )
        self.job_status.overwrite(status_df, [f"{job}-{_format_run_label(run_date)}"])

    def has_finished(self, job: str, run_date: date) -> bool:
        return f"{job}-{_format_run_label(run_date)}" in self.job_status.partitions()


def model_partition(version: date) -> str:
    """Return the partition name for a model version's trials and scores."""
    return f"{version:%d%m%Y}"


def _format_run_label(run_date: date) -> str:
    """Return an ISO label: date and hour for hourly runs, date only for daily and monthly runs."""
    return (
        run_date.isoformat(timespec="hours")
        if isinstance(run_date, datetime)
        else run_date.isoformat()
    )
