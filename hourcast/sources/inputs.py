"""The input tables and their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.operations import OperationContext
from hourcast.settings import CountingRule
from hourcast.sources.database import Database, read_dates
from hourcast.sources.files import Folder
from hourcast.sources.templates import INPUT_TABLES, Source, QueryTemplate
from hourcast.sources.workbooks import read_calendar

SCHEMAS = {
    "operations": """event_id BIGINT, series_id STRING, ts TIMESTAMP_NTZ, parent_id BIGINT,
        code INT, kind_id STRING, loaded_at TIMESTAMP_NTZ""",
    "operation_parents": "parent_id BIGINT, group_id BIGINT",
    "operation_groups": "group_id BIGINT, category INT",
    "metric_samples": "item_id BIGINT, epoch_s BIGINT, sample_value BIGINT",
    "source_config": """series_id STRING, offset_hours INT, agg_mode STRING, item_id BIGINT,
        excluded_kinds ARRAY<STRING>""",
    "hourly_series": "series_id STRING, ts TIMESTAMP_NTZ, fact DOUBLE, predict DOUBLE",
    "nonworking_days": "off_day DATE",
    "incidents": """ticket_id STRING, service STRING, started_at TIMESTAMP_NTZ,
        ended_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ""",
    "service_processes": "service STRING, series_id STRING",
    "model_trials": """model_name STRING, series_id STRING,
        date_start_train TIMESTAMP_NTZ, date_end_train TIMESTAMP_NTZ,
        date_start_test TIMESTAMP_NTZ, date_end_test TIMESTAMP_NTZ,
        tree_depth INT, iterations INT,
        rmse_train DOUBLE, mae_train DOUBLE, mape_train DOUBLE, r2_train DOUBLE,
        rmse_test DOUBLE, mae_test DOUBLE, mape_test DOUBLE, r2_test DOUBLE, fit_seconds INT""",
    "workbooks": "file_name STRING, series_id STRING, modified_at TIMESTAMP_NTZ, payload BINARY",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING",
}

RULE_OVERRIDES_SCHEMA = "series_id STRING, codes ARRAY<INT>, category INT"


@dataclass(frozen=True)
class InputTables:
    """Input tables stored in one folder, each as a `<name>.parquet` file or directory.

    `own_rules` overrides the codes or category in `counting` for individual processes. `templates`
    define additional processes as SQL queries over these tables or one of the named `databases`.
    `calendar_path` points to an external calendar: a file supported by `read_calendar` or, if
    `calendar_database` is set, a single-column table in that database.
    """

    spark: SparkSession
    folder: str
    _: KW_ONLY
    counting: CountingRule = CountingRule()
    own_rules: DataFrame | None = None
    templates: Sequence[QueryTemplate] = ()
    databases: Mapping[str, Database] = field(default_factory=dict)
    calendar_path: str | None = None
    calendar_database: Database | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def series(self) -> DataFrame:
        return self.table("hourly_series")

    def config(self) -> DataFrame:
        return self.table("source_config")

    def calendar(self) -> DataFrame:
        if self.calendar_database:
            table_name = self.calendar_path or "nonworking_days"
            return read_dates(self.spark, self.calendar_database, table_name).toDF(
                "off_day"
            )
        if self.calendar_path:
            return read_calendar(self.spark, self.calendar_path)
        return self.table("nonworking_days")

    def operation_context(self) -> OperationContext:
        parents = self.table("operation_parents")
        groups = self.table("operation_groups")
        return OperationContext(
            self.config(), parents, groups, self.counting, self.own_rules
        )

    def sources(self) -> dict[str, Source]:
        """Return the sources available to templates: existing input tables and the databases."""
        file_names = Folder(self.spark, self.folder).names()
        tables = {
            name: self.table(name)
            for name in SCHEMAS
            if f"{name}.parquet" in file_names
        }
        return {INPUT_TABLES: tables, **self.databases}


def read_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of Parquet files arriving in `folder`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
