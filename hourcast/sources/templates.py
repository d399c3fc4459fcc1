"""SQL templates for user-defined processes.

A template selects two columns, a timestamp and a value, for the time range given by the `@start`
and `@end` placeholders.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.clock import Period, add_hours, timestamp_literal
from hourcast.sources.database import Database, read_records
from hourcast.sources.files import Folder

CATALOG_FILE = "processes.json"
INPUT_TABLES = "inputs"

type Source = Mapping[str, DataFrame] | Database

_PLACEHOLDER_PATTERN = re.compile(r"'@(start|end)'|@(start|end)\b")


@dataclass(frozen=True)
class QueryTemplate:
    """A process defined by the query in `<folder>/<series_id>.sql`.

    `mode` is `count` or `sum`. `source` names the tables or the database that the query runs on,
    and `offset_hours` is added to that source's timestamps to convert them to local time.
    """

    folder: str
    series_id: str
    mode: str = "count"
    offset_hours: int = 0
    source: str = INPUT_TABLES

    def records(
        self, spark: SparkSession, sources: Mapping[str, Source], period: Period
    ) -> DataFrame:
        """Query the source for a local-time `period` and return `(series_id, ts, value)` rows."""
        if self.source not in sources:
            raise ValueError(f"unknown source: {self.source}")
        source = sources[self.source]
        sql = (
            Folder(spark, self.folder)
            .read_text(f"{self.series_id}.sql")
            .strip()
            .rstrip(";")
        )
        source_period = period.moved(-self.offset_hours, -self.offset_hours)
        if isinstance(source, Database):
            query = _bind_parameters(
                sql, start=f"'{source_period.start}'", end=f"'{source_period.end}'"
            )
            df = read_records(spark, source, query)
        else:
            df = _run_on_tables(spark, sql, source, source_period)
        local_time = add_hours(F.col("ts").cast("timestamp_ntz"), self.offset_hours)
        return df.withColumns({"series_id": F.lit(self.series_id), "ts": local_time})


def read_templates(spark: SparkSession, folder: str) -> list[QueryTemplate]:
    """Load templates from the folder's catalog, which sets each one's mode, offset and source."""
    catalog = json.loads(Folder(spark, folder).read_text(CATALOG_FILE))
    return [
        QueryTemplate(folder, series_id, **settings)
        for series_id, settings in catalog.items()
    ]


def _bind_parameters(sql: str, **bounds: str) -> str:
    return _PLACEHOLDER_PATTERN.sub(lambda match: bounds[match[1] or match[2]], sql)


def _run_on_tables(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], period: Period
) -> DataFrame:
    """Run `sql` as a subquery, so that it cannot execute commands and needs no shared views."""
    query = (
        _bind_parameters(sql, start=":start", end=":end")
        .replace("{", "{{")
        .replace("}", "}}")
    )
    ctes = [f"{name} AS (SELECT * FROM {{{name}}})" for name in tables]
    statement = (
        f"WITH {', '.join([*ctes, 'template AS ('])}\n{query}\n) SELECT * FROM template"
    )
    bounds = {
        "start": timestamp_literal(period.start),
        "end": timestamp_literal(period.end),
    }
    df = spark.sql(statement, args=bounds, **tables)
    if len(df.columns) != 2:
        raise ValueError(f"the query must return 2 columns, not {len(df.columns)}")
    return df.toDF("ts", "value")
