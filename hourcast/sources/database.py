"""JDBC helpers for reading records from and writing facts to a relational database.

Timestamps are transferred as strings. Otherwise JDBC would convert them using the time zone of
whichever JVM handles them.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from hourcast.functions.clock import from_epoch_seconds
from hourcast.session import materialize

_STANDARD_TYPES = {
    "string": "VARCHAR(400)",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

# SQLSTATE codes for a missing table or schema. Oracle has no dedicated SQLSTATE, so its entry
# includes the vendor error code.
_TABLE_NOT_FOUND_SQLSTATES = {
    "42704",
    "42P01",
    "42S02",
    "42S04",
    "42X05",
    "42Y07",
    "S0002",
    "42000:942",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection and dialect settings. The defaults assume standard SQL.

    `connections` limits how many tasks connect concurrently. `column_types` overrides the
    Spark-to-SQL type mapping, and `timestamp_as_text` is the SQL expression template that formats
    a timestamp as an ISO string.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    column_types: Mapping[str, str] = field(default_factory=dict)
    timestamp_as_text: str = "CAST({} AS VARCHAR(40))"

    def sql_type(self, spark_type: DataType) -> str:
        return {**_STANDARD_TYPES, **self.column_types}[spark_type.simpleString()]

    def options(self, table: str) -> dict[str, str]:
        defaults = {"fetchsize": "10000", "batchsize": "10000"}
        return {**defaults, **self.properties, "url": self.url, "dbtable": table}


def read_records(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Run a two-column query and rename its columns to `(ts, value)` by position.

    The first column may hold timestamps, ISO strings or Unix epoch seconds.
    """
    subquery = f"({query.strip().rstrip(';')}\n) records (moment, measure)"
    df = read_table(spark, database, subquery, split_on="moment")
    raw_ts = F.col("moment")
    is_epoch = isinstance(df.schema["moment"].dataType, NumericType)
    ts = from_epoch_seconds(raw_ts) if is_epoch else raw_ts.cast("timestamp_ntz")
    return df.select(ts.alias("ts"), F.col("measure").alias("value"))


def read_dates(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read distinct dates from a single-column table, materialized to avoid repeated reads."""
    df = read_table(spark, database, f"(SELECT * FROM {table}) dates (listed)")
    return materialize(df.select(F.col("listed").cast("date")).dropna().distinct())


def read_table(
    spark: SparkSession, database: Database, table: str, split_on: str | None = None
) -> DataFrame:
    """Read a table with lowercase column names and no time zone conversion.

    The read is partitioned on `split_on`, a timestamp, date, numeric or ISO string column. It
    defaults to the first timestamp column, or else the first numeric or date column. The outer
    ranges are unbounded and one includes nulls, so every row is read exactly once.
    """

    def read_columns(columns: Sequence[str], **partition_options: object) -> DataFrame:
        subquery = f"(SELECT {', '.join(columns)} FROM {table}) selected"
        predicates = partition_options.pop("predicates", None)
        reader = spark.read.options(**database.options(subquery), **partition_options)
        return reader.jdbc(database.url, subquery, predicates=predicates)

    types = {
        column.name.lower(): column.dataType for column in read_columns(["*"]).schema
    }
    ts_cols = [
        name
        for name, dtype in types.items()
        if dtype.typeName().startswith("timestamp")
    ]
    columns = [
        (
            f"{database.timestamp_as_text.format(name)} AS {name}"
            if name in ts_cols
            else name
        )
        for name in types
    ]
    numeric_or_date_cols = (
        name
        for name, dtype in types.items()
        if isinstance(dtype, NumericType | DateType)
    )
    split_on, partition_options = (
        split_on or next(iter([*ts_cols, *numeric_or_date_cols]), None),
        {},
    )
    if split_on:
        bounds = read_columns([f"MIN({split_on}) AS lo", f"MAX({split_on}) AS hi"])
        bound_type = "long" if isinstance(types[split_on], NumericType) else "string"
        low, high = bounds.select(
            *(F.col(c).try_cast(bound_type) for c in bounds.columns)
        ).first()
        columns.append(f"{split_on} AS split_key")
        if None not in (low, high):
            partition_options = _build_partition_options(
                types[split_on], low, high, database.connections
            )
    return read_columns(columns, **partition_options).select(
        *(
            (F.col(c).cast(TimestampNTZType()) if c in ts_cols else F.col(c)).alias(c)
            for c in types
        )
    )


def merge_into(
    df: DataFrame,
    database: Database,
    table: str,
    key: Sequence[str],
    insert: bool = True,
) -> None:
    """Upsert `df` into `table` by key with a single MERGE, creating the table if needed.

    Tasks write to a per-run landing table. Task retries can write duplicates, so rows are
    deduplicated into a second staging table, which is merged into the target atomically.
    If `insert` is False, only existing rows are updated.
    """
    types = {column.name: database.sql_type(column.dataType) for column in df.schema}
    ts_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    # Spark binds null strings as CLOBs, which some databases reject for VARCHAR columns.
    null_sentinel = uuid.uuid4().hex
    landing_df = df.withColumns(
        {name: F.col(name).cast("string") for name in ts_cols}
    ).fillna(null_sentinel)
    landing_types = {
        column.name: database.sql_type(column.dataType) for column in landing_df.schema
    }
    select_list = ", ".join(
        (
            f"CAST(NULLIF({name}, '{null_sentinel}') AS {types[name]})"
            if dtype == "string"
            else name
        )
        for name, dtype in landing_df.dtypes
    )
    is_new_table = not table_exists(df.sparkSession, database, table)

    with (
        _open_statement(df.sparkSession, database) as statement,
        _staging_table(statement, landing_types) as landing_table,
        _staging_table(statement, types, key) as deduped_table,
    ):
        writer = landing_df.write.format("jdbc").options(
            **database.options(landing_table)
        )
        writer.option("numPartitions", database.connections).mode("append").save()
        statement.execute(
            f"INSERT INTO {deduped_table} SELECT DISTINCT {select_list} FROM {landing_table}"
        )
        if is_new_table:
            statement.execute(_build_create_table_sql(table, types, key))
        statement.execute(
            _build_merge_sql(table, deduped_table, list(types), key, insert)
        )


def _build_partition_options(
    dtype: DataType, low: int | str, high: int | str, num_partitions: int
) -> dict[str, object]:
    """Build the options for a partitioned JDBC read.

    Spark partitions timestamp, date and numeric columns natively. ISO strings sort chronologically,
    so they are partitioned with explicit string range predicates.
    """
    if not isinstance(dtype, StringType):
        bounds = {"lowerBound": low, "upperBound": high}
        return {
            "partitionColumn": "split_key",
            "numPartitions": num_partitions,
            **bounds,
        }
    min_ts, max_ts = (datetime.fromisoformat(text.strip()) for text in (low, high))
    separator = "T" if "T" in low else " "
    stride = (max_ts - min_ts) / num_partitions
    boundaries = sorted(
        {(min_ts + i * stride).isoformat(separator) for i in range(1, num_partitions)}
    )
    if not boundaries:
        return {}
    inner_predicates = [
        f"split_key >= '{start}' AND split_key < '{end}'"
        for start, end in pairwise(boundaries)
    ]
    outer_predicates = [
        f"split_key < '{boundaries[0]}' OR split_key IS NULL",
        f"split_key >= '{boundaries[-1]}'",
    ]
    return {"predicates": inner_predicates + outer_predicates}


def _build_merge_sql(
    table: str,
    source_table: str,
    columns: Sequence[str],
    key: Sequence[str],
    insert: bool,
) -> str:
    merge_condition = " AND ".join(f"t.{name} = s.{name}" for name in key)
    assignments = ", ".join(f"{name} = s.{name}" for name in columns if name not in key)
    values = ", ".join(f"s.{name}" for name in columns)
    clauses = [
        f"MERGE INTO {table} t USING {source_table} s ON ({merge_condition})",
        f"WHEN MATCHED THEN UPDATE SET {assignments}",
    ]
    if insert:
        clauses.append(
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})"
        )
    return " ".join(clauses)


def _build_create_table_sql(
    table: str, types: Mapping[str, str], key: Sequence[str]
) -> str:
    definitions = [
        f"{name} {sql_type}{' NOT NULL' if name in key else ''}"
        for name, sql_type in types.items()
    ]
    if key:
        definitions.append(f"PRIMARY KEY ({', '.join(key)})")
    return f"CREATE TABLE {table} ({', '.join(definitions)})"


def table_exists(spark: SparkSession, database: Database, table: str) -> bool:
    """Return whether `table` exists. Unrelated errors, such as a lost connection, are re-raised."""
    with _open_statement(spark, database) as statement:
        try:
            statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
        except Py4JJavaError as error:
            sql_state = error.java_exception.getSQLState()
            error_code = error.java_exception.getErrorCode()
            if _TABLE_NOT_FOUND_SQLSTATES.isdisjoint(
                [sql_state, f"{sql_state}:{error_code}"]
            ):
                raise
            return False
    return True


@contextmanager
def _open_statement(spark: SparkSession, database: Database) -> Iterator:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield connection.createStatement()
    finally:
        connection.close()


@contextmanager
def _staging_table(
    statement, types: Mapping[str, str], key: Sequence[str] = ()
) -> Iterator[str]:
    name = f"staging_{uuid.uuid4().hex[:20]}"
    statement.execute(_build_create_table_sql(name, types, key))
    try:
        yield name
    finally:
        statement.execute(f"DROP TABLE {name}")
