"""Readers for hourly series and calendars in spreadsheets, parsed in parallel by Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hourcast.functions.clock import add_seconds, to_epoch_hours, from_epoch_hours
from hourcast.kernels.xlsx import read_first_two_columns
from hourcast.operators.lookup import MAX_BROADCAST_BYTES, fits_broadcast
from hourcast.session import get_task_count

_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"

_FILE_METADATA_COLUMNS = ("file_name", "series_id", "modified_at")
_MAX_ROW_NO = 2**31 - 1

# A row with a null `row_no` is a file-level error, with the reason in `problem`.
_CELLS_SCHEMA = pa.schema(
    {
        "row_no": pa.int32(),
        "time_days": pa.float64(),
        "time_text": pa.string(),
        "number": pa.float64(),
        "problem": pa.string(),
    }
)


def read_workbooks(
    spark: SparkSession, folder: str, catalog: DataFrame | None = None
) -> DataFrame:
    """Read the data rows of each workbook's first sheet: `ts` from column A, `fact` from column B.

    `catalog` lists the files to read by `file_name`, `series_id` and `modified_at`, plus
    `stored_as` if they are stored under different names. Without a catalog, all files are
    read and `series_id` is the file name without its extension.

    Bad input is reported in `problem` instead of raising an error. This applies to rows without a
    valid timestamp and to unreadable files, each of which yields one row with a null `row_no`.
    Non-numeric facts become null.
    """
    files = _files(spark, folder)
    files_with_metadata = (
        _add_metadata_from_filename(files)
        if catalog is None
        else _add_metadata_from_catalog(files, catalog)
    )
    ts = _parse_cell_timestamp(_TIME_PATTERN)
    failure_reason = (
        F.when(F.col("row_no").isNull(), F.col("problem"))
        .when(F.expr("time_days IS NULL AND time_text IS NULL"), "no time")
        .when(ts.isNull(), "invalid time")
    )
    return _parse_workbooks(files_with_metadata, *_FILE_METADATA_COLUMNS).select(
        *_FILE_METADATA_COLUMNS,
        "row_no",
        ts.alias("ts"),
        F.when(F.abs("number") < float("inf"), F.col("number")).alias("fact"),
        failure_reason.alias("problem"),
    )


def filter_valid_hourly_rows(df: DataFrame) -> DataFrame:
    """Keep workbook rows with a numeric `fact` and a timestamp exactly on the hour."""
    return df.where(
        F.col("fact").isNotNull() & (F.col("ts") == from_epoch_hours(to_epoch_hours()))
    )


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read non-working dates from the first column of a spreadsheet, CSV file or Parquet table."""
    if path.lower().endswith(".xlsx"):
        cells = _parse_workbooks(_files(spark, path), "file_name")
        # Fail on an unreadable calendar rather than treating it as having no holidays.
        read_error = F.raise_error(
            F.concat(F.lit("cannot read the calendar: "), "problem")
        )
        day = F.when(
            F.col("problem").isNull(), _parse_cell_timestamp(_DATE_PATTERN)
        ).otherwise(read_error)
        days = cells.select(day.alias("off_day"))
    elif path.lower().endswith(".csv"):
        days = spark.read.csv(path, schema="off_day STRING", header=True)
    else:
        days = spark.read.parquet(path)
    return days.select(days[0].try_cast("date").alias("off_day")).dropna().distinct()


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.withColumn("file_name", F.substring_index("path", "/", -1))


def _add_metadata_from_filename(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "series_id": F.regexp_replace("file_name", r"\.[^.]*$", ""),
            "modified_at": F.col("modificationTime").cast("timestamp_ntz"),
        }
    )


def _add_metadata_from_catalog(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join files to the catalog while still compressed, to avoid shuffling the parsed rows."""
    stored_as = (
        "stored_as" if "stored_as" in catalog.columns else "file_name AS stored_as"
    )
    metadata_df = catalog.selectExpr(*_FILE_METADATA_COLUMNS, stored_as)
    content_df = files.selectExpr("file_name AS stored_as", "content")
    if fits_broadcast(metadata_df, MAX_BROADCAST_BYTES):
        missing_df = metadata_df.join(
            content_df.select("stored_as"), "stored_as", "left_anti"
        )
        matched_df = content_df.join(F.broadcast(metadata_df), "stored_as")
        return matched_df.unionByName(missing_df, allowMissingColumns=True)
    # Parsing costs far more than file size suggests, so Spark must not coalesce these partitions.
    num_partitions = get_task_count(files.sparkSession)
    metadata_df, content_df = (
        df.repartition(num_partitions, "stored_as") for df in (metadata_df, content_df)
    )
    return metadata_df.join(content_df.hint("merge"), "stored_as", "left")


def _parse_workbooks(files: DataFrame, *metadata_columns: str) -> DataFrame:
    """Parse each file's `content` into rows, copying its `metadata_columns` onto every row."""
    schema = StructType(
        [*files.select(*metadata_columns).schema, *from_arrow_schema(_CELLS_SCHEMA)]
    )
    return files.select(*metadata_columns, "content").mapInArrow(
        _parse_workbook_batches, schema.toNullable()
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            cells = pa.RecordBatch.from_pylist(
                _parse_workbook_rows(content.as_py()), _CELLS_SCHEMA
            )
            columns = metadata.take(np.full(len(cells), index)).columns + cells.columns
            yield pa.RecordBatch.from_arrays(
                columns, metadata.column_names + cells.column_names
            )


def _parse_workbook_rows(content: bytes | None) -> list[dict]:
    if not content:
        return [{"problem": "empty or missing file"}]
    try:
        rows = [_build_typed_row(*row) for row in read_first_two_columns(content)]
    except MemoryError:
        raise
    # Corrupt archives and malformed XML raise many unrelated exception types.
    except Exception as error:
        return [{"problem": f"unreadable file: {type(error).__name__}: {error}"}]
    return [row for row in rows if row["row_no"] > 1] or [{"problem": "no data rows"}]


def _build_typed_row(row_no: int, time, volume) -> dict:
    if row_no > _MAX_ROW_NO:
        raise ValueError(f"impossible row number {row_no}")
    return {
        "row_no": row_no,
        "time_days" if isinstance(time, float) else "time_text": time,
        "number": volume if isinstance(volume, float) else None,
    }


def _parse_cell_timestamp(text_pattern: str) -> Column:
    """Parse a timestamp from an Excel serial date or from text matching `text_pattern`.

    Serial dates (days since 1899-12-30) are rounded to the nearest second. Timestamps outside
    years 1-9999 become null.
    """
    seconds = F.expr(
        "IF(abs(time_days) < 1e7, CAST(rint(time_days * 86400) AS BIGINT), NULL)"
    )
    text = F.col("time_text")
    ts = F.coalesce(
        add_seconds(F.expr("TIMESTAMP_NTZ '1899-12-30'"), seconds),
        F.when(text.rlike(text_pattern), text.try_cast("timestamp_ntz")),
    )
    return F.when(F.year(ts).between(1, 9999), ts)
