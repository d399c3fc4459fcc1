"""Shared test data builders and assertion helpers."""

import io
import uuid
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourcast.sources.inputs import SCHEMAS, InputTables

FACTS_SCHEMA = "series_id STRING, ts TIMESTAMP_NTZ, fact DOUBLE"
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

parse_ts = datetime.fromisoformat


def create_arrow_table(schema, data):
    """Build an Arrow table, padding short rows with nulls.

    `schema` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )


def create_df(spark, schema, data):
    return spark.createDataFrame(
        create_arrow_table(schema, data), SCHEMAS.get(schema, schema)
    )


def write_inputs(spark, input_dir, **tables):
    """Write every input table as Parquet. Tables not provided are written empty."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            f"{input_dir}/{name}.parquet",
        )
    return InputTables(spark, str(input_dir))


def make_hourly_rows(series_id, start, values):
    """Return one hourly row per value, beginning at `start`. A None value skips that hour."""
    start_ts = parse_ts(start)
    return [
        (series_id, start_ts + i * HOUR, float(v))
        for i, v in enumerate(values)
        if v is not None
    ]


def rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = list(zip(*(column.to_pylist() for column in table.columns)))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def to_sorted_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def get_job_failures(store, *columns):
    return rows(store.job_status.read().where("status = 'failed'"), *columns)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def temporary_conf(spark, settings):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_weekend_rows(start, days):
    dates = ((parse_ts(start) + i * DAY).date() for i in range(days))
    return [(day,) for day in dates if day.weekday() >= 5]


def generate_business_volumes(start, days, level=100.0, seed=0):
    """Generate hourly volumes with a daily peak, lower weekend traffic, noise and rare spikes."""
    rng = np.random.default_rng(seed)
    hours = np.arange(days * 24)
    is_weekend = (hours // 24 + parse_ts(start).weekday()) % 7 >= 5
    baseline = (
        level * (1.2 - np.cos(2 * np.pi * hours / 24)) * np.where(is_weekend, 0.3, 1.0)
    )
    spikes = np.where(rng.random(len(hours)) < 0.004, 8.0, 1.0)
    return np.rint(baseline * spikes * rng.lognormal(0, 0.05, len(hours))).tolist()


def embedded_database_url(spark):
    """Return the JDBC URL of a new in-memory Derby database in Spark's JVM, with logging off."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df, sql, data_dir, min_rows=1):
    """Assert that `df` has the same columns, types and rows as the DuckDB result of `sql`.

    Row order is ignored, and doubles are compared with a tolerance of 1e-9.
    """
    connection = connect_duckdb(data_dir)
    actual, expected = df.toArrow(), connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected) >= min_rows
    approx_columns = [
        f.name
        for f in actual.schema
        if pa.types.is_list(f.type) or f.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in approx_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if name in approx_columns:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            actual_col = actual_col.fill_null(0).to_numpy()
            expected_col = expected_col.fill_null(0).to_numpy()
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-9, 1e-9, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def to_excel_serial(ts):
    """Convert a datetime to an Excel serial date."""
    return (ts - datetime(1899, 12, 30)) / DAY


def build_workbook(data, inline=False, options=""):
    """Return the bytes of an .xlsx workbook whose first sheet contains `data`.

    In the archive, that sheet is stored after a second sheet of unrelated rows.
    Each cell is a number, a string, None to omit the cell, or a (type, content) pair.
    """
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, str) and inline:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        if isinstance(value, str):
            runs = (f"<r><t>{escape(part)}</t></r>" for part in (value[:4], value[4:]))
            shared_strings.append(f"<si>{''.join(runs)}</si>")
            value = ("s", len(shared_strings) - 1)
        cell_type, content = value if isinstance(value, tuple) else ("n", value)
        return f'<c r="{cell_ref}" t="{cell_type}"><v>{content}</v></c>'

    def render_sheet(sheet_rows):
        body = ""
        for row_number, row in enumerate(sheet_rows, start=1):
            cells = (
                render_cell(f"{c}{row_number}", v)
                for c, v in zip("ABC", row)
                if v is not None
            )
            body += f'<row r="{row_number}">{"".join(cells)}</row>'
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    members = {
        "xl/worksheets/sheet1.xml": render_sheet([("old", "draft"), (45000, 1)]),
        "xl/worksheets/sheet2.xml": render_sheet(data),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr {options}/>
            <sheets><sheet name="Hours" r:id="b"/><sheet name="Draft" r:id="a"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_RELS_NS}">
            <Relationship Id="a" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
