import io
from datetime import date
from zipfile import ZipFile

import pytest
from pyspark.errors import PySparkException
from hourcast.sources.workbooks import read_calendar, read_workbooks
from tests.support import (
    parse_ts,
    temporary_conf,
    create_df,
    get_executed_plan,
    rows,
    to_excel_serial,
    build_workbook,
)

HEADER = ("Stunde", "Stück")
CATALOG_SCHEMA = "file_name STRING, series_id STRING, modified_at TIMESTAMP_NTZ"
NOON = parse_ts("2024-01-05 12:00")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


def test_series_id_defaults_to_file_name_without_catalog(spark, folder):
    sheet = [HEADER, (to_excel_serial(NOON) - 1462, 3)]
    (folder / "card payments.xlsx").write_bytes(
        build_workbook(sheet, options='date1904="1"')
    )
    loaded_df = read_workbooks(spark, str(folder))
    assert rows(loaded_df, "series_id", "ts", "fact") == [("card payments", NOON, 3)]


def test_parses_only_cataloged_files_without_shuffle(spark, folder):
    for name in ("listed.xlsx", "other.xlsx"):
        (folder / name).write_bytes(
            build_workbook([HEADER, (to_excel_serial(NOON), 3)])
        )
    catalog_df = create_df(spark, CATALOG_SCHEMA, [("listed.xlsx", "a", NOON)])
    loaded_df = read_workbooks(spark, str(folder), catalog_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(loaded_df)
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = read_workbooks(spark, str(folder), catalog_df)
        assert get_executed_plan(shuffled_df).index("MapInArrow") < get_executed_plan(
            shuffled_df
        ).index("Exchange")
        assert rows(shuffled_df) == rows(loaded_df)
    assert "Exchange" not in get_executed_plan(read_workbooks(spark, str(folder)))
    assert rows(loaded_df) == [("listed.xlsx", "a", NOON, 2, NOON, 3, None)]


def test_invalid_row_number_does_not_affect_other_files(spark, folder):
    valid_bytes = build_workbook([HEADER, (to_excel_serial(NOON), 3)])
    (folder / "sound.xlsx").write_bytes(valid_bytes)
    # Build a synthetic corrupt workbook with an out-of-range row number.
    with ZipFile(io.BytesIO(valid_bytes)) as source_zip, ZipFile(
        folder / "damaged.xlsx", "w"
    ) as corrupt_zip:
        for name in source_zip.namelist():
            corrupt_zip.writestr(
                name, source_zip.read(name).replace(b'r="2"', b'r="9999999999"')
            )
    loaded_df = read_workbooks(spark, str(folder)).selectExpr(
        "series_id", "fact", "problem IS NULL"
    )
    assert rows(loaded_df) == [("damaged", None, False), ("sound", 3, True)]


def test_read_calendar_supports_xlsx_and_csv(spark, folder):
    expected = [(date(2024, 1, 5),), (date(2024, 2, 23),)]
    sheet = [
        ("Off",),
        (to_excel_serial(NOON),),
        ("2024-02-23",),
        ("2024-02-23 00:00:00",),
        ("total",),
    ]
    (folder / "days.xlsx").write_bytes(build_workbook(sheet))
    (folder / "days.csv").write_text("off_day\n2024-01-05\n2024-02-23\n\ntotal\n")
    assert rows(read_calendar(spark, str(folder / "days.xlsx"))) == expected
    assert rows(read_calendar(spark, str(folder / "days.csv"))) == expected

    # Simulate a corrupt file by truncating the workbook.
    (folder / "cut.xlsx").write_bytes(build_workbook(sheet)[:100])
    with pytest.raises(PySparkException, match="cannot read the calendar"):
        read_calendar(spark, str(folder / "cut.xlsx")).collect()
