import datetime as dt

import pytest
from pyspark.errors import PythonException

from tests.xlsx_writer import workbook
from tillgraph.schema import EXPORT_COLUMNS
from tillgraph.sources.workbooks import decode_workbooks, number_text

HEADER = EXPORT_COLUMNS


def files_df(spark, named):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in named], "path string, content binary")


def base_rows():
    # Made-up sales for the test, one per cell kind of interest.
    return [
        ["Store export - note row"],
        HEADER,
        [1, 10, 100, ("date", 42740), True, "Approved", "Acme", "Road", "low", "small", 100.0, 60.0],
        [2, 10, 101, ("date", 42740.5), False, ("inline", "Approved"), ("rich", ["Zeph", "yr"]), None,
         "low", "small", 120.25, ("error",)],
        [],
        [3, 20, 100, "2017-02-01", None, "Cancelled", " Acme ", "Touring", None, None, ("formula", 50), 30.5],
    ]


def test_text_conversion_of_cells(spark):
    data = workbook([("Notes", [["hello"]]), ("Transactions", base_rows())])
    rows = decode_workbooks(files_df(spark, [("a.xlsx", data)])).orderBy("sheet_row").collect()
    assert [r.sheet_row for r in rows] == [3, 4, 6]
    first, second, third = rows
    assert first.transaction_id == "1" and first.transaction_date == "2017-01-05" and first.online_order == "True"
    assert first.list_price == "100" and first.standard_cost == "60"
    assert second.transaction_date == "2017-01-05 12:00:00" and second.brand == "Zephyr"
    assert second.product_line is None and second.standard_cost is None and second.list_price == "120.25"
    assert third.brand == " Acme " and third.online_order is None and third.list_price == "50"


def test_typed_cells_and_1904_dates(spark):
    rows = base_rows()
    rows[2][3] = ("date", 41278)
    data = workbook([("Transactions", rows)], date1904=True)
    got = decode_workbooks(files_df(spark, [("b.xlsx", data)]), typed=True).orderBy("sheet_row").collect()
    assert got[0].transaction_date == dt.datetime(2017, 1, 5)
    assert got[0].transaction_id == 1.0 and got[0].online_order is True
    assert got[1].standard_cost is None


def test_many_workbooks_across_partitions(spark):
    named = [(f"w{i}.xlsx", workbook([("Transactions", base_rows())])) for i in range(6)]
    df = files_df(spark, named).repartition(3)
    assert decode_workbooks(df).count() == 18


def test_missing_sheet_fails_naming_file(spark):
    data = workbook([("Other", base_rows())])
    with pytest.raises(PythonException, match="bad.xlsx"):
        decode_workbooks(files_df(spark, [("bad.xlsx", data)])).collect()


def test_corrupt_archive_reported_when_asked(spark):
    df = files_df(spark, [("junk.xlsx", b"not a zip"), ("ok.xlsx", workbook([("Transactions", base_rows())]))])
    rows = decode_workbooks(df, on_error="report").collect()
    errors = [r for r in rows if r.error]
    assert len(errors) == 1 and "junk.xlsx" in errors[0].error
    assert len([r for r in rows if not r.error]) == 3


def test_number_text_is_shortest_round_trip():
    assert number_text(2400.0) == "2400"
    assert number_text(0.1 + 0.2) == repr(0.1 + 0.2)
    assert float(number_text(648.7)) == 648.7


def test_iso_date_cells(spark):
    rows = base_rows()
    rows[2][3] = ("isodate", "2017-01-05T00:00:00")
    data = workbook([("Transactions", rows)])
    first = decode_workbooks(files_df(spark, [("c.xlsx", data)])).orderBy("sheet_row").first()
    assert first.transaction_date == "2017-01-05"
