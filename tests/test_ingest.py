"""Files read without a schema: every column kept, types inferred, places counted."""

import csv
import io
import re

import pytest

from tests.oracle import duck
from tests.xlsx_writer import workbook
from tillgraph.plans import ingest
from tillgraph.schema import FALSE_FLAGS, MISSING_TOKENS, TRUE_FLAGS
from tillgraph.sources import workbooks


def type_of(values):
    def whole(v):
        return bool(re.fullmatch(r"-?[0-9]+(\.0)?", v)) and -(2**63) <= int(v.removesuffix(".0")) < 2**63

    def decimal(v):
        return v in ("inf", "-inf") or bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v))

    if values:
        for name, fits in (("bigint", whole), ("double", decimal), ("boolean", lambda v: v in TRUE_FLAGS + FALSE_FLAGS)):
            if all(map(fits, values)):
                return name
    return "string"


def described(files):
    """(column name -> files, values, missing, type) of (header, records) pairs."""
    found = {}
    for header, records in files:
        for at, name in enumerate(header):
            own = found.setdefault(name, [0, [], 0])
            own[0] += 1
            for record in records:
                value = record[at] if at < len(record) else None
                if value is None or value == "" or value in MISSING_TOKENS:
                    own[2] += 1
                else:
                    own[1].append(value)
    return {name: (n, len(values), missing, type_of(values)) for name, (n, values, missing) in found.items()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ingest_matches_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = ingest.schema_free_ingest(spark, base).collect()
    exports = []
    for (content,) in duck(base).execute("SELECT content FROM csv_files").fetchall():
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        exports.append((records[0], records[1:]))
    uploads = []
    for (content,) in duck(base).execute("SELECT content FROM workbook_files").fetchall():
        sheet = dict(workbooks.sheet_rows(content))
        header = {i: workbooks.cell_text(v) for i, v in sheet.pop(2).items()}
        sheet.pop(1, None)
        uploads.append((list(header.values()), [[workbooks.cell_text(r.get(i)) for i in header] for r in sheet.values()]))
    expected = {("csv", k): v for k, v in described(exports).items()} | {("workbook", k): v for k, v in described(uploads).items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == expected


def test_workbooks_keep_unknown_columns_and_impossible_dates(spark, tmp_path):
    # Made-up workbook: a column of its own and a date cell beyond the calendar.
    rows = [["note"], ["transaction_id", "transaction_date", "till"], [1, ("date", 99999999), "T-4"], [2, ("date", 42740), None]]
    (tmp_path / "a.xlsx").write_bytes(workbook([("Transactions", rows)]))
    found = workbooks.read_workbooks(spark, str(tmp_path), typed=False).orderBy("sheet_row").collect()
    assert [tuple(r)[2:] for r in found] == [("1", "99999999", "T-4"), ("2", "2017-01-05", None)]
    typed = workbooks.read_workbooks(spark, str(tmp_path)).orderBy("sheet_row").collect()
    assert typed[0]["transaction_date"] is None and typed[0]["till"] == "T-4"
