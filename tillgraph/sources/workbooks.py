"""Workbook uploads (.xlsx): reading one named sheet of every workbook in parallel.

An .xlsx file is a zip archive of XML parts (ECMA-376, Office Open XML).
No Excel library is needed: each workbook is opened with ``zipfile`` and its
sheet streamed with ``xml.etree.ElementTree.iterparse`` inside
``mapInPandas``, so decoding runs on the executors, one workbook per task
at a time, with bounded output batches. A workbook cannot be split, so
parallelism comes from the number of files.

The sheet is found by name through the workbook's relationships, row 1 is
skipped and row 2 names the columns. Cells decode as:

* shared, inline and rich-text strings: their plain text, nothing trimmed;
* numbers: a double, or a date-time when the cell's number format is a date
  format (1900 or 1904 date system, fraction of a day as time of day);
* ISO 8601 date cells (``t="d"``): the date-time they name;
* booleans: the flag; formulas: their cached value; errors and left-out
  cells: null.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillgraph.schema import EXPORT_COLUMNS
from tillgraph.session import ship_package
from tillgraph.sources.csv_exports import write_csv

SHEET = "Transactions"
HEADER_ROW = 2
ROW_BATCH = 10_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times (ECMA-376 Part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
_QUOTED_OR_BRACKETED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')

EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)

NUMERIC_COLUMNS = {"transaction_id", "product_id", "customer_id", "list_price", "standard_cost"}
DATE_COLUMNS = {"transaction_date"}
FLAG_COLUMNS = {"online_order"}


class WorkbookError(ValueError):
    """A workbook that cannot be read; the message names its path."""


# What a damaged archive or a sheet that is not there can raise.
_UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    OSError,
    EOFError,
    NotImplementedError,
    RuntimeError,
    KeyError,
    ET.ParseError,
    ValueError,
    IndexError,
    ArithmeticError,
)


# ---------------------------------------------------------------- decoding one archive


def _is_date_format(code: str) -> bool:
    stripped = _QUOTED_OR_BRACKETED.sub("", code)
    return code.lower() != "general" and bool(_DATE_CODE.search(stripped))


def _date_styles(archive: zipfile.ZipFile, names: set[str]) -> list[bool]:
    """For each cell style index, whether its number format shows a date."""
    if "xl/styles.xml" not in names:
        return []
    root = ET.fromstring(archive.read("xl/styles.xml"))
    custom = {}
    formats = root.find(f"{_MAIN}numFmts")
    if formats is not None:
        for fmt in formats.findall(f"{_MAIN}numFmt"):
            custom[int(fmt.get("numFmtId"))] = _is_date_format(fmt.get("formatCode", ""))
    styles = []
    xfs = root.find(f"{_MAIN}cellXfs")
    if xfs is not None:
        for xf in xfs.findall(f"{_MAIN}xf"):
            fmt_id = int(xf.get("numFmtId", "0"))
            styles.append(custom.get(fmt_id, fmt_id in DATE_FORMAT_IDS))
    return styles


def _text_of(element) -> str:
    """Plain text of a string item: its runs joined, phonetic hints left out."""
    parts = []
    for child in element:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            for run_text in child.iter(f"{_MAIN}t"):
                parts.append(run_text.text or "")
    return "".join(parts)


def _shared_strings(archive: zipfile.ZipFile, target: str | None) -> list[str]:
    if not target:
        return []
    root = ET.fromstring(archive.read(target))
    return [_text_of(si) for si in root.findall(f"{_MAIN}si")]


def _resolve(target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def locate_sheet(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str | None, bool]:
    """The sheet part, the shared-strings part and whether dates use the 1904 system."""
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    properties = workbook.find(f"{_MAIN}workbookPr")
    date1904 = properties is not None and properties.get("date1904", "0").lower() in ("1", "true")
    rel_id = None
    for item in workbook.iter(f"{_MAIN}sheet"):
        if item.get("name") == sheet:
            rel_id = item.get(f"{_REL}id")
            break
    if rel_id is None:
        raise KeyError(f"sheet {sheet!r} not found")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    sheet_part, strings_part = None, None
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            sheet_part = _resolve(rel.get("Target"))
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings_part = _resolve(rel.get("Target"))
    if sheet_part is None:
        raise KeyError(f"sheet {sheet!r} has no part")
    return sheet_part, strings_part, date1904


def _column_index(reference: str) -> int:
    index = 0
    for ch in reference:
        if not ch.isalpha():
            break
        index = index * 26 + (ord(ch.upper()) - 64)
    return index - 1


def _cell_value(cell, strings: list[str], date_styles: list[bool], epoch: dt.datetime):
    """Decode one ``c`` element to str, float, bool, datetime or None."""
    kind = cell.get("t", "n")
    value = cell.find(f"{_MAIN}v")
    raw = value.text if value is not None else None
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return _text_of(inline) if inline is not None else None
    if raw is None or kind == "e":
        return None
    if kind == "s":
        return strings[int(raw)]
    if kind in ("str", "inlineStr"):
        return raw
    if kind == "b":
        return raw.strip() in ("1", "true")
    if kind == "d":
        return dt.datetime.fromisoformat(raw.strip().rstrip("Z"))
    number = float(raw)
    style = int(cell.get("s", "0"))
    if style < len(date_styles) and date_styles[style]:
        try:
            return epoch + dt.timedelta(microseconds=round(number * 86_400_000_000))
        except (OverflowError, ValueError):
            # No calendar date; such cells show the number itself.
            return number
    return number


def sheet_rows(content: bytes, sheet: str = SHEET) -> Iterator[tuple[int, dict[int, object]]]:
    """(row number, {column index: value}) for every row of the named sheet holding a cell."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    names = set(archive.namelist())
    sheet_part, strings_part, date1904 = locate_sheet(archive, sheet)
    strings = _shared_strings(archive, strings_part if strings_part in names else None)
    date_styles = _date_styles(archive, names)
    epoch = EPOCH_1904 if date1904 else EPOCH_1900
    with archive.open(sheet_part) as stream:
        row_number = 0
        for _, element in ET.iterparse(stream, events=("end",)):
            if element.tag != f"{_MAIN}row":
                continue
            row_number = int(element.get("r", row_number + 1))
            cells = {}
            next_index = 0
            for cell in element.findall(f"{_MAIN}c"):
                reference = cell.get("r")
                index = _column_index(reference) if reference else next_index
                next_index = index + 1
                cells[index] = _cell_value(cell, strings, date_styles, epoch)
            element.clear()
            if cells:
                yield row_number, cells


# ---------------------------------------------------------------- cell values as text or typed


def number_text(value: float) -> str:
    """Integer-valued numbers without a decimal point, others as the shortest round-trip decimal."""
    if value.is_integer() and abs(value) < 1e17:
        return str(int(value))
    return repr(value)


def cell_text(value) -> str | None:
    """A decoded cell as CSV text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "True" if value else "False"
    if isinstance(value, dt.datetime):
        if value.hour or value.minute or value.second or value.microsecond:
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return value.strftime("%Y-%m-%d")
    if isinstance(value, float):
        return number_text(value)
    return str(value)


def _typed(column: str, value):
    if value is None:
        return None
    if column in NUMERIC_COLUMNS:
        if isinstance(value, bool):
            return float(value)
        if isinstance(value, float):
            return value
        if isinstance(value, dt.datetime):
            return None
        try:
            return float(value)
        except ValueError:
            return None
    if column in DATE_COLUMNS:
        return value if isinstance(value, dt.datetime) else None
    if column in FLAG_COLUMNS:
        if isinstance(value, bool):
            return value
        text = cell_text(value)
        return {"True": True, "true": True, "1": True, "False": False, "false": False, "0": False}.get(text)
    return cell_text(value)


def _decode(
    batches: Iterator[pd.DataFrame],
    sheet: str,
    columns: list[str],
    names: list[str],
    typed: bool,
    on_error: str,
    header_row: int,
):
    out_columns = ["path", "sheet_row", *names, "error"]
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            chunk: list[list] = []
            try:
                positions = None
                for row_number, cells in sheet_rows(bytes(content), sheet):
                    if row_number < header_row:
                        continue
                    if row_number == header_row:
                        header = {cell_text(v): i for i, v in cells.items() if v is not None}
                        positions = [header.get(c, -1) for c in columns]
                        continue
                    if positions is None:
                        raise KeyError(f"sheet {sheet!r} has no header row")
                    values = [cells.get(i) if i >= 0 else None for i in positions]
                    if typed:
                        values = [_typed(c, v) for c, v in zip(columns, values)]
                    else:
                        values = [cell_text(v) for v in values]
                    chunk.append([path, row_number, *values, None])
            except _UNREADABLE as problem:
                message = f"{path}: {type(problem).__name__}: {problem}"
                if on_error == "fail":
                    raise WorkbookError(message) from problem
                chunk = [[path, None, *([None] * len(columns)), message]]
            # Rows go out only once the whole sheet is read: a broken workbook gives none.
            for at in range(0, len(chunk), ROW_BATCH):
                yield pd.DataFrame(chunk[at : at + ROW_BATCH], columns=out_columns)


def _schema(columns: list[str], names: list[str], typed: bool) -> T.StructType:
    fields = [T.StructField("path", T.StringType()), T.StructField("sheet_row", T.IntegerType())]
    for c, name in zip(columns, names):
        if not typed:
            kind = T.StringType()
        elif c in NUMERIC_COLUMNS:
            kind = T.DoubleType()
        elif c in DATE_COLUMNS:
            kind = T.TimestampNTZType()
        elif c in FLAG_COLUMNS:
            kind = T.BooleanType()
        else:
            kind = T.StringType()
        fields.append(T.StructField(name, kind))
    fields.append(T.StructField("error", T.StringType()))
    return T.StructType(fields)


def header_columns(files: DataFrame, sheet: str = SHEET, header_row: int = HEADER_ROW) -> DataFrame:
    """(path, column_name) for every column that a workbook's own header row names."""
    ship_package(files.sparkSession)

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = (cells for number, cells in sheet_rows(bytes(content), sheet) if number >= header_row)
                    found = dict.fromkeys(map(cell_text, next(rows, {}).values()))
                except _UNREADABLE as problem:
                    raise WorkbookError(f"{path}: {type(problem).__name__}: {problem}") from problem
                yield pd.DataFrame([(path, name) for name in found if name], columns=["path", "column_name"])

    return files.select("path", "content").mapInPandas(headers, "path string, column_name string")


def found_columns(files: DataFrame, sheet: str = SHEET, header_row: int = HEADER_ROW) -> list[str]:
    """All columns that the workbooks' headers name: the usual ones in their order, then others by name."""
    found = {row[0] for row in header_columns(files, sheet, header_row).select("column_name").distinct().collect()}
    return [c for c in EXPORT_COLUMNS if c in found] + sorted(found.difference(EXPORT_COLUMNS))


def decode_workbooks(
    files: DataFrame,
    sheet: str = SHEET,
    columns: list[str] | None = None,
    typed: bool = False,
    on_error: str = "fail",
    header_row: int = HEADER_ROW,
    names: list[str] | None = None,
) -> DataFrame:
    """Rows of the named sheet of every workbook in ``files`` (``path``, ``content`` bytes).

    ``header_row`` (1-based) names the columns; rows above it are skipped.
    With ``typed`` the cells keep their types; otherwise every value is CSV
    text. ``on_error="fail"`` stops the job naming the file of a missing sheet
    or unreadable archive; ``"report"`` instead gives that file one row whose
    ``error`` says what failed, and the job goes on. ``names`` renames the
    columns, for headers that are no usable column names.
    """
    columns = EXPORT_COLUMNS if columns is None else columns
    names = columns if names is None else names
    ship_package(files.sparkSession)
    schema = _schema(columns, names, typed)
    decoded = files.select("path", "content").mapInPandas(
        lambda it: _decode(it, sheet, columns, names, typed, on_error, header_row), schema
    )
    return decoded if on_error == "report" else decoded.drop("error")


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """The workbooks of a folder (or glob) as ``path, modified_at, length, content`` rows."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(path)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def read_workbooks(
    spark: SparkSession, path: str, sheet: str = SHEET, typed: bool = True, header_row: int = HEADER_ROW
) -> DataFrame:
    """Scan a folder of workbooks: the named sheet of each, one row per data row, with every column found."""
    files = read_workbook_files(spark, path)
    columns = found_columns(files, sheet, header_row)
    return decode_workbooks(files, sheet=sheet, columns=columns, typed=typed, header_row=header_row)


def convert_workbooks(
    spark: SparkSession, source: str, destination: str, sheet: str = SHEET, header_row: int = HEADER_ROW
) -> None:
    """Write the named sheet of every workbook under ``source`` as a CSV folder at ``destination``.

    Every column that a header names is kept. Cells are written as their CSV text,
    with the workbook path and sheet row of each record; earlier output at the
    destination is replaced.
    """
    write_csv(read_workbooks(spark, source, sheet=sheet, typed=False, header_row=header_row), destination)
