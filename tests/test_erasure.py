import csv
import io
import zipfile

import pytest

from tests.xlsx_writer import workbook
from tillgraph.plans.erasure import customers_found, erase_customers
from tillgraph.sources import workbook_edits
from tillgraph.sources.workbooks import sheet_rows

TABLES = ["customer_nodes", "bought_edges", "purchase_rows", "csv_files", "workbook_files"]


def made_up_workbook():
    # Made-up sales: one text that two rows share, one that only row 4 shows, and one that the notes show too.
    rows = [["Note"], ["customer_id", "brand", "status"], [7.0, "Shared", True], ["8.0", "Only here", ("date", 43000.5)]]
    rows += [[8.0, "Shared", "In notes"], [None, ("rich", ["a", "b"]), ("formula", 2)]]
    return workbook([("Notes", [["In notes"]]), ("Transactions", rows)])


def test_without_rows_keeps_other_cells_in_their_place():
    content = made_up_workbook()
    before = dict(sheet_rows(content))
    edited = workbook_edits.without_rows(content, {4, 5})
    assert dict(sheet_rows(edited)) == {row: cells for row, cells in before.items() if row not in (4, 5)}
    assert dict(sheet_rows(edited, "Notes")) == dict(sheet_rows(content, "Notes"))
    strings = zipfile.ZipFile(io.BytesIO(edited)).read("xl/sharedStrings.xml").decode()
    assert "Only here" not in strings and "8.0" not in strings
    assert "Shared" in strings and "In notes" in strings


def test_without_rows_mends_formulas_and_calculation_order():
    # Made-up additions: a formula written in row 4 and shared by row 6, and the order of calculation.
    source = zipfile.ZipFile(io.BytesIO(made_up_workbook()))
    parts = {name: source.read(name).decode() for name in source.namelist()}
    sheet = parts["xl/worksheets/sheet2.xml"]
    sheet = sheet.replace('<c r="A4" ', '<c r="D4"><f t="shared" ref="D4:D6" si="0">A4</f><v>1</v></c><c r="A4" ')
    sheet = sheet.replace("<f>1+1</f>", '<f t="shared" si="0"/>')
    parts["xl/worksheets/sheet2.xml"] = sheet
    parts["xl/calcChain.xml"] = "<calcChain/>"
    parts["[Content_Types].xml"] = '<Types><Override PartName="/xl/calcChain.xml"/><Override PartName="/xl/styles.xml"/></Types>'
    links = parts["xl/_rels/workbook.xml.rels"]
    parts["xl/_rels/workbook.xml.rels"] = links.replace("</Rel", '<Relationship Id="c" Type="x/calcChain" Target="c"/></Rel')
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as out:
        for name, text in parts.items():
            out.writestr(name, text)
    edited = zipfile.ZipFile(io.BytesIO(workbook_edits.without_rows(content.getvalue(), {4})))
    assert "xl/calcChain.xml" not in edited.namelist()
    assert edited.read("[Content_Types].xml").decode() == '<Types><Override PartName="/xl/styles.xml"/></Types>'
    assert edited.read("xl/_rels/workbook.xml.rels").decode() == links
    kept = edited.read("xl/worksheets/sheet2.xml").decode()
    assert "<f" not in kept and '<c r="C6"><v>2</v></c>' in kept


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_erased_customers_leave_no_trace(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    requests = customers_found(spark, base).where("customer_id % 10 = 3").cache()
    requests = requests.unionByName(requests).unionByName(spark.sql("SELECT -5L AS customer_id UNION ALL SELECT null"))
    report = erase_customers(spark, base, requests, str(tmp_path / "kept"))
    got = {row.customer_id: row[1:] for row in report.collect()}

    def customer(text):
        digits = str(text).removesuffix(".0")
        return int(digits) if digits.isdigit() and int(digits) % 10 == 3 else None

    def tables(of):
        return {name: spark.read.parquet(f"{of}/{name}.parquet").collect() for name in TABLES}

    def records(text):
        return list(csv.DictReader(io.StringIO(text, newline="")))

    def sales(content):
        rows = dict(sheet_rows(bytes(content)))
        at = next(i for i, name in rows[2].items() if name == "customer_id")
        return {n: (customer(cells.get(at)), cells) for n, cells in rows.items() if n > 2}

    old, new = tables(base), tables(tmp_path / "kept")
    want = {}
    for at, name in enumerate(TABLES):
        if name == "csv_files":
            found = [customer(r["customer_id"]) for f in old[name] for r in records(f.content)]
        elif name == "workbook_files":
            found = [c for f in old[name] for c, _ in sales(f.content).values()]
        else:
            found = [customer(r.customer_id) for r in old[name]]
            kept = [repr(r) for r in old[name] if customer(r.customer_id) is None]
            assert sorted(kept) == sorted(map(repr, new[name]))
        for c in found:
            if c is not None:
                want.setdefault(c, [0] * len(TABLES))[at] += 1
    assert got == {c: tuple(counts) for c, counts in want.items()}

    for before, after in zip(sorted(old["csv_files"]), sorted(new["csv_files"])):
        assert records(after.content) == [r for r in records(before.content) if customer(r["customer_id"]) is None]
    for before, after in zip(sorted(old["workbook_files"]), sorted(new["workbook_files"])):
        assert sales(after.content) == {n: s for n, s in sales(before.content).items() if s[0] is None}
        assert after.length == len(after.content)

    again = erase_customers(spark, str(tmp_path / "kept"), requests, str(tmp_path / "again"))
    assert again.count() == 0
    assert tables(tmp_path / "again")["workbook_files"] == new["workbook_files"]
