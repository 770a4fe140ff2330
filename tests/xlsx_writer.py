"""A tiny .xlsx writer for tests: enough of Office Open XML to exercise the reader."""

import io
import zipfile

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
SST = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings"
STY = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles"


def col(i):
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def cell_xml(ref, value):
    """value: str -> shared string; ('inline', s); ('rich', [runs]); float/int; bool;
    ('date', serial); ('error',); ('formula', cached); None -> left out."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, str):
        return ("s", ref, value)
    kind = value[0]
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value[1]}</t></is></c>'
    if kind == "rich":
        runs = "".join(f"<r><rPr><b/></rPr><t xml:space=\"preserve\">{t}</t></r>" for t in value[1])
        return f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if kind == "isodate":
        return f'<c r="{ref}" t="d"><v>{value[1]}</v></c>'
    if kind == "error":
        return f'<c r="{ref}" t="e"><v>#N/A</v></c>'
    if kind == "formula":
        return f'<c r="{ref}"><f>1+1</f><v>{value[1]}</v></c>'
    raise ValueError(value)


def workbook(rows_by_sheet, date1904=False):
    """rows_by_sheet: list of (sheet name, list of rows); a row is a list of cell values."""
    strings = []
    sheets_xml = []
    for _, rows in rows_by_sheet:
        body = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, value in enumerate(row):
                x = cell_xml(f"{col(c)}{r}", value)
                if isinstance(x, tuple):
                    strings.append(x[2])
                    x = f'<c r="{x[1]}" t="s"><v>{len(strings) - 1}</v></c>'
                cells.append(x)
            body.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheets_xml.append(f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>')
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        sheets = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(rows_by_sheet))
        z.writestr("xl/workbook.xml", f'<?xml version="1.0" encoding="UTF-8"?><workbook {NS} {REL_NS}>{pr}<sheets>{sheets}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{WS}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(rows_by_sheet)))
        rels += f'<Relationship Id="rId90" Type="{SST}" Target="sharedStrings.xml"/><Relationship Id="rId91" Type="{STY}" Target="styles.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0" encoding="UTF-8"?><Relationships {PKG}>{rels}</Relationships>')
        for i, x in enumerate(sheets_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", x)
        si = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8"?><sst {NS}>{si}</sst>')
        z.writestr("xl/styles.xml", f'<?xml version="1.0" encoding="UTF-8"?><styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    return buffer.getvalue()
