"""Removing rows from a workbook while everything else in it stays as it is.

No part is written anew from a parsed tree, which would lose prefixes that
spreadsheet programs insist on: the bytes of the removed elements are cut out of
the XML. A removed row leaves an empty one, so no other cell changes its place
and formulas still point at the right cells.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree as ET
from xml.parsers import expat

from tillgraph.sources.workbooks import SHEET, locate_sheet


def _cut(xml: bytes, doomed: Callable[[str, dict[str, str]], bool]) -> bytes:
    """``xml`` without the elements for which ``doomed`` (local name, attributes) is true.

    ``doomed`` sees every element in document order, also those inside removed ones.
    """
    parser = expat.ParserCreate()
    kept: list[bytes] = []
    # Where the kept text goes on (none inside a removed element), and how deep the parser is in that element.
    resume, depth = 0, 0

    def after_removed() -> None:
        nonlocal resume
        if resume is None and not depth:
            resume = parser.CurrentByteIndex

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal resume, depth
        after_removed()
        remove = doomed(name.rpartition(":")[2], attributes)
        if depth:
            depth += 1
        elif remove:
            kept.append(xml[resume : parser.CurrentByteIndex])
            resume, depth = None, 1

    def end(_: str) -> None:
        nonlocal depth
        after_removed()
        depth -= bool(depth)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.DefaultHandler = lambda _: after_removed()
    parser.Parse(xml, True)
    return b"".join([*kept, xml[resume:]])


def _strings_by_row(xml: bytes) -> Iterator[tuple[int, set[int]]]:
    """Row number and the shared strings that its cells show, for each row of a sheet."""
    number = 0
    for _, element in ET.iterparse(io.BytesIO(xml)):
        if element.tag.endswith("}row"):
            number = int(element.get("r", number + 1))
            cells = element.iterfind("{*}c[@t='s']")
            yield number, {int(text) for cell in cells if (text := cell.findtext("{*}v"))}
            element.clear()


def _row_remover(rows: set[int]) -> Callable[[str, dict[str, str]], bool]:
    """Dooms the given rows, and formulas elsewhere that are written out only in such a row."""
    number, orphans = 0, set()

    def doomed(name: str, attributes: dict[str, str]) -> bool:
        nonlocal number
        if name == "row":
            number = int(attributes.get("r", number + 1))
            return number in rows
        if name == "f" and attributes.get("t") == "shared":
            if number in rows and "ref" in attributes:
                orphans.add(attributes["si"])
            return attributes["si"] in orphans
        return False

    return doomed


def _string_remover(strings: set[int]) -> Callable[[str, dict[str, str]], bool]:
    """Dooms the content of the given shared strings; the strings stay, empty, as cells count them."""
    number = -1

    def doomed(name: str, _: dict[str, str]) -> bool:
        nonlocal number
        if name == "si":
            number += 1
            return False
        return number in strings

    return doomed


def without_rows(content: bytes, rows: set[int], sheet: str = SHEET) -> bytes:
    """The workbook with the given rows (1-based) of one sheet emptied.

    Texts that only those rows showed are removed from the workbook's string table
    too. Cells that shared a formula written in such a row keep their value
    without it. The stored order of calculation is left out; spreadsheet programs
    make it anew. Comments, pivot tables and other sheets stay, whatever they say.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    sheet_part, strings_part, _ = locate_sheet(archive, sheet)
    parts = {info.filename: archive.read(info) for info in archive.infolist()}

    removed, shown = set(), set()
    for name, xml in parts.items():
        if name.endswith(".xml") and name != strings_part:
            for number, strings in _strings_by_row(xml):
                (removed if name == sheet_part and number in rows else shown).update(strings)
    if removed - shown:
        parts[strings_part] = _cut(parts[strings_part], _string_remover(removed - shown))
    parts[sheet_part] = _cut(parts[sheet_part], _row_remover(rows))

    if parts.pop("xl/calcChain.xml", None) is not None:
        listing, links = "[Content_Types].xml", "xl/_rels/workbook.xml.rels"
        parts[listing] = _cut(parts[listing], lambda _, a: a.get("PartName") == "/xl/calcChain.xml")
        parts[links] = _cut(parts[links], lambda _, a: a.get("Type", "").endswith("/calcChain"))

    written = io.BytesIO()
    with zipfile.ZipFile(written, "w") as out:
        for info in archive.infolist():
            if info.filename in parts:
                out.writestr(info, parts[info.filename])
    return written.getvalue()
