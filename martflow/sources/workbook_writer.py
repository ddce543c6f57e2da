"""Rows written as .xlsx workbooks, one file per group, by the tasks that hold the groups.

Texts come back as they were: null is an absent cell and differs from an empty one, white space and line
breaks stay, and characters that XML doesn't allow are escaped as the file format defines. Numbers are number cells.
"""

from __future__ import annotations

import hashlib
import io
import re
import sys
import zipfile
from collections.abc import Iterable, Sequence
from itertools import groupby
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
#: What must be escaped: control characters, non-characters, and the underscore of a text that looks like an escape.
_UNSAFE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _letters(n: int) -> str:
    """Name of the column at place ``n``: A, B, ... Z, AA."""
    out = ""
    while n >= 0:
        out, n = chr(65 + n % 26) + out, n // 26 - 1
    return out


def _cell(place: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        text = escape(_UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", value))
        return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    return f'<c r="{place}"><v>{value}</v></c>'


def workbook(sheets: dict[str, Iterable[Sequence]]) -> bytes:
    """The bytes of a workbook with these worksheets (name to rows, the header being the first row)."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for i, rows in enumerate(sheets.values(), 1):
            with book.open(f"xl/worksheets/sheet{i}.xml", "w") as part:
                part.write(f'{_HEAD}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
                for r, row in enumerate(rows, 1):
                    cells = "".join(_cell(f"{_letters(c)}{r}", value) for c, value in enumerate(row))
                    part.write(f'<row r="{r}">{cells}</row>'.encode())
                part.write(b"</sheetData></worksheet>")
        numbers = range(1, len(sheets) + 1)
        listed = "".join(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>' for i, name in zip(numbers, sheets, strict=True))
        book.writestr("xl/workbook.xml", f'{_HEAD}<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="rId{i}" Type="{_LINKS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
        book.writestr("xl/_rels/workbook.xml.rels", f'{_HEAD}<Relationships xmlns="{_PACKAGE}/relationships">{links}</Relationships>')
        main = f'<Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/>'
        book.writestr("_rels/.rels", f'{_HEAD}<Relationships xmlns="{_PACKAGE}/relationships">{main}</Relationships>')
        kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{kind}.worksheet+xml"/>' for i in numbers)
        book.writestr("[Content_Types].xml", (
            f'{_HEAD}<Types xmlns="{_PACKAGE}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>{parts}</Types>'))
    return out.getvalue()


def file_name(group: str | None) -> str:
    """A file name for a group: its letters and digits to read, and a digest that tells all groups apart.

    It never starts with an underscore or a dot, since Spark passes over such files.
    """
    if group is None:
        return "none.xlsx"
    return f"{re.sub(r'[\W_]+', '-', group)[:40]}-{hashlib.sha256(group.encode()).hexdigest()[:16]}.xlsx"


def write_workbooks(rows: DataFrame, group: str, sheet: str, folder: str) -> int:
    """Write a workbook to the shared ``folder`` (a URI) for each value of ``group``, with a worksheet for each value of ``sheet``.

    Sheets hold all columns of ``rows``, whose names are the header. A task holds one workbook at a time, so ``rows`` should be sums, not
    raw data. A repeated task writes the same file again. Returns the number of workbooks.
    """
    names = rows.columns

    def write(table: pa.Table) -> pa.Table:
        order = [(sheet, "ascending"), *((c, "ascending") for c in names if c != sheet)]
        lines = table.sort_by(order).to_pylist()
        sheets = {str(value): [names, *([r[c] for c in names] for r in part)] for value, part in groupby(lines, lambda r: r[sheet])}
        store, path = fs.FileSystem.from_uri(folder)
        name = file_name(lines[0][group])
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(workbook(sheets))
        return pa.table({"file": [name]})

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return rows.groupBy(group).applyInArrow(write, "file string").count()
