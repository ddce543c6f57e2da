"""Sales workbooks (.xlsx) decoded on the executors.

A workbook is a zip archive and cannot be split, so each task decodes whole workbooks, one after
another. Sheets are streamed and leave in bounded batches; no sheet sits in memory as one table.
Workbooks come as rows of a table (a key and the bytes) or from a folder.

The first row of a sheet names its columns, ignoring case; a blank name names nothing, and of
equal names the leftmost counts. Every further row of the sheet gives one row. Texts are taken as typed: runs with
different formats are joined, phonetic hints left out. Formulas give their stored results; error cells are null.
Dates are ISO cells or day numbers in the workbook's own date system, to the nearest second.

:func:`infer_columns` decides one type per column from all cells of all workbooks. Its summary of a
file is a row of counts per column, so files merge in any order with a sum.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH = 10_000
#: Number formats built into the file format that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Parts of a format code that are no date letters: quoted and escaped text, colours and conditions.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.I)
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
#: First day number after 9999-12-31.
_DAYS = {False: 2_958_466, True: 2_957_004}
_ARROW = {T.StringType: pa.string(), T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(),
          T.TimestampNTZType: pa.timestamp("us")}

#: A filled cell: ``text``, ``number``, ``date`` (a day number or ISO text) or ``boolean``, and its value.
Cell = tuple[str, object]


class WorkbookError(ValueError):
    """A workbook that cannot be decoded; the message names the file."""


@dataclass
class Sheet:
    """Column names by column number, upper-cased, and the rows below them as (row number, cells by column number)."""

    header: dict[int, str]
    rows: Iterator[tuple[int, dict[int, Cell]]]
    date1904: bool


def _column(reference: str) -> int:
    n = 0
    for letter in reference:
        if not letter.isalpha():
            break
        n = n * 26 + ord(letter.upper()) - 64
    return n - 1


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _text(item: ET.Element) -> str:
    """Plain text or joined runs of a string item."""
    parts = [part.find("{*}t") if part.tag.endswith("}r") else part for part in item if part.tag.endswith(("}t", "}r"))]
    return _unescape("".join(t.text or "" for t in parts if t is not None))


def _number(text: str) -> int | float:
    try:
        return int(text)
    except ValueError:
        value = float(text)
        return int(value) if value.is_integer() else value


class _Workbook:
    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.names = set(self.zip.namelist())
        main = next((p for kind, p in self._related("").values() if kind == "officeDocument"), "xl/workbook.xml")
        self.parts = self._related(main)
        root = ET.fromstring(self.zip.read(main))
        settings = root.find("{*}workbookPr")
        self.date1904 = settings is not None and settings.get("date1904", "0").lower() in ("1", "true")
        self.sheets = []
        for sheet in root.iterfind("{*}sheets/{*}sheet"):
            kind, part = self.parts[next(v for k, v in sheet.items() if k.endswith("}id"))]
            if kind == "worksheet":
                self.sheets.append((sheet.get("name"), part))

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Kind and path of each part that ``part`` refers to, by its id."""
        folder, name = posixpath.split(part)
        listing = posixpath.join(folder, "_rels", f"{name}.rels")
        if listing not in self.names:
            return {}
        return {r.get("Id"): (r.get("Type", "").rsplit("/", 1)[-1], posixpath.normpath(posixpath.join("/", folder, r.get("Target", "")))[1:])
                for r in ET.fromstring(self.zip.read(listing))}

    def _part(self, kind: str) -> ET.Element | None:
        path = next((p for k, p in self.parts.values() if k == kind), {"sharedStrings": "xl/sharedStrings.xml", "styles": "xl/styles.xml"}[kind])
        return ET.fromstring(self.zip.read(path)) if path in self.names else None

    def texts(self) -> list[str]:
        root = self._part("sharedStrings")
        return [] if root is None else [_text(item) for item in root.iterfind("{*}si")]

    def date_styles(self) -> list[bool]:
        """Whether each cell style shows numbers as dates."""
        root = self._part("styles")
        if root is None:
            return []
        own = {int(f.get("numFmtId")): _LITERAL.sub("", f.get("formatCode", "").split(";")[0]) for f in root.iterfind("{*}numFmts/{*}numFmt")}
        formats = [int(x.get("numFmtId", 0)) for x in root.iterfind("{*}cellXfs/{*}xf")]
        return [bool(re.search("[dmyhs]", own[f], re.I)) if f in own else f in _DATE_FORMATS for f in formats]


def open_sheet(content: bytes, sheet: int | str = 0) -> Sheet:
    """One worksheet of a workbook, by its place among worksheets or by name."""
    book = _Workbook(content)
    if isinstance(sheet, str):
        sheet = [name for name, _ in book.sheets].index(sheet)
    texts, dates = book.texts(), book.date_styles()

    def cell(c: ET.Element, space: str) -> Cell | None:
        kind, v = c.get("t", "n"), c.find(space + "v")
        if kind == "inlineStr":
            return None if (item := c.find(space + "is")) is None else ("text", _text(item))
        if kind == "str":
            return None if v is None else ("text", _unescape(v.text or ""))
        if kind == "e" or v is None or not v.text:
            return None
        if kind == "s":
            return "text", texts[int(v.text)]
        if kind == "b":
            return "boolean", v.text.strip() in ("1", "true")
        if kind == "d":
            return "date", v.text.strip()
        value, style = _number(v.text.strip()), int(c.get("s", 0))
        return "date" if style < len(dates) and dates[style] and 0 <= value < _DAYS[book.date1904] else "number", value

    def rows() -> Iterator[tuple[int, dict[int, Cell]]]:
        row_num, above = 0, None
        with book.zip.open(book.sheets[sheet][1]) as part:
            for event, element in ET.iterparse(part, ("start", "end")):
                if event == "start":
                    above = element if element.tag.endswith("}sheetData") else above
                elif element.tag.endswith("}row"):
                    row_num, at, cells, space = int(element.get("r") or row_num + 1), -1, {}, element.tag[:-3]
                    for c in element.iterfind(space + "c"):
                        at = _column(c.get("r")) if c.get("r") else at + 1
                        if (found := cell(c, space)) is not None:
                            cells[at] = found
                    yield row_num, cells
                    above.clear()

    lines, header = rows(), {}
    for at, found in sorted(next(lines, (1, {}))[1].items()):
        name = typed(found, T.StringType(), book.date1904).upper()
        if name.strip() and name not in header.values():
            header[at] = name
    return Sheet(header, lines, book.date1904)


def _date(value: object, date1904: bool) -> dt.datetime | None:
    """A day number or ISO text as a time without zone. Day numbers of the 1900 system count a 29 February 1900."""
    if isinstance(value, str):
        try:
            return dt.datetime.fromisoformat(value.strip()).replace(tzinfo=None)
        except ValueError:
            return None
    if not 0 <= value < _DAYS[date1904]:
        return None
    first = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30 if value >= 60 else 31)
    return first + dt.timedelta(seconds=round(value * 86_400))


def typed(cell: Cell | None, kind: T.DataType, date1904: bool) -> object:
    """The cell's value in a column of this type; null where it has none."""
    if cell is None:
        return None
    stored, value = cell
    if isinstance(kind, T.TimestampNTZType):
        return None if stored == "boolean" else _date(value, date1904)
    if isinstance(kind, T.StringType):
        if stored == "date":
            day = _date(value, date1904)
            return str(value) if day is None else day.isoformat(" ").removesuffix(" 00:00:00")
        return str(value).upper() if stored == "boolean" else str(value)
    if isinstance(kind, T.BooleanType):
        return value if stored == "boolean" else None
    try:
        number = _number(value) if isinstance(value, str) else value
    except (ValueError, OverflowError):
        return None
    if isinstance(kind, T.DoubleType):
        return float(number)
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None


def _read(files: DataFrame, key: str, schema: T.StructType, each) -> DataFrame:
    """Rows that ``each(key, content)`` gives as Arrow batches for every row of ``files``; an error names the key."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name = batch[key][i].as_py()
                try:
                    yield from each(name, batch["content"][i].as_py())
                except Exception as error:
                    raise WorkbookError(f"cannot read workbook {name}: {type(error).__name__}: {error}") from error

    # executors get this module with the job: they need only pyarrow and the standard library
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select(key, "content").mapInArrow(decode, schema)


def decode_workbooks(files: DataFrame, schema: T.StructType, key: str = "file_id", sheet: int | str | None = 0) -> DataFrame:
    """``key``, ``row_num`` and the columns of ``schema`` for each row below the header of one sheet of every workbook,
    or of all sheets if ``sheet`` is null.

    ``files`` has the columns ``key`` and ``content``. Columns match header names ignoring case; a value that its
    column's type cannot hold is null (see :func:`infer_columns`). An unreadable workbook fails the job.
    """
    out = T.StructType([files.schema[key], T.StructField("row_num", T.IntegerType()), *schema.fields])
    names, kinds = [f.name.upper() for f in schema.fields], [f.dataType for f in schema.fields]
    arrow = pa.schema([(key, pa.int64() if isinstance(files.schema[key].dataType, T.LongType) else pa.string()), ("row_num", pa.int32()),
                       *((f.name, _ARROW[type(f.dataType)]) for f in schema.fields)])

    def each(name: object, content: bytes) -> Iterator[pa.RecordBatch]:
        for chosen in range(len(_Workbook(content).sheets)) if sheet is None else [sheet]:
            yield from rows_of(name, open_sheet(content, chosen))

    def rows_of(name: object, page: Sheet) -> Iterator[pa.RecordBatch]:
        places = {n: at for at, n in page.header.items()}
        columns: list[list] = [[] for _ in arrow]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types, strict=True)], schema=arrow)

        for row_num, cells in page.rows:
            values = (typed(cells.get(places.get(n)), k, page.date1904) for n, k in zip(names, kinds, strict=True))
            for column, value in zip(columns, (name, row_num, *values), strict=True):
                column.append(value)
            if len(columns[0]) == _BATCH:
                yield batch()
                columns = [[] for _ in arrow]
        if columns[0]:
            yield batch()

    return _read(files, key, out, each)


_COUNTS = ("text", "boolean", "date", "whole", "fraction", "large")


def infer_columns(files: DataFrame, key: str = "file_id", sheet: int | str = 0, text: Iterable[str] = ("MARCA",)) -> DataFrame:
    """(column_name, type, n_files, n_values) for every column of one sheet of all workbooks.

    Whole numbers make ``bigint``, numbers with fractions ``double``, dates ``timestamp_ntz``, booleans ``boolean``; a column
    with cells of several of these, with numbers beyond 64 bits, without cells, or listed in ``text`` is ``string``, which holds them all.
    """
    out = T.StructType([T.StructField("column_name", T.StringType()), *(T.StructField(c, T.LongType()) for c in _COUNTS)])

    def each(_: object, content: bytes) -> Iterator[pa.RecordBatch]:
        page = open_sheet(content, sheet)
        counts = {at: Counter() for at in page.header}
        for _, cells in page.rows:
            for at in cells.keys() & counts.keys():
                kind, value = cells[at]
                if kind == "number":
                    kind = "fraction" if isinstance(value, float) else "whole" if -(2**63) <= value < 2**63 else "large"
                counts[at][kind] += 1
        rows = [{"column_name": page.header[at], **{c: n[c] for c in _COUNTS}} for at, n in counts.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    total = _read(files, key, out, each).groupBy("column_name").agg(F.count("*").alias("n_files"), *(F.sum(c).alias(c) for c in _COUNTS))
    n = sum((F.col(c) for c in _COUNTS[1:]), F.col(_COUNTS[0]))
    kind = (F.when(F.col("column_name").isin([t.upper() for t in text]) | (n == 0), "string")
            .when(F.col("whole") == n, "bigint").when(F.col("whole") + F.col("fraction") == n, "double")
            .when(F.col("date") == n, "timestamp_ntz").when(F.col("boolean") == n, "boolean").otherwise("string"))
    return total.select("column_name", kind.alias("type"), "n_files", n.alias("n_values"))


def list_objects(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Objects under ``root`` (path, content, length, modificationTime) whose path relative to it starts with
    ``prefix``, at any depth and with any extension. No match is an error."""
    at = spark._jvm.org.apache.hadoop.fs.Path(root)
    base = at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toString().rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    matched = files.where(F.col("path").startswith(f"{base}/{prefix}"))
    if matched.select("path").isEmpty():
        raise FileNotFoundError(f"no object under {root} starts with {prefix!r}")
    return matched


def read_workbooks(spark: SparkSession, root: str, prefix: str, schema: T.StructType, sheet: int | str = 0) -> DataFrame:
    """``path``, ``row_num`` and the columns of ``schema`` for one sheet of every workbook under ``prefix``."""
    return decode_workbooks(list_objects(spark, root, prefix), schema, key="path", sheet=sheet)
