"""Reading tabs of spreadsheet workbooks (.xlsx) by name and column range.

Spark reads the workbook files from any file system and hands each one to a
task, which unpacks the wanted tab row by row, so many workbooks are read side
by side and none is held as a whole table.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from xml.etree.ElementTree import Element, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagfunnel.sources.feeds import INVOICE_SCHEMA

# The columns of the send and lead tabs, in sheet order; all are text but for those typed below.
SEND_TAB = ("Month", "Business", "Channel", "Master_Campaign_Name", "Brand_Name", "UTM_Campaign_Name", "Template_Id",
            "Audience", "Sent_Date", "Sent", "Delivered", "Open_Count", "Click_Count", "Spend", "Sender", "Notes")
LEAD_TAB = ("Lead_Id", "Lead_Name", "Lead_Phone", "Lead_Email", "City", "Final_UTM_Campaign", "Lead_Created_At",
            "Close_Date", "Lead_Brand", "Model_Interest", "Lead_Status", "Lead_Sub_Status", "Lead_Source",
            "Marketing_Source", "Marketing_Medium", "Marketing_Campaign", "Lead_Owner", "Lead_OS", "Remarks",
            "Updated_At", "Score")
TYPED = {"Sent": T.LongType(), "Delivered": T.LongType(), "Open_Count": T.LongType(), "Click_Count": T.LongType(),
         "Lead_Id": T.LongType(), "Updated_At": T.TimestampNTZType(), "Score": T.DoubleType()}

BATCH_ROWS = 5000
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_T, _R, _V, _IS = (f"{_MAIN}{tag}" for tag in ("t", "r", "v", "is"))
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_RANGE = re.compile(r"(?:(.+)!)?([A-Za-z]+)[0-9]*:([A-Za-z]+)[0-9]*$", re.DOTALL)


def tab_schema(columns: tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(c, TYPED.get(c, T.StringType())) for c in columns])


@cache
def column_number(letters: str) -> int:
    """``A`` is 0, ``Z`` 25, ``AA`` 26."""
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - 64
    return number - 1


def parse_range(text: str) -> tuple[str, int, int]:
    """Tab name, first and last column of a range such as ``Lead_Data!A:U`` or ``'My tab'!B2:D``."""
    found = _RANGE.match(text)
    if not found or not found[1]:
        raise ValueError(f"{text!r} is not a range like Tab!A:U")
    tab = found[1][1:-1].replace("''", "'") if found[1].startswith("'") else found[1]
    return tab, column_number(found[2]), column_number(found[3])


def _unescaped(text: str) -> str:
    return _ESCAPE.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _text(cell: Element) -> str:
    """The text of a string element: its own or that of its formatted runs, without reading aids."""
    if len(cell) == 1 and cell[0].tag == _T:
        return _unescaped(cell[0].text or "")
    return _unescaped("".join([t.text or "" for child in cell for t in (
        [child] if child.tag == _T else child.findall(_T) if child.tag == _R else [])]))


def _elements(book: zipfile.ZipFile, name: str, tag: str) -> Iterator[Element]:
    """The finished elements of one kind in a part of the workbook; each is emptied after use."""
    wanted = f"{_MAIN}{tag}"
    with book.open(name) as part:
        events = iterparse(part, ("start", "end"))
        _, root = next(events)
        for event, element in events:
            if event == "end" and element.tag == wanted:
                yield element
                element.clear()
                if tag == "row":
                    root[-1].clear()


def _tab_part(book: zipfile.ZipFile, tab: str) -> str:
    links = {s.get("name"): s.get(_LINK) for s in _elements(book, "xl/workbook.xml", "sheet")}
    if tab not in links:
        raise ValueError(f"no tab {tab!r} in the workbook, only {sorted(links)}")
    with book.open("xl/_rels/workbook.xml.rels") as part:
        target = next(e.get("Target") for _, e in iterparse(part) if e.get("Id") == links[tab])
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def tab_rows(content: bytes, tab: str, first: int, last: int) -> Iterator[list[str | None]]:
    """The rows of a tab as texts, from column ``first`` to ``last``; empty cells are None and shift nothing."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        part = _tab_part(book, tab)
        shared = [_text(e) for e in _elements(book, "xl/sharedStrings.xml", "si")] \
            if "xl/sharedStrings.xml" in book.namelist() else []
        for row in _elements(book, part, "row"):
            values, at = [None] * (last - first + 1), -1
            for cell in row:
                place = cell.get("r")
                at = column_number(place.rstrip("0123456789")) if place else at + 1
                if not first <= at <= last:
                    continue
                kind = cell.get("t")
                value = None if kind == "inlineStr" else cell.find(_V)
                if kind == "inlineStr":
                    text = "".join([_text(child) for child in cell if child.tag == _IS])
                elif value is None or value.text is None:
                    text = None
                elif kind == "s":
                    text = shared[int(value.text)]
                elif kind == "b":
                    text = "true" if value.text == "1" else "false"
                elif kind == "str":
                    text = _unescaped(value.text)
                else:
                    text = None if kind == "e" else value.text
                values[at - first] = text or None
            yield values


def _unpacked(tab: str, first: int, last: int, skip: int, names: list[str]) -> Callable:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, pa.string()) for column in zip(*rows)], names)

        for files in batches:
            for content in files.column("content"):
                held = []
                for number, row in enumerate(tab_rows(content.as_py(), tab, first, last)):
                    if number >= skip:
                        held.append(row)
                    if len(held) == BATCH_ROWS:
                        yield batch(held)
                        held = []
                if held:
                    yield batch(held)
    return unpack


def read_workbook_tab(spark: SparkSession, path: str, cells: str, schema: T.StructType, skip: int = 1) -> DataFrame:
    """The rows of one tab from all workbooks under ``path``, its columns bound by position to ``schema``.

    ``cells`` names tab and columns, like ``Lead_Data!A:U``; other tabs and columns are not read. The first ``skip``
    rows of each tab are left out. Empty cells and empty texts are NULL, and so are values that don't fit a column's
    type. Numbers come as the workbook stores them. A workbook without the tab fails the job.
    """
    tab, first, last = parse_range(cells)
    if last - first + 1 != len(schema.fields):
        raise ValueError(f"{cells} has {last - first + 1} columns, {len(schema.fields)} declared")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True) \
        .load(path).select("content")
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = files.mapInArrow(_unpacked(tab, first, last, skip, texts.names), texts)
    return rows.select([F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
                        for f in schema.fields])


# The tab and columns of each feed in the team's workbooks, with the schema they are bound to.
FEED_TABS = {
    "crm_leads": ("Lead_Data!A:U", tab_schema(LEAD_TAB)),
    "campaign_sends": ("Campaign_Performance!A:P", tab_schema(SEND_TAB)),
    "invoice_lines": ("Invoice_Data!A:AB", INVOICE_SCHEMA),
}
