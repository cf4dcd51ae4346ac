"""Cell values of ``.xlsx`` workbooks, from a folder or from a table that holds the files.

Spark has no spreadsheet source. Each workbook is one row, so workbooks are spread over tasks. A task reads a
sheet's XML piece by piece and passes its cells on in portions, so that it never holds a whole sheet; only a workbook's
shared texts are kept while it is read. Values are text exactly as stored. Formulas are not evaluated; a formula
cell gives its cached value.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

#: Cells that are passed on at once.
PORTION = 20_000


def column_number(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(node: ET.Element) -> str:
    """The text of a cell or a shared item: its own, or that of its differently formatted parts."""
    return "".join(t.text or "" for part in (f"{_MAIN}t", f"{_MAIN}r/{_MAIN}t") for t in node.findall(part))


def _finished(stream, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of an XML stream, each dropped from memory after use."""
    path: list[ET.Element] = []
    for event, node in ET.iterparse(stream, events=("start", "end")):
        if event == "start":
            path.append(node)
            continue
        path.pop()
        if node.tag == f"{_MAIN}{tag}":
            yield node
            if path:
                path[-1].remove(node)


def _cells(row: ET.Element, shared: list[str]) -> Iterator[tuple[int, str]]:
    """``(column, value)`` of a row's cells that have a value."""
    for i, c in enumerate(row.findall(f"{_MAIN}c"), start=1):
        ref, kind = _REF.match(c.get("r") or ""), c.get("t")
        inline, v = c.find(f"{_MAIN}is"), c.find(f"{_MAIN}v")
        if kind == "inlineStr" and inline is not None:
            value = _text(inline)
        elif v is not None:
            value = shared[int(v.text)] if kind == "s" else v.text or ""
        else:
            continue
        yield column_number(ref[1]) if ref else i, value


def workbook_cells(content: bytes) -> Iterator[tuple[str, int, int, str]]:
    """``(sheet, row_no, col_no, value)`` of every non-empty cell of one workbook, sheet by sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names, shared, targets = set(z.namelist()), [], {}
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as stream:
                shared = [_text(item) for item in _finished(stream, "si")]
        if "xl/_rels/workbook.xml.rels" in names:
            targets = {rel.get("Id"): rel.get("Target") for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
        for sheet in ET.fromstring(z.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
            target = targets.get(sheet.get(_REL_ID), "")
            member = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            if member not in names:
                continue
            with z.open(member) as stream:
                for n, row in enumerate(_finished(stream, "row"), start=1):
                    for col_no, value in _cells(row, shared):
                        yield sheet.get("name"), int(row.get("r") or n), col_no, value


def cells_of(files: DataFrame, key: str = "path", skip_broken: bool = False) -> DataFrame:
    """``(key, sheet, row_no, col_no, value)`` of every workbook in ``files``, whose column ``content`` holds the file.

    With ``skip_broken``, a workbook that is missing or can't be read gives one row more, without a sheet and with the
    reason as its value. Otherwise it is an error.
    """
    kind = f"{key} {files.schema[key].dataType.simpleString()}, sheet string, row_no int, col_no int, value string"
    types = [pa.string(), pa.int32(), pa.int32(), pa.string()]

    def cells(content: bytes | None) -> Iterator[tuple]:
        try:
            yield from workbook_cells(content or b"")
        except (zipfile.BadZipFile, ET.ParseError, KeyError, IndexError, ValueError, EOFError, zlib.error) as e:
            if not skip_broken:
                raise
            yield None, None, None, f"{type(e).__name__}: {e}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for some in batched(cells(batch.column(1)[i].as_py()), PORTION):
                    columns = [pa.array(c, t) for c, t in zip(zip(*some), types, strict=True)]
                    keys = batch.column(0).take(pa.array([i] * len(some)))
                    yield pa.RecordBatch.from_arrays([keys, *columns], names=[key, "sheet", "row_no", "col_no", "value"])

    return files.select(key, "content").mapInArrow(run, kind)


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, sheet, row_no, col_no, value)`` for all ``.xlsx`` files under ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
    return cells_of(files.load(folder))


def sheet_records(cells: DataFrame, header_row: int = 1) -> DataFrame:
    """``(path, sheet, row_no, column, value)``: data cells named by the header row of their sheet."""
    header = cells.filter(F.col("row_no") == header_row).select(
        "path", "sheet", "col_no", F.col("value").alias("column")
    )
    body = cells.filter(F.col("row_no") > header_row)
    return body.join(header, ["path", "sheet", "col_no"], "left").select(
        "path", "sheet", "row_no", F.coalesce("column", F.concat(F.lit("col_"), F.col("col_no").cast("string"))).alias("column"),
        "value",
    )
