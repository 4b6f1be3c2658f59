"""Spreadsheet workbooks (XLSX) written and read on the executors.

XLSX is a zip of XML parts.  The encoder writes one sheet with a header row,
inline strings, numbers, and empty cells for NULL; the decoder reads the first
sheet of any workbook, with shared or inline strings, numbers and skipped
cells.  Both use only ``zipfile`` and ``xml.etree`` and run inside Spark tasks:
each contest's (or each file's) rows are one bounded group, never the whole
table.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from urllib.parse import quote
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame

# Largest number of rows (header included) a worksheet can hold.
MAX_SHEET_ROWS = 1_048_576

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')

# Characters that XML cannot hold, written as _xHHHH_, and underscores that would read as such.
_ESCAPED = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
_NOT_IN_SHEET_NAMES = re.compile(r"[\x00-\x1f\[\]:*?/\\]")


def sheet_name(key: str) -> str:
    """A valid worksheet name: the end of ``key``, forbidden characters replaced by '-'."""
    return _NOT_IN_SHEET_NAMES.sub("-", key)[-31:].strip("'") or "Sheet1"


def column_letter(index: int) -> str:
    """Spreadsheet column name of a 0-based column index (0 -> A, 26 -> AA)."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def column_index(letters: str) -> int:
    value = 0
    for ch in letters:
        value = value * 26 + (ord(ch) - 64)
    return value - 1


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)) or value is pd.NA:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>' if isinstance(value, float) else \
            f'<c r="{ref}"><v>{value}</v></c>'
    text = str(value)
    if text == "":
        return ""
    text = escape(_ESCAPED.sub(lambda m: f"_x{ord(m[0]):04X}_", text))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def encode_workbook(header: Sequence[str], rows: Sequence[Sequence], sheet: str = "Sheet1") -> bytes:
    """One-sheet XLSX bytes: a header row and one row per record; NULL and '' are empty cells."""
    if len(rows) + 1 > MAX_SHEET_ROWS:
        raise ValueError(f"{len(rows)} rows exceed the worksheet limit of {MAX_SHEET_ROWS - 1}")
    parts = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, record in enumerate([list(header)] + [list(x) for x in rows], start=1):
        cells = "".join(_cell(f"{column_letter(c)}{r}", v) for c, v in enumerate(record))
        parts.append(f'<row r="{r}">{cells}</row>')
    parts.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK.format(name=escape(sheet,
                                                                   {'"': "&quot;"})))
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/worksheets/sheet1.xml", "".join(parts))
    return buf.getvalue()


def _text(node) -> str:
    text = "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))
    return _ESCAPE.sub(lambda m: chr(int(m[1], 16)), text)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def decode_workbook(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text; blank or missing cells are None.

    Numbers that hold whole values come back without a decimal part.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        next_col = 0
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            col = column_index(re.match(r"[A-Z]+", ref).group(0)) if ref else next_col
            next_col = col + 1
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            elif kind == "s":
                value = shared[int(v.text)] if v is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = "true" if v.text.strip() == "1" else "false"
            else:
                number = float(v.text)
                value = str(int(number)) if number.is_integer() and abs(number) < 2 ** 53 else v.text
            values[col] = None if value == "" else value
        r = int(row.get("r")) if row.get("r") else len(rows) + 1
        while len(rows) < r - 1:
            rows.append([])
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def workbook_name(key: str) -> str:
    """File name of a contest's workbook: the key, percent-encoded, plus '.xlsx'."""
    return quote(key, safe="") + ".xlsx"


def _decode_files(batches: Iterator[pd.DataFrame], columns: Sequence[str],
                  aliases: dict[str, str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out: dict[str, list] = {c: [] for c in columns}
        for content in batch["content"]:
            rows = decode_workbook(bytes(content))
            if not rows:
                continue
            header = [aliases.get(h, h) if h is not None else None for h in rows[0]]
            for record in rows[1:]:
                named = {h: (record[i] if i < len(record) else None) for i, h in enumerate(header) if h}
                for c in columns:
                    out[c].append(named.get(c))
        yield pd.DataFrame(out, columns=list(columns))


def read_workbooks(spark, path: str, columns: Sequence[str], aliases: dict[str, str] | None = None,
                   glob: str = "*.xlsx") -> DataFrame:
    """Read the first sheet of every workbook below ``path`` as text columns.

    Header spellings are mapped by ``aliases``; a column a workbook lacks is
    NULL.  Each file is decoded in one task, so files are read in parallel.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("content")
    schema = ", ".join(f"`{c}` string" for c in columns)
    return files.mapInPandas(lambda it: _decode_files(it, list(columns), dict(aliases or {})), schema)
