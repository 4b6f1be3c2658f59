"""Extract the tables inside elements of one CSS class from stored HTML pages.

Pages are parsed on the executors with the standard-library HTML parser, one
Arrow batch of pages at a time (``mapInPandas``).  Each table gets its number
in document order and each row its number within the table, so the row order
that carries meaning on a result page (blocks of candidates, the party list)
survives as explicit ordinal columns.

Only tables that are closed before the end of the document count: a page cut
off mid-table yields just the tables finished before the cut.  Besides the
table rows, every page yields one summary row (``table_no = 0``) holding the
number of complete tables, so completeness checks need no second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Class of the page elements that hold the result tables.
RESULT_CLASS = "col-xl-3-of-6"

# Elements that never have content or an end tag.
_VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                   "param", "source", "track", "wbr"})

PARSED_SCHEMA = ("page_id long, contest_id string, fetched_at timestamp, http_status int, "
                 "n_tables int, table_no int, row_no int, cells array<string>")


class _TableCollector(HTMLParser):
    """Collects the complete tables found inside elements carrying ``css_class``."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.stack: list[tuple[str, bool]] = []
        self.class_depth = 0
        self.tables: list[list[list[str]]] = []
        self.table: list[list[str]] | None = None
        self.table_level = 0
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag in _VOID:
            return
        classes = (dict(attrs).get("class") or "").split()
        is_class = self.css_class in classes
        self.stack.append((tag, is_class))
        if is_class:
            self.class_depth += 1
        if tag == "table":
            if self.table is None and self.class_depth > 0:
                self.table = []
                self.table_level = len(self.stack)
        elif self.table is not None and len(self.stack) > self.table_level:
            if tag == "tr":
                self._end_cell()
                self._end_row()
                self.row = []
            elif tag in ("td", "th"):
                self._end_cell()
                if self.row is None:
                    self.row = []
                self.cell = []

    def handle_startendtag(self, tag, attrs):
        if tag not in _VOID:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _VOID or not any(t == tag for t, _ in self.stack):
            return
        while self.stack:
            t, is_class = self.stack.pop()
            if is_class:
                self.class_depth -= 1
            self._closed(t)
            if t == tag:
                break

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)

    def _closed(self, tag):
        if self.table is None:
            return
        if tag in ("td", "th"):
            self._end_cell()
        elif tag == "tr":
            self._end_cell()
            self._end_row()
        elif tag == "table" and len(self.stack) == self.table_level - 1:
            self._end_cell()
            self._end_row()
            self.tables.append(self.table)
            self.table = None

    def _end_cell(self):
        if self.cell is not None:
            if self.row is None:
                self.row = []
            self.row.append("".join(self.cell).strip())
            self.cell = None

    def _end_row(self):
        if self.row is not None and self.table is not None:
            self.table.append(self.row)
        self.row = None


def extract_tables(html: str | None, css_class: str = RESULT_CLASS) -> list[list[list[str]]]:
    """The complete tables inside ``css_class`` elements, as lists of rows of cell texts."""
    if html is None:
        return []
    collector = _TableCollector(css_class)
    collector.feed(html)
    return collector.tables


# Largest number of parsed rows handed back to Spark at once, so a batch of
# long pages never turns into one huge frame in the Python worker.
OUTPUT_ROWS = 65_536

_OUTPUT_COLUMNS = ("page_id", "contest_id", "fetched_at", "http_status", "n_tables", "table_no",
                   "row_no", "cells")


def _parse_batches(batches: Iterator[pd.DataFrame], css_class: str) -> Iterator[pd.DataFrame]:
    out = {k: [] for k in _OUTPUT_COLUMNS}
    for batch in batches:
        for page_id, contest_id, fetched_at, status, html in zip(
                batch["page_id"], batch["contest_id"], batch["fetched_at"], batch["http_status"],
                batch["html"]):
            found = extract_tables(html, css_class)
            rows = [(0, 0, None)] + [(t, r, cells) for t, table in enumerate(found, start=1)
                                     for r, cells in enumerate(table, start=1)]
            for table_no, row_no, cells in rows:
                out["page_id"].append(page_id)
                out["contest_id"].append(contest_id)
                out["fetched_at"].append(fetched_at)
                out["http_status"].append(status)
                out["n_tables"].append(len(found))
                out["table_no"].append(table_no)
                out["row_no"].append(row_no)
                out["cells"].append(cells)
            if len(out["page_id"]) >= OUTPUT_ROWS:
                yield pd.DataFrame(out)
                out = {k: [] for k in _OUTPUT_COLUMNS}
    if out["page_id"]:
        yield pd.DataFrame(out)


def parse_pages(pages: DataFrame, css_class: str = RESULT_CLASS) -> DataFrame:
    """Parse every page into its table rows plus one summary row per page.

    Input columns: page_id, contest_id, fetched_at, http_status, html.  Output
    follows :data:`PARSED_SCHEMA`; the summary row has table_no = row_no = 0
    and NULL cells.  Pages without HTML yield only the summary (n_tables 0).
    """
    cols = pages.select("page_id", "contest_id", "fetched_at",
                        F.col("http_status").cast("int").alias("http_status"), "html")
    return cols.mapInPandas(lambda it: _parse_batches(it, css_class), PARSED_SCHEMA)


def html_tables(pages: DataFrame, css_class: str = RESULT_CLASS) -> DataFrame:
    """Rows of every table inside ``css_class`` elements: (page_id, table_no, row_no, cells)."""
    parsed = parse_pages(pages.filter(F.col("html").isNotNull()), css_class)
    return parsed.filter(F.col("table_no") >= 1).select("page_id", "table_no", "row_no", "cells")
