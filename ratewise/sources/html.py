"""Extraction of table rows from scraped HTML pages.

Pages are parsed with the standard library's tokenising ``html.parser`` inside
``mapInPandas``: attribute values may contain ``>``, so stripping tags with a
regular expression would leak attribute text into cells.  Each page is parsed on
its own, so the work spreads over however many tasks hold the pages.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The twelve fields of a screener row, after the leading flag cell.
TRADE_FIELDS = ["filed_at", "trade_date", "ticker", "company", "insider", "title", "trade_type",
                "price", "qty", "owned", "own_change", "value"]


class _RowCollector(HTMLParser):
    """Collects the text of every cell of every <tr>, rows in the order in which they begin.

    A table inside a cell has rows of its own; its text also counts to the cell around it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[list[str]]] = []
        self._row: list[list[str]] | None = None
        self._cell: list[str] | None = None
        self._around: list[tuple[list[list[str]] | None, list[str] | None]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._around.append((self._row, self._cell))
            self._row = self._cell = None
        elif tag == "tr":
            self._row, self._cell = [], None
            self.rows.append(self._row)
        elif tag == "td" and self._row is not None:
            self._cell = []
            self._row.append(self._cell)
        elif tag in ("th", "tbody", "thead"):
            self._cell = None

    def handle_endtag(self, tag):
        if tag == "td":
            self._cell = None
        elif tag in ("tr", "tbody", "thead"):
            self._row = self._cell = None
        elif tag == "table":
            self._row, self._cell = self._around.pop() if self._around else (None, None)

    def handle_data(self, data):
        for cell in (self._cell, *(cell for _, cell in self._around)):
            if cell is not None:
                cell.append(data)


def table_rows(html: str, skip: int = 1, width: int = len(TRADE_FIELDS)) -> list[list[str | None]]:
    """Cells ``skip`` .. ``skip + width - 1`` of each data row, trimmed; short rows padded with None."""
    parser = _RowCollector()
    parser.feed(html or "")
    parser.close()
    out = []
    for cells in filter(None, parser.rows):
        picked = ["".join(c).strip() for c in cells[skip:skip + width]]
        out.append(picked + [None] * (width - len(picked)))
    return out


TRADE_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in TRADE_FIELDS])


def _trade_batches(batches):
    cols = [f.name for f in TRADE_SCHEMA.fields]
    for pdf in batches:
        records = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for i, fields in enumerate(table_rows(html), start=1):
                records.append([page_id, i, *fields])
        out = pd.DataFrame.from_records(records, columns=cols)
        out["page_id"] = out["page_id"].astype("int64")
        out["row_no"] = out["row_no"].astype("int32")
        yield out


def extract_html_rows(pages: DataFrame) -> DataFrame:
    """One row per data row of each page: (page_id, row_no, twelve trimmed text fields)."""
    return pages.select("page_id", "html").mapInPandas(_trade_batches, TRADE_SCHEMA)
