"""Drug names from landed catalogue listing pages.

Listing HTML is not well-formed (unclosed ``<li>``), so Spark's XPath functions
cannot read it. A small tolerant scanner on the standard library's HTML
tokenizer runs in an Arrow-batched pandas UDF, one page per value; Spark
distributes the pages and explodes the extracted names.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Where the desktop list of names sits: a div with this id that is a direct
# child of a div whose class attribute contains the marker.
CONTAINER_ID = "desktop-all-drugs-container"
PARENT_CLASS_MARKER = "allDrugs"

# Elements that never have content or an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _SpanCollector(HTMLParser):
    """Collects the leading own text of each span inside the listing container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, bool]] = []  # (tag, is_container, is_parent)
        self.depth_in_container = 0
        self.names: list[str | None] = []
        self.capturing: int | None = None  # index into names of the open span's text
        self.buffer: list[str] = []

    def _close_capture(self) -> None:
        if self.capturing is not None:
            text = "".join(self.buffer)
            self.names[self.capturing] = text if text else None
            self.capturing = None
            self.buffer = []

    def _inside(self) -> bool:
        return any(is_container for _, is_container, _ in self.stack)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_capture()
        if tag == "span" and self._inside():
            self.names.append(None)
            self.capturing = len(self.names) - 1
        if tag in _VOID:
            return
        attr = dict(attrs)
        parent_ok = bool(self.stack) and self.stack[-1][2]
        is_container = tag == "div" and attr.get("id") == CONTAINER_ID and parent_ok
        is_parent = tag == "div" and PARENT_CLASS_MARKER in (attr.get("class") or "")
        self.stack.append((tag, is_container, is_parent))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_capture()
        if tag == "span" and self._inside():
            self.names.append(None)

    def handle_endtag(self, tag: str) -> None:
        self._close_capture()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.capturing is not None:
            self.buffer.append(data)


def listing_span_names(html: str | None) -> list[str | None]:
    """Names of one page in document order; None where a span starts with a child tag."""
    if html is None:
        return []
    parser = _SpanCollector()
    parser.feed(html)
    parser.close()
    parser._close_capture()
    return parser.names


@pandas_udf(ArrayType(StringType()))
def _span_names(pages: pd.Series) -> pd.Series:
    return pages.map(listing_span_names)


def span_names(html: Column) -> Column:
    """array<string> of listing names of each page."""
    return _span_names(html)


def extract_listing_names(listing_pages: DataFrame) -> DataFrame:
    """The names table: page_id, pos (0-based within the page) and drug_name.

    Only pages with status 200 are read; repeated names are all kept.
    """
    pages = listing_pages.where(F.col("status") == 200).select("page_id", "html")
    names = pages.select(
        "page_id", F.posexplode_outer(span_names(F.col("html"))).alias("pos", "drug_name")
    )
    return names.where(F.col("pos").isNotNull())


def skipped_pages(listing_pages: DataFrame) -> DataFrame:
    """Pages not read because their status is not 200, counted per status."""
    return (
        listing_pages.where(F.col("status").isNull() | (F.col("status") != 200))
        .groupBy("status")
        .agg(F.count("*").alias("pages"))
    )
