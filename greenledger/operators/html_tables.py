"""Extract one HTML table from each stored web page.

Parsing nested elements needs a stack, which column expressions lack, so this step runs in Python over Arrow
batches. It only extracts the cells; interpreting them is left to column expressions.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import islice
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    transform,
)
from pyspark.sql.types import ArrayType, StringType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_ROWS = pa.list_(
    pa.list_(pa.struct([("text", pa.string()), ("href", pa.string())]))
)
_SPARK_ROWS = ArrayType(
    ArrayType(StructType().add("text", StringType()).add("href", StringType()))
)

# The elements that HTML defines as having no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")

_START = attrgetter("start")
# Cells use far more memory as Python objects than as markup, so flush a batch after this many bytes of HTML.
_BYTES_PER_BATCH = 256 * 1024
# An Arrow batch holds thousands of rows, so pages are sent to Python in chunks of this size to bound batch memory.
_CHUNK_BYTES = 1024

Cell = tuple[str, str | None]


@dataclass(frozen=True)
class TableSelector:
    """Specifies which table rows to extract from a page.

    Selects the first table with `css_class`, inside the first form named `form_name` if one is
    given. With `prefer_body`, only its first `tbody` is read if it has one. Rows with fewer than
    `width` cells are skipped, and longer rows are truncated to `width`.
    """

    css_class: str
    width: int
    form_name: str | None = None
    prefer_body: bool = False


@dataclass(slots=True)
class _Element:
    """An HTML element spanning the token range [`start`, `end`)."""

    name: str
    attributes: str
    start: int
    end: int

    def attribute(self, attr_name: str) -> str | None:
        """Return an attribute's unescaped value, or None if absent. Uses the last occurrence if it is repeated."""
        values = [
            value
            for name, *value in _ATTRIBUTE.findall(self.attributes)
            if name.lower() == attr_name
        ]
        return unescape("".join(values[-1])) if values else None


def _scan(html: str) -> tuple[dict[str, list[_Element]], list[str]]:
    """Return the page's elements by tag name, in document order, and the text following each markup token.

    An end tag closes the nearest open element with that name and any elements still open inside it.
    """
    parts = _MARKUP.split(html)
    texts = parts[4::4]
    elements = defaultdict(list)
    open_counts = defaultdict(int)
    stack = []
    for token_idx, (tag, attributes) in enumerate(zip(parts[2::4], parts[3::4])):
        if tag is None:
            continue
        name = tag.lower().removeprefix("/")
        if tag[0] != "/":
            element = _Element(name, attributes, token_idx, token_idx)
            elements[name].append(element)
            if not (
                name in _VOID_ELEMENTS
                or (attributes.endswith("/") and _SELF_CLOSING.search(attributes))
            ):
                element.end = len(texts)
                stack.append(element)
                open_counts[name] += 1
            continue
        while open_counts[name]:
            element = stack.pop()
            element.end = token_idx
            open_counts[element.name] -= 1
            if element.name == name:
                break
    return elements, texts


def table_rows(html: str, selector: TableSelector) -> list[list[Cell]]:
    """Return the selected rows of one page. Each cell is a tuple of its text and the `href` of its first link."""
    elements, texts = _scan(html)

    def find_all(parent: _Element | None, name: str) -> Iterator[_Element]:
        candidates = elements[name]
        if parent and candidates:
            for idx in range(
                bisect_right(candidates, parent.start, key=_START), len(candidates)
            ):
                if candidates[idx].start >= parent.end:
                    break
                yield candidates[idx]

    def parse_cell(cell: _Element) -> Cell:
        text = "".join(
            [unescape(fragment).strip() for fragment in texts[cell.start : cell.end]]
        )
        for link in find_all(cell, "a"):
            if (href := link.attribute("href")) is not None:
                return text, href
        return text, None

    scope = _Element("", "", -1, len(texts))
    if selector.form_name:
        scope = next(
            (
                form
                for form in find_all(scope, "form")
                if form.attribute("name") == selector.form_name
            ),
            None,
        )
    tables = find_all(scope, "table")
    scope = next(
        (
            table
            for table in tables
            if selector.css_class in (table.attribute("class") or "").split()
        ),
        None,
    )
    if selector.prefer_body:
        scope = next(find_all(scope, "tbody"), scope)
    rows = (
        list(islice(find_all(row, "td"), selector.width))
        for row in find_all(scope, "tr")
    )
    return [
        [parse_cell(cell) for cell in cells]
        for cells in rows
        if len(cells) == selector.width
    ]


def extract_table(
    pages: DataFrame, selector: TableSelector, html_col: str = "html"
) -> DataFrame:
    """Replace `html_col` with `rows`: an array of rows, each an array of (`text`, `href`) cells.

    Pages are parsed in their input partitions, so the HTML is never shuffled. A null page, or one
    without the table, yields an empty array.
    """
    passthrough_fields = [field for field in pages.schema if field.name != html_col]

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_buffer = bytearray()
        for batch in batches:
            page_ends, rows, parsed_bytes = [], [], 0
            for idx, value in enumerate(batch.column(html_col)):
                page_buffer += (chunk := value.as_buffer())
                if len(chunk) != _CHUNK_BYTES:
                    page_ends.append(idx)
                    rows.append(table_rows(page_buffer.decode(), selector))
                    parsed_bytes += len(page_buffer)
                    page_buffer.clear()
                if rows and (parsed_bytes >= _BYTES_PER_BATCH or idx + 1 == len(batch)):
                    yield batch.take(page_ends).drop_columns([html_col]).append_column(
                        "rows", pa.array(rows, _ARROW_ROWS)
                    )
                    page_ends, rows, parsed_bytes = [], [], 0

    return _split_into_chunks(pages, html_col).mapInArrow(
        parse_batches, StructType(passthrough_fields).add("rows", _SPARK_ROWS)
    )


def _split_into_chunks(pages: DataFrame, html_col: str) -> DataFrame:
    """Explode each page into consecutive rows of `_CHUNK_BYTES`, terminated by a shorter, possibly empty, chunk."""
    markup = col(html_col)
    starts = sequence(lit(1), length(markup) + 1, lit(_CHUNK_BYTES))
    chunks = transform(starts, lambda start: substring(markup, start, _CHUNK_BYTES))
    return pages.withColumn(
        html_col, coalesce(markup, lit("")).cast("binary")
    ).withColumn(html_col, explode(chunks))
