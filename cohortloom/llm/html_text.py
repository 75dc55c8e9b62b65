"""Convert HTML to plain text, preserving block spacing, lists and table alignment."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.llm.batches import make_struct_array, apply_text_kernel
from cohortloom.llm.documents import with_struct_fields
from cohortloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    names,
    parse_visible_tree,
)

BULLET = "- "
INDENT = "  "
COLUMN_GAP = 2
MAX_COLUMN_WIDTH = 80
MAX_COLUMNS = 64

_COLLAPSIBLE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_LINE_BREAK_TAGS = BLOCKS | CELLS | names("caption option tr")
_BLOCK_DISPLAYS = names("block flex grid list-item table table-row")


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _width(line: str) -> int:
    """Return the display width of a line in a monospace font."""
    if line.isascii():
        return len(line)
    base_chars = (
        character for character in line if not unicodedata.combining(character)
    )
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in base_chars)


def _format_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield aligned table lines. A cell over ``MAX_COLUMN_WIDTH`` shifts the next cell right."""
    widths = [0] * MAX_COLUMNS
    for column, span, lines in sorted(
        (c for row in rows for c in row), key=lambda c: c.span
    ):
        required_width = min(max(map(_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )
    offsets = [0, *accumulate(widths)]
    for row in rows:
        for line_no in range(max((len(cell.lines) for cell in row), default=0)):
            line = ""
            for column, _, lines in row:
                if line_no < len(lines) and lines[line_no]:
                    padding = max(
                        offsets[column] - _width(line), COLUMN_GAP if line else 0
                    )
                    line += " " * padding + lines[line_no]
            yield line


class _TextBuilder:
    """Text buffer that defers line breaks, spaces and list markers until content is written."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False
        self.indent = self.next_indent = ""
        self.counters: list[int | None] = []

    def write(self, text: str) -> None:
        """Append a line fragment verbatim, after any pending whitespace and list markers."""
        if not text:
            return
        if self.breaks or not self.parts:
            self.parts.append("\n" * self.breaks * bool(self.parts) + self.next_indent)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space, self.next_indent = 0, False, self.indent

    def gap(self, min_breaks: int) -> None:
        """Request at least ``min_breaks`` line breaks. Adjacent gaps collapse like CSS margins."""
        self.breaks = max(self.breaks, min_breaks)

    @contextmanager
    def indented(self, marker: str) -> Iterator[None]:
        """Prefix the next line with ``marker`` and indent subsequent lines by its length."""
        outer_indent = self.indent
        self.indent, self.next_indent = (
            outer_indent + " " * len(marker),
            self.next_indent + marker,
        )
        yield
        self.indent, self.next_indent = (
            outer_indent,
            self.next_indent[: len(outer_indent)],
        )

    def _text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_no, line in enumerate(text.split("\n")):
                self.breaks += line_no > 0
                self.write(line)
        else:
            text = _COLLAPSIBLE.sub(" ", text)
            self.space |= text.startswith(" ")
            self.write(text.strip(" "))
            self.space |= text.endswith(" ")

    def _margin(self, element: Element) -> int:
        display = element.style.get("display", "")
        if display.startswith("inline"):
            return 0
        if element.tag in PARAGRAPHS:
            return 1 if element.tag in LISTS and self.counters else 2
        return int(element.tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)

    def _marker(self, item: Element) -> str:
        if not self.counters or self.counters[-1] is None:
            return BULLET
        self.counters[-1] = _parse_int_attribute(item, "value", self.counters[-1] + 1)
        return f"{self.counters[-1]}. "

    def _children(self, element: Element, preformatted: bool) -> None:
        for child in element.children:
            self.render(child, preformatted)

    def render(self, node: Element | str, preformatted: bool = False) -> None:
        """Render a node and its descendants."""
        if isinstance(node, str):
            self._text(node, preformatted)
            return
        preformatted |= node.tag in PREFORMATTED or node.style.get(
            "white-space", ""
        ).startswith("pre")
        margin = self._margin(node)
        self.gap(margin)
        if node.tag == "br":
            self.breaks += 1
        elif node.tag == "table":
            self._table(node)
        elif node.tag in LISTS:
            self.counters.append(
                _parse_int_attribute(node, "start", 1) - 1 if node.tag == "ol" else None
            )
            self._children(node, preformatted)
            self.counters.pop()
        elif margin and node.tag in ("blockquote", "dd", "li"):
            with self.indented(self._marker(node) if node.tag == "li" else INDENT):
                self._children(node, preformatted)
        else:
            self._children(node, preformatted)
        self.gap(margin)

    def _parts(self, parent: Element, tags: frozenset[str]) -> Iterator[Element]:
        """Yield children matching ``tags``; render captions and other content above the table."""
        for child in parent.children:
            if isinstance(child, Element) and child.tag in tags:
                yield child
            else:
                self.render(child)

    def _grid(self, table: Element) -> Iterator[list[_Cell]]:
        """Yield each row's cells, skipping columns occupied by a rowspan from an earlier row."""
        for group in self._parts(table, ROW_GROUPS):
            next_free_row = [0] * MAX_COLUMNS
            for row_no, row in enumerate(self._parts(group, names("tr"))):
                cells, column = [], 0
                for cell in self._parts(row, CELLS):
                    while column < MAX_COLUMNS and next_free_row[column] > row_no:
                        column += 1
                    span = max(
                        min(
                            _parse_int_attribute(cell, "colspan", 1),
                            MAX_COLUMNS - column,
                        ),
                        1,
                    )
                    end_row = row_no + _parse_int_attribute(cell, "rowspan", 1)
                    next_free_row[column : column + span] = [end_row] * span
                    cells.append(_Cell(column, span, _render_text(cell).split("\n")))
                    column += span
                yield cells

    def _table(self, table: Element) -> None:
        """Render a data table as aligned columns, or a layout table one cell at a time."""
        rows = list(self._grid(table))
        cells = [cell for row in rows for cell in row]
        is_data_table = table.attributes.get("role") != "presentation" and all(
            cell.column < MAX_COLUMNS and "" not in cell.lines[1:] for cell in cells
        )
        for lines in (
            [_format_table(rows)] if is_data_table else (cell.lines for cell in cells)
        ):
            for line in lines:
                self.gap(1 if line or is_data_table else 2)
                self.write(line)
            self.gap(2)


def _render_text(root: Element) -> str:
    builder = _TextBuilder()
    builder.render(root)
    return "".join(builder.parts)


def render_page(html: str) -> tuple[str | None, str]:
    """Return a page's title and visible text."""
    root, title = parse_visible_tree(html)
    return title, _render_text(root)


def _render_pages(pages: pa.Array) -> pa.Array:
    titles, texts = zip(*map(render_page, pages.to_pylist()))
    return make_struct_array(
        title=pa.array(titles, pa.string()), text=pa.array(texts, pa.string())
    )


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, replacing any columns with those names.

    Paragraphs, headings, lists and tables are separated by a blank line and other blocks by a line
    break. List items are marked and indented, and table cells are padded into columns. Content
    hidden by a tag, attribute, inline style or simple rule in an embedded style sheet is omitted.
    Linked style sheets are not fetched, and scripts are not run.

    Malformed HTML is repaired rather than rejected. A null or empty page produces empty text, and
    a missing title is null. Rows are processed independently without a shuffle, so duplicates are
    preserved and an empty input gives an empty result.
    """
    return with_struct_fields(
        pages,
        apply_text_kernel(_render_pages, "title string, text string", html_column),
    )
