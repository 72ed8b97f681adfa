"""Extract the visible text of HTML pages, with a layout similar to a text-mode browser's.

Block elements start on a new line, and those with margins are surrounded by blank lines. List items
are bulleted or numbered and indented, table cells are aligned in columns, and preformatted text is
preserved. Navigation and footers are visible, so they are kept. Visibility is determined by tags,
attributes and inline styles; style sheets and scripts are not evaluated. No shuffle is required.

Edge cases: null or empty HTML yields an empty string, and malformed markup is repaired rather than
rejected. Rows are processed independently, so null ids and duplicates need no special handling.
Empty input yields an empty result. An existing column with the output column's name is overwritten.
"""

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pricetrail.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)
from pricetrail.llm.text import sanitize_utf8
from pricetrail.llm.workers import ship_package

# Tags that are hidden, have margins or preserve whitespace under default browser styles.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
TAGS_WITH_MARGINS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())

INDENT, BULLET, COLUMN_GAP = "    ", "* ", "  "

# Cells are not aligned beyond these limits, which bounds the padding. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400
MAX_SPAN = 100

_BLOCK_LEVEL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option"}
_COLLAPSIBLE_WHITESPACE = re.compile(r" [ \t\n\f]+|[\t\n\f][ \t\n\f]*")
_CSS_DECLARATION = re.compile(r"(?:^|;)\s*+([\w-]++)\s*+:\s*+([\w-]++)")
_NUMBER = re.compile(r"\s*(-?\d{1,9})")


def extract_text(pages: DataFrame, output_col: str = "text") -> DataFrame:
    """Add a column containing the visible text of each page's `html`."""
    ship_package(pages.sparkSession)

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_visible_text(html.as_py()) for html in html_batch], pa.string()
        )

    return pages.withColumn(output_col, extract_text_udf(sanitize_utf8("html")))


def extract_visible_text(html: str) -> str:
    """Return the visible text of a single HTML page."""
    return "\n".join(_Flow().of_children(parse_html(html)))


class _Flow:
    """Renders one layout box as lines of text, inheriting its initial state from the parent box."""

    def __init__(self, parent_flow: "_Flow | None" = None):
        self.visible = parent_flow.visible if parent_flow else True
        self.preformatted = parent_flow.preformatted if parent_flow else False
        self.in_list = parent_flow.in_list if parent_flow else False
        self._numbering: tuple[int, int] | None = None
        self._lines: list[str] = []
        self._line: list[str] = []
        self._space_due = self._margin_due = False

    def of_children(self, element: Element) -> list[str]:
        self._add_children(element)
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add_children(self, element: Element) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        elif (
            element.tag in PREFORMATTED_TAGS
            and children
            and isinstance(children[0], str)
        ):
            children = [children[0].removeprefix("\n"), *children[1:]]
        for child in children:
            self._add(child)

    def _add(self, node: Element | str) -> None:
        if isinstance(node, str):
            self._add_text(node)
            return
        style = _parse_inline_style(node)
        if _is_hidden(node, style):
            return
        saved_state = self.visible, self.preformatted, self.in_list
        is_block = _is_block(node, style)
        has_margins = node.tag in TAGS_WITH_MARGINS and not (
            node.tag in LIST_TAGS and self.in_list
        )
        self._take_on(node, style)
        if is_block:
            self._end_line(has_margins)
        self._add_content(node)
        if is_block:
            self._end_line(has_margins)
        self.visible, self.preformatted, self.in_list = saved_state

    def _take_on(self, element: Element, style: dict[str, str]) -> "_Flow":
        if "visibility" in style:
            self.visible = style["visibility"] not in ("hidden", "collapse")
        self.preformatted |= element.tag in PREFORMATTED_TAGS
        if "white-space" in style:
            self.preformatted = style["white-space"].startswith(("pre", "break"))
        return self

    def _add_content(self, element: Element) -> None:
        if element.tag == "br":
            self._break_line()
        elif element.tag in LIST_TAGS:
            self._add_list(element)
        elif element.tag == "li":
            self._add_indented(element, self._next_marker(element))
        elif element.tag in ("blockquote", "dd"):
            self._add_indented(element, INDENT)
        elif element.tag == "table":
            self._add_lines(
                _align_table_rows(
                    [list(self._cells(*row)) for row in self._rows(element, self)]
                )
            )
        else:
            self._add_children(element)

    def _add_text(self, text: str) -> None:
        if not self.visible:
            self._space_due = True
        elif self.preformatted:
            for line_idx, line in enumerate(text.split("\n")):
                if line_idx:
                    self._break_line()
                self._write(line)
        else:
            if "  " in text or "\n" in text or "\t" in text or "\f" in text:
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            self._space_due |= text.startswith(" ")
            self._write(text.strip(" "))
            self._space_due |= text.endswith(" ")

    def _write(self, text: str) -> None:
        if text:
            self._line.append(f" {text}" if self._space_due and self._line else text)
            self._space_due = False

    def _break_line(self) -> None:
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(), []
        if line and self._margin_due and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._margin_due = False

    def _end_line(self, margin: bool = False) -> None:
        if self._line:
            self._break_line()
        self._margin_due |= margin

    def _add_lines(self, lines: list[str]) -> None:
        self._end_line()
        for line in lines:
            self._write(line)
            self._break_line()

    def _add_indented(self, element: Element, marker: str) -> None:
        lines = _Flow(self).of_children(element)
        hanging_indent = " " * len(marker)
        self._add_lines(
            [(hanging_indent if i else marker) + line for i, line in enumerate(lines)]
        )

    def _add_list(self, element: Element) -> None:
        saved_numbering, self._numbering, self.in_list = self._numbering, None, True
        if element.tag == "ol" and "reversed" in element.attributes:
            item_count = sum(
                getattr(child, "tag", "") == "li" for child in element.children
            )
            self._numbering = _parse_int_attribute(element, "start", item_count), -1
        elif element.tag == "ol":
            self._numbering = _parse_int_attribute(element, "start", 1), 1
        self._add_children(element)
        self._numbering = saved_numbering

    def _next_marker(self, item: Element) -> str:
        if self._numbering is None:
            return BULLET
        next_number, step = self._numbering
        number = _parse_int_attribute(item, "value", next_number)
        self._numbering = number + step, step
        return f"{number}. "

    def _rows(
        self, group: Element, parent_flow: "_Flow"
    ) -> Iterator[tuple[Element, "_Flow"]]:
        for part, flow in self._table_parts(
            group, ROW_GROUP_TAGS | {"tr", "form"}, parent_flow
        ):
            yield from [(part, flow)] if part.tag == "tr" else self._rows(part, flow)

    def _cells(self, row: Element, parent_flow: "_Flow") -> Iterator["_Cell"]:
        for cell, flow in self._table_parts(row, CELL_TAGS, parent_flow):
            spans = (
                _parse_int_attribute(cell, attr, 1) for attr in ("colspan", "rowspan")
            )
            yield _Cell(
                flow.of_children(cell), *(min(max(span, 1), MAX_SPAN) for span in spans)
            )

    def _table_parts(
        self, parent: Element, tags: frozenset[str], parent_flow: "_Flow"
    ) -> Iterator[tuple[Element, "_Flow"]]:
        """Yield visible children in `tags`; render captions and other content above the table."""
        for child in parent.children:
            if getattr(child, "tag", "") not in tags:
                self._add(child)
            elif not _is_hidden(child, style := _parse_inline_style(child)):
                yield child, _Flow(parent_flow)._take_on(child, style)


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _align_table_rows(rows: list[list[_Cell]]) -> list[str]:
    """Render table rows as lines of text, aligning each cell to its column offset."""
    grid: list[list[tuple[int, _Cell]]] = []
    occupied_until: dict[int, int] = {}
    for row_idx, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while occupied_until.get(column, 0) > row_idx:
                column += 1
            grid[-1].append((column, cell))
            for column in range(column, column + cell.columns):
                occupied_until[column] = row_idx + cell.rows

    offsets = [0]
    for column, cell in sorted(
        chain(*grid), key=lambda entry: entry[0] + entry[1].columns
    ):
        offsets += offsets[-1:] * (column + cell.columns + 1 - len(offsets))
        if cell.lines:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offsets[-1] = max(offsets[-1], offsets[column] + width + len(COLUMN_GAP))

    lines = []
    for row in grid:
        height = max((len(cell.lines) for _, cell in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, cell in row:
            for i, line in enumerate(cell.lines):
                gap = min(offsets[column], MAX_TABLE_WIDTH) - line_widths[i]
                padding = max(gap, len(COLUMN_GAP) if line_widths[i] else 0)
                line_parts[i].append(" " * padding + line)
                line_widths[i] += padding + _display_width(line)
        lines += map("".join, line_parts)
    return lines


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(char) else 1 + (east_asian_width(char) in "WF") for char in line
    )


def _parse_inline_style(element: Element) -> dict[str, str]:
    style = element.attributes.get("style")
    return dict(_CSS_DECLARATION.findall(style.lower())) if style else {}


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    return (
        element.tag in HIDDEN_TAGS
        or "hidden" in element.attributes
        or style.get("display") == "none"
        or (element.tag == "dialog" and "open" not in element.attributes)
    )


def _is_block(element: Element, style: dict[str, str]) -> bool:
    if "display" in style:
        return not style["display"].startswith(("inline", "contents"))
    return element.tag in _BLOCK_LEVEL_TAGS


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
