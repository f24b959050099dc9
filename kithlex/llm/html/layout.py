"""Render an element tree as plain text."""

import re
import string
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

from kithlex.llm.html.tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    tag_set,
)

# Elements whose content is not displayed by a browser with scripting enabled.
HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table xmp")
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | tag_set("caption option tr")
_PREFORMATTED_TAGS = tag_set("pre textarea xmp")

# These limits bound table padding without dropping text: wider cells do not widen their column,
# longer spans are clamped, and cells beyond the column limit are stacked in the last column.
MAX_COLUMN_WIDTH = 60
MAX_SPAN = 32
MAX_COLUMNS = 128

# Indentation is capped, and tables nested beyond the limit are rendered one cell per line.
# Padding would otherwise grow quadratically with depth. Neither limit changes which words appear.
MAX_INDENT = 256
MAX_ALIGNED_TABLES = 64

_HIDDEN_STYLE = re.compile(
    r"(?:^|;)\s*+(?:display\s*:\s*none|content-visibility\s*:\s*hidden)", re.I
)
_VISIBILITY = re.compile(r"(?:^|;)\s*+visibility\s*:\s*(visible|hidden|collapse)", re.I)
_PREFORMATTED_STYLE = re.compile(r"white-space\s*:\s*pre", re.I)
_TEXT_ALIGN = re.compile(r"(?:^|;)\s*+text-align\s*:\s*(\w+)", re.I)
_SPACES = re.compile("  +")

# Fraction of a cell's padding placed to the left of its text, by alignment.
_LEFT_PADDING_RATIOS = {"center": 0.5, "right": 1.0, "end": 1.0}

# Roman numerals and their values.
_ROMAN = dict(
    M=1000, CM=900, D=500, CD=400, C=100, XC=90, L=50, XL=40, X=10, IX=9, V=5, IV=4, I=1
)

# Nodes to render, whether they are visible, and whether their whitespace is preserved.
_Content = tuple[list[Element | str], bool, bool]


def render(body: Element) -> str:
    """Render all visible text under the element."""
    builder = _TextBuilder()
    builder.add(body)
    return builder.text()


def _is_displayed(element: Element) -> bool:
    attributes = element.attributes
    return not (
        element.tag in HIDDEN_TAGS
        or "hidden" in attributes
        or (element.tag == "dialog" and "open" not in attributes)
        or ("style" in attributes and _HIDDEN_STYLE.search(attributes["style"]))
    )


def _is_visible(element: Element, parent_visible: bool) -> bool:
    """Resolve CSS `visibility`. Unlike `display`, a descendant can override a hidden ancestor."""
    declared = "style" in element.attributes and _VISIBILITY.findall(
        element.attributes["style"]
    )
    return declared[-1].lower() == "visible" if declared else parent_visible


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default


def _format_list_number(number: int, style: str) -> str:
    """Format a number as letters for `a`/`A`, Roman numerals for `i`/`I`, or digits otherwise."""
    label, remainder = "", number
    if style in ("a", "A"):
        while remainder > 0:
            remainder, letter_index = divmod(remainder - 1, 26)
            label = string.ascii_uppercase[letter_index] + label
    elif style in ("i", "I") and 0 < number < 4000:
        for numeral, value in _ROMAN.items():
            count, remainder = divmod(remainder, value)
            label += numeral * count
    return (label.lower() if style.islower() else label) or str(number)


class _ListMarkers:
    """Generates the item markers for a single list."""

    def __init__(self, parent: Element):
        self._style = parent.attributes.get("type", "1") if parent.tag == "ol" else None
        self._step = -1 if "reversed" in parent.attributes else 1
        items = (
            child for child in parent.children if getattr(child, "tag", "") == "li"
        )
        default_start = sum(map(_is_displayed, items)) if self._step < 0 else 1
        self._next = _parse_int_attribute(parent, "start", default_start)

    def take(self, item: Element) -> str:
        if self._style is None:
            return "- "
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{_format_list_number(number, self._style)}. "


class _TextBuilder:
    """Accumulates rendered text. Line breaks and spaces are deferred until more text follows."""

    def __init__(self, table_depth: int = 0):
        self._n_tables = table_depth
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False
        self._indent = ""
        self._marker = ""
        self._lists: list[_ListMarkers] = []

    def text(self) -> str:
        return "".join(self._parts)

    def add(self, node: Element | str, visible: bool = True) -> None:
        """Render the node, using an explicit stack instead of recursion to support any depth."""
        stack = [self._add_nodes([node], visible, False)]
        while stack:
            if content := next(stack[-1], None):
                stack.append(self._add_nodes(*content))
            else:
                stack.pop()

    def _add_nodes(
        self, nodes: list[Element | str], visible: bool, verbatim: bool
    ) -> Iterator[_Content]:
        for node in nodes:
            if isinstance(node, str):
                if visible:
                    (self._add_lines if verbatim else self._add_words)(node)
            elif _is_displayed(node):
                tag = node.tag
                nested_list = tag in LIST_TAGS and self._lists
                n_breaks = (
                    2
                    if tag in _PARAGRAPH_BREAK_TAGS and not nested_list
                    else int(tag in _LINE_BREAK_TAGS)
                )
                style = node.attributes.get("style")
                preformatted = tag in _PREFORMATTED_TAGS or bool(
                    style and _PREFORMATTED_STYLE.search(style)
                )
                self._separate(n_breaks)
                yield from self._add_content(
                    node, _is_visible(node, visible), verbatim or preformatted
                )
                self._separate(n_breaks)

    def _separate(self, n_breaks: int) -> None:
        if n_breaks > self._breaks and not self._marker:
            self._breaks = n_breaks

    def _add_content(
        self, element: Element, visible: bool, verbatim: bool
    ) -> Iterator[_Content]:
        tag, children, indent = element.tag, element.children, self._indent
        if tag == "table" and self._n_tables < MAX_ALIGNED_TABLES:
            self._add_lines(
                "\n".join(_render_table(element, visible, self._n_tables + 1))
            )
            return
        if tag == "br":
            self._breaks += 1
        elif tag in LIST_TAGS:
            self._lists.append(_ListMarkers(element))
        elif tag == "li":
            self._begin_item(element)
        elif tag in ("blockquote", "dd"):
            self._indent_by(2)
        elif tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        yield children, visible, verbatim
        if tag in LIST_TAGS:
            self._lists.pop()
        self._indent, self._marker = indent, self._marker[: len(indent)].rstrip()

    def _begin_item(self, item: Element) -> None:
        marker = self._lists[-1].take(item) if self._lists else "- "
        self._marker = self._marker.ljust(len(self._indent)) + marker
        self._indent_by(len(marker))

    def _indent_by(self, width: int) -> None:
        self._indent = " " * min(len(self._indent) + width, MAX_INDENT)

    def _add_words(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        if "  " in text:
            text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words)
            self._space = text.endswith(" ")

    def _add_lines(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if self._breaks or not self._parts:
            newlines = "\n" * self._breaks if self._parts else ""
            self._parts.append(newlines + self._marker.ljust(len(self._indent)))
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self._marker = 0, False, ""


class _CellLine(NamedTuple):
    text: str = ""
    leading_share: float = 0.0

    def padded(self, width: int) -> str:
        padding = max(width - _width(self.text), 0)
        left_padding = int(padding * self.leading_share)
        return " " * left_padding + self.text + " " * (padding - left_padding)


def _get_alignment(element: Element) -> str:
    declared = _TEXT_ALIGN.findall(element.attributes.get("style", ""))
    return (declared[-1] if declared else element.attributes.get("align", "")).lower()


def _render_lines(node: Element | str, visible: bool, table_depth: int) -> list[str]:
    builder = _TextBuilder(table_depth)
    builder.add(node, visible)
    return builder.text().split("\n")


def _iter_table_parts(
    parent: Element, visible: bool
) -> Iterator[tuple[Element | str, bool]]:
    """Yield rows and captions with their inherited visibility, flattening displayed row groups."""
    for child in parent.children:
        if isinstance(child, str) or child.tag not in ROW_GROUP_TAGS:
            yield child, visible
        elif _is_displayed(child):
            yield from _iter_table_parts(child, _is_visible(child, visible))


def _render_table(table: Element, visible: bool, table_depth: int) -> Iterator[str]:
    """Yield caption lines, then row lines with cells aligned left, right or center."""
    rows: list[dict[int, list[_CellLine]]] = []
    rowspan_ends: dict[int, int] = {}
    for part, parent_visible in _iter_table_parts(table, visible):
        if isinstance(part, str) or part.tag != "tr":
            yield from filter(None, _render_lines(part, parent_visible, table_depth))
        elif _is_displayed(part):
            row_visible = _is_visible(part, parent_visible)
            rows.append(
                _render_row_cells(
                    part, row_visible, len(rows), rowspan_ends, table_depth
                )
            )
    widths: dict[int, int] = {}
    for cells in rows:
        for column, lines in cells.items():
            line_widths = (_width(line.text) for line in lines)
            eligible_widths = (
                width for width in line_widths if width <= MAX_COLUMN_WIDTH
            )
            widths[column] = max(widths.get(column, 0), max(eligible_widths, default=0))
    columns = sorted(widths)
    for cells in filter(None, rows):
        row_columns = columns[: columns.index(max(cells)) + 1]
        for lines in zip_longest(
            *(cells.get(c, ()) for c in row_columns), fillvalue=_CellLine()
        ):
            yield "  ".join(
                line.padded(widths[c]) for c, line in zip(row_columns, lines)
            ).rstrip(" ")


def _render_row_cells(
    row: Element,
    visible: bool,
    row_index: int,
    rowspan_ends: dict[int, int],
    table_depth: int,
) -> dict[int, list[_CellLine]]:
    """Return the lines of non-empty cells by column, recording row spans in `rowspan_ends`."""
    cells, column = {}, 0
    for child in row.children:
        cell = child if isinstance(child, Element) else Element("td", children=[child])
        if not _is_displayed(cell):
            continue
        while rowspan_ends.get(column, 0) > row_index:
            column += 1
        if any(lines := _render_lines(cell, visible, table_depth)):
            left_ratio = _LEFT_PADDING_RATIOS.get(
                _get_alignment(cell) or _get_alignment(row), 0.0
            )
            column_lines = cells.setdefault(min(column, MAX_COLUMNS - 1), [])
            column_lines.extend(_CellLine(line, left_ratio) for line in lines)
        colspan, rowspan = (
            min(max(_parse_int_attribute(cell, n, 1), 1), MAX_SPAN)
            for n in ("colspan", "rowspan")
        )
        rowspan_ends.update(
            dict.fromkeys(range(column, column + colspan), row_index + rowspan)
        )
    return cells


def _width(text: str) -> int:
    """Return the display width of the text in terminal columns."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
