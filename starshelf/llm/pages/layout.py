"""Render the visible content of an element tree as plain text, preserving block, list and table structure."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from starshelf.llm.pages.styles import Rules, parse_page_rules, resolve_style
from starshelf.llm.pages.tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
)

# Cells are aligned up to this character column. Beyond it they are appended unaligned, to keep padding bounded.
MAX_ALIGNED_WIDTH = 240

_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr p pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = frozenset(["pre", "textarea", "xmp"])
_BLOCK_DISPLAYS = frozenset(["block", "flex", "grid", "list-item", "table"])
_INDENTS = {"blockquote": "  ", "dd": "  "}
_CELL_GAP = "  "

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")

# A layout step is a generator that yields child steps, each of which must complete before it resumes.
_Step = Iterator["_Step"]


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    rules: Rules
    visible: bool = True
    preformatted: bool = False
    # Holds the next item number in an ordered list. Empty in other lists, and None outside lists.
    numbering: list[int] | None = None
    # Rows collected so far for the enclosing table. None outside tables and inside cells.
    rows: list[list] | None = None


class _Cell(NamedTuple):
    lines: list[str]
    n_columns: int
    n_rows: int


class _Flow:
    """Output buffer holding completed, indented lines and the pending inline text of the current line."""

    def __init__(self, indent: int = 0):
        self.indent = indent
        self.lines = []
        self._inline = []
        self._verbatim = False
        self._gap = False

    def write(self, text: str, preformatted: bool) -> None:
        for line_index, line in enumerate(text.split("\n") if preformatted else [text]):
            if line_index:
                self.end_line(even_if_empty=True)
            self._inline.append(line)
            self._verbatim |= preformatted

    def end_line(self, even_if_empty: bool = False, gap: bool = False) -> None:
        line = "".join(self._inline)
        line = (
            (line if self._verbatim else _WHITESPACE_PATTERN.sub(" ", line).lstrip(" "))
            .replace("\xa0", " ")
            .rstrip()
        )
        self._inline, self._verbatim = [], False
        if line or (even_if_empty and self.lines):
            self.add_lines([line])
        self._gap |= gap

    def add_lines(self, lines: list[str]) -> None:
        self._extend(
            [line and " " * self.indent + line for line in lines]
            if self.indent
            else lines
        )

    def add_nested(self, nested_flow: "_Flow", marker: str) -> None:
        """Append a nested flow, already indented further by the marker's width, with the marker on its first line."""
        first_line = [
            line and " " * self.indent + marker + line[nested_flow.indent :]
            for line in nested_flow.lines[:1]
        ]
        self._extend(first_line + nested_flow.lines[1:])

    def _extend(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * bool(
                self._gap and self.lines and self.lines[-1] and lines[0]
            ) + lines
            self._gap = False


def render_text(root: Element) -> str:
    """Render the visible text, separating paragraphs with a blank line and other blocks with a line break."""
    flow = _Flow()
    # Use an explicit stack, since pages can nest deeper than Python's recursion limit.
    stack = [_fill_flow(root, _LayoutContext(parse_page_rules(root)), flow)]
    while stack:
        if child_step := next(stack[-1], None):
            stack.append(child_step)
        else:
            stack.pop()
    return "\n".join(flow.lines)


def _fill_flow(element: Element, context: _LayoutContext, flow: _Flow) -> _Step:
    """Lay out the element's children in the flow, then flush the last line and strip trailing blank lines."""
    yield _lay_out_children(element, context, flow)
    flow.end_line()
    while flow.lines and not flow.lines[-1]:
        flow.lines.pop()


def _lay_out_children(element: Element, context: _LayoutContext, flow: _Flow) -> _Step:
    is_collapsed = element.tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, str):
            if context.visible and not is_collapsed:
                flow.write(child, context.preformatted)
        elif child.tag not in _NON_RENDERED_TAGS and (
            not is_collapsed or child.tag == "summary"
        ):
            yield _lay_out(child, context, flow)


def _lay_out(element: Element, context: _LayoutContext, flow: _Flow) -> _Step:
    tag, attributes, _ = element
    style = resolve_style(element, context.rules)
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    if style.get("display", "none" if is_hidden else "") == "none":
        return
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or style.get("white-space", "").startswith("pre"):
        context = context._replace(preformatted=True)

    if tag == "br":
        flow.end_line(even_if_empty=True)
    elif tag in _LINE_BREAK_TAGS or style.get("display") in _BLOCK_DISPLAYS:
        needs_gap = tag in _PARAGRAPH_TAGS and not (
            tag in LIST_TAGS and context.numbering is not None
        )
        flow.end_line(gap=needs_gap)
        yield _lay_out_block(element, context, flow)
        flow.end_line(gap=needs_gap)
    else:
        yield _lay_out_children(element, context, flow)


def _lay_out_block(element: Element, context: _LayoutContext, flow: _Flow) -> _Step:
    tag = element.tag
    if tag == "li" or tag in _INDENTS:
        marker = _INDENTS.get(tag) or _format_list_marker(element, context.numbering)
        nested_flow = _Flow(flow.indent + len(marker))
        yield _fill_flow(element, context, nested_flow)
        flow.add_nested(nested_flow, marker)
    elif tag in LIST_TAGS:
        numbering = [_parse_int_attribute(element, "start", 1)] if tag == "ol" else []
        yield _lay_out_children(element, context._replace(numbering=numbering), flow)
    elif tag == "table":
        # Captions and content outside cells are written immediately, so they precede the rows, as in a browser.
        rows = []
        yield _lay_out_children(
            _move_footer_last(element), context._replace(rows=rows), flow
        )
        flow.end_line()
        flow.add_lines(list(_render_table_rows(rows)))
    elif tag in CELL_TAGS and context.rows:
        spans = (
            max(1, _parse_int_attribute(element, name, 1))
            for name in ("colspan", "rowspan")
        )
        cell_flow = _Flow()
        yield _fill_flow(element, context._replace(rows=None), cell_flow)
        context.rows[-1].append(_Cell(cell_flow.lines, *spans))
    else:
        if tag == "tr" and context.rows is not None:
            context.rows.append([])
        yield _lay_out_children(element, context, flow)


def _format_list_marker(item: Element, numbering: list[int] | None) -> str:
    if not numbering:
        return "- "
    number = _parse_int_attribute(item, "value", numbering[0])
    numbering[0] = number + 1
    return f"{number}. "


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _move_footer_last(table: Element) -> Element:
    return table._replace(
        children=sorted(
            table.children, key=lambda child: getattr(child, "tag", "") == "tfoot"
        )
    )


def _render_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the text lines of a table, with each cell left-aligned in its column."""
    positioned_rows = []
    rowspan_ends = {}
    spans_by_end = defaultdict(list)
    for row_index, row in enumerate(rows):
        positioned_rows.append([])
        column = 0
        for cell in row:
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            end = min(column + cell.n_columns, MAX_ALIGNED_WIDTH)
            rowspan_ends.update(
                dict.fromkeys(range(column, end), row_index + cell.n_rows)
            )
            if cell.lines:
                positioned_rows[-1].append((column, cell.lines))
                spans_by_end[end].append(
                    (column, max(map(_display_width, cell.lines)) + len(_CELL_GAP))
                )
            column = end
    column_offsets = [0]
    for end in range(1, max(spans_by_end, default=0) + 1):
        required_offsets = [
            column_offsets[column] + width
            for column, width in spans_by_end[end]
            if column < end
        ]
        column_offsets.append(
            min(max([column_offsets[-1], *required_offsets]), MAX_ALIGNED_WIDTH)
        )
    for cells in positioned_rows:
        line_parts, line_widths = defaultdict(list), defaultdict(int)
        for column, lines in cells:
            for line_index, line in enumerate(lines):
                line_parts[line_index].append(
                    " " * (column_offsets[column] - line_widths[line_index])
                    + line
                    + _CELL_GAP
                )
                line_widths[line_index] += _display_width(line_parts[line_index][-1])
        yield from ("".join(parts).rstrip() for parts in line_parts.values())


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
