"""Resolve cell positions in irregular HTML, the only parsing step that SQL cannot express.

Nesting, hidden elements and spans depend on preceding markup, so tags are parsed sequentially.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# These mark the start of a plain cell, and of a plain row with its first plain cell. Both are
# whitespace, so any occurrence in the source document can safely be replaced with a space.
CELL_DELIMITER = "\v"
ROW_DELIMITER = "\f"

# Match plain cell and row start tags (no span, not hidden), along with the end tags they imply.
_PLAIN_TAG_TAIL = r"""(?:\s++(?!style|rowspan|colspan)\w++(?:="[^"<>]*+"|=\w++)?)*+>"""
_WHITESPACE = r"[ \t\r\n]"
_TAG_REPLACEMENTS = {
    rf"</t[dh]>{_WHITESPACE}++<t[dh]{_PLAIN_TAG_TAIL}": f"{CELL_DELIMITER} ",
    rf"<(?:/t[dh]><)?t[dh]{_PLAIN_TAG_TAIL}": CELL_DELIMITER,
    rf"<(?:/t[dh]><)?(?:/tr><)?tr{_PLAIN_TAG_TAIL}{CELL_DELIMITER}": ROW_DELIMITER,
    rf"<(?:/t[dh]>{_WHITESPACE}*+<)?(?:/tr>{_WHITESPACE}*+<)?tr{_PLAIN_TAG_TAIL}{_WHITESPACE}*+{CELL_DELIMITER}": f"{ROW_DELIMITER} ",
}

# It is safe to split a document after such a tag: no entity or pattern above extends past it.
CHUNK_BOUNDARY = r"<(?!/t[dhr]|tr)[^<>]*+>"

# A comment, tag or declaration. On malformed input, `html.parser` may raise or take quadratic time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*"[^"]*+"?|=\s*'[^']*+'?|[^>])*+)(?P<complete>>?)
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SPAN = re.compile(r"\s*0*([1-9][0-9]{0,17})\s*")

# From the HTML standard: allowed parents of table elements, start tags that implicitly close an
# open element, void elements and raw text elements.
_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_ALLOWED_PARENTS = {
    **dict.fromkeys([*_SECTION_TAGS, "caption", "colgroup"], {"table"}),
    "tr": {"table", *_SECTION_TAGS},
    **dict.fromkeys(["td", "th"], {"table", *_SECTION_TAGS, "tr"}),
}
_BLOCK_TAGS = {
    "p",
    "div",
    "table",
    "form",
    "ul",
    "ol",
    "dl",
    "pre",
    "hr",
    "h1",
    "h2",
    "h3",
    "h4",
}
_IMPLIED_END_TAGS = {**dict.fromkeys(_BLOCK_TAGS, "p"), "li": "li", "option": "option"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}|\Z", re.IGNORECASE) for name in ("script", "style")
}


class _Cell(NamedTuple):
    """A single cell, or consecutive plain cells with their texts joined by `CELL_DELIMITER`."""

    pieces: list[str]
    rowspan: int = 1
    colspan: int = 1


@dataclass(eq=False)
class Grid:
    """A table stored as rows of raw cell texts joined by `CELL_DELIMITER`.

    A row with a multi-column cell is followed by `ROW_DELIMITER` and each cell's end position.
    """

    number: int
    rows: list[str] = field(default_factory=list)
    header: str | None = None
    width: int = 0
    height: int = 0
    _from_above: list[tuple[int, int, str, int]] = field(default_factory=list)

    def add_row(self, cells: list[_Cell]) -> None:
        if self._from_above or any(cell.rowspan * cell.colspan > 1 for cell in cells):
            row, width = self._fit_between_spans(cells)
        else:
            row = CELL_DELIMITER.join(["".join(cell.pieces) for cell in cells])
            width = row.count(CELL_DELIMITER) + bool(cells)
        self.rows.append(row)
        self.header = self.header if self.height else row
        self.width, self.height = max(self.width, width), self.height + 1

    def take_rows(self) -> tuple[int, list[str]]:
        """Drain the row buffer, returning the index of its first row and the rows."""
        rows, self.rows = self.rows, []
        return self.height - len(rows), rows

    def _fit_between_spans(self, cells: list[_Cell]) -> tuple[str, int]:
        spans, column = self._from_above, 0
        occupied = sorted(spans, reverse=True)
        for fragments, rowspan, colspan in cells:
            for text in "".join(fragments).split(CELL_DELIMITER):
                while occupied and occupied[-1][0] <= column:
                    column = max(column, occupied.pop()[1])
                spans.append((column, column := column + colspan, text, rowspan))
        self._from_above = [
            (*span, rows_left - 1) for *span, rows_left in spans if rows_left > 1
        ]
        boundaries = sorted({0, *(boundary for span in spans for boundary in span[:2])})
        texts = [""] * (len(boundaries) - 1)
        for start, end, text, _ in reversed(spans):
            start_idx = bisect_left(boundaries, start)
            end_idx = bisect_left(boundaries, end)
            texts[start_idx:end_idx] = [text] * (end_idx - start_idx)
        ends_suffix = (
            f"{ROW_DELIMITER}{boundaries[1:]}" if boundaries[-1] > len(texts) else ""
        )
        return CELL_DELIMITER.join(texts) + ends_suffix, boundaries[-1]


class _Element(NamedTuple):
    """An open element with its enclosing table, row and cells."""

    name: str
    hidden: bool = False
    grid: Grid | None = None
    row: list[_Cell] | None = None
    cells: tuple[_Cell, ...] = ()


def parse_grids(chunks: Iterable[str]) -> Iterator[list[Grid]]:
    """Yield the visible tables that overlap each chunk of a document, including nested tables.

    Every chunk but the last must end with a `CHUNK_BOUNDARY`. Tables are numbered in start tag
    order.
    """
    parser, carryover = _TableParser(), ""
    for idx, chunk in enumerate(chunks):
        if idx:
            yield parser.take_grids()
        chunk = (
            chunk.replace(CELL_DELIMITER, " ")
            .replace(ROW_DELIMITER, " ")
            .replace("</td><td>", CELL_DELIMITER)
        )
        for pattern, replacement in _TAG_REPLACEMENTS.items():
            chunk = re.sub(pattern, replacement, chunk, flags=re.IGNORECASE | re.ASCII)
        carryover = parser.read(carryover + chunk)
    parser.close_from(1)
    yield parser.take_grids()


class _TableParser:
    def __init__(self) -> None:
        self.open = [_Element("#document")]
        self.grids: list[Grid] = []
        self.tables = 0

    def read(self, html: str) -> str:
        """Parse a chunk whose plain cell and row tags have been replaced with delimiters.

        If it ends inside a tag, comment or script, return the prefix needed to resume parsing.
        """
        position = 0
        while tag := _MARKUP.search(html, position):
            self.take_text(html[position : tag.start()])
            name = (tag["name"] or "").lower()
            position = tag.end()
            if tag["complete"] and tag["end"]:
                self.end(name)
            elif tag["complete"] and name in _RAW_TEXT_END:
                position = _RAW_TEXT_END[name].search(html, position).start()
                self.take_text(
                    re.sub(
                        f"[{CELL_DELIMITER}{ROW_DELIMITER}]",
                        "",
                        html[tag.end() : position],
                    )
                )
                if position == len(html):
                    return f"<{name}>"
            elif tag["complete"]:
                self.start(name, tag["attributes"])
            elif name:
                return tag[0]
            elif tag[0].startswith("<!--") and not tag[0].endswith("-->", len("<!--")):
                return "<!--"
        self.take_text(html[position:])
        return ""

    def take_grids(self) -> list[Grid]:
        chunk_grids = self.grids
        open_grids = {element.grid for element in self.open}
        self.grids = [grid for grid in chunk_grids if grid in open_grids]
        return chunk_grids

    def take_text(self, text: str) -> None:
        rest_of_row, *rows = text.split(ROW_DELIMITER)
        rest_of_cell, delimiter, cells = rest_of_row.partition(CELL_DELIMITER)
        self._add_to_cells(_decode_entities(rest_of_cell))
        if delimiter:
            self.start("td")
            self._add_to_cells(_decode_entities(cells))
        if rows and self.open[-1].grid is not None:
            self.end("tr")
            *complete_rows, last_row = map(_decode_entities, rows)
            section = self.open[-1]
            for row in () if section.hidden else complete_rows:
                section.grid.add_row([_Cell([row])])
                if section.cells:
                    self._add_to_cells(row.replace(CELL_DELIMITER, ""))
            self.start("td")
            self._add_to_cells(last_row)

    def start(self, name: str, attributes: str = "") -> None:
        if name in _ALLOWED_PARENTS:
            if self.open[-1].grid is None:
                return
            self._close_up_to(_ALLOWED_PARENTS[name])
            if name in ("td", "th") and self.open[-1].name != "tr":
                self._open("tr", "")
        elif name in _IMPLIED_END_TAGS:
            self.end(_IMPLIED_END_TAGS[name], within=("ul", "ol"))
        if name not in _VOID_TAGS:
            self._open(name, attributes)

    def end(self, name: str, within: tuple[str, ...] = ()) -> None:
        in_table = self.open[-1].grid is not None
        if in_table and name in _ALLOWED_PARENTS:
            self._close_up_to(_ALLOWED_PARENTS[name])
        elif in_table and name == "table":
            self._close_up_to({"table"})
            self.open.pop()
        elif self.open[-1].name == name or self.open[-1].hidden:
            # A mismatched end tag matters only if it closes a hidden element.
            for depth in range(len(self.open) - 1, 0, -1):
                candidate = self.open[depth].name
                if candidate == name:
                    self.close_from(depth)
                if (
                    candidate in (name, "table", *within)
                    or candidate in _ALLOWED_PARENTS
                ):
                    break

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            if element.name == "tr" and not element.hidden:
                element.grid.add_row(element.row)

    def _close_up_to(self, parents: set[str]) -> None:
        while self.open[-1].name not in parents:
            self.close_from(len(self.open) - 1)

    def _open(self, name: str, attributes: str) -> None:
        matches = reversed(_ATTRIBUTE.findall(attributes))
        attrs = {key.lower(): "".join(value) for key, *value in matches}
        _, hidden, grid, row, cells = self.open[-1]
        hidden = hidden or ("style" in attrs and bool(_HIDDEN.search(attrs["style"])))
        if name == "table":
            grid = Grid(self.tables)
            if not hidden:
                self.grids.append(grid)
                self.tables += 1
        elif name == "tr":
            row = []
        elif name in ("td", "th") and not hidden:
            row.append(
                _Cell(
                    [],
                    _parse_span(attrs.get("rowspan")),
                    _parse_span(attrs.get("colspan")),
                )
            )
            cells = (*cells, row[-1])
        self.open.append(_Element(name, hidden, grid, row, cells))

    def _add_to_cells(self, text: str) -> None:
        element = self.open[-1]
        if text and element.cells and not element.hidden:
            *outer_cells, current_cell = element.cells
            current_cell.pieces.append(text)
            for cell in outer_cells:
                cell.pieces.append(text.replace(CELL_DELIMITER, ""))


def _decode_entities(text: str) -> str:
    """Decode HTML entities, with a fast path for the most common ones."""
    if "&" not in text:
        return text
    return unescape(
        text.replace("&quot;", '"').replace("&#34;", '"').replace("&nbsp;", " ")
    )


def _parse_span(value: str | None) -> int:
    match = _SPAN.fullmatch(value) if value else None
    return int(match[1]) if match else 1
