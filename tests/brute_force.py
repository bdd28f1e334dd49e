"""Brute-force Python reference implementations for results that SQL cannot express."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from schedule_audit.layouts import Field
from schedule_audit.lines import Line

_NULL_TOKENS = {"", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan"}
_DATE_FORMATS = {
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M": "%m/%d/%Y %I:%M:%S %p",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
}

Grid = list[list[str | None]]


@dataclass
class _Node:
    tag: str
    attributes: dict[str, str | None]
    children: list[_Node | str] = field(default_factory=list)

    def visible(self) -> Iterator[_Node | str]:
        for child in self.children:
            style = (
                "" if isinstance(child, str) else child.attributes.get("style") or ""
            )
            if "display:none" not in style.lower().replace(" ", ""):
                yield child

    def find(self, tags: set[str], stop_at: str = "") -> Iterator[_Node]:
        for child in self.visible():
            if isinstance(child, _Node) and child.tag != stop_at:
                if child.tag in tags:
                    yield child
                yield from child.find(tags, stop_at)

    def text(self) -> str:
        return "".join(
            part if isinstance(part, str) else part.text() for part in self.visible()
        )

    def span(self, name: str) -> int:
        value = self.attributes.get(name) or ""
        return max(int(value), 1) if value.isdigit() else 1


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [_Node("document", {})]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("td", "th", "tr"):
            self._close({"td", "th"})
        if tag == "tr":
            self._close({"tr"})
        node = _Node(tag, dict(attributes))
        self.path[-1].children.append(node)
        if tag not in ("br", "input", "meta", "img"):
            self.path.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag})

    def handle_data(self, data: str) -> None:
        self.path[-1].children.append(data)

    def _close(self, tags: set[str]) -> None:
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag in tags:
                del self.path[depth:]
                return
            if self.path[depth].tag == "table":
                return


def html_grids(html: str | None) -> list[Grid]:
    """Parse a document into a DOM tree and return each table as a rectangular grid of cell text."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return [_build_grid(table) for table in builder.path[0].find({"table"})]


def _build_grid(table: _Node) -> Grid:
    rows = list(table.find({"tr"}, stop_at="table"))
    cell_texts = {}
    for row_idx, row in enumerate(rows):
        col_idx = 0
        for cell in row.find({"td", "th"}, stop_at="table"):
            while (row_idx, col_idx) in cell_texts:
                col_idx += 1
            text = " ".join(cell.text().split())
            for r in range(row_idx, min(row_idx + cell.span("rowspan"), len(rows))):
                for c in range(col_idx, col_idx + cell.span("colspan")):
                    cell_texts.setdefault(
                        (r, c), None if text in _NULL_TOKENS else text
                    )
    width = max((c + 1 for _, c in cell_texts), default=0)
    return [[cell_texts.get((r, c)) for c in range(width)] for r in range(len(rows))]


def get_current_landings(
    files: Iterable[dict], select_fn: Callable = max
) -> list[dict]:
    by_name = group(
        files, lambda file: (file["as_of"], file["download_id"], file["file_name"])
    )
    return [
        select_fn(versions, key=lambda f: (f["landed_at"], f["file_id"]))
        for versions in by_name.values()
    ]


def iter_export_rows(files: Iterable[dict], line: Line) -> Iterator[tuple[dict, dict]]:
    """Yield the lineage and raw cell text of each row in the coverage line's export files."""
    for file in files:
        grids = (
            html_grids(file["html"]) if file["file_name"] == line.export_name else []
        )
        header, *rows = grids[0] if grids and grids[0] else [[]]
        for src_row, row in enumerate(rows, start=1):
            lineage = {key: file[key] for key in ("file_id", "as_of", "download_id")}
            cell_texts = {
                name: row[header.index(title)] if title in header else None
                for name, title in line.layout.headers.items()
            }
            yield lineage | {"src_row": src_row}, cell_texts


def export_rows(files: Iterable[dict], line: Line) -> list[dict]:
    return [
        lineage
        | {
            column.name: parse_cell(cell_texts[column.name], column)
            for column in line.layout.fields
        }
        for lineage, cell_texts in iter_export_rows(files, line)
    ]


def parse_cell(text: str | None, column: Field) -> object:
    if text is None or column.type == "string":
        return clean_identifier(text) if column.wrapped else text
    if column.type == "date":
        return parse_date(text)
    digits = text.replace(",", "")
    if column.type == "int":
        is_int32 = re.fullmatch("-?[0-9]+", digits) and -(2**31) <= int(digits) < 2**31
        return int(digits) if is_int32 else None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", digits):
        return None
    amount = Decimal(digits).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def clean_identifier(identifier: str | None) -> str | None:
    return identifier and "".join(
        c for c in identifier if c not in '="' and not c.isspace()
    )


def parse_date(text: str) -> date | None:
    for pattern, date_format in _DATE_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                break
    return None


def group[Item, Key](
    items: Iterable[Item], key: Callable[[Item], Key]
) -> dict[Key, list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def find_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> set[frozenset[Node]]:
    """Return the connected components of an undirected graph as sets of nodes."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted([components[a], components[b]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return set(
        map(
            frozenset,
            {id(members): members for members in components.values()}.values(),
        )
    )


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (lat, lon) points given in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )
