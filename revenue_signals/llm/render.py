"""Layout-aware text of web pages.

A page becomes a tree by HTML's rules for implied and unclosed tags. All
visible text is then laid out as a browser would place it: blocks on lines
of their own with a blank line around paragraphs, lists with bullets or
numbers, indented by depth, tables in aligned columns, preformatted text as
it stands. Scripts, styles, the head, hidden elements and comments are not
visible. Elements may be nested to any depth; time grows with the size of
the page and of its text.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!?/?[a-zA-Z](?:[^<>\"']|\"[^\"]*\"|'[^']*')*>|<[!?/][^>]*>|[^<]+|<", re.S)
_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = set("head script style template noscript title iframe object canvas audio video datalist".split())
#: Inside a drawing or formula, these describe it and aren't shown.
DESCRIPTIONS = set("desc defs metadata symbol annotation annotation-xml".split())
RAW = set("script style textarea title".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = PARAGRAPHS | set("html body div section article aside header footer nav main address li dt dd tr caption form fieldset legend figcaption details summary thead tbody tfoot center option optgroup".split())
#: What may stand in a head; anything else, and any text, ends it.
HEAD = set("title meta link base basefont bgsound style script noscript noframes template".split())
#: An opening tag closes these open elements, up to the nearest of the elements in the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}), "thead": ({"tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
    "body": ({"head"}, {"html"}), "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
}
#: A part of a table stands directly in one of these, whatever is open inside them.
PLACES = {tag: {"table"} for tag in ("caption", "colgroup", "thead", "tbody", "tfoot")} | {
    "col": {"table", "colgroup"}, "tr": {"table", "thead", "tbody", "tfoot"},
    "td": {"table", "thead", "tbody", "tfoot", "tr"}, "th": {"table", "thead", "tbody", "tfoot", "tr"},
}
#: Between a table's cells only these stay where they are; other content moves before the table.
UNSEEN = set("style script template input form".split())


@dataclass
class Node:
    """An element with its attributes, and its children: elements and texts."""

    tag: str
    attributes: str = ""
    children: list[Node | str] = field(default_factory=list)

    def attribute(self, name: str) -> str | None:
        """The value of an attribute ("" if it has none), or None."""
        for key, *values in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return html.unescape("".join(values))
        return None

    @property
    def visible(self) -> bool:
        """Whether a browser shows the element."""
        if self.tag in INVISIBLE:
            return False
        if not self.attributes:
            return True
        style = (self.attribute("style") or "").replace(" ", "").lower()
        return self.attribute("hidden") is None and not re.search(r"display:none|visibility:hidden", style) and (self.tag != "input")


class _Open:
    """The open elements from the root inwards, with the places of each tag among them."""

    def __init__(self, root: Node) -> None:
        self.nodes, self.places = [root], defaultdict(list)

    @property
    def last(self) -> Node:
        return self.nodes[-1]

    def push(self, node: Node) -> None:
        self.places[node.tag].append(len(self.nodes))
        self.nodes.append(node)

    def close(self, place: int) -> None:
        """Close the element at a place, with all inside it."""
        while len(self.nodes) > place:
            self.places[self.nodes.pop().tag].pop()

    def pop(self) -> None:
        self.close(len(self.nodes) - 1)

    def innermost(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of these tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def close_inside(self, tags: Iterable[str], place: int) -> None:
        """Close all elements with one of these tags that are inside the one at a place."""
        found = [at[i] for at in (self.places[tag] for tag in tags) if (i := bisect_right(at, place)) < len(at)]
        if found:
            self.close(min(found))

    def add(self, child: Node | str) -> None:
        """Put a child into the last open element, or before the table if it has no place between the table's cells."""
        if self.last.tag == "colgroup" and not (child.isspace() if isinstance(child, str) else child.tag in ("col", "template")):
            self.pop()
        if self.last.tag in PLACES["td"] and not (child.isspace() if isinstance(child, str) else child.tag in PLACES or child.tag in UNSEEN):
            table = self.innermost(["table"])
            if table:
                self.nodes[table - 1].children.insert(-1, child)  # an open element is its parent's last child
                return
        self.last.children.append(child)


def parse(page: str) -> Node:
    """The page's tree. Any text gives one: stray end tags are ignored, open elements end where their parent does."""
    root = Node("html")
    open_, raw = _Open(root), None
    for token in _TOKEN.findall(page):
        if raw:  # inside a script or the like, only its own end tag counts
            if token[:2] == "</" and token[2 : 2 + len(raw)].lower() == raw:
                open_.pop()
                raw = None
            elif raw == "textarea":
                open_.last.children.append(html.unescape(token))
            continue
        if token[0] != "<" or len(token) == 1:
            if open_.last.tag == "head" and not token.isspace():
                open_.pop()
            open_.add(html.unescape(token))
            continue
        named = _NAME.match(token)
        if not named:
            continue
        tag = named[1].lower()
        if token[1] == "/":
            own = open_.innermost([tag])
            # Nothing around a table or a cell ends inside it, but for the table itself.
            if own and (tag == "table" or own > open_.innermost({"table"} if tag in PLACES else {"table", "caption", "td", "th"} - {tag})):
                open_.close(own)
            continue
        if tag == "html":
            continue
        if open_.last.tag == "head" and tag not in HEAD:
            open_.pop()
        closed, within = CLOSES.get(tag, ({"p"}, {"td", "th", "li", "div", "table"}) if tag in BLOCKS else (set(), set()))
        open_.close_inside(closed, open_.innermost(within))
        if tag in ("li", "dt", "dd", "td", "th") and open_.last.tag == "p":
            open_.pop()
        in_table = open_.innermost(["table"])
        if tag in PLACES and in_table:
            while open_.last.tag not in PLACES[tag]:
                open_.pop()
            if tag in ("td", "th") and open_.last.tag != "tr":
                row = Node("tr")
                open_.last.children.append(row)
                open_.push(row)
        elif tag == "table" and in_table and open_.last.tag in PLACES["td"]:  # a table between cells ends the one around it
            open_.close(in_table)
        between = open_.last.tag in PLACES["td"]
        node = Node(tag, token[named.end() : -1].rstrip("/"))
        if tag in DESCRIPTIONS and open_.innermost(["svg", "math"]):
            node.attributes = " hidden"
        open_.add(node)
        if tag not in EMPTY and token[-2] != "/" and not (tag == "form" and between):
            open_.push(node)
            raw = tag if tag in RAW else None
    return root


def _width(text: str) -> int:
    """Columns that a text takes; East Asian wide characters take two, combining marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


@dataclass
class _Block:
    """Lines and blocks of lines, with what stands before the first line and before all others that aren't empty."""

    lines: list[str | _Block]
    first: str = ""
    rest: str = ""
    trimmed: bool = False


def _flat(lines: list[str | _Block]) -> list[str]:
    """All lines of all blocks, each with what its blocks put before it."""
    out: list[str] = []
    # What to put before a first line, before a first line that is empty, and before later lines.
    open_ = [(iter(lines), ["", ""], "", False)]
    while open_:
        rest_of, firsts, later, trimmed = open_[-1]
        line = next(rest_of, None)
        if line is None:
            open_.pop()
        elif isinstance(line, str):
            line = line.rstrip() if trimmed else line
            out.append((firsts[not line] if firsts else later if line else "") + line)
            firsts.clear()
        else:
            full, empty = firsts or (later, "")
            open_.append((iter(line.lines), [full + line.first, full + line.first if line.first else empty], later + line.rest, trimmed or line.trimmed))
            firsts.clear()
    return out


class _Page:
    """Lines written so far, the line in progress, and the gap that the next text needs."""

    def __init__(self) -> None:
        self.lines: list[str | _Block] = []
        self.line: list[str] = []
        self.gap = False

    def write(self, text: str) -> None:
        words = text.split()
        if not words:
            if text and self.line and self.line[-1] != " ":
                self.line.append(" ")
            return
        if text[0].isspace() and self.line and self.line[-1] != " ":
            self.line.append(" ")
        self.line.append(" ".join(words))
        if text[-1].isspace():
            self.line.append(" ")

    def end_line(self, blank: bool = False) -> None:
        line = "".join(self.line).strip(" ")
        self.line = []
        if line:
            self.add(line)
        self.gap |= blank

    def add(self, *lines: str | _Block) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def _rows(table: Node) -> Iterator[Node]:
    for child in table.children:
        if isinstance(child, Node) and child.visible:
            if child.tag == "tr":
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


#: Layout of an element: asks for the layout of elements inside it and returns its lines.
_Layout = Generator["_Layout", list, list]


def _finished(layout: _Layout) -> list[str | _Block]:
    """Run a layout with all that it asks for, to any depth."""
    open_, lines = [layout], None
    while open_:
        try:
            inner = open_[-1].send(lines)
        except StopIteration as end:
            open_.pop()
            lines = end.value
        else:
            open_.append(inner)
            lines = None
    return lines


def _table(node: Node) -> _Layout:
    """Cells side by side, each column as wide as its widest line; cells of several lines stay aligned."""
    rows = []
    for row in _rows(node):
        rows.append([])
        for cell in row.children:
            if isinstance(cell, Node) and cell.tag in ("td", "th") and cell.visible:
                rows[-1].append((yield _lines(cell)) or [""])
    if max(map(len, rows), default=0) < 2:
        return [_Block(cell, trimmed=True) for row in rows for cell in row]
    rows = [[_flat(cell) for cell in row] for row in rows]
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths[i], *map(_width, cell))
    out = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            parts = [cell[k] if k < len(cell) else "" for cell in row]
            out.append("  ".join([*(p + " " * (w - _width(p)) for p, w in zip(parts[:-1], widths)), parts[-1]]).rstrip())
    return out


def _lines(node: Node) -> _Layout:
    page = _Page()
    yield _lay(node, page)
    page.end_line()
    return page.lines


def _lay(node: Node, page: _Page) -> _Layout:
    """Write an element's children to the page."""
    number = 0
    for child in node.children:
        if isinstance(child, str):
            page.write(child)
            continue
        if not child.visible:
            continue
        tag = child.tag
        if tag == "br":
            if page.line:
                page.end_line()
            else:
                page.gap = True
        elif tag == "img":
            page.write(child.attribute("alt") or "")
        elif tag not in BLOCKS:
            yield _lay(child, page)
        else:
            nested = tag in ("ul", "ol") and node.tag == "li"
            blank = tag in PARAGRAPHS and not nested
            page.end_line(blank)
            block = _Block([])
            if tag == "table":
                for part in child.children:
                    if isinstance(part, Node) and part.tag == "caption" and part.visible:
                        block.lines += yield _lines(part)
                block.lines += yield _table(child)
            elif tag == "pre":
                text = "".join(_texts(child)).strip("\n").expandtabs()
                block.lines = text.split("\n") if text.strip() else []
            elif tag != "hr":
                block.lines = yield _lines(child)
                if tag == "li":
                    number += 1
                    block.first = f"{number}. " if node.tag == "ol" else "- "
                    block.rest = " " * len(block.first)
                elif tag in ("dd", "blockquote"):
                    block.first = block.rest = "  "
            if _any(block.lines):
                page.add(block)
            page.gap |= blank
    return []


def _any(lines: list[str | _Block]) -> bool:
    """Whether any line has text. Blocks on a page have some; only a table's cells may have none."""
    return any(line if isinstance(line, str) else not line.trimmed or _any(line.lines) for line in lines)


def _texts(node: Node) -> Iterator[str]:
    """All visible texts below a node, in order."""
    stack = [node]
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            yield at
        elif at.tag == "br":
            yield "\n"
        elif at.visible:
            stack += reversed(at.children)


def rendered(page: str | None) -> str | None:
    """The visible text of a page as lines; None for None."""
    return None if page is None else "\n".join(_flat(_finished(_lines(parse(page)))))


def with_text(pages: DataFrame, page: str = "html", output: str = "text") -> DataFrame:
    """Add each page's visible text; null pages give null. A column named ``output`` is replaced."""

    @F.pandas_udf("string")
    def render(column: pd.Series) -> pd.Series:
        return column.map(rendered, na_action="ignore")

    return pages.withColumn(output, render(F.col(page)))
