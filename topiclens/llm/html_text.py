"""Visible text of HTML pages, laid out as a reader would see it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a value only right after the equals sign; elsewhere it is a letter like any other.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+)*+)>|<[!?/][^>]*+>""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+))?+)?+""")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Content of these is text up to their end tag, whatever it looks like.
RAW = set("script style textarea title xmp iframe noembed noframes noscript".split())
HEAD = set("base basefont bgsound link meta title script style template noscript".split())
UNSEEN = set("head script style template title noscript iframe noembed noframes object audio video canvas datalist".split())
# Blocks that a blank line sets off, and those that only begin a new line.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr xmp".split())
BLOCK = APART | set(
    "address article aside body center dd details dialog dir div dt fieldset figcaption footer form header "
    "hgroup html legend li main menu nav optgroup option search section summary tr caption thead tbody tfoot td th".split()
)
# An opening tag ends these open elements, up to the nearest one of the second set.
TABLE_PARTS = {"thead", "tbody", "tfoot"}
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **{part: (TABLE_PARTS | {"caption", "colgroup"}, {"table"}) for part in TABLE_PARTS},
}
# End tags inside these do not close elements outside.
WALLS = {"table", "td", "th", "caption", "template"}
# The content of elements nested deeper is laid out in the one at this depth.
DEEPEST = 200
# Most rows or columns that one cell spans, as in browsers.
WIDEST_SPAN = 1000
# Cells wider than this do not widen their column.
WIDEST = 60


def attributes_of(text: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name. The first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


class Element:
    """An element of the page. ``shown`` is false where ``visibility`` hides its
    text, which elements inside can undo; one that is not ``laid_out`` takes all
    that is in it out of the page."""

    __slots__ = ("tag", "attributes", "children", "shown", "laid_out")

    def __init__(self, tag: str, attributes: str = "", shown: bool = True):
        self.tag, self.children, self.shown, self.laid_out = tag, [], shown, tag not in UNSEEN
        self.attributes = attributes_of(attributes) if attributes else {}
        style = {}
        for rule in self.attributes.get("style", "").lower().split(";"):
            name, _, value = rule.partition(":")
            style[name.strip()] = value.replace("!important", "").strip()
        if style.get("display", "none" if "hidden" in self.attributes else "") == "none":
            self.laid_out = False
        if style.get("visibility") in {"visible", "hidden", "collapse"}:
            self.shown = style["visibility"] == "visible"

    def number(self, name: str, default: int) -> int:
        """An attribute that holds a whole number."""
        value = re.match(r"\s*([+-]?\d{1,9})", self.attributes.get(name, ""))
        return int(value[1]) if value else default


def parse(html: str) -> Element:
    """Tree of elements and strings. Tags that HTML lets authors leave out are
    implied; end tags without a start are dropped; open elements end with the
    page."""
    root = Element("html")
    stack, still_open = [root], Counter(["html"])

    def end(depth: int) -> None:
        """End the open elements from ``depth`` on."""
        for element in stack[depth:]:
            still_open[element.tag] -= 1
        if len(stack) > DEEPEST and any(element.tag in BLOCK for element in stack[max(depth, DEEPEST) :]):
            stack[depth].children.append(Element("div"))
        del stack[depth:]

    def close(tags: set[str], limit: set[str]) -> None:
        if not any(still_open[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                end(depth)
                return
            if stack[depth].tag in limit:
                return

    place = 0
    while True:
        found = MARKUP.search(html, place)
        text = html[place : found.start() if found else len(html)]
        if text:
            if stack[-1].tag == "head" and text.strip():
                end(len(stack) - 1)
            if stack[-1].shown:
                stack[-1].children.append(unescape(text) if "&" in text else text)
        if not found:
            return root
        place = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close({tag}, WALLS - {tag} if tag not in {"table", "tr", *TABLE_PARTS} else {"table"} - {tag})
            continue
        if tag in {"html", "body"}:
            close({"head"}, set())
            continue
        if tag not in HEAD:
            close({"head"}, set())
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        if tag in BLOCK:
            close({"p"}, WALLS | {"button"})
        element = Element(tag, found[3], stack[-1].shown)
        if len(stack) < DEEPEST or tag in RAW or tag in VOID or not element.laid_out:
            if element.laid_out:
                stack[-1].children.append(element)
        else:
            if tag in BLOCK:
                stack[-1].children.append(Element("div"))
            element.children = stack[-1].children
        if tag in RAW:
            last = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, place)
            text = html[place : last.start() if last else len(html)]
            if element.shown:
                element.children.append(unescape(text) if tag in {"textarea", "title"} else text)
            place = (html.find(">", last.start()) + 1 or len(html)) if last else len(html)
        elif tag not in VOID:
            stack.append(element)
            still_open[tag] += 1


class Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.apart = False

    def text(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self) -> None:
        line = "".join(self.line).rstrip(" ")
        self.line = []
        if line:
            self.add([line])

    def gap(self) -> None:
        self.end_line()
        self.apart = bool(self.lines)

    def add(self, lines: list[str]) -> None:
        if self.apart and lines:
            self.lines.append("")
            self.apart = False
        self.lines += lines


def _lines(element: Element) -> list[str]:
    page = Page()
    _flow(element, page)
    page.end_line()
    return page.lines


def _flow(element: Element, page: Page) -> None:
    number = element.number("start", 1)
    for child in element.children:
        if isinstance(child, str):
            page.text(child)
            continue
        tag = child.tag
        if tag == "br":
            if page.line:
                page.end_line()
            elif page.lines:
                page.apart = True
        elif tag == "input":
            value = child.attributes.get("value")
            if value and child.shown and child.attributes.get("type", "").lower() != "hidden":
                page.text(f" {value} ")
        elif tag in BLOCK:
            edge = page.gap if tag in APART else page.end_line
            edge()
            if tag == "li":
                number = child.number("value", number)
                mark = f"{number}. " if element.tag == "ol" else "- "
                number += 1
                lines = _lines(child) or [""]
                page.add([(mark + lines[0]).rstrip(), *(" " * len(mark) + line if line else "" for line in lines[1:])])
            elif tag == "table":
                _table(child, page)
            elif tag == "pre":
                text = "".join(_raw(child)).replace("\r\n", "\n").strip("\n")
                page.add(text.split("\n") if text else [])
            else:
                _flow(child, page)
            edge()
        else:
            _flow(child, page)


def _raw(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, str):
            yield child
        elif child.tag == "br":
            yield "\n"
        else:
            yield from _raw(child)


def _table(table: Element, page: Page) -> None:
    """Rows as lines with aligned columns; a cell stands in the first row and
    column that it spans. What stands in a table outside its cells comes
    before it."""
    rows: list[list[list[str]]] = []
    loose = Element("div")
    below: dict[int, int] = {}  # by column, the rows that a cell from above still takes

    def begin_row() -> list:
        for column in [c for c, left in below.items() if left <= 1]:
            del below[column]
        for column in below:
            below[column] -= 1
        rows.append([])
        return rows[-1]

    def visit(element: Element, row: list | None) -> None:
        for child in element.children:
            if isinstance(child, str):
                loose.children.append(child)
            elif child.tag in TABLE_PARTS:
                below.clear()  # cells end with their part of the table
                visit(child, None)
            elif child.tag == "tr":
                visit(child, begin_row())
            elif child.tag in {"td", "th"}:
                if row is None:
                    row = begin_row()
                while len(row) in below:
                    row.append([])
                wide = min(max(child.number("colspan", 1), 1), WIDEST_SPAN)
                high = child.number("rowspan", 1) or WIDEST_SPAN
                if high > 1:
                    below.update(dict.fromkeys(range(len(row), len(row) + wide), min(high, WIDEST_SPAN)))
                row += [_lines(child), *[[]] * (wide - 1)]
            else:
                loose.children.append(child)

    visit(table, None)
    page.add(_lines(loose))
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for column, cell in enumerate(row):
            widths[column] = max([widths[column], *(len(line) for line in cell if len(line) <= WIDEST)])
    for row in rows:
        for i in range(max(map(len, row), default=0)):
            cells = [(cell[i] if i < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            page.add(["  ".join(cells).rstrip()])


def render(html: str) -> str:
    """All visible text of a page: blocks on their own lines, paragraphs and
    the like set off by a blank one, list items marked, table cells aligned."""
    return "\n".join(_lines(parse(html)))


def visible_text(html: Column) -> Column:
    """:func:`render` as a column. Null gives null, a page without visible text
    the empty string."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(render, na_action="ignore")

    return run(html)
