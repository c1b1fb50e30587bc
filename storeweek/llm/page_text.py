"""The visible text of web pages, laid out as a reader sees it.

A scanner goes through the page once; as in browsers, a tag or comment that
never ends takes the rest of the page with it.  A builder keeps the stack of
open elements, closing those whose end tags HTML lets authors leave out.  Elements that are not shown are skipped whole.  Blocks
stand on lines of their own with the spacing of their margins, list items keep
their markers and depth, and the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object video audio canvas datalist noembed noframes annotation annotation-xml mphantom".split())
#: Parts of a drawing that aren't shown where they stand.
UNDRAWN = frozenset("defs symbol clippath mask pattern marker desc metadata".split())
#: What may stand in a head; anything else ends it, as authors may leave out its end tag.
IN_HEAD = frozenset("base link meta title noscript noframes style script template".split())
#: Blocks, with the empty lines that their margins leave around them.
BLOCKS = dict.fromkeys("html body div section article nav aside header footer main form fieldset address figure figcaption details summary dt dd li tr caption center option legend".split(), 0)
BLOCKS |= dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol menu dl blockquote pre table hr".split(), 1)
#: What the start of an element closes, and the elements beyond which it doesn't look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
}
#: Elements that an end tag or an implied end doesn't reach across.
WALLS = frozenset(("table", "td", "th", "caption", "foreignobject"))
#: Deeper elements are read as part of the element at this depth, as browsers do.
MAX_DEPTH = 512
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")
_MARKUP = re.compile(r"<(?=[a-zA-Z!?]|/.)", re.S)
_NAME = re.compile(r"[a-zA-Z][^ \t\n\r\f/>]*+")
_BETWEEN = re.compile(r"[ \t\n\r\f/]*+")
_ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+("[^"]*+"?|'[^']*+'?|[^ \t\n\r\f>]*+))?""")
#: Elements that hold text up to their end tag, whatever it looks like.
_ENDS = {x: re.compile(f"</{x}(?=[ \\t\\n\\r\\f/>])", re.I) for x in "script style title textarea iframe noembed noframes xmp".split()}


@dataclass
class Box:
    """Finished lines, the line being written, and the margin due before the next."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    margin: int = 0
    blank: bool = True

    def write(self, text: str, exact: bool) -> None:
        if exact:
            first, *rest = text.split("\n")
            self._put(first)
            for x in rest:
                self.wrap()
                self._put(x)
            return
        text = _SPACES.sub(" ", text)
        self._put(text.lstrip(" ") if self.blank else text)

    def _put(self, text: str) -> None:
        if text:
            self.line.append(text)
            self.blank = text.endswith(" ")

    def wrap(self) -> None:
        """Start a new line, even after an empty one."""
        self._add("".join(self.line).rstrip(" "))
        self.line, self.blank = [], True

    def _add(self, line: str) -> None:
        if self.margin and self.lines:
            self.lines += [""] * self.margin
        self.margin = 0
        self.lines.append(line)

    def block(self, margin: int) -> None:
        """End the current line, if any, and keep ``margin`` empty lines to the next."""
        if "".join(self.line).strip(" "):
            self.wrap()
        self.line, self.blank = [], True
        self.margin = max(self.margin, margin)

    def done(self) -> list[str]:
        self.block(0)
        return self.lines


class Cell(NamedTuple):
    """A table cell's lines, and how many columns and rows it spans."""

    lines: list[str]
    across: int = 1
    down: int = 1


@dataclass
class Element:
    tag: str
    shown: bool
    exact: bool
    box: Box
    items: int | None = None
    rows: list[list[Cell]] | None = None
    across: int = 1
    down: int = 1
    #: Nothing around it hides it; of a drawing, only text elements show their text.
    seen: bool = True
    drawing: bool = False


def _number(text: str | None, most: int) -> int:
    return max(1, min(most, int(text))) if re.fullmatch(r"[0-9]{1,6}", text or "") else 1


class PageRenderer:
    """Let it read a page, then ask for ``text()``."""

    def __init__(self):
        self.stack = [Element("", True, False, Box())]

    def read(self, page: str) -> None:
        at = 0
        while found := _MARKUP.search(page, at):
            if found.start() > at:
                self.handle_data(unescape(page[at : found.start()]))
            at = self._markup(page, found.start())
        if at < len(page):
            self.handle_data(unescape(page[at:]))

    def _markup(self, page: str, at: int) -> int:
        """Read the tag or comment at ``at``; returns where the next text begins."""
        ending = page[at + 1] == "/"
        name = _NAME.match(page, at + 1 + ending)
        if name is None:
            if page.startswith("<!--", at):
                end = re.compile("-?>").match(page, at + 4) or re.compile("--!?>").search(page, at + 4)
                return end.end() if end else len(page)
            return page.find(">", at) + 1 or len(page)
        tag, at, given = name[0].lower(), name.end(), {}
        while True:
            between = _BETWEEN.match(page, at)
            at = between.end()
            if at == len(page):
                return at
            if page[at] == ">":
                break
            attribute = _ATTRIBUTE.match(page, at)
            at, value = attribute.end(), attribute[2]
            if value and value[0] in "\"'":
                value = value[1:].removesuffix(value[0])
            given.setdefault(attribute[1].lower(), unescape(value) if value else value)
        at += 1
        if ending:
            self.handle_endtag(tag)
            return at
        drawn = self.stack[-1].drawing
        (self.handle_startendtag if between[0].endswith("/") else self.handle_starttag)(tag, given)
        if tag in _ENDS and not drawn:
            end = _ENDS[tag].search(page, at)
            stop = end.start() if end else len(page)
            if tag not in HIDDEN and stop > at:
                self.handle_data(unescape(page[at:stop]) if tag == "textarea" else page[at:stop])
            return stop
        return at

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._close()
        top = self.stack[-1]
        if top.shown and not (top.rows is not None and not data.strip()):
            top.box.write(data, top.exact)

    def handle_startendtag(self, tag: str, given: dict[str, str | None]) -> None:
        above = self.stack[-1]
        self.handle_starttag(tag, given)
        new = self.stack[-1]
        if new is not above and tag not in VOID and (above.drawing or new.drawing or self._open("math", WALLS)):
            self._close()

    def handle_starttag(self, tag: str, given: dict[str, str | None]) -> None:
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self._close()
        if tag in BLOCKS and tag != "html" and tag != "body":
            self._imply(*CLOSES.get(tag, (set(), set())))
            if tag != "option" and self._open("p", WALLS):
                self._close_to("p")
        elif tag in CLOSES:
            self._imply(*CLOSES[tag])
        elif tag == "body" and self._open("head", set()):
            self._close_to("head")
        above = self.stack[-1]
        seen = above.seen and tag not in HIDDEN and "hidden" not in given and not _UNSEEN.search(given.get("style") or "") and not (tag == "dialog" and "open" not in given)
        if above.drawing:
            seen = seen and tag not in UNDRAWN and given.get("display") != "none" and given.get("visibility") not in ("hidden", "collapse")
        drawing = tag == "svg" or above.drawing and tag != "foreignobject"
        shown = seen and (not drawing or above.drawing and (above.shown or tag == "text"))
        if tag in VOID:
            if shown and tag == "br":
                above.box.wrap()
            elif shown and tag == "hr":
                above.box.block(1)
            elif shown and tag == "img" and given.get("alt"):
                above.box.write(given["alt"], False)
            return
        if len(self.stack) >= MAX_DEPTH:
            return
        new = Element(tag, shown, above.exact or tag in ("pre", "textarea"), above.box, seen=seen, drawing=drawing)
        if shown and above.drawing and not above.shown:
            above.box.block(0)
        if shown and tag in BLOCKS:
            above.box.block(BLOCKS[tag] if not (tag in ("ul", "ol") and self._open("li", WALLS)) else 0)
        if tag in ("ul", "menu", "ol"):
            new.items = int(given["start"]) - 1 if tag == "ol" and re.fullmatch(r"-?\d{1,9}", given.get("start") or "") else 0
        if tag == "table":
            new.rows = []
        elif tag in ("td", "th", "li"):
            new.box = Box()
            new.across, new.down = _number(given.get("colspan"), 1000), _number(given.get("rowspan"), 65534)
        self.stack.append(new)
        if tag == "tr" and shown and (table := self._table()) is not None:
            table.rows.append([])

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._open("p", WALLS):
            self.stack[-1].box.block(1) if self.stack[-1].shown else None
        elif tag == "br":
            self.handle_starttag("br", {})
        elif self._open(tag, WALLS - {tag} if tag not in ("tr", "tbody", "thead", "tfoot", "table") else {"table"} - {tag}):
            self._close_to(tag)

    def _open(self, tag: str, walls) -> bool:
        for x in reversed(self.stack):
            if x.tag == tag:
                return True
            if x.tag in walls:
                return False
        return False

    def _table(self) -> Element | None:
        return next((x for x in reversed(self.stack) if x.rows is not None), None)

    def _imply(self, closed: set[str], walls: set[str]) -> None:
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag in walls:
                last = at + 1
                break
        else:
            last = 1
        hit = next((i for i in range(last, len(self.stack)) if self.stack[i].tag in closed), None)
        while hit is not None and len(self.stack) > hit:
            self._close()

    def _close_to(self, tag: str) -> None:
        while self._close() != tag:
            pass

    def _close(self) -> str:
        old = self.stack.pop()
        above = self.stack[-1]
        if not old.shown:
            return old.tag
        if above.drawing and not above.shown:
            old.box.block(0)
        if old.tag in ("td", "th"):
            table = self._table()
            if table is None:
                above.box.block(0)
                self._place(above.box, old.box.done(), "", "")
            else:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(Cell(old.box.done(), old.across, old.down))
        elif old.tag == "li":
            owner = next((x for x in reversed(self.stack) if x.items is not None), None)
            mark = "- "
            if owner is not None:
                owner.items += 1
                mark = f"{owner.items}. " if owner.tag == "ol" else mark
            if lines := old.box.done():
                self._place(above.box, lines, mark, " " * len(mark))
        elif old.tag == "table":
            old.box.block(0)
            self._place(old.box, table_lines(old.rows or []), "", "")
            old.box.block(1)
        elif old.tag in BLOCKS:
            old.box.block(BLOCKS[old.tag] if not (old.tag in ("ul", "ol") and self._open("li", WALLS)) else 0)
        return old.tag

    @staticmethod
    def _place(box: Box, lines: list[str], first: str, rest: str) -> None:
        box.block(0)
        for i, line in enumerate(lines):
            box._add(((rest if i else first) + line) if line else "")

    def text(self) -> str:
        while len(self.stack) > 1:
            self._close()
        return "\n".join(self.stack[0].box.done()).strip("\n")


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each cell's first column, the one after its last, and its lines; cells of rows above may still take up columns."""
    out, above = [], []
    for number, row in enumerate(rows):
        above = [x for x in above if x[2] > number]
        at, held, new, cells = 0, iter(above), [], []
        taken = next(held, None)
        for cell in row:
            while taken and taken[0] <= at:
                at, taken = max(at, taken[1]), next(held, None)
            cells.append((at, at + cell.across, cell.lines))
            if cell.down > 1:
                if new and new[-1][1:] == (at, number + cell.down):
                    new[-1] = (new[-1][0], at + cell.across, number + cell.down)
                else:
                    new.append((at, at + cell.across, number + cell.down))
            at += cell.across
        above = sorted(above + new) if new else above
        out.append(cells)
    return out


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """The rows of a table as text with aligned columns."""
    table = placed(rows)
    # Only columns in which a cell begins take up room.
    begins = sorted({first for row in table for first, _, _ in row})
    widths = [0] * len(begins)
    for row in table:
        for first, end, lines in row:
            column = bisect_left(begins, first)
            if bisect_left(begins, end) == column + 1:
                widths[column] = max(widths[column], *map(len, lines), 0)
    left = [0]
    for width in widths:
        left.append(left[-1] + width + 2)
    out = []
    for row in table:
        for k in range(max((len(lines) for _, _, lines in row), default=0)):
            line, size = [], 0
            for first, _, lines in row:
                if k < len(lines) and lines[k]:
                    gap = max(left[bisect_left(begins, first)] - size, 2 if size else 0)
                    line.append(" " * gap + lines[k])
                    size += len(line[-1])
            out.append("".join(line).rstrip())
    return out


def render(html: str | None) -> str:
    """The visible text of one page; a null page has none."""
    page = PageRenderer()
    page.read(html or "")
    return page.text()


def page_texts(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and ``text`` for every page, rendered whole.

    Broken markup is read as browsers do, as far as text goes.  A null or empty
    page gives an empty text.  Other columns are not read.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 200):
                some = batch.slice(lo, 200)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array([render(x.as_py()) for x in some.column(1)], pa.string())], ["key", "text"])

    rows = pages.select(F.col(key).alias("key"), F.col(html).cast("string").alias("html"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(rendered, f"key {kind}, text string").withColumnRenamed("key", key)
