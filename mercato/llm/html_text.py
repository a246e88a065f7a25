"""Visible text of HTML pages, laid out as a reader sees it.

A tree builder closes what HTML lets authors leave open (paragraphs, list items,
table rows and cells, options), drops what a browser doesn't show, and a
renderer walks the tree: blocks stand on lines of their own with the blank lines
a browser would leave, list items carry their bullet or number, and the cells of
a table line up in columns.
"""

from __future__ import annotations

import re
import unicodedata
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a browser never shows as text.
HIDDEN = frozenset(
    "annotation annotation-xml audio canvas datalist defs desc head iframe metadata noembed noframes noscript object "
    "script style symbol template title video".split())
#: Labels of drawings and cells of formulas, which stand apart without being lines.
APART = frozenset(("text", "mtd"))
#: Elements on lines of their own; those of the second group also keep a blank line around them.
TIGHT = frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav option optgroup search section summary tbody tfoot thead tr body html caption".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
#: What an opening tag closes first: (elements that it ends, elements that keep an outer one of them open).
_ROW_GROUPS = frozenset(("tbody", "thead", "tfoot"))
IMPLIED_END = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (frozenset(("td", "th")), frozenset(("tr", "table"))),
    "th": (frozenset(("td", "th")), frozenset(("tr", "table"))),
    "tr": (frozenset(("tr", "caption")), frozenset(("table",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    "body": (frozenset(("head",)), frozenset()),
    **{group: (_ROW_GROUPS | {"caption"}, frozenset(("table",))) for group in _ROW_GROUPS},
}
_PARAGRAPH_END = (TIGHT | SPACED) - {"li", "dt", "dd", "tr", "option", "optgroup", "body", "html", "caption", *_ROW_GROUPS}
#: An end tag or implied end does not reach beyond these.
_SCOPE = frozenset(("td", "th", "table", "caption", "button"))
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
#: An invisible element keeps its place, and elements inside it can be visible again.
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
#: Numbers of character references: leading zeros, and more digits than any character has.
_ZEROS = re.compile(r"&#([xX]?)0+(?=[0-9a-fA-F])")
_NO_CHARACTER = re.compile(r"&#(?:[0-9]{8,}|[xX][0-9a-fA-F]{8,});?")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element with its attributes and its children (nodes and strings).

    ``seen`` tells whether its own text is visible; ``box`` is the finished text of a table or drop-down list.
    """

    __slots__ = ("tag", "attributes", "children", "seen", "box")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children, self.seen, self.box = tag, attributes, [], True, None

    def hidden(self) -> bool:
        return (
            self.tag in HIDDEN
            or "hidden" in self.attributes
            or (self.tag == "dialog" and "open" not in self.attributes)
            or bool(_NOT_DISPLAYED.search(self.attributes.get("style") or ""))
        )

    def visible_children(self) -> list[Node | str]:
        """The children without the text of an invisible element."""
        return self.children if self.seen else [child for child in self.children if isinstance(child, Node)]


class TreeBuilder(HTMLParser):
    """Build a tree of nodes, ending elements where HTML implies it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def _end(self, tags: frozenset[str], barrier: frozenset[str]) -> None:
        """Close the nearest open element of ``tags`` unless one of ``barrier`` stands in between."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in barrier:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag in _PARAGRAPH_END:
            self._end(frozenset(("p",)), _SCOPE)
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.open[-1].children.append(Node("br", {}))
        elif tag not in ("html", "body"):
            self._end(frozenset((tag,)), _SCOPE - {tag} if tag not in ("table", "tr", *_ROW_GROUPS) else frozenset(("table",)) - {tag})

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """``<![...`` is a comment up to the next ``>``, as in a browser."""
        return self.parse_bogus_comment(i)


def _width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Lines of text under construction; white space collapses as in a browser."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.gap = False

    def write(self, text: str, keep_space: bool = False) -> None:
        if keep_space:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self._add((" " if self.space and self.line else "") + first)
            self.space = False
            for part in rest:
                self.newline()
                self._add(part)
            return
        words = _SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if words:
            self._add((" " if self.space and self.line else "") + words.rstrip(" "))
            self.space = words[-1] == " "

    def _add(self, text: str) -> None:
        if text:
            if self.gap and not self.line and self.lines:
                self.lines.append("")
            self.gap = self.gap and not text
            self.line.append(text)

    def newline(self) -> None:
        """End the line, even an empty one."""
        self.lines.append("".join(self.line))
        self.line, self.space = [], False

    def block(self, spaced: bool) -> None:
        """A block begins or ends: end a begun line; ask for a blank line before what follows."""
        if self.line:
            self.newline()
        self.space = False
        self.gap = self.gap or spaced

    def text(self) -> str:
        self.block(False)
        return "\n".join(line.rstrip() for line in self.lines).strip("\n")


def _number(value: str | None, default: int, most: int = 1000) -> int:
    digits = (value or "").strip()
    if not digits.isdecimal():
        return default
    return most if len(digits.lstrip("0")) > len(str(most)) else min(int(digits[-20:]), most)


def _cells(row: Node, above: dict[int, int], loose: Node) -> list[list[str]]:
    """The cells of a row as lines of text, empty where a cell spans columns or reaches down from above.

    ``above`` counts for each column the rows that such a cell still covers.
    """
    cells: list[list[str]] = []

    def skip_covered() -> None:
        while above.get(len(cells), 0) > 0:
            above[len(cells)] -= 1
            cells.append([""])

    for cell in row.visible_children():
        if isinstance(cell, str) or cell.tag not in ("td", "th"):
            loose.children.append(cell)
        elif not cell.hidden():
            skip_covered()
            columns = range(len(cells), len(cells) + max(1, _number(cell.attributes.get("colspan"), 1)))
            cells.extend([render(cell).split("\n"), *([[""]] * (len(columns) - 1))])
            # No rows at all means all that follow.
            if (rows := _number(cell.attributes.get("rowspan"), 1, 65534) or 65534) > 1:
                above.update(dict.fromkeys(columns, rows - 1))
    last = max((column for column, rows in above.items() if rows > 0 and column >= len(cells)), default=-1)
    while len(cells) <= last:
        skip_covered()
        if len(cells) <= last:
            cells.append([""])
    return cells


def _table(node: Node) -> str:
    """A table's caption and rows; cells of one column start at one position. Rows of other tables stay theirs."""
    rows, captions, pending = [], [], list(reversed(node.visible_children()))
    # What stands in a table but in no cell is shown before it.
    loose = Node("div", {})
    above: dict[int, int] = {}
    while pending:
        child = pending.pop()
        if child is None:
            above = {}
        elif isinstance(child, str):
            loose.children.append(child)
        elif child.hidden():
            continue
        elif child.tag == "caption":
            captions.append(render(child))
        elif child.tag in _ROW_GROUPS:
            # Cells reach down to the end of their group at most.
            pending.extend([None, *reversed(child.visible_children()), None])
        elif child.tag == "tr":
            rows.append(_cells(child, above, loose))
        else:
            loose.children.append(child)
    widths: list[int] = []
    for cells in rows:
        widths.extend([0] * (len(cells) - len(widths)))
        for i, cell in enumerate(cells):
            # A lone cell is a heading over the table or a page laid out as a table; it aligns with nothing.
            widths[i] = max(widths[i], *map(_width, cell)) if len(cells) > 1 else widths[i]
    lines = []
    for cells in rows:
        for k in range(max(map(len, cells), default=0)):
            parts = [cell[k] if k < len(cell) else "" for cell in cells]
            lines.append("  ".join(p + " " * (widths[i] - _width(p)) for i, p in enumerate(parts)).rstrip())
    return "\n".join([*filter(None, [render(loose), *captions]), *lines])


def _chosen(select: Node) -> str | None:
    """What a closed drop-down list shows: its last selected option or else the first; None for an open list."""
    if "multiple" in select.attributes or _number(select.attributes.get("size"), 1) > 1:
        return None
    options, pending = [], select.children[::-1]
    while pending:
        child = pending.pop()
        if isinstance(child, Node) and not child.hidden():
            if child.tag == "option":
                options.append(child)
            else:
                pending.extend(reversed(child.children))
    usable = [o for o in options if "disabled" not in o.attributes]
    shown = [o for o in options if "selected" in o.attributes][-1:] or usable[:1]
    return (shown[0].attributes.get("label") or render(shown[0])) if shown else ""


def render(top: Node) -> str:
    """The visible text below a node, whose tables and lists are finished. The walk keeps its own stack."""
    page = Page()
    stack: list[tuple] = [("in", child, None, False) for child in reversed(top.visible_children())]
    while stack:
        # ``items`` is the innermost list around the node: its tag, next number and depth.
        step, node, items, kept_space = stack.pop()
        if step == "out":
            page.block(node.tag in SPACED and not (items and node.tag in ("ul", "ol", "menu")))
            continue
        if isinstance(node, str):
            page.write(node, kept_space)
            continue
        if node.hidden():
            continue
        tag = node.tag
        if tag == "br":
            page.newline()
            continue
        if tag == "img":
            page.write(node.attributes.get("alt") or "" if node.seen else "")
            continue
        if tag == "select" and node.box is not None:
            page.write(f" {node.box} " if node.seen else " ")
            continue
        if tag == "table":
            page.block(True)
            if node.box:
                page.write(node.box, True)
            page.block(True)
            continue
        is_block = tag in TIGHT or tag in SPACED
        if is_block:
            page.block(tag in SPACED and not (items and tag in ("ul", "ol", "menu")))
            stack.append(("out", node, items, False))
        if tag in ("ul", "ol", "menu"):
            items = [tag, _number(node.attributes.get("start"), 1, 10**9), items[2] + 1 if items else 0]
        elif tag == "li":
            kind = items or ["ul", 1, 0]
            if node.seen:
                page.write("  " * kind[2] + (f"{kind[1]}. " if kind[0] == "ol" else "- "), True)
            kind[1] += 1
        children = node.visible_children()
        if tag == "details" and "open" not in node.attributes:
            children = [c for c in children if isinstance(c, Node) and c.tag == "summary"][:1]
        if tag == "mfrac":
            above, *below = [c for c in children if isinstance(c, Node)] or [""]
            children = [above, "/", *below]
        elif tag in APART:
            children = [" ", *children, " "]
        stack.extend(("in", child, items, kept_space or tag in ("pre", "textarea")) for child in reversed(children))
    return page.text()


def _finish_boxes(root: Node) -> None:
    """Tell for every element whether it is visible, then lay out tables and drop-down lists, the inner ones first."""
    boxes, pending = [], [root]
    while pending:
        node = pending.pop()
        if node.tag in ("table", "select"):
            boxes.append(node)
        for child in node.children:
            if isinstance(child, Node):
                told = _VISIBILITY.findall(child.attributes.get("style") or "")
                child.seen = told[-1].lower() == "visible" if told else node.seen
                pending.append(child)
    for node in reversed(boxes):
        node.box = _table(node) if node.tag == "table" else _chosen(node)


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for null, empty and invisible pages."""
    builder = TreeBuilder()
    builder.feed(_NO_CHARACTER.sub("\ufffd", _ZEROS.sub(r"&#\1", html or "")))
    builder.close()
    _finish_boxes(builder.root)
    return render(builder.root)


def visible_text_column(html: Column) -> Column:
    """``visible_text`` of a string column, in Arrow batches."""

    @F.arrow_udf("string")
    def rendered(pages: pa.Array) -> pa.Array:
        texts = (page.decode("utf-8", "replace") for page in (b or b"" for b in pages.cast(pa.binary()).to_pylist()))
        return pa.array([visible_text(text).encode("utf-8", "replace").decode() for text in texts], pa.string())

    return rendered(html)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` with ``text`` in place of the HTML; an older column ``text`` is replaced."""
    others = [F.col(f"`{c}`") for c in pages.columns if c not in ("text", html)]
    return pages.select(*others, visible_text_column(F.col(html)).alias("text"))
