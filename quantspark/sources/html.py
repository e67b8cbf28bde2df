"""A minimal HTML tree for extraction inside tasks.

Spark's ``xpath`` functions need well-formed XML and fail on ordinary HTML
(``<br>``, unclosed cells), so landed pages are parsed with the standard
library's ``html.parser`` inside ``mapInPandas``.  Only what the extraction
jobs need is here: a tree, descendant search by tag, id and class, selectors
given as text, and table grids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input",
                       "link", "meta", "param", "source", "track", "wbr"})


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str | None = None, id: str | None = None,
                 cls: str | None = None) -> list["Node"]:
        out = []
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if id is not None and n.attrs.get("id") != id:
                continue
            if cls is not None and cls not in n.classes():
                continue
            out.append(n)
        return out

    def find(self, tag: str | None = None, id: str | None = None,
             cls: str | None = None) -> "Node | None":
        for n in self.find_all(tag, id, cls):
            return n
        return None

    def text(self) -> str:
        """All text inside the element, in document order."""
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


# An opening tag ends open elements of these kinds, up to the enclosing one of the second kind:
# pages may leave out the end tags of cells, rows and list entries.
_CELLS, _BLOCKS = {"td", "th"}, {"table", "td", "th", "li", "dd", "div", "body"}
IMPLIED_ENDS = {
    "td": (_CELLS, {"tr", "table"}), "th": (_CELLS, {"tr", "table"}), "tr": (_CELLS | {"tr"}, {"table"}),
    "dd": ({"dd", "dt"}, {"dl", "table"}), "dt": ({"dd", "dt"}, {"dl", "table"}),
    "li": ({"li"}, {"ul", "ol", "table"}), "option": ({"option"}, {"select"}), "p": ({"p"}, _BLOCKS),
}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def _end_siblings(self, tag):
        ended, enclosing = IMPLIED_ENDS.get(tag, (set(), set()))
        last = None
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in ended:
                last = depth
            elif self.stack[depth].tag in enclosing:
                break
        if last is not None:
            del self.stack[last:]

    def handle_starttag(self, tag, attrs):
        self._end_siblings(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(text: str) -> Node:
    """Parse a page into a tree; unclosed and truncated markup is tolerated."""
    builder = _TreeBuilder()
    builder.feed(text)
    # A page that breaks off inside a tag leaves it unread; closing would turn it into text.
    if re.match("<[a-zA-Z/!?]", builder.rawdata):
        builder.rawdata = ""
    builder.close()
    return builder.root


# ---------------------------------------------------------------- selectors


@lru_cache
def compile_selector(selector: str) -> tuple[list[tuple[str, str, frozenset]], str | None]:
    """The steps of a selector, (tag, id, classes) each, and the attribute it reads, or None for the text.

    ``dd.headline a@title`` reads the titles of links anywhere inside such a
    ``dd``. A step names a tag, an id after ``#`` and classes after dots.
    """
    path, _, attribute = selector.partition("@")
    steps = []
    for step in path.split():
        if not re.fullmatch(r"[\w-]*([.#][\w-]+)*", step):
            raise ValueError(f"cannot read {step!r} in selector {selector!r}")
        ids = re.findall(r"#([\w-]+)", step)
        steps.append((re.match(r"[\w-]*", step)[0], ids[0] if ids else "", frozenset(re.findall(r"\.([\w-]+)", step))))
    if not steps:
        raise ValueError(f"selector {selector!r} names no element")
    return steps, attribute or None


def select(page: Node, selector: str) -> Iterator[str | None]:
    """The text or attribute of every element that ``selector`` names, in document order.

    One pass over the tree carries how many steps the elements above have
    matched. An element without the attribute gives None.
    """
    steps, attribute = compile_selector(selector)
    stack = [(child, 0) for child in reversed(page.children)]
    while stack:
        node, done = stack.pop()
        if isinstance(node, str):
            continue
        tag, id_, classes = steps[done]
        if (not tag or node.tag == tag) and (not id_ or node.attrs.get("id") == id_) and classes <= set(node.classes()):
            if done + 1 == len(steps):
                yield node.attrs.get(attribute) if attribute else node.text()
            else:
                done += 1
        stack.extend((child, done) for child in reversed(node.children))


# ---------------------------------------------------------------- tables

#: The widest and the tallest cell that pages may ask for, as in the HTML standard.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


def _within(node: Node, wanted: set[str]) -> Iterator[Node]:
    """The nearest elements of the ``wanted`` kinds below ``node``, not those of a nested table."""
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str) or child.tag == "table":
            continue
        if child.tag in wanted:
            yield child
        else:
            stack.extend(reversed(child.children))


def _span(cell: Node, name: str, most: int) -> int:
    found = re.match(r"\s*\+?(\d+)", cell.attrs.get(name) or "")
    return min(int(found[1]), most) if found else 1


def table_rows(table: Node) -> Iterator[list[Node | None]]:
    """The cells of each row by column; a cell that spans columns or rows stands at each of its places.

    Rows without cells are left out, though a cell from above may pass through
    them. Places that nothing covers are None. Cells outside of rows form one row
    each time rows interrupt them.
    """
    rows: list[list[Node]] = []
    loose = False
    for part in _within(table, {"tr", "td", "th"}):
        if part.tag == "tr":
            rows.append(list(_within(part, {"td", "th"})))
        elif loose:
            rows[-1].append(part)
        else:
            rows.append([part])
        loose = part.tag != "tr"
    # What still reaches down into later rows: column -> (cell, rows left).
    above: dict[int, tuple[Node, int]] = {}
    for cells in rows:
        line = {column: cell for column, (cell, _) in above.items()}
        above = {column: (cell, left - 1) for column, (cell, left) in above.items() if left > 1}
        column = 0
        for cell in cells:
            while column in line:
                column += 1
            # Zero rows means all that are left.
            down = _span(cell, "rowspan", MOST_ROWS) or MOST_ROWS
            for column in range(column, column + max(_span(cell, "colspan", MOST_COLUMNS), 1)):
                line.setdefault(column, cell)
                if down > 1:
                    above[column] = (cell, down - 1)
            column += 1
        if cells:
            yield [line.get(k) for k in range(max(line) + 1)]
