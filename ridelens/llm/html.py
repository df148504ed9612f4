"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to the end tag, whatever it looks like.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("script style title head template noscript iframe noembed noframes object datalist audio video canvas".split())
#: Never shown inside drawings and formulas.
HIDDEN_INSIDE = frozenset("desc defs metadata symbol clippath mask marker pattern annotation annotation-xml mphantom".split())
#: Parts of drawings and formulas that stand apart from what follows.
APART = frozenset("text mtd mtr".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table ul".split()
)
#: Blocks with an empty line before and after.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())

#: A start tag ends these open elements, looking no further than the elements after the bar.
IMPLIED_END = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select datalist"),
    "tr": ("tr td th caption colgroup", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tbody": ("tbody thead tfoot tr td th caption colgroup", "table"),
    "thead": ("tbody thead tfoot tr td th caption colgroup", "table"),
    "tfoot": ("tbody thead tfoot tr td th caption colgroup", "table"),
    "body": ("head", "html"),
}
IMPLIED_END = {tag: (frozenset(ends.split()), frozenset(stop.split())) for tag, (ends, stop) in IMPLIED_END.items()}
#: Elements that keep a paragraph outside them open.
_P_SCOPE = frozenset("table td th caption button object html template".split())

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_QUOTE_OR_END = re.compile(r"[\"'>]")
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
#: Inputs whose value isn't written on the page.
MUTE_INPUTS = frozenset("hidden checkbox radio file color range password image".split())
#: Elements are nested no deeper while the tree is built, as in browsers; those further in count as so deep.
DEEPEST = 512
#: Tables inside that many others are laid out like blocks.
DEEPEST_TABLE = 40
_BLANKS = re.compile(r"[ \t\n\f\r]+")


class Node:
    """An element: its tag, its attributes as written, and its children, nodes or strings."""

    __slots__ = ("tag", "written", "children", "inside")

    def __init__(self, tag: str, written: str = "", inside: bool = False) -> None:
        self.tag, self.written, self.children = tag, written, []
        self.inside = inside  # a drawing or formula, or part of one

    def attributes(self) -> dict[str, str]:
        if not self.written.strip(" /\t\n\r\f"):
            return {}
        return {name.lower(): unescape(a or b or c) for name, a, b, c in reversed(_ATTRIBUTE.findall(self.written))}

    def visible(self) -> bool:
        """Whether the element is laid out; what it holds may still be hidden by ``visibility``."""
        if self.tag in HIDDEN or self.inside and self.tag in HIDDEN_INSIDE:
            return False
        if self.tag == "dialog" and "open" not in self.attributes():
            return False
        if not self.written or "hidden" not in (low := self.written.lower()) and "none" not in low:
            return True
        attributes = self.attributes()
        return not ("hidden" in attributes or _NOT_DISPLAYED.search(attributes.get("style", "")))

    def visibility(self) -> str:
        """``hidden``, ``visible`` or, if the element doesn't say, nothing."""
        if "visibility" not in self.written.lower():
            return ""
        found = _VISIBILITY.findall(self.attributes().get("style", ""))
        return "" if not found else "visible" if found[-1].lower() == "visible" else "hidden"


# The tree


class Tags:
    """The tags of a page, in order, each found by looking at every character once.

    Where no end is left to be found, that is remembered: many unclosed tags or quotes
    cost no more than one.
    """

    def __init__(self, html: str) -> None:
        self.html, self.absent = html, set()

    def _find(self, what: str, at: int) -> int:
        found = -1 if what in self.absent else self.html.find(what, at)
        if found < 0:
            self.absent.add(what)  # and so it is absent further on
        return found

    def next(self, at: int) -> tuple[int, int, str, str, bool] | None:
        """Start, end, name, attributes as written, and whether it is an end tag; comments and the like have no name."""
        html = self.html
        while (start := self._find("<", at)) >= 0:
            name = _NAME.match(html, start)
            if name:
                end = self._end(name.end())
                if end:
                    return start, end, name[1].lower(), html[name.end() : end - 1], html[start + 1] == "/"
            elif html.startswith("<!--", start):
                end = self._find("-->", start + 4)
                return start, end + 3 if end >= 0 else len(html), "", "", False
            elif html[start + 1 : start + 2] in ("!", "?", "/") and (end := self._find(">", start)) >= 0:
                return start, end + 1, "", "", False
            at = start + 1
        return None

    def _end(self, at: int) -> int:
        """Where the tag ends whose attributes begin here; brackets in quotes don't end it.  0 if it has no end."""
        while mark := _QUOTE_OR_END.search(self.html, at) if ">" not in self.absent else None:
            if mark[0] == ">":
                return mark.end()
            quote = self._find(mark[0], mark.end())
            if quote < 0:  # an open quote is a character like any other
                return self._find(">", mark.end()) + 1
            at = quote + 1
        self.absent.add(">")
        return 0


def build_tree(html: str) -> Node:
    """The page as a tree; missing end tags are added where HTML implies them, stray ones ignored."""
    root = Node("html")
    stack, at, tags, endless = [root], 0, Tags(html), set()
    while at < len(html):
        found = tags.next(at)
        if not found:
            _add_text(stack, html[at:])
            break
        start, end, tag, written, closing = found
        if start > at:
            _add_text(stack, html[at:start])
        at = end
        if not tag:
            continue
        if closing:
            _close(stack, tag)
            continue
        if tag == "html":
            continue
        _imply_ends(stack, tag)
        node = Node(tag, written, tag in ("svg", "math") or stack[-1].inside and tag != "foreignobject")
        stack[-1].children.append(node)
        if node.inside and written.endswith("/"):
            continue  # only here does a slash end an element
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.IGNORECASE).search(html, at)
            text = html[at : end.start()]
            node.children.append(unescape(text) if tag in ("title", "textarea") else text)
            at = max(end.end(), at)
        elif tag not in VOID:
            if len(stack) > DEEPEST:
                stack.pop()
            stack.append(node)
    return root


def _add_text(stack: list[Node], text: str) -> None:
    if stack[-1].tag == "head" and not text.isspace():
        stack.pop()  # text can't stand in the head
    stack[-1].children.append(unescape(text) if "&" in text else text)


def _imply_ends(stack: list[Node], tag: str) -> None:
    if stack[-1].tag == "head" and (tag in BLOCK or tag in ("a", "span", "b", "i", "img", "br")):
        stack.pop()
    if tag in BLOCK and tag not in ("body", "html"):
        _cut(stack, frozenset(["p"]), _P_SCOPE)
    if tag in IMPLIED_END:
        _cut(stack, *IMPLIED_END[tag])


def _cut(stack: list[Node], ends: frozenset[str], stop: frozenset[str]) -> None:
    """Close the outermost of ``ends`` that is open within the innermost of ``stop``, and all inside it."""
    found = 0
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in stop:
            break
        if stack[i].tag in ends:
            found = i
    if found:
        del stack[found:]


def _close(stack: list[Node], tag: str) -> None:
    stop = frozenset() if tag in ("table", "body", "html") else frozenset(["table"]) if tag in ("tr", "td", "th") else frozenset(["td", "th", "table"])
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag == tag:
            del stack[i:]
            return
        if stack[i].tag in stop:
            return


# The layout


class Page:
    """Lines of text as they are laid out; blanks collapse and blocks are kept apart."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = True  # a blank at this point would collapse
        self.gap = 0  # empty lines that the next text needs before it
        self.lead = ""  # what the next line starts with: indent and list mark

    def text(self, text: str) -> None:
        text = _BLANKS.sub(" ", text)
        if self.blank:
            text = text.removeprefix(" ")
        if text:
            self._start()
            self.line.append(text)
            self.blank = text[-1] == " "

    def exact(self, text: str) -> None:
        """Preformatted text: line ends and blanks stay."""
        first, *rest = text.replace("\r\n", "\n").split("\n")
        if first:
            self._start()
            self.line.append(first)
        for line in rest:
            self.lines.append("".join(self.line).rstrip())
            self.line = [line]
        self.blank = False

    def _start(self) -> None:
        if not self.line:
            if self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            if self.lead:
                self.line.append(self.lead)
                self.lead = ""

    def end_line(self, gap: int = 0, forced: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        elif forced and self.lines:
            self.lines.append("")
        self.blank, self.gap = True, max(self.gap, gap)

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def _revealed(node: Node) -> list[Node]:
    """The elements inside a hidden one that are visible again."""
    found, todo = [], list(reversed(node.children))
    while todo:
        child = todo.pop()
        if isinstance(child, Node) and child.visible():
            if child.visibility() == "visible":
                found.append(child)
            else:
                todo.extend(reversed(child.children))
    return found


def render(root: Node, tables: int = 0) -> str:
    """All visible text below ``root``, tables aligned; deep nesting needs no recursion but for tables in tables."""
    page = Page()
    # (what to lay out, depth of lists, inside preformatted text, number of the item, if any)
    todo: list[tuple] = [(root, 0, False, None)]
    while todo:
        node, depth, exact, number = todo.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            (page.exact if exact else page.text)(node)
        elif not node.visible():
            continue
        elif node.visibility() == "hidden":
            todo += [(child, depth, exact, None) for child in reversed(_revealed(node))]
        elif node.tag == "br":
            page.end_line(forced=True)
        elif node.tag == "hr":
            page.end_line()
        elif node.tag == "img":
            page.text(node.attributes().get("alt", ""))
        elif node.tag == "input":
            kind = node.attributes().get("type", "").lower()
            if kind not in MUTE_INPUTS:
                page.text(node.attributes().get("value", ""))
        elif node.tag == "select":
            for option in reversed(shown_options(node)):
                todo += [(" ", 0, False, None), *((child, depth, False, None) for child in reversed(option.children))]
        elif node.tag == "mfrac" and node.inside:
            parts = [c for c in node.children if isinstance(c, Node)]
            for i, part in reversed(list(enumerate(parts))):
                several = part.tag == "mrow" and len(part.children) > 1
                before, after = "/" * (i > 0) + "(" * several, ")" * several
                todo += [(after, 0, False, None), (part, depth, False, None), (before, 0, False, None)]
        elif node.tag == "table" and tables < DEEPEST_TABLE:
            page.end_line(gap=1)
            for line in table_lines(node, tables + 1):
                page.exact(line)
                page.end_line()
            page.end_line(gap=1)
        else:
            if node.tag in BLOCK:
                gap = int(node.tag in SPACED and not (depth and node.tag in ("ul", "ol")))
                page.end_line(gap=gap)
                todo.append((lambda gap=gap: page.end_line(gap=gap), 0, False, None))
            if node.inside and (node.tag in APART or node.tag == "tspan" and {"x", "y", "dy"} & node.attributes().keys()):
                page.text(" ")
                todo.append((" ", 0, False, None))
            if node.tag == "li":
                page.lead = "  " * max(0, depth - 1) + (f"{number}. " if number else "- ")
            lists = node.tag in ("ul", "ol", "menu", "dir")
            children = node.children
            if node.tag == "details" and "open" not in node.attributes():
                children = [c for c in children if isinstance(c, Node) and c.tag == "summary"][:1]
            inside = [(child, depth + lists, exact or node.tag == "pre", None) for child in children]
            if node.tag == "ol":
                n = _number(node, "start", 1)
                for i, child in enumerate(children):
                    if isinstance(child, Node) and child.tag == "li" and child.visible():
                        n = _number(child, "value", n)
                        inside[i] = (*inside[i][:3], n)
                        n += 1
            todo.extend(reversed(inside))
    return page.result()


def shown_options(select: Node) -> list[Node]:
    """The chosen option of a menu, which is the first unless another is marked; all options of a list box."""
    options, todo = [], list(reversed(select.children))
    while todo:
        node = todo.pop()
        if isinstance(node, Node) and node.visible():
            if node.tag == "option":
                options.append(node)
            else:
                todo.extend(reversed(node.children))
    menu = select.attributes()
    if "multiple" in menu or menu.get("size", "").strip() not in ("", "0", "1"):
        return options
    chosen = [o for o in options if "selected" in o.attributes()]
    return chosen[-1:] or [o for o in options if "disabled" not in o.attributes()][:1]


def _number(node: Node, name: str, otherwise: int) -> int:
    """The whole number that an attribute gives."""
    written = node.attributes().get(name, "").strip()
    return int(written) if re.fullmatch(r"-?\d{1,9}", written) else otherwise


def table_lines(table: Node, tables: int = 1) -> Iterator[str]:
    """A table's lines, columns aligned; each cell is laid out like a page of its own.

    Cells may span columns and rows, which are then left to them.
    """
    rows, captions, taken = [], [], {}  # taken: columns that cells from above still reach into, for how many rows
    todo = list(reversed(table.children))
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            if not node.isspace():
                captions.append(node)
        elif not node.visible():
            continue
        elif node.tag == "tr":
            cells, column, below = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
            for cell in node.children:
                if isinstance(cell, str) and cell.isspace() or isinstance(cell, Node) and not cell.visible():
                    continue
                while column in taken:
                    column += 1
                wide, high = (1, 1) if isinstance(cell, str) else (min(max(_number(cell, f"{x}span", 1), 1), 1000) for x in ("col", "row"))
                cells.append((column, wide, _cell(cell, tables).split("\n")))
                if high > 1:
                    below.update(dict.fromkeys(range(column, column + wide), high - 1))
                column += wide
            rows.append(cells)
            taken = below
        elif node.tag in ("tbody", "thead", "tfoot"):
            todo.extend(reversed(node.children))
        else:
            captions.append(node)
    for caption in captions:
        yield from filter(None, _cell(caption, tables).split("\n"))
    starts = _column_starts(rows)
    for cells in rows:
        for height in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                line = line.ljust(starts[column]) + (lines[height] if height < len(lines) else "")
            yield line.rstrip()


def _column_starts(rows: list[list[tuple[int, int, list[str]]]]) -> dict[int, int]:
    """Where the columns in use begin: two blanks after the widest cell that ends before each."""
    ends: dict[int, list[tuple[int, int]]] = {}
    used = {0}
    for column, wide, lines in (cell for cells in rows for cell in cells):
        used |= {column, column + wide}
        ends.setdefault(column + wide, []).append((column, max(map(len, lines)) + 2))
    starts, last = {}, 0
    for column in sorted(used):
        last = max([last, *(starts[first] + width for first, width in ends.get(column, ()))])
        starts[column] = last
    return starts


def _cell(node: Node | str, tables: int) -> str:
    holder = Node("div")
    holder.children = [node]
    return render(holder, tables)


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees."""
    return render(build_tree(html.replace("\0", ""))) if html else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Visible text of every page.

    Returns one row per input row: the id, ``text`` and ``n_chars``.  Blocks
    stand on lines of their own, paragraphs and headings with an empty line
    around them.  List items are marked or numbered and indented, table cells
    aligned in columns.  Left out are scripts, styles, comments and whatever is
    hidden by its tag, by ``hidden`` or by its own style, closed dialogs and details, and the
    options of a menu that aren't chosen.  Nothing else is: menus and footers, formulas and the
    text of drawings are visible text.

    A null or empty page gives an empty text; broken HTML is read as far as
    its tags can be made out.  Repeated rows and null ids are read row by row;
    other columns are ignored.
    """

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for low in range(0, part.num_rows, 500):
                some = part.slice(low, 500)
                texts = [visible_text(html) for html in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {kind}, text string").select(
        F.col("id").alias(id_col), "text", F.char_length("text").cast("long").alias("n_chars")
    )
