"""All visible text of an HTML page, laid out as a browser would show it.

A page is parsed into a tree, with the tags that HTML lets authors leave out.
Rendering then walks the tree: hidden elements give nothing, blocks start on
lines of their own, list items are marked and indented, and the cells of a
table are aligned in columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import Column

from signalwatch.llm.arrow import decode, text_function

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content isn't markup.
RAW = set("script style title textarea noframes iframe xmp".split())
INVISIBLE = set("head script style title template noscript noframes iframe datalist audio video canvas object".split())
#: Diagrams and formulas, and the parts of them that aren't drawn where they stand.
DRAWINGS = {"svg", "math"}
UNDRAWN = set("defs desc metadata symbol clippath mask marker pattern annotation annotation-xml".split())
#: Blocks set off by a blank line, and those that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set(
    "html body div section article aside header footer nav main address form fieldset li dt dd tr caption "
    "details summary dialog figcaption legend option center".split()
)
ROW_GROUPS = {"table", "thead", "tbody", "tfoot"}
#: A start tag ends open elements of these names, searched no further up than the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}))
PARAGRAPH_SCOPE = {"button", "td", "th", "caption", "table", "object"}
#: Elements nested deeper become siblings, as in browsers.
MAX_DEPTH = 400
#: Longer cells don't widen their column.
MAX_COLUMN_WIDTH = 40

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDING_STYLE = re.compile(r"display\s*:\s*none", re.I)
#: Unlike the above, this is inherited, and an element inside may show itself again.
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: HTML's own white space; a no-break space stays.
SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    """An element with its attributes and, in order, its visible texts and child elements."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    visible: bool = True

    @property
    def hidden(self) -> bool:
        return (
            self.tag in INVISIBLE
            or "hidden" in self.attributes
            or self.tag == "dialog" and "open" not in self.attributes
            or bool(HIDING_STYLE.search(self.attributes.get("style", "")))
        )


def parse(page: str) -> Element:
    """The element tree of a page; unknown or unclosed markup never fails."""
    root = Element("html")
    stack, at = [root], 0

    def end(names: set[str], barriers: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in names:
                del stack[depth:]
                return
            if stack[depth].tag in barriers:
                return

    def write(element: Element, text: str) -> None:
        if element.visible:
            element.children.append(text)

    for match in TAG.finditer(page):
        if match.start() < at:
            continue
        if match.start() > at:
            write(stack[-1], unescape(page[at:match.start()]))
        at = match.end()
        if not (name := match[2]):
            continue
        tag = name.lower()
        if match[1]:
            if tag != "html" and tag != "body":
                end({tag}, {"table"} if tag in ROW_GROUPS | {"tr"} else {"td", "th"} - {tag})
            continue
        if tag in ("html", "body"):
            end({"head"}, set())
            continue
        if tag in BLOCKS:
            end({"p"}, PARAGRAPH_SCOPE)
        if tag in IMPLIED_ENDS:
            names, barriers = IMPLIED_ENDS[tag]
            end(names, barriers)
        if tag in ("td", "th") and stack[-1].tag in ROW_GROUPS:
            stack[-1].children.append(row := Element("tr", visible=stack[-1].visible))
            stack.append(row)
        element = Element(tag, visible=stack[-1].visible)
        if match[3].strip(" /\n"):
            element.attributes = {a[1].lower(): unescape(a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(match[3])}
            if stated := VISIBILITY.findall(element.attributes.get("style", "")):
                element.visible = stated[-1].lower() == "visible"
        stack[-1].children.append(element)
        if (tag in UNDRAWN or match[3].endswith("/")) and (tag in DRAWINGS or any(e.tag in DRAWINGS for e in stack)):
            if tag in UNDRAWN:
                element.attributes["hidden"] = ""
            if match[3].endswith("/"):
                continue
        if tag in RAW:
            close = re.compile(rf"</{tag}[\s/>]", re.I).search(page, at)
            stop = close.start() if close else len(page)
            write(element, unescape(page[at:stop]) if tag == "textarea" else page[at:stop])
            at = stop
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
    if at < len(page):
        write(stack[-1], unescape(page[at:]))
    return root


class Lines:
    """Text set line by line, with white space collapsed and blank lines between blocks."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = self.blank = False

    def write(self, text: str) -> None:
        collapsed = SPACES.sub(" ", text)
        if collapsed.startswith(" ") and self.line:
            self.space = True
        if words := collapsed.strip(" "):
            if self.blank and self.lines:
                self.lines.append("")
            self.blank = False
            self.line.append(" " + words if self.space else words)
            self.space = collapsed.endswith(" ")

    def end_line(self) -> None:
        if self.line:
            self.lines.append("".join(self.line))
        self.line, self.space = [], False

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.blank |= spaced

    def insert(self, lines: list[str], spaced: bool) -> None:
        """Finished lines as a block of their own."""
        self.block(spaced)
        if lines:
            if self.blank and self.lines:
                self.lines.append("")
            self.lines += lines
            self.blank = spaced


def render(element: Element, out: Lines) -> None:
    """Write an element's visible text."""
    number = int(start) if (start := element.attributes.get("start", "1")).isdecimal() and len(start) < 10 else 1
    for child in element.children:
        if isinstance(child, str):
            out.write(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            if not out.line and out.lines:
                out.blank = True
            out.end_line()
        elif child.tag == "pre":
            out.insert("".join(_texts(child)).strip("\r\n").split("\n"), True)
        elif child.tag == "table":
            out.insert(_table(child), True)
        elif child.tag in ("li", "dd", "blockquote"):
            own = Lines()
            render(child, own)
            own.end_line()
            mark = "  "
            if child.tag == "li":
                mark = f"{number}. " if element.tag == "ol" else "- "
                number += 1
            indent = " " * len(mark)
            lines = [(indent if i else mark if child.tag == "li" else indent) + line if line else "" for i, line in enumerate(own.lines)]
            out.insert(lines, child.tag == "blockquote")
        elif child.tag in BLOCKS or child.tag == "text":  # each label of a diagram has a place of its own
            spaced = child.tag in SPACED and element.tag != "li"
            out.block(spaced)
            render(child, out)
            out.block(spaced)
        else:
            render(child, out)


def _texts(element: Element):
    stack = [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
        elif node.tag == "br":
            yield "\n"
        elif not node.hidden:
            stack += reversed(node.children)


def _span(cell: Element, name: str, otherwise: int) -> int:
    """How many columns or rows a cell covers; ``otherwise`` where it states none or 0."""
    stated = cell.attributes.get(name, "1")
    return (int(stated) or otherwise) if stated.isdecimal() and len(stated) < 5 else 1


def _table(table: Element) -> list[str]:
    """Rows as lines with aligned cells; a row with a cell of several lines gives one cell after the other."""
    rows, around, groups = [], Lines(), [table]
    #: Columns that cells of earlier rows cover, and for how many rows from the next one on.
    covered: dict[int, int] = {}
    while groups:
        node = groups.pop()
        for child in node.children if node.tag != "tr" else ():
            if isinstance(child, str) or child.tag not in ROW_GROUPS | {"tr"}:
                render(Element("caption", children=[child]), around)
                around.end_line()
        if node.tag == "tr":
            cells, column = [], 0
            below = {at: left - 1 for at, left in covered.items() if left > 1}
            for cell in node.children:
                own = Lines()
                render(cell if isinstance(cell, Element) and not cell.hidden else Element("td", children=[cell]), own)
                own.end_line()
                if isinstance(cell, Element) and not cell.hidden:
                    while column in covered:
                        column += 1
                    cells.append((column, own.lines))
                    width, height = _span(cell, "colspan", 1), _span(cell, "rowspan", 1 << 16)
                    if height > 1:
                        below |= dict.fromkeys(range(column, column + width), height - 1)
                    column += width
                elif own.lines:
                    around.insert(own.lines, False)
            rows.append(cells)
            covered = below
        else:
            covered = {}  # no cell reaches into the next group of rows
            groups += [c for c in reversed(node.children) if isinstance(c, Element) and c.tag in ROW_GROUPS | {"tr"} and not c.hidden]
    widths: dict[int, int] = {}
    for cells in rows:
        for column, lines in cells:
            if len(lines) == 1:
                widths[column] = max(widths.get(column, 0), min(MAX_COLUMN_WIDTH, len(lines[0])))
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column], at = at, at + widths[column] + 2
    lines = around.lines
    for cells in rows:
        if any(len(cell) > 1 for _, cell in cells):
            lines += [line for _, cell in cells for line in cell]
            continue
        line = ""
        for column, cell in cells:
            if cell:
                line = line.ljust(starts[column]) if starts[column] >= len(line) + 2 or not line else line + "  "
                line += cell[0]
        if line:
            lines.append(line)
    return lines


def page_text(page: str) -> str:
    """The visible text of one page."""
    out = Lines()
    render(parse(page), out)
    out.end_line()
    return "\n".join(out.lines)


def visible_text(html: Column | str) -> Column:
    """The visible text of each whole page (null or empty page: an empty text)."""
    return text_function(html, lambda: lambda value: (page_text(decode(value)),), {"text": "string"})["text"]
