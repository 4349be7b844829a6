"""The visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import html
import re
import textwrap
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[^<]+|<""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_MATTERS = re.compile("hidden|none|visib|span|start", re.I)
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
_NUMBER = re.compile(r"\s*(-?\d{1,9})")
_SPACE = re.compile(r"[ \t\n\r\f]+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title".split())
_UNSEEN = set("head script style template title noscript datalist object iframe audio video "
              "canvas".split())
_IN_HEAD = set("html head base basefont bgsound link meta noframes noscript script style template "
               "title".split())
_APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
_BLOCK = _APART | set("address article aside body center dd details dialog div dt fieldset "
                      "figcaption footer form header hr html legend li main menu nav section "
                      "summary tr td th caption tbody thead tfoot select option optgroup".split())
_TABLE_PARTS = set("table thead tbody tfoot tr".split())
# An opening tag ends these open elements, up to the nearest of the second set.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
_CLOSES["thead"] = _CLOSES["tfoot"] = _CLOSES["tbody"]
_WIDEST_CELL = 60  # wider cells go on in further lines, at white space
_MOST_SPANNED = 50  # columns or rows that a cell may reach over
_LONGEST_WORD = 200  # words up to this length stay whole and widen their column


def _attributes(text: str) -> dict[str, str]:
    """The attributes of a tag, by name; none if no name here matters to the layout."""
    if not _MATTERS.search(text):
        return {}
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _number(text: str | None, default: int) -> int:
    found = _NUMBER.match(text or "")
    return int(found[1]) if found else default


class _Flow:
    """Text with collapsed white space, line breaks and blank lines."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def add(self, text: str, as_is: bool = False) -> None:
        if not as_is:
            text = _SPACE.sub(" ", text)
            lead, text = text[:1] == " ", text.strip(" ")
            self.space |= lead
            if not text:
                return
        if self.parts and self.breaks:
            # preformatted text may have ended its last line itself
            self.parts.append("\n" * (self.breaks - self.parts[-1].endswith("\n")))
        elif self.parts:
            self.parts.append(" " * self.space)
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def end_line(self, breaks: int = 1) -> None:
        self.breaks = max(self.breaks, breaks)

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


class _Element:
    __slots__ = ("tag", "flow", "unseen", "as_is", "hidden", "span", "rows", "count")

    def __init__(self, tag: str, flow: _Flow, unseen: bool, as_is: bool = False,
                 hidden: bool = False, span: tuple[int, int] = (1, 1)):
        self.tag, self.flow, self.unseen = tag, flow, unseen
        self.as_is = as_is    # in preformatted text
        self.hidden = hidden  # keeps its place, but shows no text of its own
        self.span = span      # columns and rows of a cell
        self.rows: list[list[tuple[str, int, int]]] = []  # of a table
        self.count = 0                   # of a list's items


def _cell_lines(cell: str, last: bool) -> list[str]:
    """A cell's lines, wrapped where other cells follow in the row."""
    lines = []
    for line in cell.split("\n"):
        if last or len(line) <= _WIDEST_CELL:
            lines.append(line)
            continue
        for part in textwrap.wrap(line, _WIDEST_CELL, expand_tabs=False, replace_whitespace=False,
                                  break_long_words=False, break_on_hyphens=False):
            lines += [part[i:i + _LONGEST_WORD] for i in range(0, len(part), _LONGEST_WORD)]
    return lines or [""]


def _grid(rows: list[list[tuple[str, int, int]]]) -> list[list[str]]:
    """Cells in their columns: empty ones stand where another reaches over."""
    below: dict[int, int] = {}  # how many more rows a cell from above takes of a column
    out = []
    for row in rows:
        line: list[str] = []

        def skip() -> None:
            while below.get(len(line), 0):
                below[len(line)] -= 1
                line.append("")

        for text, columns, deep in row:
            skip()
            for i in range(columns):
                if deep > 1:
                    below[len(line)] = deep - 1
                line.append("" if i else text)
        skip()
        out.append(line)
    return out


def _table(rows: list[list[str]]) -> str:
    """Rows of cells, with each column's cells beginning below each other."""
    cells = [[_cell_lines(cell, i == len(row) - 1) for i, cell in enumerate(row)] for row in rows]
    widths = [0] * max(map(len, cells), default=0)
    for row in cells:
        for i, lines in enumerate(row):
            # the last cell of a row may run over, as nothing stands beside it
            widths[i] = max([widths[i], *(len(x) for x in lines
                                          if i < len(row) - 1 or len(x) <= _WIDEST_CELL)])
    out = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            out.append("  ".join((lines[k] if k < len(lines) else "").ljust(width)
                                 for lines, width in zip(row, widths)).rstrip())
    return "\n".join(out)


class _Page:
    """Builds the tree of open elements; each is laid out when it closes."""

    def __init__(self):
        self.open = [_Element("", _Flow(), False)]
        self.counts: Counter[str] = Counter()  # open elements by tag

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self.close_last()
        ends, scope = _CLOSES.get(tag, ((), ()))
        if tag in _BLOCK and self.open[-1].tag == "p":
            self.close_last()
        if any(self.counts[tag] for tag in ends):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in scope:
                    break
                if self.open[i].tag in ends:
                    self.close_to(i)
                    if tag not in ("tr", "tbody", "thead", "tfoot"):
                        break
        parent = self.open[-1]
        if tag == "br" and parent.as_is:
            self.text("\n")
            return
        if tag == "br":
            parent.flow.breaks = min(parent.flow.breaks + 1, 2)
            return
        told = _attributes(attributes)
        style = told.get("style", "")
        unseen = (parent.unseen or tag in _UNSEEN or "hidden" in told
                  or bool(_NOT_SHOWN.search(style)))
        visibility = _VISIBILITY.search(style)
        hidden = visibility[1].lower() != "visible" if visibility else parent.hidden
        if tag in _BLOCK:
            parent.flow.end_line(2 if tag in _APART and not self.inside_list() else 1)
        if tag in _VOID:
            return
        own = tag in ("li", "td", "th", "table", "caption")
        self.open.append(_Element(tag, _Flow() if own or unseen else parent.flow, unseen,
                                  parent.as_is or tag == "pre", hidden,
                                  (min(max(_number(told.get("colspan"), 1), 1), _MOST_SPANNED),
                                   min(max(_number(told.get("rowspan"), 1), 1), _MOST_SPANNED))))
        self.counts[tag] += 1
        if tag == "ol":
            self.open[-1].count = _number(told.get("start"), 1) - 1

    def inside_list(self) -> bool:
        return any(e.tag == "li" for e in self.open[-3:])

    def end(self, tag: str) -> None:
        if not self.counts[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.close_to(i)
                return
            if self.open[i].tag in ("td", "th", "table") and tag not in (
                    "table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def close_to(self, index: int) -> None:
        while len(self.open) > index:
            self.close_last()

    def close_last(self) -> None:
        element = self.open.pop()
        self.counts[element.tag] -= 1
        parent, tag = self.open[-1], element.tag
        if element.unseen:
            return
        if tag == "li":
            owner = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), parent)
            owner.count += 1
            mark = f"{owner.count}. " if owner.tag == "ol" else "- "
            parent.flow.add(mark + element.flow.text().replace("\n", "\n" + " " * len(mark)), True)
        elif tag in ("td", "th"):
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table is None:
                parent.flow.add(element.flow.text(), True)
            else:
                if not table.rows or self.open[-1].tag != "tr" and not table.count:
                    table.rows.append([])
                table.count = 1
                table.rows[-1].append((element.flow.text(), *element.span))
        elif tag == "tr":
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table is not None:
                table.rows.append([])
        elif tag == "caption":
            parent.flow.add(element.flow.text(), True)
        elif tag == "table":
            # text that stands in a table outside its cells comes before it
            for text in (element.flow.text(), _table(_grid([row for row in element.rows if row]))):
                if text:
                    parent.flow.add(text, True)
                    parent.flow.end_line()
        if tag in _BLOCK:
            parent.flow.end_line(2 if tag in _APART and not self.inside_list() else 1)

    def text(self, content: str) -> None:
        if self.open[-1].tag == "head" and not _SPACE.fullmatch(content):
            self.close_last()
        top = self.open[-1]
        if top.unseen or top.hidden:
            return
        if "&" in content:
            content = html.unescape(content)
        if top.as_is and top.tag not in _TABLE_PARTS:
            top.flow.add(content, True)
        else:
            top.flow.add(content)
            top.flow.space = content[-1:] in (" ", "\n", "\t", "\r", "\f")


def visible_text(page: str | None) -> str:
    """All text that a browser would show, in reading order.

    Blocks begin on lines of their own, with a blank line around paragraphs,
    headings, lists and tables; list items carry a dash or number, and table
    cells line up in columns. Missing end tags are implied. Scripts, styles, the
    head and hidden elements are left out. Null and empty pages have no text.
    """
    source, built, at = page or "", _Page(), 0
    last = source.rfind(">")  # what follows holds no whole tag
    while at <= last and (found := _TOKEN.match(source, at)):
        at = found.end()
        slash, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if tag is None:
            if not found[0].startswith(("<!", "<?")):
                built.text(found[0])
            continue
        tag = tag.lower()
        if slash:
            built.end(tag)
            continue
        built.start(tag, attributes)
        if tag == "pre":  # a line break right after the tag does not count
            at += 2 if source.startswith("\r\n", at) else source.startswith(("\n", "\r"), at)
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.I).search(source, at)
            stop = end.start() if end else len(source)
            built.text(source[at:stop])
            at = stop
    rest = source[at:].partition("<!--")[0]
    if rest:
        built.text(rest)
    built.close_to(1)
    return built.open[0].flow.text()


def html_text(page: Column | str) -> Column:
    """``visible_text`` of a column of pages."""
    @arrow_udf("string")
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([visible_text(source.as_py()) for source in batch], pa.string())

    return render(page)
