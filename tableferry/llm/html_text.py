"""Layout-aware text of web pages.

A tree builder reads tags, closes elements whose end tags are left out, and reports what opens and closes.
The renderer writes all text that a browser would show: blocks on lines of their own, paragraphs apart,
list items marked and indented, preformatted text as it is, and the cells of a table in aligned columns.
What is closed or hidden is left out: dialogs and details that are not open, and elements hidden by attribute or style.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.common import with_columns
from tableferry.workspace import read_table

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Found in the attributes of every element that hides or shows its text, and of some others.
_MAYBE_HIDDEN = re.compile("hidden|none|visibility", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes datalist object".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table ul".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
#: Open elements that a start tag closes, and the elements beyond which it closes none.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **{x: ({"tr", "td", "th", "caption", "thead", "tbody", "tfoot"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
}
#: Elements that may stand in a page's head; any other, and text, ends a head without an end tag.
HEAD = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
CLOSES_P = BLOCKS - {"html", "body", "option", "legend", "summary"}
#: Values of the style ``visibility``, and whether they show text.
VISIBILITY = {"visible": True, "initial": True, "hidden": False, "collapse": False}
#: A table's columns are aligned unless that takes over this many times the characters of its text.
PADDING = 50


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def _display(attributes: str) -> tuple[bool, bool | None]:
    """Whether an element with these attributes is taken out of the page, and whether it shows or hides its text (None: as around it)."""
    if not _MAYBE_HIDDEN.search(attributes):
        return False, None
    found = _attributes(attributes)
    style: dict[str, tuple[bool, str]] = {}
    for declaration in unescape(found.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, mark, _ = value.partition("!")
        name = name.strip()
        if mark or not style.get(name, (False, ""))[0]:
            style[name] = bool(mark), value.strip()
    display = style.get("display", (False, "none" if "hidden" in found else ""))[1]
    return display == "none", VISIBILITY.get(style.get("visibility", (False, ""))[1])


class _Flow:
    """Text being laid out: white space collapses, and line breaks wait until more text comes."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.lead = 0, False, ""

    def line(self, breaks: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def _begin(self) -> None:
        if self.breaks:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.breaks, self.space = 0, False
        elif self.space and self.parts:
            self.parts.append(" ")
        self.space = False
        if self.lead:
            self.parts.append(self.lead)
            self.lead = ""

    def write(self, text: str, kept: bool = False) -> None:
        if kept:
            if text:
                self._begin()
                self.parts.append(text)
            return
        words = text.split()
        if not words:
            self.space = self.space or bool(text)
            return
        self.space = self.space or text[0].isspace()
        self._begin()
        self.parts.append(" ".join(words))
        self.space = text[-1].isspace()


class Renderer:
    """Builds the tree of one page and writes its text as elements open and close."""

    def __init__(self):
        self.open: list[str] = []
        self.number: Counter[str] = Counter()  # of open elements by name, so that deep pages are searched only if need be
        self.hidden = 0  # the depth at which an element was taken out of the page
        self.shows: list[tuple[int, bool]] = []  # depths from which on text is shown or not, by visibility
        self.closed: list[list[int]] = []  # depths of closed details, and how many summaries they had
        self.flows = [_Flow()]
        self.lists: list[int | None] = []
        self.tables: list[list[list[str]]] = []
        self.kept = 0

    def render(self, page: str) -> str:
        at, end = 0, len(page)
        while at < end:
            start = page.find("<", at)
            mark = _TAG.match(page, start) if start >= 0 else None
            if mark is None:
                stop = page.find("<", start + 1) if start >= 0 else end
                self.text(page[at : stop if stop >= 0 else end])
                at = stop if stop >= 0 else end
                continue
            if start > at:
                self.text(page[at:start])
            at = mark.end()
            name = (mark[2] or mark[5] or "").lower()
            if not name:
                continue
            if mark[1] or mark[4]:
                self.close(name)
                continue
            self.start(name, mark[3] or mark[6] or "")
            if name in RAW:
                close = re.compile(rf"</{re.escape(name)}[\s/>]|\Z", re.I).search(page, at)
                self.text(page[at : close.start()])
                at = close.start()
        while self.open:
            self._pop()
        return "".join(self.flows[0].parts)

    def _pop(self) -> None:
        name = self.open.pop()
        self.number[name] -= 1
        self._end(name)

    def _end_head(self) -> None:
        while self.open and self.open[-1] == "head":
            self._pop()

    def text(self, text: str) -> None:
        if self.hidden and self.open[-1] == "head" and not text.isspace():
            self._end_head()
        if self.hidden or self.closed and self.closed[-1][0] == len(self.open):
            return
        if self.shows and not self.shows[-1][1]:
            self.flows[-1].space = True  # text that is not shown still takes its place
            return
        self.flows[-1].write(unescape(text) if "&" in text else text, bool(self.kept))

    def _removed(self, name: str, attributes: str) -> bool:
        """Whether the element just opened is no part of the page; notes what it shows of its text otherwise."""
        if name in UNSEEN or name == "dialog" and "open" not in _attributes(attributes):
            return True
        if self.closed and name not in VOID and self.closed[-1][0] == len(self.open) - 1:
            self.closed[-1][1] += name == "summary"
            if name != "summary" or self.closed[-1][1] > 1:
                return True
        removed, shows = _display(attributes) if attributes else (False, None)
        if removed or name in VOID:
            return removed
        if shows is not None:
            self.shows.append((len(self.open), shows))
        if name == "details" and "open" not in _attributes(attributes):
            self.closed.append([len(self.open), 0])
        return False

    def start(self, name: str, attributes: str) -> None:
        if name not in HEAD:
            self._end_head()
        closed, beyond = IMPLIED.get(name, ((), ()))
        if name in CLOSES_P:
            closed, beyond = {*closed, "p"}, {*beyond, "table", "td", "th", "li", "dd", "button"} - {name, *closed}
        if any(self.number[x] for x in closed):
            depth = len(self.open)
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i] in beyond:
                    break
                if self.open[i] in closed:
                    depth = i
            while len(self.open) > depth:
                self._pop()
        if name not in VOID:
            self.open.append(name)
            self.number[name] += 1
        if self.hidden:
            return
        if self._removed(name, attributes):
            if name not in VOID:
                self.hidden = len(self.open)
            return
        flow = self.flows[-1]
        if name == "br":
            flow.line(flow.breaks + 1 if flow.breaks < 2 else 2)
        elif name in BLOCKS:
            flow.line(2 if name in SPACED and not (name in ("ul", "ol") and self.lists) else 1)
        if name in ("ul", "ol", "menu"):
            self.lists.append(0 if name == "ol" else None)
        elif name == "li":
            mark = "- "
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                mark = f"{self.lists[-1]}. "
            flow.lead = "  " * max(0, len(self.lists) - 1) + mark
        elif name == "pre":
            self.kept += 1
        elif name == "table":
            self.tables.append([])
            self.flows.append(_Flow())
        elif name == "tr" and self.tables:
            self.tables[-1].append([])
        elif name in ("td", "th") and self.tables:
            self.flows.append(_Flow())

    def close(self, name: str) -> None:
        if name == "p" and not self.number["p"]:
            self.start("p", "")
        if not self.number[name]:
            return
        depth = len(self.open) - 1
        while self.open[depth] != name:
            depth -= 1
        if name not in ("table", "html", "body") and "table" in self.open[depth + 1 :]:
            return
        while len(self.open) > depth:
            self._pop()

    def _end(self, name: str) -> None:
        if self.hidden:
            if len(self.open) < self.hidden:
                self.hidden = 0
            return
        if self.shows and self.shows[-1][0] > len(self.open):
            self.shows.pop()
        if self.closed and self.closed[-1][0] > len(self.open):
            self.closed.pop()
        if name in ("td", "th") and self.tables:
            cell = self.flows.pop()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append("".join(cell.parts))
        elif name == "table":
            loose = self.flows.pop()
            for text in ("".join(loose.parts), _aligned(self.tables.pop())):
                self.flows[-1].line(2)
                self.flows[-1].write(text, kept=True)
        elif name in ("ul", "ol", "menu"):
            self.lists.pop()
        elif name == "pre":
            self.kept -= 1
        elif name == "li":
            self.flows[-1].lead = ""
        if name in BLOCKS:
            self.flows[-1].line(2 if name in SPACED and not (name in ("ul", "ol") and self.lists) else 1)


def _aligned(rows: list[list[str]]) -> str:
    """A table's rows with cells in columns, line beside line; the cells of a row that holds several paragraphs follow one another."""
    cells = [[cell.split("\n") for cell in row] for row in rows if not any("\n\n" in cell for cell in row)]
    widths: list[int] = []
    for row in cells:
        widths += [0] * (len(row) - len(widths))
        for i, lines in enumerate(row[:-1]):
            widths[i] = max(widths[i], *map(len, lines))
    blank = sum(max(map(len, row)) * sum(widths[: len(row) - 1]) for row in cells if row)
    if blank > PADDING * sum(len(cell) for row in rows for cell in row):
        widths = [0] * len(widths)
    out = []
    for row in rows:
        if any("\n\n" in cell for cell in row):
            out += [cell for cell in row if cell]
        else:
            for line in zip_longest(*[cell.split("\n") for cell in row], fillvalue=""):
                out.append("".join(f"{part.ljust(width)}  " for part, width in zip(line[:-1], widths)) + line[-1])
    return "\n".join(line.rstrip() for line in out if line.strip())


def extract(page: str | None) -> str:
    """All visible text of an HTML page; a null page has none.  Elements may be nested to any depth."""
    return Renderer().render(page or "")


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``html`` in ``text``; a null or empty page gives an empty text."""

    def convert(column: pa.Array) -> list[pa.Array]:
        return [pa.array([extract(x) for x in column.to_pylist()], pa.string())]

    return with_columns(pages, html, {text: "string"}, convert)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
