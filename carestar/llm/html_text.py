"""Render web pages to text as a browser would lay them out.

A tree builder closes the tags that HTML lets authors leave out, follows which
elements are visible, and folds each element into its parent as it closes.
Indents are written once, at the end, however deep lists lie in each other.
Paragraphs keep blank lines around them, lists their markers and depth, and
table cells line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from .common import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style template noscript datalist iframe object audio video canvas".split())
#: Parts of drawings and formulas that are not drawn where they stand.
UNDRAWN = set("defs desc metadata symbol clippath mask pattern marker annotation annotation-xml".split())
#: What may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta title script style template noscript noframes".split())
#: Elements in which a slash closes a tag, and those inside them that hold HTML again.
FOREIGN, HTML_AGAIN = {"svg", "math"}, {"foreignobject", "annotation-xml"}
#: Blocks with blank lines around them, and blocks that only begin a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure fieldset hr menu".split())
BLOCKS = SPACED | set("html body div article aside section nav header footer main address form figcaption details summary dialog legend li dt dd caption tr td th thead tbody tfoot center".split())
CELLS, PARTS = {"td", "th"}, {"thead", "tbody", "tfoot"}
#: Elements that take rows.
GRIDS = PARTS | {"table"}
#: Choices stand on lines of their own, but do not end the paragraph around them.
CHOICES = {"option", "optgroup"}
#: Open elements that a start tag closes, and those past which it does not look.
CLOSED_BY = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd", "p"}, {"dl"})),
    **dict.fromkeys(CELLS, (CELLS | {"p", "caption"}, {"table", "tr"})),
    "tr": ({"tr", "caption"} | CELLS, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": (CHOICES, {"select", "datalist"}),
    **dict.fromkeys(PARTS, (PARTS | {"tr", "caption"} | CELLS, {"table"})),
}
CLOSES_PARAGRAPH = ({"p"}, CELLS | {"table", "caption", "button"})
UNDRAWN_STYLE = re.compile(r"(?i)(?:^|[;\s])display\s*:\s*none")
VISIBILITY = re.compile(r"(?i)(?:^|[;\s])visibility\s*:\s*(visible|hidden|collapse)")
#: Cells are padded to their column's width up to here; longer ones push their row on.
WIDEST = 60
#: Lists are indented up to here; deeper ones stay below each other.
DEEPEST = 80
#: The most columns and rows that a cell may span.
MOST_ACROSS, MOST_DOWN = 1000, 65_534

#: Whether blank lines stand around it, its list marker, and its text or the blocks in it.
type Block = tuple[bool, str, str | list[Block]]
#: Columns and rows that a cell spans, and its blocks.
type Cell = tuple[int, int, list[Block]]


class _Flow:
    """What a block holds: finished blocks, rows of a table, and a line that is still open."""

    def __init__(self, tag: str, number: int = 0):
        self.tag, self.number = tag, number
        self.across = self.down = 1
        self.blocks: list[Block] = []
        self.line: list[str] = []
        self.rows: list[list[Cell]] = []

    def end_line(self) -> None:
        text = "".join(self.line)
        if self.tag != "pre":
            text = "\n".join(part.strip(" ") for part in re.sub(r"[ \t\r\f]+", " ", text).split("\n"))
        if text.strip():
            self.blocks.append((False, "", text.strip("\n")))
        self.line = []


def written(blocks: list[Block]) -> str:
    """Blocks below each other, list items behind their markers and indented."""
    parts: list[str] = []
    gap, lead = "", []  # what comes before the next text
    groups = [(iter(blocks), 0)]
    spaced_before: list[bool | None] = [None]
    while groups:
        group, indent = groups[-1]
        if (block := next(group, None)) is None:
            groups.pop()
            spaced_before.pop()
            continue
        spaced, mark, content = block
        if spaced_before[-1] is not None:
            gap, lead = "\n\n" if spaced_before[-1] or spaced else "\n", [" " * indent]
        spaced_before[-1] = spaced
        lead.append(mark)
        indent = min(indent + len(mark), DEEPEST)
        if isinstance(content, str):
            parts += [gap, *lead, content.replace("\n", "\n" + " " * indent)]
        else:
            groups.append((iter(content), indent))
            spaced_before.append(None)
    return "".join(parts)


def placed(rows: list[list[Cell]]) -> Iterator[list[tuple[int, int, list[Block]]]]:
    """For each row the (column, columns spanned, blocks) of its cells, beside cells that reach down from above."""
    covered: Counter[int] = Counter()  # by column, the rows that a cell still covers
    for row in rows:
        cells, column = [], 0
        for across, down, blocks in row:
            while covered[column]:
                column += 1
            cells.append((column, across, blocks))
            covered.update(dict.fromkeys(range(column, column + across), down))
            column += across
        covered = Counter({column: left - 1 for column, left in covered.items() if left > 1})
        yield cells


def aligned(rows: list[list[Cell]]) -> list[Block]:
    """Table rows with their cells in columns; lines of one cell stay below each other."""
    table = [*placed(rows)]
    if all(len(row) < 2 for row in table):  # nothing to align
        return [(False, "", blocks) for row in table for _, _, blocks in row if blocks]
    texts = [[(column, across, written(blocks).split("\n")) for column, across, blocks in row] for row in table]
    widths: dict[int, int] = {}
    for column, across, lines in (cell for row in texts for cell in row):
        if across == 1:
            widths[column] = max(widths.get(column, 0), min(max(map(len, lines)), WIDEST))
    width = lambda first, end: sum(widths[i] + 2 for i in range(first, end) if i in widths)
    output = []
    for row in texts:
        for n in range(max((len(lines) for *_, lines in row), default=0)):
            line, end = "", 0
            for column, across, lines in row:
                text = lines[n] if n < len(lines) else ""
                line += " " * width(end, column) + text.ljust(width(column, column + across) - 2) + "  "
                end = column + across
            output.append(line.rstrip())
    text = "\n".join(output)
    return [(False, "", text)] if text.strip() else []


def number(attributes: dict[str, str | None], name: str, default: int) -> int:
    """The whole number that an attribute begins with."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", attributes.get(name) or "")
    return int(found[1]) if found else default


class PageRenderer(HTMLParser):
    """Feed it a page, then take :meth:`result`."""

    def __init__(self) -> None:
        super().__init__()
        self.root = _Flow("body")
        #: Tag, flow, whether it is drawn (None: only its summary is), and whether it can be seen where it is drawn.
        self.stack: list[tuple[str, _Flow, bool | None, bool]] = [("", self.root, True, True)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # by tag, where open elements stand in the stack

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self._fold()
        if self.stack[-1][0] == "textarea":
            self.handle_data(self.get_starttag_text() or "")  # shown as written
            return
        if tag in BLOCKS:
            self._close(*CLOSES_PARAGRAPH)
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        if tag in CELLS and self.stack[-1][0] in GRIDS:
            self.handle_starttag("tr", [])
        _, flow, drawn, seen = self.stack[-1]
        given = dict(attrs)
        if tag in VOID:
            if drawn and seen and tag in ("br", "hr"):
                flow.line.append("\n") if tag == "br" else flow.end_line()
            return
        foreign, style = self._innermost(FOREIGN) > 0, given.get("style") or ""
        drawn = (drawn or (drawn is None and tag == "summary")) and tag not in UNSEEN and not (foreign and tag in UNDRAWN) and "hidden" not in given and not UNDRAWN_STYLE.search(style) and (tag != "dialog" or "open" in given)
        if stated := VISIBILITY.findall(style):
            seen = stated[-1].lower() == "visible"
        if foreign and tag == "text" and drawn and seen:
            flow.line.append(" ")  # labels of a drawing stand apart
        # A form between a table and its rows or cells leaves them where they are.
        if tag in BLOCKS | CHOICES and drawn and not (tag == "form" and flow.tag in GRIDS | {"tr"}):
            flow.end_line()
            if tag == "li":
                flow.number = number(given, "value", flow.number + 1)
            flow = _Flow(tag, flow.number if tag == "li" else number(given, "start", 1) - 1)
            if tag in CELLS:
                flow.across = min(max(number(given, "colspan", 1), 1), MOST_ACROSS)
                flow.down = min(max(number(given, "rowspan", 1), 0) or MOST_DOWN, MOST_DOWN)
        if tag == "details" and drawn and "open" not in given:
            drawn = None
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, flow, drawn, seen))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        as_written = self.stack[-1][0] == "textarea"
        self.handle_starttag(tag, attrs)
        # A slash closes nothing in HTML, but does in drawings and formulas.
        if not as_written and tag not in VOID and self._innermost(FOREIGN) > self._innermost(HTML_AGAIN - {tag}):
            self._fold()

    def handle_endtag(self, tag: str) -> None:
        if self.stack[-1][0] == "textarea" != tag:
            self.handle_data(f"</{tag}>")
        elif tag not in VOID:
            self._close({tag}, set() if tag in ("table", "body", "html") else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and data.strip():
            self._fold()
        tag, flow, drawn, seen = self.stack[-1]
        if drawn and seen:
            flow.line.append(data if flow.tag == "pre" or tag == "textarea" else data.replace("\n", " "))

    def _innermost(self, tags: set[str]) -> int:
        """Where the innermost open element of ``tags`` stands in the stack; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _close(self, tags: set[str], limits: set[str]) -> None:
        """Close an open element of ``tags`` above any of ``limits``, and all that it holds.

        Of several tags the outermost element closes, of one tag the innermost.
        """
        limit = self._innermost(limits)
        if len(tags) == 1:
            found = [at for at in [self._innermost(tags)] if at > limit]
        else:
            found = [places[at] for places in map(self.places.__getitem__, tags) if (at := bisect_right(places, limit)) < len(places)]
        while found and len(self.stack) > min(found):
            self._fold()

    def _fold(self) -> None:
        tag, flow, *_ = self.stack.pop()
        self.places[tag].pop()
        parent = self.stack[-1][1]
        if flow is parent:
            return
        flow.end_line()
        blocks, rows = flow.blocks, flow.rows
        if tag in CELLS and parent.tag == "tr":
            parent.rows.append([(flow.across, flow.down, blocks + aligned(rows))])
            return
        if tag == "tr" and rows:
            rows = [[cell for row in rows for cell in row]]
        if tag in PARTS:  # cells end with their part of the table
            rows = [[(across, min(down, len(rows) - at), cell) for across, down, cell in row] for at, row in enumerate(rows)]
        # Text beside rows or cells goes before the table, as browsers put it.
        if tag != "table" and parent.tag in GRIDS:
            parent.rows += rows
        elif rows:
            blocks = [*([(False, "", blocks)] if blocks else []), *aligned(rows)]
        if not blocks:
            return
        if tag == "li":
            parent.blocks.append((False, f"{flow.number}. " if parent.tag == "ol" else "- ", blocks))
            return
        spaced = tag in SPACED and not (tag in ("ul", "ol", "menu") and parent.tag == "li")
        parent.blocks.append((spaced, *blocks[0][1:]) if len(blocks) == 1 else (spaced, "", blocks))

    def result(self) -> str:
        self.close()
        while len(self.stack) > 1:
            self._fold()
        self.root.end_line()
        return written(self.root.blocks)


def page_text(html: str | None) -> str:
    """The visible text of a page; a null or empty page has none."""
    renderer = PageRenderer()
    renderer.feed(html or "")
    return renderer.result()


def rendered(pages: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and the visible ``text`` of every page's ``html``.

    Every row gives one row.  Broken markup is read as browsers do: unclosed
    elements end with their parent, and end tags without a start are ignored.
    """

    @pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(page_text, na_action=None)

    return pages.select(*keep, text(F.col("html")).alias("text"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Visible text of every page."""
    return rendered(read_table(spark, location, "pages"), "page_id")
