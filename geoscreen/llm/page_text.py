"""Visible text of web pages, laid out as a reader sees it.

Tags open and close elements on a stack, with the end tags that HTML lets
authors leave out.  An element is laid out when it closes and handed to its
parent, so that depth costs no recursion: inline text flows together, blocks
start on lines of their own, list items carry their marker, and the cells of a
table line up in columns.  Text that a browser wouldn't show is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geoscreen.llm.common import read_table

TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)|[!?][^>]*>|(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'=/<>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is never shown; that of the first group isn't markup either.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
UNSEEN = {"head", "script", "style", "title", "template", "iframe", "noembed", "noframes", "noscript", "object", "audio", "video", "canvas", "datalist"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure",
          "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre",
          "search", "section", "summary", "table", "ul", "caption", "tr", "td", "th", "thead", "tbody", "tfoot", "option", "optgroup", "xmp", "textarea"}
#: Blocks with an empty line before and after.
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "menu", "ol", "p", "pre", "table", "ul"}
#: Which open elements a start tag closes, and the elements beyond which it doesn't look.
_CELL, _ROW = {"td", "th"}, {"tr", "td", "th"}
_PART = _ROW | {"thead", "tbody", "tfoot", "caption"}
IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": (_CELL, {"tr", "table"}), "th": (_CELL, {"tr", "table"}),
           "tr": (_ROW, {"table", "thead", "tbody", "tfoot"}), "thead": (_PART, {"table"}), "tbody": (_PART, {"table"}), "tfoot": (_PART, {"table"}),
           "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, {"html"})}
#: Start tags that end a paragraph.
ENDS_P = BLOCKS - {"html", "body", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "option", "optgroup"}
#: Cells that are wider don't push later columns to the right.
WIDEST = 60
BREAK = "\ue000"  # stands for <br> until white space is collapsed


class Block:
    """Lines of a laid-out element."""

    def __init__(self, tag: str, lines: list[str]):
        self.tag, self.lines = tag, lines


class Element:
    """An open element; inline elements add to the parts of the block around them."""

    def __init__(self, tag: str, parent: Element | None, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        style = re.sub(r"\s", "", attributes.get("style", "").lower())
        self.hidden = (tag in UNSEEN or "hidden" in attributes or "display:none" in style or "visibility:hidden" in style
                       or bool(parent and parent.hidden))
        self.pre = tag in ("pre", "xmp", "textarea") or bool(parent and parent.pre)
        self.block = tag in BLOCKS or parent is None
        self.parts: list = [] if self.block or parent is None else parent.parts


def _flow(parts: list, pre: bool) -> list[str]:
    """Lines of an element's parts: text runs together, blocks stand apart."""
    lines: list[str] = []
    run: list[str] = []
    gap = False

    def flush() -> None:
        nonlocal gap
        text = "".join(run)
        run.clear()
        found = text.replace(BREAK, "\n").split("\n") if pre else [" ".join(x.split()) for x in text.split(BREAK)]
        while found and not found[-1].strip():
            found.pop()
        if not pre:
            while found and not found[0]:
                found.pop(0)
        if found:
            if gap and lines:
                lines.append("")
            lines.extend(found)
            gap = False

    for part in parts:
        if isinstance(part, str):
            run.append(part)
            continue
        flush()
        spaced = part.tag in SPACED
        if part.lines:
            if (gap or spaced) and lines:
                lines.append("")
            lines.extend(part.lines)
            gap = spaced
        else:
            gap = gap or spaced
    flush()
    return lines


def _table(rows: list[Block]) -> list[str]:
    """Lines of a table: columns start at the same place unless a cell is too wide for that."""
    cells = [r.cells for r in rows if isinstance(r, Row)]
    widths = [max((len(x) for c in column if c for x in c if len(x) <= WIDEST), default=0) for column in zip_longest(*cells)]
    lines = []
    for row in cells:
        for texts in zip_longest(*row, fillvalue=""):
            lines.append("  ".join(t.ljust(w) for t, w in zip(texts, widths)).rstrip())
    return lines


class Row(Block):
    """A table row; each cell is its lines."""

    def __init__(self, cells: list[list[str]]):
        super().__init__("tr", ["  ".join(" ".join(c) for c in cells).rstrip()])
        self.cells = cells


def _laid_out(e: Element, number: int) -> list[Block]:
    """What a closing element hands to its parent; ``number`` counts items of an ordered list."""
    if e.tag == "tr":
        loose = [p for p in e.parts if not (isinstance(p, Block) and p.tag in _CELL) and not (isinstance(p, str) and not p.strip())]
        cells = [p.lines for p in e.parts if isinstance(p, Block) and p.tag in _CELL]
        return ([Block("div", _flow(loose, e.pre))] if loose else []) + ([Row(cells)] if any(cells) else [])
    if e.tag in ("thead", "tbody", "tfoot"):
        return [p for p in e.parts if isinstance(p, Block) or p.strip()]
    if e.tag == "table":
        rows = [p for p in e.parts if isinstance(p, Row)]
        around = _flow([p for p in e.parts if not isinstance(p, Row)], e.pre)
        return [Block("table", around + _table(rows))]
    lines = _flow(e.parts, e.pre)
    if e.tag == "li" and lines:
        mark = f"{number}. " if number else "- "
        lines = [mark + lines[0], *(" " * len(mark) + x if x else x for x in lines[1:])]
    elif e.tag == "dd":
        lines = ["  " + x if x else x for x in lines]
    return [Block(e.tag, lines)]


def visible_text(page: str | None) -> str:
    """The text that a browser shows for ``page``; empty for a null or empty page.

    Broken markup never fails: unknown tags are inline, stray end tags are
    ignored, and what is still open at the end is closed.
    """
    if not page:
        return ""
    root = Element("#root", None, {})
    stack, counters, at, n = [root], [0], 0, len(page)
    opened: Counter[str] = Counter()

    def close() -> None:
        e = stack.pop()
        counters.pop()
        opened[e.tag] -= 1
        if e.block and not e.hidden:
            number = 0
            if e.tag == "li":
                around = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in ("ol", "ul", "menu")), None)
                if around is not None and stack[around].tag == "ol":
                    counters[around] += 1
                    number = counters[around]
            stack[-1].parts.extend(_laid_out(e, number))

    def close_until(tags: set[str], barrier: set[str]) -> None:
        if not any(opened[t] for t in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in barrier:
                return
            if stack[i].tag in tags:
                while len(stack) > i:
                    close()

    def text(raw: str) -> None:
        if raw and not stack[-1].hidden:
            stack[-1].parts.append(html.unescape(raw).replace(BREAK, "") if "&" in raw or BREAK in raw else raw)

    while at < n:
        m = TAG.search(page, at)
        text(page[at:m.start()] if m else page[at:])
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag == "br":
                stack[-1].parts.append(BREAK)
            close_until({tag}, {"table"} if tag not in _PART | {"table"} else {"table"} - {tag})
            continue
        if tag in ENDS_P:
            close_until({"p"}, {"table", "td", "th", "button", "caption"})
        if tag in IMPLIED:
            close_until(*IMPLIED[tag])
        if tag in VOID:
            if tag in ("br", "hr") and not stack[-1].hidden:
                stack[-1].parts.append(BREAK if tag == "br" else Block("hr", []))
            continue
        attributes = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(m[3])} if m[3].strip(" /") else {}
        stack.append(Element(tag, stack[-1], attributes))
        counters.append(0)
        opened[tag] += 1
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            text(page[at:end.start()] if end else page[at:])
            at = end.start() if end else n
    while len(stack) > 1:
        close()
    return "\n".join(_flow(root.parts, False))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page."""
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [visible_text(p) for p in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(render, f"page_id {kind}, url string, text string")


def rendered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page of ``folder``."""
    return page_texts(read_table(spark, folder, "pages"))
