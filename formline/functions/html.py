"""Small per-page HTML helpers run inside Spark tasks.

They only cut a page into positioned pieces (a located element, its table
cells, its text tokens); every choice made from those pieces (labels,
precedence, pivots, joins) is done by the Spark jobs in ``formline.plans.pages``.
Each ``*_rows`` function is a ``mapInPandas`` body: it receives Arrow batches
of (page_id, html) and yields flat rows, so no page is ever gathered on the
driver.
"""

from __future__ import annotations

import html as _html
import re
from typing import Iterator

import pandas as pd

# A comment, a declaration or processing instruction, a tag, or text.
_TOKEN = re.compile(
    r"<!--(.*?)(?:-->|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([A-Za-z][A-Za-z0-9]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|([^<]+)"
    r"|<",
    re.S,
)
# The same pieces where only comments and ``div`` tags matter: everything between them is one piece.
_DIV_TOKEN = re.compile(
    r"<!--(.*?)(?:-->|\Z)"
    r"|<(/?)[Dd][Ii][Vv](?![A-Za-z0-9])([^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+)>"
    r"|(?:</?(?![Dd][Ii][Vv](?![A-Za-z0-9]))[A-Za-z][^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+>[^<]*+"
    r"|[^<]++|<(?!!--)[!?][^>]*+>)++"
    r"|<",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def tokens(doc: str):
    """(kind, start, end, name, attrs, text) for 'start', 'end', 'comment' and 'text' pieces."""
    for m in _TOKEN.finditer(doc):
        # The last group that took part tells the kind of piece; declarations have none.
        last, (start, end) = m.lastindex, m.span()
        if last == 5:
            yield ("text", start, end, None, None, m[5])
        elif last == 4:
            slash, name, attrs = m.group(2, 3, 4)
            yield ("end" if slash else "start", start, end, name.lower(), attrs, None)
        elif last == 1:
            yield ("comment", start, end, None, None, m[1])


def attributes(raw: str | None) -> dict:
    out = {}
    for m in _ATTR.finditer(raw or ""):
        v = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        out[m.group(1).lower()] = _html.unescape(v or "")
    return out


def _classes(attrs: dict) -> list[str]:
    return attrs.get("class", "").split()


class Page:
    """A document cut into tokens once, with element spans looked up per tag name."""

    def __init__(self, doc: str):
        self.doc = doc
        self.toks = list(tokens(doc))
        self._spans = {}

    def elements(self, name: str):
        """Every element ``name`` (outside comments) as (start, end, attrs, first token, last token)."""
        if name not in self._spans:
            stack, found = [], []
            for i, (kind, s, e, n, a, _) in enumerate(self.toks):
                if n != name:
                    continue
                if kind == "start" and not (a or "").rstrip().endswith("/"):
                    stack.append(len(found))
                    found.append([s, len(self.doc), attributes(a) if a else {}, i, len(self.toks)])
                elif kind == "end" and stack:
                    f = found[stack.pop()]
                    f[1], f[4] = e, i + 1
            self._spans[name] = [tuple(f) for f in found]
        return self._spans[name]

    def text_of(self, i0: int, i1: int, sep: str = "") -> str:
        parts = [t for k, *_, t in self.toks[i0:i1] if k == "text"]
        if sep:
            return sep.join(p for p in (_html.unescape(x).strip() for x in parts) if p)
        return _html.unescape("".join(parts))

    def has_start(self, i0: int, i1: int, name: str) -> bool:
        return any(k == "start" and n == name for k, _, _, n, _, _ in self.toks[i0:i1])

    def comments(self):
        return [t for k, *_, t in self.toks if k == "comment"]


def divs_and_comments(doc: str) -> tuple[list[tuple[int, int, dict]], list[str]]:
    """Every ``div`` outside comments as (start, end, attrs), as ``elements`` gives them, and the comments' texts."""
    stack, found, comments = [], [], []
    for m in _DIV_TOKEN.finditer(doc):
        last = m.lastindex
        if last == 1:
            comments.append(m[1])
        elif last == 3:
            if m[2]:
                if stack:
                    found[stack.pop()][1] = m.end()
            elif not m[3].rstrip().endswith("/"):
                stack.append(len(found))
                found.append([m.start(), len(doc), attributes(m[3]) if m[3] else {}])
    return [tuple(f) for f in found], comments


def elements(doc: str, name: str):
    """Every element ``name`` of ``doc`` (outside comments) as (start, end, attrs), in document order.

    The end is that of the matching end tag (nesting of the same name is
    counted); an unclosed element runs to the end of the document.
    """
    return [(s, e, a) for s, e, a, _, _ in Page(doc).elements(name)]


def inner_text(fragment: str, sep: str = "") -> str:
    """Entity-decoded text of a fragment, comments left out."""
    pg = Page(fragment)
    return pg.text_of(0, len(pg.toks), sep)


def _find(pg: Page, name: str, pred):
    for s, e, attrs, i0, i1 in pg.elements(name):
        if pred(pg, attrs, i0, i1):
            return pg.doc[s:e]
    return None


def _is_schedule(pg: Page, attrs: dict, i0: int, i1: int, words: bool = True) -> bool:
    if "stats_table" not in _classes(attrs) or not pg.has_start(i0 + 1, i1, "thead"):
        return False
    if not words:
        return True
    text = pg.text_of(i0, i1)
    return "Home" in text and "Away" in text and "Score" in text


def _has_id(value: str):
    return lambda pg, a, i0, i1: a.get("id") == value


# Kind -> (marker that must occur in the page, element name or None for any, test).
_KINDS = {
    "schedule": ("stats_table", "table", lambda pg, a, i0, i1: _is_schedule(pg, a, i0, i1)),
    "squad": ("stats_squads_standard_for", None, _has_id("stats_squads_standard_for")),
    "grid": ("team_stats_extra", "div", _has_id("team_stats_extra")),
}
_ID_START = re.compile(r"<([A-Za-z][A-Za-z0-9]*)\b[^>]*\bid\s*=\s*[\"']?stats_squads_standard_for", re.I)


def _find_kind(pg: Page, kind: str):
    _, name, pred = _KINDS[kind]
    if name is not None:
        return _find(pg, name, pred)
    for tag in dict.fromkeys(m.group(1).lower() for m in _ID_START.finditer(pg.doc)):
        frag = _find(pg, tag, pred)
        if frag is not None:
            return frag
    return None


def locate(doc: str, kinds=("schedule", "squad", "grid")) -> list[tuple[str, bool, str]]:
    """(kind, in_comment, fragment) for the schedule table, squad table and statistics grid.

    Visible markup beats markup inside a comment; among equals the earliest wins.
    A kind whose marker text is absent from the page is skipped without parsing.
    """
    kinds = [k for k in kinds if _KINDS[k][0] in doc]
    if not kinds:
        return []
    pg = Page(doc)
    out = []
    comments = None
    for kind in kinds:
        frag = _find_kind(pg, kind)
        if frag is not None:
            out.append((kind, False, frag))
            continue
        if comments is None:
            comments = [c for c in pg.comments() if "<" in c]
        for body in comments:
            if _KINDS[kind][0] not in body:
                continue
            inner = Page(body)
            if kind == "schedule":
                if not (("Home" in body and "Away" in body and "Score" in body) or "Scores and Fixtures" in body):
                    continue
                frag = _find(inner, "table", lambda p, a, i0, i1: _is_schedule(p, a, i0, i1, words=False))
            else:
                frag = _find_kind(inner, kind)
            if frag is not None:
                out.append((kind, True, frag))
                break
    return out


def first_visible(doc: str, name: str, element_id: str) -> str | None:
    """First visible element ``name`` with the given id."""
    if element_id not in doc:
        return None
    return _find(Page(doc), name, _has_id(element_id))


def table_cells(fragment: str) -> list[tuple]:
    """(row_no, body_no, in_head, row_class, cell_no, data_stat, text, href, colspan) of each cell.

    Rows are numbered from 1 in document order; body rows (outside ``thead``)
    also get their own number from 1.  Text is entity-decoded and trimmed;
    href is the first link inside the cell.
    """
    out = []
    row_no = 0
    body_no = 0
    in_head = False
    row_class = ""
    cell = None
    cell_no = 0
    for kind, s, e, n, a, t in tokens(fragment):
        if kind == "start" and n == "thead":
            in_head = True
        elif kind == "end" and n == "thead":
            in_head = False
        elif kind == "start" and n == "tr":
            row_no += 1
            if not in_head:
                body_no += 1
            cell_no = 0
            row_class = attributes(a).get("class", "")
        elif kind == "start" and n in ("td", "th"):
            if cell is not None:
                out.append(_close(cell))
            cell_no += 1
            attrs = attributes(a)
            span = attrs.get("colspan", "1")
            cell = [row_no, None if in_head else body_no, in_head, row_class, cell_no, attrs.get("data-stat"), [], None,
                    int(span) if span.isdigit() else 1]
        elif kind == "end" and n in ("td", "th") and cell is not None:
            out.append(_close(cell))
            cell = None
        elif kind == "start" and n == "a" and cell is not None and cell[7] is None:
            cell[7] = attributes(a).get("href", "")
        elif kind == "text" and cell is not None:
            cell[6].append(t)
    if cell is not None:
        out.append(_close(cell))
    return out


def _close(cell):
    text = _html.unescape("".join(cell[6])).strip()
    return (*cell[:6], text if text else None, cell[7], cell[8])


def text_pieces(fragment: str) -> list[str]:
    """Non-empty trimmed text pieces between tags, entity-decoded, in order."""
    out = []
    for kind, *_, t in tokens(fragment):
        if kind == "text":
            piece = _html.unescape(t).strip()
            if piece:
                out.append(piece)
    return out


def leaf_div_texts(fragment: str) -> list[tuple[int, int, str]]:
    """(grid, position, text) of leaf ``div`` elements (no ``div`` inside) without class ``th``, in order.

    Positions count within each ``div`` of class ``grid``; divs outside them are
    left out.  A fragment without such a ``div`` is one grid.
    """
    pg = Page(fragment)
    divs = pg.elements("div")
    grids = [(s, e) for s, e, attrs, _, _ in divs if "grid" in _classes(attrs)] or [(0, len(fragment))]
    out = []
    for number, (first, last) in enumerate(grids):
        position = 0
        for j, (s, e, attrs, i0, i1) in enumerate(divs):
            nested = j + 1 < len(divs) and divs[j + 1][0] < e
            if s < first or e > last or nested or "th" in _classes(attrs):
                continue
            text = pg.text_of(i0, i1, sep=" ")
            if text:
                out.append((number, position, text))
                position += 1
    return out


_SCOREBOX = re.compile(r"<strong[^>]*>(.*?)</strong>", re.S)
_TITLE = re.compile(r"<title>(.*?) vs\.? (.*?) Match Report", re.S)


def team_names(doc: str) -> tuple[str | None, str | None]:
    """Home and away names from the report's score box, else its title."""
    return _names(doc, divs_and_comments(doc)[0])


# ------------------------------------------------------- mapInPandas bodies

FRAGMENT_SCHEMA = "page_id long, kind string, in_comment boolean, fragment string"
CELL_SCHEMA = ("page_id long, row_no int, body_no int, in_head boolean, row_class string, cell_no int, "
               "data_stat string, text string, href string, colspan int")


# Pages whose rows are held at once; a page gives up to some hundred rows.
SLICE_PAGES = 200


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches cut into a few pages each, so that a task's memory does not grow with its batches."""
    for b in batches:
        for first in range(0, len(b), SLICE_PAGES):
            yield b.iloc[first:first + SLICE_PAGES]


def fragment_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _slices(batches):
        rows = [(pid, k, c, f) for pid, doc in zip(b["page_id"], b["html"]) if isinstance(doc, str)
                for k, c, f in locate(doc)]
        yield pd.DataFrame(rows, columns=["page_id", "kind", "in_comment", "fragment"])


def _located(doc, kind):
    for k, _, f in locate(doc, (kind,)):
        return f
    return None


def _cell_rows_for(kind: str):
    def body(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["page_id", "row_no", "body_no", "in_head", "row_class", "cell_no", "data_stat", "text", "href", "colspan"]
        for b in _slices(batches):
            rows = []
            for pid, doc in zip(b["page_id"], b["html"]):
                frag = _located(doc, kind) if isinstance(doc, str) else None
                if frag is not None:
                    rows.extend((pid, *c) for c in table_cells(frag))
            yield pd.DataFrame(rows, columns=cols)
    return body


schedule_cell_rows = _cell_rows_for("schedule")
squad_cell_rows = _cell_rows_for("squad")


PART_SCHEMA = "page_id long, part string, section int, pos int, token string, home_name string, away_name string"


# Part 'bar' and 'cell' are two ways to read the same headline statistics.
PARTS = ("bar", "cell", "grid")


def report_parts(doc: str, wanted: tuple[str, ...] = PARTS) -> list[tuple]:
    """(part, section, pos, token, home, away) of one report page, tokenized once.

    Part 'bar' holds the text pieces of the first visible div#team_stats, part
    'cell' the texts of its table cells (section is the row, pos the cell, both from
    1), part 'grid' the leaf-div texts of the statistics grid (visible before
    commented; section is the grid).  Position -1 marks that the part exists on the page;
    that of the bars stands for the cells too.  Only the ``wanted`` parts are cut.
    """
    divs, comments = divs_and_comments(doc)
    out = []
    bars = _div_with_id(doc, divs, "team_stats") if "bar" in wanted or "cell" in wanted else None
    if bars is not None:
        out.append(("bar", 0, -1, None))
        if "bar" in wanted:
            out.extend(("bar", 0, i, t) for i, t in enumerate(text_pieces(bars)))
        if "cell" in wanted:
            out.extend(("cell", c[0], c[4], c[6]) for c in table_cells(bars))
    grid = _div_with_id(doc, divs, "team_stats_extra") if "grid" in wanted else None
    if grid is None and "grid" in wanted:
        for body in comments:
            if "team_stats_extra" in body:
                grid = _div_with_id(body, divs_and_comments(body)[0], "team_stats_extra")
                if grid is not None:
                    break
    home = away = None
    if grid is not None:
        home, away = _names(doc, divs)
        out.append(("grid", 0, -1, None))
        out.extend(("grid", *t) for t in leaf_div_texts(grid))
    return [(*piece, home, away) for piece in out]


def _div_with_id(doc: str, divs, element_id: str) -> str | None:
    return next((doc[s:e] for s, e, attrs in divs if attrs.get("id") == element_id), None)


def _names(doc: str, divs):
    for s, e, attrs in divs:
        if "scorebox" in _classes(attrs):
            names = [inner_text(m.group(1)).strip() for m in _SCOREBOX.finditer(doc[s:e])]
            names = [n for n in names if n]
            if len(names) >= 2:
                return names[0], names[1]
            break
    m = _TITLE.search(doc)
    if m:
        return _html.unescape(m.group(1)).strip(), _html.unescape(m.group(2)).strip()
    return None, None


def report_part_rows(batches: Iterator[pd.DataFrame], wanted: tuple[str, ...] = PARTS) -> Iterator[pd.DataFrame]:
    for b in _slices(batches):
        rows = [(pid, *r) for pid, doc in zip(b["page_id"], b["html"]) if isinstance(doc, str)
                for r in report_parts(doc, wanted)]
        yield pd.DataFrame(rows, columns=["page_id", "part", "section", "pos", "token", "home_name", "away_name"])
