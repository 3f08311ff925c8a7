"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines of text, one for each block. Lines of navigation,
adverts, forms and the like weigh nothing, as does link text outside an article
element; inside one such furniture is left out at once, so that it cannot part
the text. The weights are summed over a sliding window of lines; the text starts where the sums surge and
ends where they dive to nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# Elements whose text is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "object", "svg", "textarea", "select"}
# Elements that frame an article.
FRAMES = {"nav", "footer", "aside", "form", "menu", "button", "dialog"}
# Words that name page furniture in a class, id or role.
FURNITURE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|share|"
    r"sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget", re.I)
# Words that only say where or what part such furniture is; with others, as in ``has-sidebar``, a name means something else.
PLACES = re.compile(
    r"[0-9]*|area|articles?|bar|block|bottom|box|buttons?|container|form|global|group|header|inner|items?|left|links?|lists?|main|mobile|"
    r"page|panel|posts?|primary|right|secondary|section|site|slot|thread|top|unit|wrap|wrapper", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SENTENCE = re.compile(r"^[^©]*[.!?…。！？][\"'”’»)]*$")
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that a new paragraph or list item closes.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

WINDOW = 3


def names_furniture(about: str) -> bool:
    """Whether one of the names, taken whole, is that of page furniture."""
    for name in about.split():
        parts = re.split("[_-]+", name)
        found = [bool(FURNITURE.fullmatch(p)) for p in parts]
        if any(found) and all(f or PLACES.fullmatch(p) for f, p in zip(found, parts)):
            return True
    return False


class LineReader(HTMLParser):
    """Cuts a page into lines of text with the weight of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=False)
        self.open: list[tuple[str, bool]] = []
        self.lines: list[tuple[str, int]] = []
        # For each line, whether it is inside an article or main element.
        self.within: list[bool] = []
        # Lines outside furniture, with whether each is a heading; they count on pages without an article or main element.
        self.plain: list[tuple[str, int, bool]] = []
        self.article = False
        self.text: list[str] = []
        self.linked = 0

    def framed(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def inside(self, *tags: str) -> bool:
        return any(t in tags for t, _ in self.open)

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line and not (self.framed() and self.inside("article", "main")):
            self.lines.append((line, 0 if self.framed() else max(len(line) - self.linked, 0)))
            self.within.append(self.inside("article", "main"))
            if not self.framed():
                self.plain.append((*self.lines[-1], self.inside(*HEADINGS)))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag in UNCLOSED and self.open and self.open[-1][0] == tag:
            self.open.pop()
        about = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        frame = (tag in HIDDEN or tag in FRAMES or tag == "header" and not self.inside("article", "main")
                 or tag not in ("html", "body", "article", "main") and names_furniture(about))
        self.open.append((tag, self.framed() or frame))
        self.article |= tag in ("article", "main") and not self.framed()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if self.inside(tag):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.inside("a") and not self.inside("article", "main"):
            self.linked += len(data)

    def handle_entityref(self, name: str) -> None:
        self.text.append(unescape(f"&{name};") if unescape(f"&{name};") != f"&{name};" else f"&{name}")

    def handle_charref(self, name: str) -> None:
        self.text.append(unescape(f"&#{name};"))


def with_linked(lines: list[tuple[str, int, bool]], window: int) -> list[tuple[str, int]]:
    """The lines with a weight for those that are wholly links but stand between text, or are headings of text."""
    out = []
    for i, (line, weight, heading) in enumerate(lines):
        before = heading or any(w for _, w, _ in lines[max(0, i - window):i])
        after = any(w for _, w, _ in lines[i + 1:i + window + 1])
        out.append((line, weight or (len(line) if before and after else 0)))
    return out


def weighed_by_place(lines: list[tuple[str, int]], within: list[bool]) -> list[tuple[str, int]]:
    """The lines without the weight of those outside the article, if most of the page's text is in it."""
    inside = sum(w for (_, w), inner in zip(lines, within) if inner)
    if 2 * inside < sum(w for _, w in lines):
        return lines
    return [(line, w if inner else 0) for (line, w), inner in zip(lines, within)]


def main_text(html: str | None, window: int = WINDOW) -> str:
    """The blocks between surge and dive, joined by blank lines; empty where no line has weight.

    Of several stretches the heaviest counts, the first of equals. A page without
    an article or main element may have a long list of links amid its text, so
    there every other stretch with a whole sentence counts too. Lines without
    weight inside a stretch are page furniture or lists of links and are left out.
    """
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    lines = reader.lines if reader.article else with_linked(reader.plain, window)
    if reader.article:
        lines = weighed_by_place(lines, reader.within)
    weights = [w for _, w in lines]
    sums = [sum(weights[max(0, i - window):i + window + 1]) for i in range(len(weights))]
    stretches, start = [], None
    for i, s in enumerate([*sums, 0]):
        if s and start is None:
            start = i
        elif not s and start is not None:
            stretches.append((sum(weights[start:i]), -start, i))
            start = None
    best = max(stretches, default=None)
    texts = [[line for line, w in lines[-x[1]:x[2]] if w] for x in stretches
             if x == best or not reader.article and any(w and SENTENCE.match(line) for line, w in lines[-x[1]:x[2]])]
    return "\n\n".join(line for text in texts for line in text)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    ``pages`` has page_id, url and html; further columns are ignored. A null or
    empty html gives an empty text.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint")
