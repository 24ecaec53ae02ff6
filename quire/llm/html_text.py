"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one for each block of the page; where blocks close
and open between two texts, or something was left out, there are empty lines. The
text lengths of a few neighbouring lines are summed; where these sums dive to
nothing, a stretch of text ends, and where they surge, the stretch is main text.
Links of a menu have no length, so menus are dives, wherever they stand. Adverts,
forms and the like are left out by their marks, as their texts can be as long as
an article's. A page's mark for its article settles which short stretches belong to it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that flow inside a line; all others begin a new one.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, roles and words in class names or ids of what surrounds an article.
DROPPED_ELEMENTS = set("aside button canvas datalist dialog footer form head iframe math noscript object script "
                       "select style svg template textarea title".split())
DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
DROPPED_WORDS = set("ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie "
                    "cookies disqus login menu modal nav navbar navigation newsletter notice pagination popup promo related "
                    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that say no more of a class than where or what kind of part it is.
PLAIN_WORDS = set("area articles bar block body bottom box button buttons container content form global icons inner item items "
                  "left link links list main media outer page post posts primary right row secondary section "
                  "site slot stories text top unit wp wrap wrapper".split())
#: These surround a page, but may also hold the title or end of an article.
PAGE_WORDS = set("banner footer header masthead".split())
ARTICLE = {"article", "main"}
MENUS = {"menu", "nav"}
#: Neighbouring lines whose text is summed.
WINDOW = 3


HEADINGS = {"h1", "h2"}


class _Lines(HTMLParser):
    """Collects ``[text, part, heading?, menu?]`` for each line; the part is 2 inside
    an article, 1 elsewhere in the main part and 0 outside. A dropped element leaves
    as many empty lines as it has blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = [["", 0, False, False]]
        self.menus = self.menu_start = 0
        self.opened = {"article": 0, "main": 0}
        self.dropping: str | None = None
        self.depth = 0

    @property
    def articles(self) -> int:
        return sum(self.opened.values())

    def _new_line(self, tag: str = "") -> None:
        self.lines.append(["", 2 if self.opened["article"] else min(self.opened["main"], 1), tag in HEADINGS, self.menus > 0])

    def _dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED_ELEMENTS or tag == "header" and not self.articles:
            return True
        if tag in ARTICLE or tag in ("html", "body"):
            return tag == "article" and any(re.fullmatch(r"comment([-_]?\d+)?", name) for name in _names(dict(attrs), "class", "id"))
        given = dict(attrs)
        # Ids of headings and of an article's parts are often made from titles.
        names = _names(given, "class") if self.articles or re.fullmatch("h[1-6]", tag) else _names(given, "class", "id")
        marks = DROPPED_WORDS if self.articles else DROPPED_WORDS | PAGE_WORDS
        return bool(any(_marked(name, marks) for name in names)
                    or given.get("role") in DROPPED_ROLES or "hidden" in given or given.get("aria-hidden") == "true"
                    or re.search(r"display\s*:\s*none", given.get("style") or ""))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropping:
            self.depth += tag == self.dropping
            if tag not in INLINE:
                self._new_line()
        elif tag not in VOID and self._dropped(tag, attrs):
            self.dropping, self.depth = tag, 1
        else:
            if tag in ARTICLE:
                self.opened[tag] += 1
            if tag in MENUS:
                self.menus += 1
                if self.menus == 1:
                    self.menu_start = len(self.lines)
            if tag not in INLINE:
                self._new_line(tag)

    def _end_menus(self) -> None:
        self.menus = 0
        if len(self.lines) - self.menu_start < WINDOW:  # too short to show as a dive
            for line in self.lines[self.menu_start:]:
                line[0] = ""

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif not self.dropping and tag not in INLINE:
            self._new_line()

    def handle_endtag(self, tag: str) -> None:
        if self.dropping:
            self.depth -= tag == self.dropping
            if self.depth and not self.opened.get(tag):
                return
            closed, self.dropping = self.dropping, None
            if self.lines[-1][0]:
                self._new_line()
            if tag == closed:
                return
        if tag in MENUS and self.menus or tag in ARTICLE and self.opened[tag] and self.menus:
            self.menus -= 1
            if not self.menus or tag in ARTICLE:
                self._end_menus()
        if tag in ARTICLE and self.opened[tag]:
            self.opened[tag] -= 1
            self._new_line()
        if tag not in INLINE:
            self._new_line()

    def handle_data(self, data: str) -> None:
        if not self.dropping:
            self.lines[-1][0] += data


def _names(attrs: dict[str, str | None], *keys: str) -> list[str]:
    return [name for key in keys for name in (attrs.get(key) or "").lower().split()]


def _marked(name: str, marks: set[str]) -> bool:
    """Whether a whole class name or id says that its element is no main text."""
    words = set(re.findall("[a-z]{2,}", name))
    return bool(words & marks) and words <= DROPPED_WORDS | PAGE_WORDS | PLAIN_WORDS


def text_between_surge_and_dive(lengths: list[int], window: int = WINDOW, surge: int = 80,
                                certain: list[bool] | None = None) -> list[tuple[int, int]]:
    """First line and end of each stretch of the main text.

    A stretch of text ends where ``window`` lines have none. The main text goes
    from the first to the last stretch in which the text of ``window`` lines
    reaches ``surge`` characters; the stretch with most text always counts, and so
    does one with a ``certain`` line.
    """
    stretches, begin, end = [], None, 0
    for i, length in enumerate(lengths):
        if length:
            if begin is None or i - end >= window:
                begin = i
                stretches.append([begin, i])
            end = stretches[-1][1] = i + 1
    sums = [sum(lengths[i:i + window]) for i in range(len(lengths))]
    fullest = max(stretches, key=lambda x: (sum(lengths[x[0]:x[1]]), x[0]), default=None)
    main = [i for i, (begin, end) in enumerate(stretches)
            if stretches[i] is fullest or max(sums[begin:end]) >= surge or certain and any(certain[begin:end])]
    return [tuple(x) for x in stretches[main[0]:main[-1] + 1]] if main else []


def main_text(html: str | None, window: int = WINDOW) -> str:
    """The page's main text: its lines joined by one space, each with single
    spaces inside. Null, empty and textless pages give an empty text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = [(" ".join(text.split()), part, heading, menu) for text, part, heading, menu in parser.lines]
    if any(text and part and not menu for text, part, _, menu in lines):  # other text than menus is not the article's
        lines = [(text if part or menu else "", part, heading, menu) for text, part, heading, menu in lines]
    found = text_between_surge_and_dive([0 if menu else len(text) for text, _, _, menu in lines], window,
                                        certain=[part == 2 and text != "" and not menu for text, part, _, menu in lines])
    # A title and short lines after it may stand apart before the text.
    before = [i for i in range(found[0][0]) if lines[i][0] and not lines[i][3]][-window:] if found else []
    titles = [i for i in before if lines[i][2]]
    kept = [i for i in before if titles and i >= titles[0]] + [i for begin, end in found for i in range(begin, end)]
    return " ".join(lines[i][0] for i in kept if lines[i][0])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. ``n_chars`` counts code points. Repeated rows each get a row, and
    an empty table gives none.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return pages.select("page_id", "url", extract(html).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
