"""Main text of web pages.

What the pages of a host repeat is boilerplate. To find it, the token streams of
a host's pages are put together and their suffixes sorted, as in a suffix array:
what a suffix has in common with its neighbours from other pages is the longest
substring that occurs again there. Suffixes are sorted in ranges, which spreads a
large host over all tasks. A long repeat is removed wherever it stands, a shorter
one only where it fills whole blocks, such as a menu or a notice: a phrase that
two texts happen to share stays.

Repetition alone would also remove articles that a site publishes twice, and
leave a menu that only one page has. So text inside an element that names the
article is kept. All other text of every page is searched for repeats, and what is
left of it is checked once more: elements that name themselves menu, footer, advert
and the like are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import materialise

ARTICLE, OTHER, FURNITURE = 0, 1, 2
WRAPPED = 3  # an article inside a form or an element that is named like furniture

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_UNREAD = set("script style noscript template head title svg iframe object canvas".split())
_FURNITURE = set("nav footer aside form header menu button select textarea dialog".split())
# These never wrap the article of a page.
_CLOSED = set("nav footer aside header menu button select textarea dialog".split())
_ROLES = set("navigation banner contentinfo complementary search dialog alert".split())
# Words in class or id that name furniture.
_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored banner promo cookie cookies consent notice"
    " notices nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead comment comments"
    " replies disqus share sharing social related recommended newsletter subscribe signup login popup modal"
    " overlay paywall pagination pager toolbar widget".split()
)


# Words that make a class describe the layout, as in "with-sidebar".
_LAYOUT = re.compile(r"\b(?:with|has|no|without)[-_]+[\w-]+")


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with their kind."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int | None, int]] = []
        self.kind: int | None = OTHER
        self.closed = 0  # how many elements are open around the text that can't wrap an article
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and self.kind is not None:
            self.blocks.append((self.kind, text))
        self.parts = []

    def _kind(self, tag: str, attrs: list) -> int | None:
        if self.kind is None or tag in _UNREAD:
            return None
        given = dict(attrs)
        named = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
        names = set(re.split(r"[^a-z]+", _LAYOUT.sub(" ", named)))
        comment = names & {"comment", "comments", "replies"}
        if (tag in ("article", "main") or given.get("role") in ("main", "article")) and not comment:
            if self.kind != FURNITURE:
                return self.kind if self.kind == WRAPPED else ARTICLE
            return FURNITURE if self.closed else WRAPPED
        if self.kind == FURNITURE or tag in ("body", "html"):
            return self.kind
        if self.kind in (ARTICLE, WRAPPED):
            names.discard("header")  # a heading of the article
            if tag == "header":
                return self.kind
        if comment or tag in _FURNITURE or given.get("role") in _ROLES or names & _NAMES:
            return FURNITURE
        return self.kind

    def _closes(self, tag: str, attrs: list) -> bool:
        """Whether no article inside the element is the page's."""
        given = dict(attrs)
        names = re.split(r"[^a-z]+", f"{given.get('class') or ''} {given.get('id') or ''}".lower())
        return tag in _CLOSED or given.get("role") in _ROLES or not {"comment", "comments", "replies", "related"}.isdisjoint(names)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _INLINE:
            self.end_block()
        if tag in _VOID:
            return
        kind = self._kind(tag, attrs)
        if kind != self.kind:
            self.end_block()
        self.open.append((tag, self.kind, self.closed))
        self.kind = kind
        self.closed += self._closes(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in _INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        before = self.open[place][1] if place is not None else self.kind
        if tag not in _INLINE or before != self.kind:
            self.end_block()
        if place is not None:
            self.closed = self.open[place][2]
            del self.open[place:]
            self.kind = before

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """Kind and text of the blocks of a page, in order, white space reduced to
    single spaces. Scripts, styles and the head are left out. An article that stands in
    a form or in an element named like furniture is the page's if there is no other."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    wrapped = FURNITURE if any(kind == ARTICLE for kind, _ in parser.blocks) else ARTICLE
    return [(wrapped if kind == WRAPPED else kind, text) for kind, text in parser.blocks]


def joined_blocks(blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The blocks with those in a row joined that stay or go together: of an article
    or of furniture. Of furniture only the places of its words are kept, as blanks."""
    out = []
    for kind, row in groupby(blocks, lambda block: block[0]):
        if kind == OTHER:
            out += row
        else:
            text = " ".join(text for _, text in row)
            out.append((kind, " " * text.count(" ") if kind == FURNITURE else text))
    return out


def common_words(one: str, other: str) -> int:
    """How many words two texts have in common from the beginning."""
    n = 0
    for a, b in zip(one.split(" "), other.split(" ")):
        if a != b:
            break
        n += 1
    return n


def repeat_lengths(suffixes: Iterable[tuple]) -> Iterator[tuple]:
    """``host, beginning, common`` for sorted suffixes ``(host, beginning, one,
    other)``: how many words of the beginning occur on another page of the host.
    ``one`` and ``other`` are the smallest and largest page that have it.

    The most is in common with the nearest suffix of another page, before or
    after. Those of one page in a row wait for the next page's."""
    waiting: list[tuple[str, int]] = []
    host = page = last = before = None
    for at, beginning, one, other in suffixes:
        owner = one if one == other else None
        if at != host:
            yield from ((host, text, common) for text, common in waiting)
            waiting, host, page, last, before = [], at, None, None, None
        if last is not None and (owner is None or owner != page):
            yield from ((host, text, max(common, common_words(text, beginning))) for text, common in waiting)
            waiting, before = [], last
        if owner is None:
            yield host, beginning, beginning.count(" ") + 1
        else:
            waiting.append((beginning, 0 if before is None else common_words(before, beginning)))
        page, last = owner, beginning
    yield from ((host, text, common) for text, common in waiting)


def unique_text(blocks: list, repeats: dict[int, int], long: int) -> str:
    """The article and what is left of other blocks without repeats. ``repeats``
    has their lengths by the places where they start, counted over the words
    outside the article."""
    out, place, whole, cut = [], 0, 0, 0
    for kind, text in blocks:
        if kind != ARTICLE:
            words, left = text.split(" "), []
            end = place + len(words)
            whole = max(whole, place + repeats.get(place, 0))
            filled = whole >= end
            for i, word in enumerate(words, place):
                length = repeats.get(i, 0)
                whole = max(whole, i + length)
                if length >= long:
                    cut = max(cut, i + length)
                if i >= cut:
                    left.append(word)
            text = " ".join(left) if kind == OTHER and not filled else ""
            place = end
        if text:
            out.append(text)
    return " ".join(out)


def extract_page_text(pages: DataFrame, run: int = 6, long: int = 20) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of ``html``;
    another column of that name is replaced.

    Character references are decoded, white space becomes one space and blocks
    are joined by one. Text outside an article is boilerplate where ``long``
    words or more in a row occur on another page of the host, and in blocks that lie
    wholly inside a repeat of at least ``run`` words (rows that are equal in page_id,
    url and html are one page). Suffixes are compared up to ``long`` words: a longer
    repeat is one of that length at each of its places. Pages with a NULL url form a host of
    their own. NULL or empty html, and pages without text, give empty text."""

    @F.pandas_udf("array<string>")
    def words_outside(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series(
                [[w for kind, text in page_blocks(html) if kind != ARTICLE for w in text.split(" ")] for html in htmls],
                dtype=object,
            )

    @F.pandas_udf("array<struct<kind: int, text: string>>")
    def blocks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series([[{"kind": k, "text": t} for k, t in joined_blocks(page_blocks(html))] for html in htmls], dtype=object)

    # Pages are parsed twice: that costs less than keeping all their text on disk.
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    keyed = pages.drop("text").withColumn("_page", F.xxhash64("page_id", "url", "html"))
    streams = materialise(keyed.select("_page", host.alias("host"), words_outside("html").alias("_words")), "page-words")
    suffixes = (
        streams.filter(F.size("_words") >= run)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("_words") - run)))
        .select("_page", "host", "start", F.array_join(F.slice("_words", F.col("start") + 1, long), " ").alias("beginning"))
    )
    # Suffixes that share ``run`` words are in one range, so that none of their
    # neighbours is missing.
    ordered = (
        suffixes.groupBy("host", "beginning")
        .agg(F.min("_page").alias("one"), F.max("_page").alias("other"))
        .repartitionByRange("host", F.substring_index("beginning", " ", run))
        .sortWithinPartitions("host", F.split("beginning", " "))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("host", "beginning", "one", "other"))))
        found = (row for row in repeat_lengths(rows) if row[2] >= run)
        while some := list(islice(found, 10_000)):
            yield pd.DataFrame(some, columns=["_host", "_beginning", "common"])

    again = ordered.mapInPandas(compare, "_host string, _beginning string, common int").select(
        F.xxhash64("_host", "_beginning").alias("_key"), "common"
    )
    repeated = (
        suffixes.select("_page", "start", F.xxhash64("host", "beginning").alias("_key"))
        .join(again, "_key")
        .groupBy("_page")
        .agg(F.collect_set(F.struct("start", "common")).alias("_repeated"))
    )

    @F.pandas_udf("string")
    def without_repeats(found: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pages_, starts in found:
            yield pd.Series(
                [
                    unique_text(
                        [(b["kind"], b["text"]) for b in page],
                        {r["start"]: r["common"] for r in s} if s is not None else {},
                        long,
                    )
                    for page, s in zip(pages_, starts)
                ],
                dtype=object,
            )

    parsed = keyed.withColumn("_blocks", blocks("html")).drop("html").join(repeated, "_page", "left")
    return parsed.withColumn("text", without_repeats("_blocks", "_repeated")).drop("_page", "_blocks", "_repeated")
