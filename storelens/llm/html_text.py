"""The main text of web pages.

Markup decides what it can: menus, footers, forms, adverts and the like are
left out with all they hold.  The other blocks are classified by two passes
of rules.  First, long blocks rich in stop words are main text, and blocks
made of links are not.  Then each block that was too short to tell, or has
no known stop words, inherits the label of the nearest decided one.  The
borders of an article count as main text, those of the page do not.

Stop words are known for a few languages.  Where most of the long text of a
page is poor in them, the page is in another language, and its long blocks
are main text by their length and few links alone.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this
to was we were which will with you
aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind
und von war wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il la le les leur mais ne nous ou par pas pour que qui sa se
son sont sur un une vous
al como con del el ella ellos era esta este fue las lo los más no para pero por se su sus una y
""".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[A-Za-z][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

NO_CONTENT = frozenset("area base br col embed hr img input link meta source track wbr".split())
NOT_TEXT = frozenset("script style template noscript iframe object svg math canvas audio video textarea title".split())
LEFT_OUT = frozenset("nav footer aside form button select dialog menu head".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var""".split())
ARTICLE = frozenset(("article", "main"))
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd blockquote pre td th figcaption caption".split())
# Words in class and id names, and roles, that mark what surrounds an article.
LEFT_OUT_NAMES = frozenset("""
ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer
footer menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social
sponsor sponsored subscribe toolbar widget complementary contentinfo search alert
""".split())
# Words that may stand beside them in a name without changing what it says, as in "site-footer" or "comment-list".
LAYOUT_NAMES = frozenset("""
area bar block bottom box container desktop footer global group header inner item items left list main menu mobile
outer page panel post posts primary reader right secondary section site slot top unit user wrap wrapper
""".split())
# What an id may leave out within an article, where ids are mostly made from titles ("search", "related").
COMMENT_NAMES = frozenset("comment comments replies".split())

# Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff"
                      "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

LONG_WORDS, LONG_UNSPACED, STOP_SHARE, LINK_SHARE = 10, 20, 0.2, 0.5


class Surroundings:
    """An element whose class or id names say that it surrounds an article.
    One that holds an article is the layout around it and is not left out."""

    __slots__ = ("outer", "holds_article")

    def __init__(self, outer: Surroundings | None):
        self.outer, self.holds_article = outer, False


@dataclass
class Block:
    """Consecutive text without a block-level tag in between."""

    article: int  # number of the article that it stands in, or 0
    in_list: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0  # characters within links

    def label(self, known_language: bool) -> bool | None:
        """Main text or not, None if it can't be told from the block alone."""
        if self.is_linked:
            return False if self.in_list or not self.article else None
        return True if self.is_long and (self.has_stop_words or not known_language) else None

    @cached_property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())

    @property
    def is_linked(self) -> bool:
        return self.linked > LINK_SHARE * len(self.text)

    @cached_property
    def is_long(self) -> bool:
        return (self.text.count(" ") + 1 >= LONG_WORDS
                or not self.text.isascii() and len(UNSPACED.findall(self.text)) >= LONG_UNSPACED)

    @cached_property
    def has_stop_words(self) -> bool:
        words = self.text.split()
        return sum(word.strip(".,;:!?\"'()").lower() in STOP_WORDS for word in words) >= STOP_SHARE * len(words)


def _names_surroundings(names: str, telling: frozenset[str]) -> bool:
    """Whether a class or id attribute has a name that consists of words for
    surroundings.  One such word among others ("how-to-share-files") says
    nothing."""
    for name in names.split():
        words = {word for word in re.split(r"[^a-z]+", name) if word}
        if words & telling and words <= LEFT_OUT_NAMES | LAYOUT_NAMES:
            return True
    return False


def _left_out(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is left out whatever it holds, and whether its class
    or id names leave it out unless it holds an article."""
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True, False
    named = False
    if attributes and tag not in ("html", "body", "main"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "hidden" or name == "role" and LEFT_OUT_NAMES & set(value.split()):
                return True, False
            if name == "class" or name == "id" and tag not in PROSE:
                telling = COMMENT_NAMES if name == "id" and in_article else LEFT_OUT_NAMES
                named = named or tag not in ARTICLE and _names_surroundings(value, telling)
    return False, named


def blocks(page: str) -> list[Block]:
    """The blocks of a page that markup doesn't leave out, in page order."""
    stack: list[tuple[str, bool, int, Surroundings | None]] = []  # open elements: tag, left out, article, within
    still_open: Counter = Counter()
    found_blocks: list[Block] = []
    texts: list[tuple[Block, str, bool, Surroundings | None]] = []  # with whether it is linked
    articles, at, block = 0, 0, None
    while at < len(page):
        found = MARKUP.search(page, at)
        text = page[at:found.start() if found else len(page)]
        out, article, within = stack[-1][1:] if stack else (False, 0, None)
        if text and not out:
            if block is None:
                block = Block(article, still_open["li"] > 0)
                found_blocks.append(block)
            texts.append((block, text, still_open["a"] > 0, within))
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in ("br", "td", "th") and block:
            texts.append((block, " ", False, None))
        elif block and tag not in INLINE and tag not in NO_CONTENT and tag not in NOT_TEXT:
            block = None
        if tag in NO_CONTENT:
            continue
        if found["close"]:
            # An inline tag closes nothing beyond its block.
            if still_open[tag] and (tag not in INLINE or any(
                    t == tag for t, *_ in _inline_top(stack))):
                while True:
                    last = stack.pop()[0]
                    still_open[last] -= 1
                    if last == tag:
                        break
        elif tag in NOT_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            if tag in ARTICLE and not article and not out:
                articles += 1
                article = articles
            left_out, named = _left_out(tag, found["attributes"] or "", article > 0)
            out = out or left_out
            if tag in ARTICLE and not out:
                outer = within
                while outer and not outer.holds_article:
                    outer.holds_article = True
                    outer = outer.outer
            stack.append((tag, out, article, Surroundings(within) if named else within))
            still_open[tag] += 1
    for block, text, linked, within in texts:
        # What holds an article makes all around it hold one, so the innermost decides.
        if not within or within.holds_article:
            block.parts.append(text)
            if linked:
                block.linked += len(text)
    return found_blocks


def _inline_top(stack: list[tuple]) -> Iterator[tuple]:
    for element in reversed(stack):
        if element[0] not in INLINE:
            return
        yield element


def spread_labels(labels: list[bool | None], borders: bool) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; ``borders``
    is that of both ends, and wins a tie."""
    def distances(labels: list[bool | None]) -> Iterator[tuple[int, bool]]:
        away, label = 0, borders
        for own in labels:
            away, label = (0, own) if own is not None else (away + 1, label)
            yield away, label

    both = zip(distances(labels), reversed(list(distances(labels[::-1]))))
    return [a if m < n or m == n and a == borders else b for (m, a), (n, b) in both]


def in_known_language(found: list[Block]) -> bool:
    """Whether at least half of the long text outside links has stop words."""
    long = [b for b in found if b.is_long and not b.is_linked]
    return 2 * sum(len(b.text) for b in long if b.has_stop_words) >= sum(len(b.text) for b in long)


def main_text(page: str) -> str:
    found = [b for b in blocks(page) if b.text]
    if any(b.article for b in found):
        found = [b for b in found if b.article]
    known = in_known_language(found)
    kept = []
    for number in dict.fromkeys(b.article for b in found):
        own = [b for b in found if b.article == number]
        labels = spread_labels([b.label(known) for b in own], borders=number > 0)
        kept += [b.text for b, keep in zip(own, labels) if keep]
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (``page_id``, ``url``,
    ``html``): its blocks in page order, parted by an empty line, with
    character references decoded and white space within a block turned into
    single spaces.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for
    every row.  NULL and empty pages, and pages without main text, have an
    empty text; a page that breaks off is read as far as it goes; repeated
    rows each get their row; other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(read, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
