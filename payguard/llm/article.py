"""The main text of web pages.

A page becomes a tree of its elements. Every paragraph passes points for its
length and its commas to the elements around it, fewer the farther out they
are, and an element loses points by the share of its text that is links. The
element with the most points leads to the article: all of the article element
around it, or what is not mostly links in the main element around it. Without
either, siblings that score well beside it belong to it too, and so do
headlines. Elements that announce other things by their tag or class, such as
menus and adverts, take no part, unless a class merely tells of the layout
around the article.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payguard.llm.words import pieces

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript template iframe svg annotation".split())
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd "
    "mtext mtr munder munderover semantics".split()
)
#: Elements that are never part of an article.
OTHER = frozenset("nav footer aside form button select dialog menu head".split())
#: Words in a class, id or role that mark something beside the article.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo promotion related respond search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that go with them in a name, as in "share-buttons". Inside an article no others may, so "social-impact" stays.
COMPANIONS = frozenset(
    "area articles bar block box button buttons container form icon icons inner item items label links list panel posts "
    "section signup slot top bottom left right unit wrap wrapper".split()
)
#: Those of them that hold what readers write, which may be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
#: First parts of names that tell what an element has or lacks, not what it is.
STATES = frozenset("has have no not with without hide show".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What a new element ends if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
ENDS |= {"th": ENDS["td"], "option": {"option"}}
#: Elements that such an implied end does not reach beyond.
BARRIERS = frozenset("article aside body div footer form header main nav ol section table td th ul blockquote".split())

#: Comments, declarations and tags; a quote only opens a value after an equals sign.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|</?[a-zA-Z][^>]*$", re.S
)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)


@dataclass(eq=False)
class Element:
    tag: str
    parent: "Element | None"
    dropped: bool
    other_name: bool = False
    comments: bool = False
    held_points: float = 0.0
    holds_main: bool = False
    holds_article: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0

    def around(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(self.chars, 1))


def _names(tag: str, attributes: str) -> list[list[str]]:
    """Names in an element's class, id and role, each as its words; the id of a heading is only a target of links."""
    values = [value for name, value in NAMES.findall(attributes) if tag not in HEADINGS or name.lower() != "id"]
    names = [re.findall("[a-z]+", name) for value in values for name in value.lower().split()]
    return [words for words in names if words and words[0] not in STATES]


def _is_other(name: list[str], in_article: bool) -> bool:
    """Whether a name marks something beside the article; inside one, all of its words have to fit that."""
    told = [word in OTHER_NAMES for word in name]
    return any(told) and (not in_article or all(t or w in COMPANIONS for t, w in zip(told, name)))


def _block_text(parts: list[tuple[str, Element]]) -> str:
    return " ".join("".join(text for text, _ in parts).split())


def _points(text: str, owner: Element) -> float:
    return 0 if owner.tag in HEADINGS or owner.tag == "li" else 1 + text.count(",") + min(len(text) / 100, 3)


@dataclass
class Page:
    """The blocks of a page in order, each with the element it stands in."""

    blocks: list[tuple[str, Element]] = field(default_factory=list)

    def __init__(self, html: str):
        self.blocks = []
        self._read: list[tuple[list[tuple[str, Element]], Element]] = []  # texts of each block with their elements
        self._parts: list[tuple[str, Element]] = []
        self._now = Element("html", None, False)
        self._elements: list[Element] = []
        at = 0
        while token := TOKEN.search(html, at):
            self._text(html[at : token.start()])
            at = token.end()
            if token[2]:
                tag = token[2].lower()
                if token[1]:
                    self._end(tag)
                elif tag in RAW:
                    close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                    at = close.end() if close else len(html)
                else:
                    self._start(tag, token[3])
        self._text(html[at:])
        self._end_block()
        if any(e.other_name for e in self._elements):
            self._drop_by_name()
        for parts, owner in self._read:
            self._add_block([p for p in parts if not p[1].dropped], owner)

    def _text(self, text: str) -> None:
        if text and not self._now.dropped:
            self._parts.append((unescape(text), self._now))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append((" ", self._now))
        if tag not in INLINE:
            self._end_block()
            self._end_open({"p"} if tag not in ENDS else ENDS[tag])
        if tag not in VOID:
            names = _names(tag, attributes)
            main = tag in ("html", "body", "article", "main")
            page_header = tag == "header" and all(e.tag != "article" for e in self._now.around())
            dropped = self._now.dropped or tag in OTHER or page_header or bool(HIDDEN.search(attributes))
            inside = any(e.tag == "article" for e in self._now.around())
            other_name = not main and any(_is_other(words, inside) for words in names)
            comments = other_name and any(len(words) == 1 and words[0] in COMMENT_NAMES for words in names)
            self._now = Element(tag, self._now, dropped, other_name, comments)
            self._elements.append(self._now)

    def _end_open(self, tags: set[str]) -> None:
        for element in self._now.around():
            if element.tag in tags:
                self._now = element.parent
                return
            if element.tag in BARRIERS:
                return

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for element in self._now.around():
            if element.tag == tag and element.parent:
                self._now = element.parent
                return
            if tag in INLINE and element.tag in BARRIERS:
                return

    def _end_block(self) -> None:
        if self._parts:
            self._read.append((self._parts, next(e for e in self._now.around() if e.tag not in INLINE)))
        self._parts = []

    def _drop_by_name(self) -> None:
        """Drop elements named as something else, but none that the article stands in.

        That is one with a main element. On pages without an article element
        outside such names, it is also one with an article element or most of
        the points, comments aside.
        """
        total, free_article = 0.0, False
        for parts, owner in self._read:
            text = _block_text(parts)
            if not text:
                continue
            points = _points(text, owner)
            if not any(e.comments for e in owner.around()):
                total += points
            main = article = False
            named = any(e.other_name for e in owner.around())
            for element in owner.around():
                element.held_points += points
                element.holds_main |= main
                element.holds_article |= article
                main |= element.tag == "main"
                article |= element.tag == "article"
            free_article |= article and not named
        for element in self._elements:
            around = not element.comments and not free_article and (element.holds_article or element.held_points > total / 2)
            by_name = element.other_name and not element.holds_main and not around
            element.dropped = element.dropped or element.parent.dropped or by_name

    def _add_block(self, parts: list[tuple[str, Element]], owner: Element) -> None:
        text = _block_text(parts)
        if text:
            self.blocks.append((text, owner))
            links = sum(len(t) for t, inner in parts if any(e.tag == "a" for e in inner.around()))
            for element in owner.around():
                element.chars += len(text)
                element.link_chars += min(links, len(text))
                element.heading_chars += len(text) * (owner.tag in HEADINGS)
            if points := _points(text, owner):
                self._reward(owner, points)

    @staticmethod
    def _reward(paragraph: Element, points: float) -> None:
        holder = paragraph.parent if paragraph.tag in ("p", "pre") and paragraph.parent else paragraph
        for distance, element in enumerate(holder.around()):
            element.points += points / (1, 2)[distance] if distance < 2 else points / (3 * distance)

    def article(self) -> str:
        """Blocks of the best element and what belongs to it, one a line."""
        holders = {id(e): e for _, owner in self.blocks for e in owner.around() if e.tag not in ("p", "pre")}
        best = max(holders.values(), key=lambda e: e.score, default=None)
        if best is None:
            return ""

        around = list(best.around())
        whole = next((e for e in reversed(around) if e.tag == "article"), None)
        main = next((e for e in around if e.tag == "main"), None)

        def in_main(owner: Element) -> bool:
            """Whether a block stands in the main element, and in no list or part of it that is mostly links."""
            inner = list(owner.around())
            if main is None or main not in inner:
                return False
            parts = inner[: inner.index(main)]
            return owner.tag in HEADINGS or all(e.link_chars < e.chars / 2 for e in parts)

        def kept(element: Element) -> bool:
            if element is best or element is whole:
                return True
            if best.parent is None or element.parent is not best.parent:
                return False
            links = element.link_chars / max(element.chars, 1)
            if element.heading_chars == element.chars and links < 0.5:
                return True  # a headline that stands in an element of its own
            return element.score >= max(10, best.score / 5) or (element.tag == "p" and element.chars > 80 and links < 0.25)

        belongs = in_main if whole is None else lambda owner: False
        return "\n".join(text for text, owner in self.blocks if belongs(owner) or any(map(kept, owner.around())))


def main_text(html: str | None) -> str:
    return Page(html or "").article()


def extract_articles(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row; null and empty pages have an empty text."""
    source = pages.select(F.col(id_column).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    types = [source.schema[c].dataType.simpleString() for c in ("page_id", "url")]

    def extracted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(rows, "html"):
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            columns.append(pa.array([len(t) for t in texts], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return source.mapInArrow(extracted, f"page_id {types[0]}, url {types[1]}, text string, n_chars long")
