"""Parse a web page into the nested elements and text blocks used for tree scoring."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block tags end a text block, void tags have no content, and ignored tags never contain prose.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu noscript object script select style
    svg template textarea title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and keywords (from the class, id and role attributes) used to classify elements.
_BOILERPLATE_TAGS = frozenset({"form", "header", "nav"})
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply responses".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog disclaimer footer header login masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo recommended related search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

ARTICLE = "article"
PLAIN = "plain"
FURNITURE = "furniture"
MUTE = "mute"


@dataclass(frozen=True)
class Element:
    """An HTML element. `parent` is the index of an earlier entry in the outline's `elements`."""

    tag: str
    parent: int
    role: str


@dataclass(frozen=True)
class Block:
    element: int
    text: str
    link_length: int


class PageOutline(HTMLParser):
    """Parse possibly malformed HTML into `elements` and text `blocks`, in document order.

    Element 0 is the page root. Inline markup and the text of ignored (`MUTE`) elements are dropped.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("page", 0, PLAIN)]
        self.blocks = []
        self._path, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_length = 0
        self._link_depth = 0
        self._follows_break = False
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._follows_break):
            self._end_block()
        if tag in _BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        elif tag == "br":
            self._pieces.append(" ")
            self._follows_break = True
        elif tag == "a" and "href" in dict(attrs):
            self._link_depth = len(self._path)
        if tag in _VOID_TAGS:
            return
        role = (
            MUTE if self._current.role == MUTE else _classify_element(tag, dict(attrs))
        )
        if tag in _BLOCK_TAGS or role in (FURNITURE, MUTE):
            self.elements.append(
                Element(tag, self._path[-1], role if tag in _BLOCK_TAGS else MUTE)
            )
            self._path.append(len(self.elements) - 1)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._leave() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if self._current.role != MUTE:
            self._pieces.append(data)
            self._follows_break &= data.isspace()
            self._link_length += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base method raises on most of these."""
        return self.parse_bogus_comment(i, report)

    @property
    def _current(self) -> Element:
        return self.elements[self._path[-1]]

    def _leave(self) -> str:
        tag = self.elements[self._path.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._path) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._path[-1], text, min(self._link_length, len(text)))
            )
        self._pieces, self._link_length, self._follows_break = [], 0, False


def _classify_element(tag: str, attributes: dict[str, str | None]) -> str:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    if tag in _IGNORED_TAGS or is_hidden or attributes.get("aria-hidden") == "true":
        return MUTE
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag in ("html", "body"):
        return PLAIN
    labels = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    word_sets = [
        {word.lower() for word in _NAME_WORD.findall(label)} or {""} for label in labels
    ]
    is_article = tag in ("article", "main") or any(
        words <= _ARTICLE_WORDS for words in word_sets
    )
    # An incidental keyword, as in class="post has-comments", does not override an article match.
    for role, keywords in ((MUTE, _COMMENT_WORDS), (FURNITURE, _BOILERPLATE_WORDS)):
        matches = [words for words in word_sets if words & keywords]
        if any(
            not is_article or words <= keywords | _ARTICLE_WORDS for words in matches
        ):
            return role
    return ARTICLE if is_article else PLAIN
