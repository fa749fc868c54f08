"""Split an HTML page into blocks of visible text, annotated with metadata from the markup."""

import re
import sys
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches a comment, a declaration or a tag (capturing slash, name and attributes). Unclosed markup runs to the end.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories: raw text (not parsed as markup), ignored (never prose), void (no content) and inline.
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}

# The open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

# Tags and class, id and role keywords that mark an element as main content or boilerplate.
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr
    header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)

# In a class like ``has-sidebar`` or ``tag-menu``, the words after the qualifier do not describe the element itself.
QUALIFIERS = frozenset("category has no tag with without".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its inherited flags and the index range of the ``blocks`` it contains.

    ``aside`` is the nearest ancestor, or the element itself, that is marked as boilerplate. ``holder`` is the
    nearest block-level ancestor.
    """

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    aside: "Element | None" = field(default=None, repr=False)
    in_content: bool = False
    in_link: bool = False
    unseen: bool = False
    is_header: bool = False
    classes: str = ""
    blocks: range = range(sys.maxsize)
    holder: "Element | None" = field(default=None, repr=False)


class Block(NamedTuple):
    """The text between two block-level tags, and its containing element."""

    text: str
    link_share: float
    element: Element


def _extract_attribute_keywords(attributes: dict[str, str]) -> set[str]:
    keywords = set()
    for token in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        for part in map(str.lower, NAME_PART_PATTERN.findall(token)):
            if part in QUALIFIERS:
                break
            keywords.add(part)
    return keywords


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    """Build an element from a start tag. An ``h1`` in a header inside the main content counts as content."""
    attributes = (
        {
            name.lower(): "".join(values)
            for name, *values in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if raw_attributes
        else {}
    )
    keywords = (
        _extract_attribute_keywords(attributes)
        if attributes and tag not in INLINE_TAGS and tag not in ("html", "body")
        else set()
    )
    is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    element = Element(
        tag,
        parent,
        parent.aside,
        parent.in_content
        or tag in CONTENT_TAGS
        or not keywords.isdisjoint(CONTENT_NAMES),
        parent.in_link or "href" in attributes,
        parent.unseen or tag in IGNORED_TAGS or bool(is_hidden),
        tag == "header" or "header" in keywords,
        attributes.get("class", ""),
    )
    is_declared_content = (
        tag in CONTENT_TAGS
        and not keywords.isdisjoint(CONTENT_NAMES)
        and "comment" not in keywords
    )
    if tag in BOILERPLATE_TAGS or not (
        keywords.isdisjoint(BOILERPLATE_NAMES) or is_declared_content
    ):
        element.aside = element
    elif (
        tag == "h1"
        and parent.aside
        and parent.aside.is_header
        and parent.aside.parent.in_content
    ):
        element.aside = parent.aside.parent.aside
    return element


class _BlockBuilder:
    """Builds text blocks from a page's tags in linear time, tolerating malformed HTML as a browser would."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.current = self.container = Element("")
        self.open_tags = Counter()
        self.texts: list[str] = []
        self.link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if not self.current.unseen:
            self.texts.append(text := _decode_entities(raw_text))
            if self.current.in_link:
                self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.texts).split()):
            self.blocks.append(
                Block(text, min(self.link_chars / len(text), 1.0), self.container)
            )
        self.texts, self.link_chars = [], 0

    def _pop(self) -> str:
        closed = self.current
        if closed is self.container:
            self.end_block()
            closed.blocks = range(closed.blocks.start, len(self.blocks))
            self.container = closed.holder
        self.current = closed.parent
        self.open_tags[closed.tag] -= 1
        return closed.tag

    def _close_container(self) -> None:
        container = self.container
        while self.container is container:
            self._pop()

    def start(self, tag: str, raw_attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or raw_attributes.endswith("/")
            and (tag in IGNORED_TAGS or self.current.unseen)
        ):
            if tag not in INLINE_TAGS:
                self.add_text(" ")
            return
        is_block = not (tag in INLINE_TAGS or tag in IGNORED_TAGS)
        if is_block and (self.container.unseen or not self.current.unseen):
            while (
                self.container.tag == "p"
                or self.container.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_container()
        elif tag == "a" and self.current.tag == "a":
            self._pop()
        parent_hidden, self.current = self.current.unseen, _build_element(
            tag, raw_attributes, self.current
        )
        self.open_tags[tag] += 1
        if is_block and not parent_hidden:
            self.end_block()
            self.current.blocks, self.current.holder = (
                range(len(self.blocks), sys.maxsize),
                self.container,
            )
            self.container = self.current

    def end(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            while (
                self.open_tags[tag]
                and self.current is not self.container
                and self._pop() != tag
            ):
                pass
        elif self.open_tags[tag]:
            while self._pop() != tag:
                pass
        else:
            self.add_text(" ")


def _decode_entities(raw_text: str) -> str:
    """Decode HTML character references, replacing overlong numeric references with U+FFFD."""
    return (
        unescape(re.sub(r"&#\d{100,};?", "�", raw_text))
        if "&" in raw_text
        else raw_text
    )


def extract_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    builder, pos = _BlockBuilder(), 0
    while match := MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos, (slash, name, raw_attributes) = match.end(), match.groups()
        if not name:
            continue
        tag = name.lower()
        if slash:
            builder.end(tag)
        elif tag not in RAW_TEXT_END_PATTERNS:
            builder.start(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.blocks
