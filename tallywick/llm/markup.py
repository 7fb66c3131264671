"""Parse HTML into a tree of block elements and text nodes, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from html import unescape

# HTML tags grouped by role.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio canvas object svg template video".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords that commonly mark boilerplate in classes, ids and roles. Strong keywords count anywhere in a name. The rest
# are also ordinary English, so they are conclusive only if the name has nothing but boilerplate and layout words.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary contentinfo disqus "
    "footer masthead nav navbar newsletter pagination popup sidebar sponsored toolbar widget".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "alert banner consent cookie cookies dialog foot header menu modal navigation notice promo related replies reply "
    "search share sharing side social sponsor subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons col column container content form gdpr global icons "
    "inner item items js left link links list main mobile outer overlay page panel posts primary right secondary "
    "section site slot sticky stories title tools top wrap wrapper".split()
)

_TOKEN = re.compile(
    r"<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])([^<>]*)>?", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}
# Classes such as has-sidebar or category-ads describe an element's surrounding layout or topic, not its role.
_LAYOUT_FLAG = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
# Classes such as entry-header mark the article title, not the site header.
_ARTICLE_HEADER = re.compile(
    r"\b(article|entry|post|story)[-_]*header\b", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A single digit is part of the name, as in col2. Longer numbers are page or item ids.
_FIRST_NAME_TOKEN = re.compile(r"[A-Za-z]+(?:\d(?!\d))?|\Z")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Text:
    """Decoded, whitespace-normalized text between two block tags, with the number of characters inside links."""

    text: str
    link_chars: int


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that an element is boilerplate."""

    NO = 0
    # A boilerplate keyword is only part of a longer name, as in related-work.
    PERHAPS = 1
    BY_NAME = 2
    BY_TAG = 3


@dataclass(slots=True)
class Element:
    """An element in the parsed tree. ``label`` combines the tag with the first word of its class or id."""

    tag: str
    label: str
    furniture: BoilerplateLevel = BoilerplateLevel.NO
    children: list[Element | Text] = field(default_factory=list)

    def walk(self) -> Iterator[Element | Text]:
        """Yield nodes in pre-order, visiting siblings in reverse document order."""
        stack: list[Element | Text] = [self]
        while stack:
            yield (node := stack.pop())
            if isinstance(node, Element):
                stack.extend(node.children)


def parse_page(html: str) -> Element:
    """Parse HTML into a tree, flattening inline markup and skipping comments, scripts, styles, media and the title."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while token := _TOKEN.search(html, position):
        if token.start() > position:
            builder.add_text(html[position : token.start()])
        position = token.end()
        closing_slash, tag, attributes = token.groups()
        tag = tag and tag.lower()
        if tag in _SKIPPED_TAGS:
            if not closing_slash and not attributes.endswith("/"):
                position = _find_skipped_element_end(tag, html, position, unclosed_tags)
        elif closing_slash:
            builder.close(tag)
        elif tag and tag not in _DOCUMENT_TAGS:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_text()
    return builder.path[0]


def _find_skipped_element_end(
    tag: str, html: str, position: int, unclosed_tags: set[str]
) -> int:
    """Return the end offset of the element whose opening tag ends at ``position``.

    An unclosed raw text element consumes the rest of the page, as in a browser. Any other unclosed element is treated
    as empty, and its tag is added to ``unclosed_tags`` to avoid rescanning the rest of the page.
    """
    depth = 1
    for match in (
        ()
        if tag in unclosed_tags
        else _SKIPPED_TAG_PATTERNS[tag].finditer(html, position)
    ):
        closing_slash, attributes = match.groups()
        if closing_slash:
            depth -= 1
        elif tag not in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            depth += 1
        if not depth:
            return match.end()
    unclosed_tags.add(tag)
    return len(html) if tag in _RAW_TEXT_TAGS else position


class _TreeBuilder:
    def __init__(self) -> None:
        self.path = [Element("body", "body")]
        self._open: dict[str, int] = defaultdict(int)
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw_text: str) -> None:
        self._pending.append(
            unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if self._in_link:
            self._link_chars += len(raw_text)

    def end_text(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.path[-1].children.append(
                    Text(text, min(self._link_chars, len(text)))
                )
            self._pending, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._pending.append(" " if tag in ("br", "hr") else "")
            return
        self._in_link |= tag == "a" and "href" in attributes.lower()
        name, boilerplate_level = (
            _classify_attributes(tag, attributes)
            if attributes
            else ("", BoilerplateLevel.NO)
        )
        # Inside preformatted text, classes such as "comment" are only used for syntax highlighting.
        if tag not in _BLOCK_TAGS and (
            boilerplate_level < BoilerplateLevel.BY_NAME or self.path[-1].tag == "pre"
        ):
            return
        self.end_text()
        while (tag in _BLOCK_TAGS and self.path[-1].tag == "p") or self.path[
            -1
        ].tag in _CLOSED_BY_SIBLING.get(tag, ()):
            self._pop()
        boilerplate_level = (
            BoilerplateLevel.BY_TAG if tag in _BOILERPLATE_TAGS else boilerplate_level
        )
        element = Element(
            tag, f"{'!' * boilerplate_level}{tag}.{name}", boilerplate_level
        )
        self.path[-1].children.append(element)
        self.path.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self.end_text()
        if self._open[tag]:
            self.end_text()
            self._in_link &= tag not in _BLOCK_TAGS
            while self.path[-1].tag != tag:
                self._pop()
            self._pop()

    def _pop(self) -> None:
        self._open[self.path.pop().tag] -= 1


def _classify_attributes(tag: str, attributes: str) -> tuple[str, BoilerplateLevel]:
    """Return the first word of the class, id or role, and the boilerplate level. Hidden elements are boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are anchors generated from the heading text, such as side-effects.
    name_attributes = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = _ARTICLE_HEADER.sub(
        r"\1",
        _LAYOUT_FLAG.sub(
            "", " ".join(values.get(name, "") for name in name_attributes)
        ),
    )
    if "hidden" in values or "display:none" in values.get("style", "").lower().replace(
        " ", ""
    ):
        return _FIRST_NAME_TOKEN.search(names)[0], BoilerplateLevel.BY_TAG
    # Only an article's first class describes its role. The rest list its topics.
    names_to_classify = names.split()[: 1 if tag in ("article", "main") else None]
    return _FIRST_NAME_TOKEN.search(names)[0], max(
        (_classify_name(tag, name) for name in names_to_classify),
        default=BoilerplateLevel.NO,
    )


def _classify_name(tag: str, name: str) -> BoilerplateLevel:
    words = {word.lower() for word in _NAME_WORD.findall(name)} - (
        {"header"} if tag in HEADINGS else set()
    )
    if words.isdisjoint(_BOILERPLATE_WORDS):
        return BoilerplateLevel.NO
    is_unambiguous = (
        words & _STRONG_BOILERPLATE_WORDS or words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
    )
    return BoilerplateLevel.BY_NAME if is_unambiguous else BoilerplateLevel.PERHAPS
