"""Parse HTML pages into text blocks annotated with markup metadata. Malformed HTML never raises an error."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tag names, grouped by their role in page layout.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg canvas audio video object select datalist".split()
)
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div nav aside header footer form center td".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | _CONTAINER_TAGS
    | set(
        "address details dialog dl fieldset figure hr menu ol summary table tr ul".split()
    )
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog button label".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination toolbar masthead footer contentinfo
    sidebar complementary related recommended trending share sharing social newsletter subscribe signup search
    cookie cookies consent gdpr notice copyright disclaimer alert popup modal dialog
    comment comments commentlist reply replies respond""".split()
)
# Modifier classes such as has-sidebar or tag-cookies describe the content and do not indicate boilerplate.
_MODIFIER_KEYWORDS = frozenset("has with without no is tag category".split())

_MARKUP = re.compile(
    rf"""<(?:
        ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>])[^>]*>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=post|item|page|node)[-_]\d+|[-_]\d{3,}")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Container(NamedTuple):
    """An element that groups blocks. It and its parent container are identified by their positions in the page."""

    place: int = 0
    parent: int = 0
    name: str = ""
    label: str = (
        ""  # class or id, normalised to be stable across pages that share a template
    )

    @property
    def style(self) -> tuple[str, str]:
        return self.name, self.label


class Element(NamedTuple):
    """Markup context for the text directly inside an element."""

    name: str = ""
    block: str = ""  # tag name of the nearest block element
    style: str = ""  # classes of that block element
    container: Container = Container()  # container enclosing that block element
    inner: Container = Container()  # container for blocks nested in this element
    furniture: int = (
        0  # position of the nearest boilerplate element, or -1 if it is not a container
    )
    main: bool = False
    article: int = 0  # position of the nearest article element
    header: bool = False
    link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """Whitespace-normalised text between two block boundaries, with the ``tags`` seen since the previous block."""

    text: str
    tags: list[str]
    element: Element
    link_share: float


class Page(NamedTuple):
    title: str
    blocks: list[Block]
    links: list[str]


def parse_page(html: str) -> Page:
    """Extract a page's title, visible blocks and link targets, decoding HTML entities."""
    parser = _PageParser()
    leading_text, *parts = _MARKUP.split(html)
    parser.add_text(leading_text)
    for position, (
        raw_tag,
        raw_text,
        closing_slash,
        tag,
        attributes,
        text,
    ) in enumerate(zip(*[iter(parts)] * 6), 1):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
        elif raw_tag and raw_tag.lower() == "title":
            parser.title = parser.title or " ".join(_decode_entities(raw_text).split())
        if text:
            parser.add_text(text)
    parser.end_block()
    return Page(parser.title, parser.blocks, parser.links)


class _PageParser:
    def __init__(self):
        self.title, self.blocks, self.links = "", [], []
        self._stack = [Element()]
        self._open = defaultdict(int)
        self._texts = []
        self._tags = []
        self._link_length = 0
        self._holder = None

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._pop_to("p")
        elif tag == "br":
            self.end_block()
        if self._stack[-1].name in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop_to(self._stack[-1].name)
        self._tags.append(tag)
        if tag == "a" and (href := _parse_attributes(attributes).get("href")):
            self.links.append(_decode_entities(href))
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            relevant_attrs = (
                attributes
                if attributes and _RELEVANT_ATTRIBUTE.search(attributes)
                else ""
            )
            self._stack.append(
                _build_child_element(
                    self._stack[-1],
                    tag,
                    relevant_attrs,
                    position if tag in _CONTAINER_TAGS else 0,
                )
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._tags.append("/" + tag)
        self._pop_to(tag)

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._texts.append(_decode_entities(text))
            if element.link:
                self._link_length += len(text.strip())
            if text.strip():
                self._holder = element

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, self._tags, self._holder, self._link_length / len(text))
                )
                self._tags = []
            self._texts, self._link_length = [], 0

    def _pop_to(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            self._open[self._stack.pop().name] -= 1


@lru_cache(maxsize=1024)
def _build_child_element(
    parent: Element, tag: str, attributes: str, position: int
) -> Element:
    attr_map = _parse_attributes(attributes)
    labels = " ".join(attr_map.get(key, "") for key in ("class", "id", "role")).split()
    label_words = [
        [word.lower() for word in _NAME_PART.findall(label)] for label in labels
    ]
    keywords = {
        word
        for words in label_words
        if _MODIFIER_KEYWORDS.isdisjoint(words)
        for word in words
    }
    if tag in ("html", "body", "main"):
        keywords = set()
    is_header = tag == "header" or "header" in keywords
    is_page_header = is_header and not (parent.article or parent.main)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    )
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attr_map
        or bool(_HIDING_STYLE.search(attr_map.get("style", "")))
    )
    is_block = tag in _BLOCK_TAGS
    return Element(
        name=tag,
        block=tag if is_block else parent.block,
        style=attr_map.get("class", "") if is_block else parent.style,
        container=parent.inner if is_block else parent.container,
        inner=(
            Container(position, parent.inner.place, tag, _template_label(tag, attr_map))
            if position
            else parent.inner
        ),
        furniture=(position or -1) if is_boilerplate else parent.furniture,
        main=parent.main or "main" in (tag, attr_map.get("role")),
        article=position if tag == "article" else parent.article,
        header=parent.header or is_header,
        link=parent.link or tag == "a",
        # Inline boilerplate, such as a button, is excluded from the enclosing block's text.
        unseen=parent.unseen or is_hidden or (is_boilerplate and not is_block),
    )


def _template_label(tag: str, attr_map: dict[str, str]) -> str:
    """Return the element's class or id, omitting section ids and post numbers because they are page-specific."""
    return _SERIAL_NUMBER.sub(
        "",
        attr_map.get("class") or ("" if tag == "section" else attr_map.get("id", "")),
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(attributes))
    }


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
