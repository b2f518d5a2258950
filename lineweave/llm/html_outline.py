"""Parse HTML into a tree of block elements and their text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by their effect on text layout. All other tags are treated as inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    """html body main article section div center header footer nav aside form fieldset dialog menu details
    blockquote figure hgroup ul ol dl table thead tbody tfoot tr td th br hr""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Tags whose content is never extracted, and the tags, roles and class keywords that indicate boilerplate.
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    nav navbar navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Class keywords that distinguish an article header from a site header.
_ARTICLE_WORDS = set("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z\d]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``chars``, ``link_chars`` and ``n_blocks`` count its own text, excluding child blocks."""

    tag: str
    parent: Element | None = None
    classes: tuple[str, ...] = ()
    id: str = ""
    is_furniture: bool = False
    is_article_header: bool = False
    is_unseen: bool = False
    chars: int = 0
    link_chars: int = 0
    n_blocks: int = 0
    children: list[Element] = field(default_factory=list)


class Outline:
    """A parsed page: block ``elements`` in pre-order, and ``blocks`` of (text, element) in document order."""

    def __init__(self, html: str):
        self.root = Element("html")
        self.elements = [self.root]
        self.blocks: list[tuple[str, Element]] = []
        self._open, self._open_tags, self._container = [self.root], Counter(), self.root
        self._texts: list[str] = []
        self._link_chars = 0

        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, raw_attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, raw_attributes: str) -> None:
        # Block tags inside a hidden or non-text inline element, such as a button, must not split the surrounding text.
        is_block = (
            tag in _BLOCK_TAGS and self._open[-1].is_unseen == self._container.is_unseen
        )
        if is_block:
            self._end_block()
            while (
                self._container.tag == "p"
                or tag in _IMPLICITLY_CLOSED_BY.get(self._container.tag, "").split()
            ):
                self._end(self._container.tag)
        elif tag == "a":
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (not is_block and tag != "a" and _is_self_closing(raw_attributes))
        ):
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        # Skip named anchors: they are not links and are often left unclosed.
        if (
            tag == "a"
            and "href" not in attributes
            and ("name" in attributes or "id" in attributes)
        ):
            return
        element = _build_element(
            tag, attributes, in_article=self._open_tags["article"] > 0
        )
        element.is_unseen |= self._open[-1].is_unseen
        if is_block:
            element.parent, self._container = self._container, element
            element.parent.children.append(element)
            self.elements.append(element)
        else:
            element.is_unseen |= (
                element.is_furniture
                and not self._open_tags["code"]
                and not self._open_tags["pre"]
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_depth = self._open_tags[tag] - 1
        # Browsers insert a line break at these end tags even without a matching start tag.
        if target_depth < 0 and tag in ("p", "br") and not self._open[-1].is_unseen:
            self._end_block()
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1] is self._container:
                if tag not in _BLOCK_TAGS:
                    return
                self._end_block()
                self._container = self._container.parent
            self._open_tags[self._open.pop().tag] -= 1

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unseen:
            self._texts.append(
                unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
            )
            if self._open_tags["a"]:
                self._link_chars += len(self._texts[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append((text, self._container))
            self._container.n_blocks += 1
            self._container.chars += len(text)
            self._container.link_chars += min(self._link_chars, len(text))
        self._texts, self._link_chars = [], 0


def is_paragraph(element: Element) -> bool:
    """Return whether the element has a paragraph-like tag or is a leaf div with a single text block."""
    return element.tag in _PARAGRAPH_TAGS or (
        element.tag == "div" and element.n_blocks == 1 and not element.children
    )


def _is_self_closing(raw_attributes: str) -> bool:
    """Return whether a start tag ends in a slash that isn't part of an unquoted attribute value."""
    return raw_attributes.endswith("/") and not any(
        value.endswith("/") for _, value in _ATTRIBUTE.findall(raw_attributes)[-1:]
    )


def _build_element(tag: str, attributes: dict[str, str], in_article: bool) -> Element:
    element = Element(
        tag, is_furniture=tag in _BOILERPLATE_TAGS, is_unseen=tag in _NON_TEXT_TAGS
    )
    if not attributes and not element.is_furniture:
        return element
    element.classes, element.id = tuple(
        attributes.get("class", "").split()
    ), attributes.get("id", "")
    # Post tags, categories and heading anchors are free-form text and don't indicate the element's role.
    names = [
        name
        for name in element.classes
        if not name.startswith(("tag-", "category-", "has-", "with-", "no-"))
    ]
    names += [
        attributes.get("role", ""),
        "" if element.tag in _PARAGRAPH_TAGS else element.id,
    ]
    # Strip only one trailing digit, as in sidebar2; multiple digits are likely part of a hash.
    words = {
        (word[:-1] if word[-1].isdigit() else word).lower()
        for word in _WORD.findall(" ".join(names))
    }
    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    element.is_furniture = bool(boilerplate_markers)
    element.is_article_header = boilerplate_markers == {"header"} and (
        in_article or bool(words & _ARTICLE_WORDS)
    )
    element.is_unseen |= "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
    return element
