"""Locate a page's main content container, either by content scoring or by a given DOM path."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from lineweave.llm.html_outline import HEADING_TAGS, Element, Outline, is_paragraph

# Fraction of a nested container's score that propagates to its parent, which favors the innermost wrapper.
_DECAY = 0.7
_HEADLINE_BONUS = 3
_MENU_LINK_SHARE = 0.7
# Maximum text an article may contain besides its body and headline, as a fraction of the body length.
_LEAD_SHARE = 0.25
_WHOLE_PAGE_FORM_CHARS = 400

_NUMBER = re.compile(r"\d+")


@dataclass(slots=True)
class _ContentStats:
    chars: int
    link_chars: int
    headline_chars: int
    holds_main: bool
    holds_heading: bool = False
    score: float = 0

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars


def format_path_step(element: Element, loose: bool) -> str:
    """Format a path step as tag, id and classes, or if ``loose``, tag and first class (else id) with numbers masked."""
    if loose:
        return f"{element.tag}.{_NUMBER.sub('0', element.classes[0] if element.classes else element.id)}"
    return ".".join([f"{element.tag}#{element.id}", *sorted(element.classes)])


def get_element_path(element: Element, loose: bool) -> list[str]:
    """Return the path steps from the document root to ``element``."""
    steps = []
    while element.parent:
        steps.append(format_path_step(element, loose))
        element = element.parent
    return steps[::-1]


def _is_article_header(
    element: Element, stats: _ContentStats, parent_stats: _ContentStats
) -> bool:
    """Check whether apparent boilerplate is an article header or the only element containing the headline."""
    if element.is_article_header and stats.holds_heading:
        return True
    owns_headline = (
        element.tag == "header" or stats.headline_chars == parent_stats.headline_chars
    )
    return (
        stats.headline_chars > 0
        and owns_headline
        and element.parent.tag in ("article", "main")
    )


class Page:
    """An HTML page whose containers are scored by text length, excluding links and boilerplate (``is_furniture``)."""

    def __init__(self, html: str):
        self._outline = Outline(html)
        self._reconsider_furniture(self._measure(with_furniture=True))
        self._content = self._measure(with_furniture=False)
        self._candidates = self._within([self._outline.root])

    def best_container(self) -> Element | None:
        """Return the best container based only on this page's scores, or None if the page has no main text."""
        articles: dict[Element, Element] = {}
        for element in self._candidates:
            articles[element] = self._article_of(element, articles.get(element.parent))

        def score_candidate(element: Element) -> float:
            has_headline = (
                articles[element].parent
                and self._content[articles[element]].headline_chars
            )
            return self._content[element].score * (
                _HEADLINE_BONUS if has_headline else 1
            )

        best = max(
            (element for element in self._candidates if not is_paragraph(element)),
            key=score_candidate,
        )
        return articles[best] if score_candidate(best) else None

    def containers_at(self, path: list[str], loose: bool) -> list[Element]:
        """Return the best container matching ``path``, if any, plus its same-class siblings if it has a class."""
        matches = [self._outline.root]
        for step in path:
            children = (
                child
                for parent in matches
                for child in parent.children
                if not child.is_furniture
            )
            matches = [
                child for child in children if format_path_step(child, loose) == step
            ]
        if not matches:
            return []
        best = max(
            matches,
            key=lambda match: (
                self._content[match].headline_chars > 0,
                self._content[match].score,
            ),
        )
        siblings = [
            match
            for match in matches
            if (match.parent, match.classes) == (best.parent, best.classes)
        ]
        return siblings if best.classes and best.tag != "article" else [best]

    def text_of(self, containers: Iterable[Element]) -> str:
        """Return the text blocks in ``containers``, one per line, excluding boilerplate."""
        included = self._within(containers)
        return "\n".join(
            text for text, element in self._outline.blocks if element in included
        )

    def _within(self, containers: Iterable[Element]) -> dict[Element, None]:
        included = dict.fromkeys(containers)
        for element in self._outline.elements:
            if element.parent in included and not element.is_furniture:
                included[element] = None
        return included

    def _measure(self, with_furniture: bool) -> dict[Element, _ContentStats]:
        stats_by_element: dict[Element, _ContentStats] = {}
        for element in reversed(self._outline.elements):
            headline_chars = (
                element.chars - element.link_chars if element.tag == "h1" else 0
            )
            stats = _ContentStats(
                element.chars, element.link_chars, headline_chars, element.tag == "main"
            )
            stats.holds_heading, stats.score = element.tag in HEADING_TAGS, stats.prose
            for child in element.children:
                if with_furniture or not child.is_furniture:
                    child_stats = stats_by_element[child]
                    stats.chars += child_stats.chars
                    stats.link_chars += child_stats.link_chars
                    stats.headline_chars += child_stats.headline_chars
                    stats.holds_main |= child_stats.holds_main
                    stats.holds_heading |= child_stats.holds_heading
                    stats.score += child_stats.score * (
                        1 if is_paragraph(child) else _DECAY
                    )
            stats_by_element[element] = stats
        return stats_by_element

    def _reconsider_furniture(
        self, stats_by_element: dict[Element, _ContentStats]
    ) -> None:
        """Flag link lists as boilerplate regardless of their name, and unflag article wrappers and article headers."""
        page_prose = stats_by_element[self._outline.root].prose
        for element in self._outline.elements[1:]:
            stats = stats_by_element[element]
            if element.is_furniture:
                is_page_form = element.tag == "form" and stats.prose >= max(
                    _WHOLE_PAGE_FORM_CHARS, 0.9 * page_prose
                )
                has_body = (
                    stats.headline_chars
                    and 2 * (stats.prose - stats.headline_chars) > page_prose
                )
                is_header = _is_article_header(
                    element, stats, stats_by_element[element.parent]
                )
                element.is_furniture = not (
                    stats.holds_main or is_page_form or has_body or is_header
                )
            elif (
                element.tag in ("ul", "ol", "div", "section")
                and not stats.headline_chars
            ):
                is_list = all(
                    is_paragraph(child) or child.tag in ("ul", "ol")
                    for child in element.children
                )
                element.is_furniture = (
                    is_list and stats.link_chars > _MENU_LINK_SHARE * stats.chars
                )

    def _article_of(self, body: Element, ancestor: Element | None) -> Element:
        """Return ``ancestor`` if it supplies a headline or ``<article>`` tag that ``body`` lacks, otherwise ``body``."""
        if ancestor is None or ancestor.parent is None:
            return body
        inner = self._content[body]
        outer = self._content[ancestor]
        within_lead_limit = (
            outer.prose - outer.headline_chars <= (1 + _LEAD_SHARE) * inner.prose
        )
        adds_headline = (
            outer.headline_chars and not inner.headline_chars and within_lead_limit
        )
        return (
            ancestor
            if adds_headline or (ancestor.tag == "article" and body.tag != "article")
            else body
        )
