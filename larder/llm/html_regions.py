"""Classify regions of a page's element tree as boilerplate or article content."""

from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Minimum length for text to count as an article body rather than a byline or lead.
_BODY_CHARS = 200


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, including the state it inherits from its ancestors."""

    tag: str
    parent: "Element | None"
    number: int
    classes: str | None = None
    has_end_tag: bool = False
    is_unseen: bool = False
    is_link: bool = False
    heading_level: int = 0
    is_furniture: bool = False
    # 2 inside an article element, 1 inside another element marked as main content, otherwise 0.
    article_mark: int = 0
    in_article: bool = False
    # Whether this is inside an element marked as the article body, outside any article element.
    in_body: bool = False
    # The nearest enclosing block-level and article elements. Either may be this element itself.
    block: "Element | None" = None
    article: "Element | None" = None

    @property
    def container(self) -> int:
        return (self.parent or self).block.number


class Passage(NamedTuple):
    """The text between two block-level tags, with its enclosing block-level element."""

    text: str
    link_density: float
    element: Element

    @property
    def n_own_chars(self) -> int:
        return round(len(self.text) * (1 - self.link_density))


class Regions:
    """A page's ``elements``, parents first, weighted by the non-link text in their ``passages``."""

    def __init__(self, elements: list[Element], passages: list[Passage]):
        self._root, *self._elements = elements
        self._passages = passages
        self._titles = [
            passage for passage in passages if passage.element.heading_level == 1
        ]
        self._titled = {title.element for title in self._titles}
        self._n_chars = dict.fromkeys(elements, 0)
        for passage in passages:
            self._n_chars[passage.element] += passage.n_own_chars
        for element in reversed(self._elements):
            self._n_chars[element.parent] += self._n_chars[element]
            if element in self._titled:
                self._titled.add(element.parent)

    def without_furniture(self) -> list[Passage]:
        """Return the passages, excluding boilerplate and articles that are comments or teasers."""
        body_passages = [p for p in self._passages if p.element.article in self._titled]
        n_body_chars = sum(
            p.n_own_chars for p in body_passages if not p.element.heading_level
        )
        for element in self._elements:
            if element not in self._titled:
                element.is_furniture |= (
                    element.tag == "article" and n_body_chars >= _BODY_CHARS
                )
            elif element.is_furniture:
                element.is_furniture = not (
                    self._wraps_page(element) or self._heads_text(element)
                )
            element.is_furniture |= element.parent.is_furniture
        return [
            passage for passage in self._passages if not passage.element.is_furniture
        ]

    def mark_article(self) -> None:
        """Set ``in_article`` on the candidate subtrees with the highest ``article_mark``.

        Candidates must contain the title or over a third of the text, because teasers for other
        pages are often marked as articles too.
        """
        candidates = [
            element
            for element in self._elements
            if element.article_mark
            and (element in self._titled or self._share(element) > 1 / 3)
        ]
        max_mark = max((element.article_mark for element in candidates), default=0)
        for element in candidates or self._title_sections():
            element.in_article = element.article_mark >= max_mark
        for element in self._elements:
            element.in_article |= element.parent.in_article

    def _share(self, element: Element) -> float:
        return self._n_chars[element] / max(1, self._n_chars[self._root])

    @cached_property
    def _fullest_container(self) -> tuple[int, int]:
        """The ID and text length of the container with the most text directly inside it."""
        n_chars = Counter()
        for passage in self._passages:
            n_chars[passage.element.container] += passage.n_own_chars
        return n_chars.most_common(1)[0]

    def _wraps_page(self, element: Element) -> bool:
        """Return whether an element that looks like boilerplate is actually a page wrapper.

        A whole page can be inside a form, an unclosed menu, or an element named after its sidebar.
        """
        is_semantic_tag = element.tag in (
            "aside",
            "dialog",
            "footer",
            "header",
            "menu",
            "nav",
        )
        return (
            not (is_semantic_tag and element.has_end_tag)
            and self._share(element) > 1 / 2
        )

    def _heads_text(self, element: Element) -> bool:
        """Return whether the element is the main content's header rather than the site header."""
        is_nested = element.tag == "header" and element.parent.tag not in (
            "",
            "html",
            "body",
        )
        has_single_title = len(self._titles) == 1
        return (
            is_nested
            and has_single_title
            and self._fullest_container[0] == element.container
        )

    def _title_sections(self) -> list[Element]:
        """Return the title's section and its continuations, as a fallback for unmarked articles.

        The section is the smallest element enclosing the title that has at least as much text as
        any single container and at least a quarter of the page's text. If it contains all of the
        page's text, the result is empty.
        """
        if not self._titles:
            return []
        min_chars = max(self._n_chars[self._root] / 4, self._fullest_container[1])
        # When there are several titles, assume that a link-only one is the site name.
        section = min(self._titles, key=lambda title: title.link_density >= 1).element
        while self._n_chars[section] < min_chars:
            section = section.parent
        is_partial_page = self._n_chars[section] < self._n_chars[self._root]
        return [section, *self._sequels(section)] if is_partial_page else []

    def _sequels(self, section: Element) -> list[Element]:
        """Return later siblings that have the same tag and classes and contain a subheading.

        The result is empty if ``section`` has a subheading of its own.
        """
        h2_parents = {
            p.element.parent for p in self._passages if p.element.heading_level == 2
        }
        signature = (section.parent, section.tag, section.classes)
        siblings = [
            elem
            for elem in h2_parents
            if (elem.parent, elem.tag, elem.classes) == signature
        ]
        return (
            []
            if section in siblings
            else [elem for elem in siblings if elem.number > section.number]
        )
