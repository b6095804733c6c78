"""Split an HTML page into text blocks annotated with structural features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from larder.llm.html_regions import Element, Passage, Regions

# HTML tags grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# ARIA roles, and keywords in class names and IDs, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus foot footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|main|post|story)([-_]*(body|content|text))?|content|hentry"
)
_BODY_NAME_PATTERN = re.compile(r"(article|entry|post|story)[-_]*(body|content|text)")
_LAYOUT_MODIFIER_PATTERN = re.compile(
    r"(^|[-_])(category|has|no|tag|with|without)[-_].*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENT_END_PATTERN = re.compile(r"--!?>")
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block-level tags."""

    text: str
    link_density: float
    # 1 to 6 for a heading, otherwise 0.
    heading_level: int
    # Container ID, shared by blocks that are directly inside the same container.
    container: int
    # Whether the markup identifies an article region and the block is inside it.
    in_article: bool
    # Whether the block is in a container marked as the article body, outside any article element.
    in_body: bool


def extract_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, decoding character references and collapsing whitespace.

    Boilerplate identified by the markup, such as menus, sidebars, ads and comments, is removed.
    Missing and unmatched end tags are tolerated, and a truncated tag at the end is dropped.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("", None, 0)
        self._current.block = self._current
        self._elements = [self._current]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_line_break = False
        self._found: list[Passage] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close_through(self._current.block.tag)
        elif tag == "a" and self._n_open["a"]:
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag]:
            self._close_through(tag).has_end_tag = True

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(data)
            self._after_line_break &= data.isspace()
            if self._current.is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_comment(self, i: int, report: int = 1) -> int:
        """End a comment where browsers do, including at ``<!-->`` and ``--!>``."""
        end_match = _COMMENT_END_PATTERN.search(self.rawdata, i + len("<!"))
        return end_match.end() if end_match else -1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> list[Block]:
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        self.close()
        self._end_block()
        passages = Regions(self._elements, self._found).without_furniture()
        Regions(self._elements, passages).mark_article()
        return [
            Block(
                text,
                link_density,
                elem.heading_level,
                elem.container,
                elem.in_article,
                elem.in_body,
            )
            for text, link_density, elem in passages
        ]

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        element = Element(tag, parent, len(self._elements), attributes.get("class"))
        element.article = element if tag == "article" else parent.article
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element.heading_level = (
            int(tag[1]) if tag in _HEADING_TAGS else parent.heading_level
        )
        # In code blocks, class names such as "comment" are syntax highlighting, not boilerplate.
        in_code = self._n_open["pre"] or self._n_open["code"]
        element.is_furniture = not in_code and _is_boilerplate(
            tag, attributes, parent.article_mark
        )
        element.article_mark = max(
            parent.article_mark, _get_article_mark(tag, attributes)
        )
        element.in_body = element.article_mark < 2 and (
            parent.in_body or _is_article_body(tag, attributes)
        )
        is_inline_boilerplate = element.is_furniture and tag not in _BLOCK_TAGS
        element.is_unseen = (
            parent.is_unseen or is_inline_boilerplate or _is_hidden(tag, attributes)
        )
        self._elements.append(element)
        self._n_open[tag] += 1
        self._current = element

    def _close_through(self, tag: str) -> Element:
        while True:
            element = self._current
            if element.block is element:
                self._end_block()
            self._n_open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return element

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive ones."""
        if self._after_line_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_line_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._found.append(
                Passage(text, self._link_chars / len(text), self._current.block)
            )
        self._pieces.clear()
        self._link_chars = 0


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return tag in _HIDDEN_TAGS or bool(hidden)


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], article_mark: int
) -> bool:
    if tag in ("html", "body", "main", *_HEADING_TAGS):
        return False
    labels = (
        (attributes.get(name) or "").lower() for name in ("aria-label", "itemprop")
    )
    indicators = ({tag} & _BOILERPLATE_TAGS) | _BOILERPLATE_WORDS.intersection(labels)
    for name in _get_class_and_id_names(attributes):
        words = _NAME_WORD_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", name))
        indicators |= _BOILERPLATE_WORDS.intersection(map(str.lower, words))
    if article_mark:
        # A header inside an article contains its title, so it is not boilerplate.
        indicators.discard("header")
    is_aria_hidden = attributes.get("aria-hidden") == "true"
    return (
        bool(indicators)
        or is_aria_hidden
        or attributes.get("role") in _BOILERPLATE_ROLES
    )


def _get_article_mark(tag: str, attributes: dict[str, str | None]) -> int:
    if tag == "article" or attributes.get("role") == "article":
        return 2
    is_main = (
        "main" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )
    name_matches = any(
        _ARTICLE_NAME_PATTERN.fullmatch(name.lower())
        for name in _get_class_and_id_names(attributes)
    )
    return int(is_main or (name_matches and tag not in ("html", "body")))


def _is_article_body(tag: str, attributes: dict[str, str | None]) -> bool:
    name_matches = any(
        _BODY_NAME_PATTERN.fullmatch(name.lower())
        for name in _get_class_and_id_names(attributes)
    )
    return attributes.get("itemprop") == "articleBody" or (
        name_matches and tag not in ("html", "body")
    )


def _get_class_and_id_names(attributes: dict[str, str | None]) -> list[str]:
    return f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
