"""Parse an HTML page into lines, one per text block, each annotated with its DOM context."""

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

# Zones inferred from the markup, in increasing order of confidence that a line is article content.
# FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Standard HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_CLOSED_BY_SIBLING = [{"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"}]
_ROOT_TAGS = {"html", "body"}
_CONTAINER_TAGS = {"article", "div", "section"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
# Common class and id keywords that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies disqus foot footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_MAIN_CONTENT_KEYWORDS = {"article", "content", "entry", "main", "post", "story"}
# Class names such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|(?<![a-z])(?:has|no|with)[-_]\S*"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """The text of one block. Lines with the same ``setting`` belong to the same container.

    ``tie`` is the number of ``div`` and ``article`` ancestors shared with the previous line.
    """

    text: str
    zone: int
    setting: int
    tie: int
    is_link: bool
    is_title: bool


class _Element(NamedTuple):
    tag: str
    number: int = 0
    zone: int = UNMARKED
    setting: int = 0
    depth: int = 0
    is_seen: bool = True
    is_link: bool = False


def parse_page_lines(html: str) -> list[Line]:
    """Return all visible lines in page order, with entities decoded and whitespace collapsed.

    Some sites wrap the whole page in a form, or in a class such as ``sidebar-left``. If that leaves
    no title, the page is reparsed without treating the main content's ancestors as boilerplate.
    """
    parser = _LineParser(html)
    if parser.around_main and not any(
        x.is_title and x.zone != FURNITURE for x in parser.lines
    ):
        return _LineParser(html, parser.around_main).lines
    return parser.lines


class _LineParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self, html: str, wrapper_ids: Collection[int] = ()):
        super().__init__()
        self.lines: list[Line] = []
        self.around_main: set[int] = set()
        self._wrappers, self._n_elements = wrapper_ids, 0
        self._open = [_Element("")]
        self._n_open = Counter()
        self._blocks = [self._open[0]]
        self._pieces, self._n_linked, self._tie = [], 0, 0
        self.feed(html)
        self.close()
        self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif _is_block(tag) and not self._n_open["svg"]:
            if _is_closed_by(self._blocks[-1].tag, tag):
                self.handle_endtag(self._blocks[-1].tag)
            if self._open[-1].is_seen:
                self._end_line()
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._n_open[tag] += 1
            if _is_block(tag):
                self._blocks.append(self._open[-1])
        is_main = tag == "main" or (tag == "h1" and self._n_open["article"])
        if is_main and self._open[-1].zone == FURNITURE and not self.around_main:
            self.around_main = {element.number for element in self._open}

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open[-1].tag
            if _is_block(closed_tag):
                if self._open[-1].is_seen:
                    self._end_line()
                self._blocks.pop()
            self._n_open[self._open.pop().tag] -= 1
        self._tie = min(self._tie, self._open[-1].depth)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.is_seen and (
            current.zone != FURNITURE or self._blocks[-1].zone == FURNITURE
        ):
            self._pieces.append(data)
            self._n_linked += len(data.strip()) if current.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class may fail on it."""
        return self.parse_bogus_comment(i, report)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._blocks[-1]
            is_link = self._n_linked > 0.6 * len(text)
            context = block.zone, block.setting, self._tie
            self.lines.append(Line(text, *context, is_link, block.tag == "h1"))
            self._tie = block.depth
        self._pieces, self._n_linked = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        is_visible = (
            parent.is_seen
            and tag not in _NON_TEXT_TAGS
            and (tag in _ROOT_TAGS or not is_hidden)
        )
        node_id = self._n_elements = self._n_elements + 1
        zone = _classify_zone(tag, attributes, parent.zone, node_id in self._wrappers)
        # Per the HTML standard, a nested article is a comment on the outer article.
        if tag == "article" and self._n_open[tag] and node_id not in self._wrappers:
            zone = FURNITURE
        container_id = (
            node_id if tag in _CONTAINER_TAGS or zone != parent.zone else parent.setting
        )
        depth = parent.depth + (tag in ("article", "div") and parent.zone != ARTICLE)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        return _Element(tag, node_id, zone, container_id, depth, is_visible, is_link)


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS


def _is_closed_by(open_tag: str, tag: str) -> bool:
    return open_tag == "p" or any(
        open_tag in group and tag in group for group in _CLOSED_BY_SIBLING
    )


def _classify_zone(
    tag: str, attributes: dict[str, str], parent_zone: int, is_wrapper: bool
) -> int:
    if parent_zone == FURNITURE or tag in _ROOT_TAGS:
        return parent_zone
    role = attributes.get("role", "").lower()
    keywords = _attribute_keywords(attributes)
    # An article's header contains its title; any other header is treated as the site header.
    is_site_header = (
        tag == "header" or "header" in keywords
    ) and not keywords & _MAIN_CONTENT_KEYWORDS
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_KEYWORDS
    )
    if (
        is_boilerplate or (is_site_header and parent_zone == UNMARKED)
    ) and not is_wrapper:
        return FURNITURE
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return (
        max(parent_zone, MAIN)
        if "main" in (tag, role) or keywords & _MAIN_CONTENT_KEYWORDS
        else parent_zone
    )


def _attribute_keywords(attributes: dict[str, str]) -> set[str]:
    if "class" not in attributes and "id" not in attributes:
        return set()
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
    return set(re.findall("[a-z]+", _DESCRIPTIVE_NAME.sub("", names)))
