"""Extract the visible text lines of a web page and classify them by their markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class LineRole(IntEnum):
    """Markup-based classification of a line: boilerplate (``FURNITURE``), unknown or article prose."""

    FURNITURE = 0
    UNKNOWN = 1
    PROSE = 2


# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "title script style noscript template svg iframe select textarea button".split()
)
_BOILERPLATE_TAGS = set("nav menu footer aside form dialog".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p li dt dd td th caption blockquote pre figcaption".split()
)
_CONTAINER_TAGS = set(
    "html body main article section header div ul ol dl table tr figure".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | set("address center details summary hr".split())
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# Words in a class, id or role that mark menus, footers, sidebars, notices, adverts and comments.
_BOILERPLATE_WORDS = set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar search login
    footer contentinfo sidebar aside complementary widget related share social
    notice cookie cookies consent alert dialog modal popup newsletter subscribe
    ad ads advert adverts advertisement promo sponsor sponsored banner
    comment comments reply replies
    """.split())
_HEADER_WORDS = {"header", "masthead"}

# Ignore names with these words (e.g. "has-sidebar", "tag-social"), as they describe the content.
_MODIFIER_WORDS = {"has", "with", "and", "no", "layout", "tag", "category"}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_PAGE, _MAIN, _ARTICLE = range(3)
_MENU_LINK_DENSITY = 0.7


class _ElementContext(NamedTuple):
    """Parser state in an element. ``furniture`` is where the nearest enclosing boilerplate starts."""

    tag: str = ""
    block: str = ""
    zone: int = _PAGE
    hidden: bool = False
    furniture: tuple[int, int] | None = None
    header: bool = False
    link: bool = False
    prose: bool = False


def extract_page_lines(html: str) -> list[tuple[str, LineRole]]:
    """Return (text, role) for each visible text block, in document order.

    Character references are decoded and whitespace is collapsed. A line is boilerplate if a tag,
    class, id or role marks it as such, if it is outside the page's article or main element, or if
    it is mostly links on a page with no article. An element wrapping the page's only article and
    its title is not treated as boilerplate, regardless of its tag or attributes.
    """
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_line()
    article_contexts = [ctx for _, ctx, _ in parser.lines if ctx.zone == _ARTICLE]
    exempt_positions = {None}
    if all(ctx.furniture for ctx in article_contexts):
        exempt_positions.update(
            [ctx.furniture for ctx in article_contexts if ctx.block == "h1"][:1]
        )
    content_zone = max(
        (ctx.zone for _, ctx, _ in parser.lines if ctx.furniture in exempt_positions),
        default=0,
    )

    def classify_line(ctx: _ElementContext, link_density: float) -> LineRole:
        is_title = ctx.zone > _PAGE and ctx.block == "h1"
        is_menu = ctx.zone < _ARTICLE and link_density > _MENU_LINK_DENSITY
        is_outside_content = (
            ctx.furniture not in exempt_positions or ctx.zone < content_zone
        )
        if is_outside_content or is_menu or (ctx.header and not is_title):
            return LineRole.FURNITURE
        return LineRole.PROSE if ctx.zone > _PAGE and ctx.prose else LineRole.UNKNOWN

    return [
        (text, classify_line(ctx, link_density))
        for text, ctx, link_density in parser.lines
    ]


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines = []
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self.handle_endtag(self._open[-1].block)
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._open.append(
                _build_child_context(self._open[-1], tag, dict(attrs), self.getpos())
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._parts.append(data)
            self._linked += len(data.strip()) * self._open[-1].link

    def parse_marked_section(self, start, report=1):
        """Skip ``<![...>`` as browsers do; the standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(start)

    def end_line(self):
        if text := " ".join("".join(self._parts).split()):
            self.lines.append((text, self._open[-1], self._linked / len(text)))
        self._parts, self._linked = [], 0


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: dict, position: tuple[int, int]
) -> _ElementContext:
    # Ignore heading ids, which are anchors that repeat the heading text.
    hint_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    names = " ".join(filter(None, map(attributes.get, hint_attrs))).split()
    token_sets = [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names
    ]
    hints = set().union(
        *(tokens for tokens in token_sets if not tokens & _MODIFIER_WORDS)
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    if is_main or tag in ("html", "body"):
        hints = set()
    is_block = tag in _BLOCK_TAGS
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_comment = tag == "article" and parent.zone == _ARTICLE
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_comment
        or not hints.isdisjoint(_BOILERPLATE_WORDS)
    )
    is_header = tag == "header" or not hints.isdisjoint(_HEADER_WORDS)
    is_hidden = tag in _INVISIBLE_TAGS or "hidden" in attributes
    is_hidden = is_hidden or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    return _ElementContext(
        tag=tag,
        block=tag if is_block else parent.block,
        zone=max(parent.zone, _ARTICLE * is_article, _MAIN * is_main),
        hidden=parent.hidden or is_hidden or (is_boilerplate and not is_block),
        furniture=position if is_boilerplate else None if is_main else parent.furniture,
        header=parent.header or (is_header and tag not in _HEADING_TAGS),
        link=parent.link or (tag == "a" and "href" in attributes),
        prose=tag in _PROSE_TAGS and not names if is_block else parent.prose,
    )
