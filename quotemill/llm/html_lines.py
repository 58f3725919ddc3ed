"""Parse a web page into lines of text using the standard library's streaming HTML parser.

Pages are often minified, so a *line* is the text a browser would render between two block
boundaries, not a line of source. Elements that the markup identifies as invisible or as
boilerplate, such as menus and adverts, are flagged accordingly.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML tags, grouped by rendering and parsing behaviour.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_CLOSED_BY_START = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)

# Classes such as "has-sidebar" or "tag-cookies" describe an element without naming its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's lines from ``first`` to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None"
    first: int
    end: int = 0
    css_class: str = ""
    role: str = ""
    invisible: bool = False

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings with the same tag and CSS class."""
        return self.parent, self.tag, self.css_class


@dataclass(slots=True)
class Line:
    """A line of text, with the tag count since the previous line and its enclosing block."""

    text: str
    tags: int
    link_chars: int
    block: Element

    @property
    def plain_chars(self) -> int:
        """Number of characters outside links."""
        return max(len(self.text) - self.link_chars, 0)

    @property
    def is_mostly_links(self) -> bool:
        """Whether most of the line is link text, which suggests navigation."""
        return self.link_chars > self.plain_chars

    @property
    def text_to_tag_ratio(self) -> float:
        """Number of non-link characters per tag."""
        return self.plain_chars / max(self.tags, 1)


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its block elements, with parents before children.

    Each element's ``role`` is ``header``, ``furniture`` (boilerplate) or empty. Its parent is also
    a block.
    """
    parser = _LineParser()
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("", None, 0)]
        self._block = self.blocks[0]
        self._open = [self._block]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(
            list, {"": [self._block]}
        )
        self._parts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        while is_block and self._block.tag in ("p", *_CLOSED_BY_START.get(tag, ())):
            if self._open[-1].invisible and not self._block.invisible:
                break
            self._close_through(self._block)

        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag, self._block, len(self.lines), css_class=attributes.get("class", "")
        )
        element.role = _classify_role(tag, attributes)
        element.invisible = (
            self._open[-1].invisible
            or tag in _INVISIBLE_TAGS
            or _is_hidden(attributes)
            or (element.role == "furniture" and not is_block and not self._in_code())
        )
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        if is_block:
            self.blocks.append(element)
            self._block = element

    def handle_endtag(self, tag: str) -> None:
        if self._open_by_tag[tag]:
            element = self._open_by_tag[tag][-1]
            # As in a browser, misnested formatting tags leave the blocks inside them open.
            if (
                tag in _BLOCK_TAGS
                or element.invisible
                or tag == "a"
                or element.parent is self._block
            ):
                self._close_through(element)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].invisible:
            self._parts.append(data)
            if self._open_by_tag["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close_through(self.blocks[0])

    def _in_code(self) -> bool:
        return bool(self._open_by_tag["pre"] or self._open_by_tag["code"])

    def _close_through(self, outermost: Element) -> None:
        element = None
        while element is not outermost:
            element = self._open[-1]
            if element is self._block:
                self._end_line()
                self._block = element.parent
            element.end = len(self.lines)
            self._open_by_tag[self._open.pop().tag].pop()

    def _end_line(self) -> None:
        if self._parts and not self._open[-1].invisible:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(Line(text, self._tags, self._link_chars, self._block))
                self._tags = 0
            self._parts, self._link_chars = [], 0


def _classify_role(tag: str, attributes: dict[str, str]) -> str:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main") and tag not in HEADING_TAGS:
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
        for name in ("class", "id"):
            if name in attributes:
                words = _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attributes[name]))
                markers |= _BOILERPLATE_WORDS.intersection(map(str.lower, words))
    return "header" if markers == {"header"} else "furniture" if markers else ""


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
