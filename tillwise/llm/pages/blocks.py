"""Parse an HTML page into leaf blocks: text segments that contain no block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: inline elements, void elements, and elements whose content is never rendered as body text.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Roles inferred from an element's tag or the words in its class, id and ARIA role. ROLE_WORDS is in priority order.
TAG_ROLES = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "form": "form",
    "label": "form",
    "dialog": "notice",
    "article": "content",
    "main": "content",
}
ROLE_WORDS = {
    "comment": "comment comments commentlist reply replies respond responses discussion",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion",
    "notice": "notice cookie cookies consent gdpr alert alertdialog dialog popup modal banner disclaimer",
    "form": "form search login signup subscribe newsletter",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar share social tags",
    "sidebar": "sidebar side aside rail widget related recommended trending complementary",
    "footer": "footer foot copyright legal contentinfo",
    "header": "header masthead topbar",
    "content": "article articlebody main content post entry story",
}
WORD_TO_ROLE = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as `has-sidebar` or `tag-social` describe an element's state or topic, not its role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S+")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{100,});?")


@dataclass(eq=False)
class Element:
    """A block-level element spanning the block indices from `first` (inclusive) to `end` (exclusive).

    `words` holds its class and id tokens. `role_source` is where its role was inferred from: `tag`, `class` or `id`.
    """

    tag: str
    words: tuple[str, ...] = ()
    role: str | None = None
    role_source: str | None = None
    parent: "Element | None" = None
    first: int = 0
    end: int = 0


@dataclass
class Block:
    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    title: str
    blocks: list[Block]
    elements: list[Element]


def _build_element(tag: str, attributes: list[tuple[str, str | None]]) -> Element:
    words = []
    role_sources = {TAG_ROLES.get(tag): "tag"}
    for name, value in attributes:
        if (
            name == "hidden"
            or name == "style"
            and HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            return Element(tag, (), "hidden", "tag")
        if value and name in ("class", "id", "role", "itemprop"):
            for word in map(
                str.lower,
                NAME_WORD_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", value)),
            ):
                words.append(word)
                role_sources.setdefault(
                    WORD_TO_ROLE.get(word), "id" if name == "id" else "class"
                )
    role = (
        next((role for role in ROLE_WORDS if role in role_sources), None)
        if words
        else TAG_ROLES.get(tag)
    )
    return Element(tag, tuple(words), role, role and role_sources[role])


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("page")]
        self.page = Page("", [], self.open.copy())
        self.open_tags = Counter()
        self.parts = []
        self.link_chars = 0
        self.in_link = False
        self.unshown = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "a":
            self.in_link = any(name == "href" for name, _ in attributes)
        elif tag in VOID_TAGS:
            self.handle_data("" if tag in INLINE_TAGS else " ")
        elif tag in HIDDEN_TAGS:
            self._push(Element(tag))
        else:
            element = _build_element(tag, [] if tag in ("html", "body") else attributes)
            if tag not in INLINE_TAGS:
                while not self.unshown and (
                    self.open[-1].tag == "p"
                    or self.open[-1].tag in IMPLIED_END_TAGS.get(tag, ())
                ):
                    self._pop()
            if (
                tag not in INLINE_TAGS
                or element.role in ("hidden", "advert")
                or self.open_tags[tag]
            ):
                self._push(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self.unshown:
            self.parts.append(data)
            self.link_chars += self.in_link and len(data.strip())
        elif self.open[-1].tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard library parser can fail on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self.open:
            self._pop()

    def _push(self, element: Element) -> None:
        self.unshown += element.tag in HIDDEN_TAGS
        self._end_block()
        element.parent, element.first = self.open[-1], len(self.page.blocks)
        self.open.append(element)
        self.page.elements.append(element)
        self.open_tags[element.tag] += 1

    def _pop(self) -> str:
        self._end_block()
        element = self.open.pop()
        element.end = len(self.page.blocks)
        self.open_tags[element.tag] -= 1
        self.unshown -= element.tag in HIDDEN_TAGS
        self.in_link &= element.role is None and element.tag != "li"
        return element.tag

    def _end_block(self) -> None:
        if self.parts and not self.unshown:
            if text := " ".join("".join(self.parts).split()):
                self.page.blocks.append(
                    Block(text, min(self.link_chars, len(text)), self.open[-1])
                )
            self.parts, self.link_chars = [], 0


def _truncate_charref(reference: re.Match) -> str:
    """Truncate a numeric reference so Python can parse it. Eight significant digits already exceed the Unicode range."""
    return f"&#0{reference[1].lstrip('0')[:8]};"


def read_page(html: str | None) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace to single spaces."""
    parser = _BlockParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub(_truncate_charref, html or ""))
    parser.close()
    return parser.page
