"""Tokenize HTML, including malformed markup, into block elements and their text blocks.

Tokens are identified by path, so the same markup or text at a different path is a different
token, while the items of a list are repeated occurrences of one token. Parsing takes linear time.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

ROOT = 0

# HTML tag categories: block-level, void (no content) and non-rendered (no visible text).
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "template",
    "textarea",
    "title",
)

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header menu nav select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright footer header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe topbar widget""".split()
)

# Elements that each start tag implicitly closes, innermost first. Any block tag also closes <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        ({"|".join(NON_RENDERED_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)
        | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | !(?=--).*?(?:-->|\Z)
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z\d]+|[A-Z]+(?![a-z])")
# Names such as has-sidebar or tag-social are modifiers and do not identify the element's role.
_QUALIFIER = re.compile(r"(?:^|[-_])(?:category|has|no|show|tag|with|without)[-_].*")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+\b")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """All elements at one path; ``prose`` and ``linked`` count characters of their direct text."""

    tag: str
    parent: int
    is_furniture: bool
    in_article: bool
    prose: int = 0
    linked: int = 0


class Block(NamedTuple):
    """A run of text between block tags or line breaks; ``prose`` counts non-link characters."""

    token: int
    parent: int
    text: str
    prose: int


@dataclass(slots=True)
class Page:
    """A page's elements (parents first), blocks (page order) and token counts (first-seen order)."""

    elements: dict[int, Element]
    blocks: list[Block] = field(default_factory=list)
    counts: dict[int, int] = field(default_factory=dict)


class _OpenElement(NamedTuple):
    tag: str
    element: int
    in_link: bool
    is_muted: bool


def parse_page(html: str | None) -> Page:
    """Parse HTML into tokens, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    parts = _MARKUP.split(html or "")
    parser.text(parts[0])
    for name, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        if name and name[0] == "/":
            parser.end(name[1:].lower())
        elif name:
            parser.start(name.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self.page = Page({ROOT: Element("body", ROOT, False, False)}, counts={ROOT: 1})
        self._open = [_OpenElement("body", ROOT, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked = 0

    def text(self, text: str) -> None:
        if not self._open[-1].is_muted:
            self._texts.append(text := unescape(text))
            if self._open[-1].in_link:
                self._linked += len(text.strip()) + 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            _, element, in_link, skip_text = self._open[-1]
            skip_text = skip_text or _classify_element(tag, attributes, True)[1]
            self._push(
                _OpenElement(
                    tag, element, in_link or "href" in attributes.lower(), skip_text
                )
            )

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if depths := self._depths.get(tag):
            if (
                tag in BLOCK_TAGS
                or self._open[depths[-1]].element == self._open[-1].element
            ):
                self._close_from(depths[-1])

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            parent = self._open[-1].element
            prose_chars = max(0, len(text) - self._linked)
            self.page.blocks.append(
                Block(self._count(f" {text}", parent), parent, text, prose_chars)
            )
            self.page.elements[parent].prose += prose_chars
            self.page.elements[parent].linked += len(text) - prose_chars
        self._texts, self._linked = [], 0

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        elements = self.page.elements
        for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if elements[self._open[-1].element].tag == end_tag:
                self._close_from(self._depths[end_tag][-1])
        _, parent, in_link, skip_text = self._open[-1]
        in_article = tag in ("article", "main") or elements[parent].in_article
        name, is_boilerplate = _classify_element(tag, attributes, in_article)
        token = self._count(f"{tag} {name} {is_boilerplate}", parent)
        if token not in elements:
            elements[token] = Element(tag, parent, is_boilerplate, in_article)
        self._push(_OpenElement(tag, token, in_link, skip_text))

    def _count(self, label: str, parent: int) -> int:
        token = xxh3_64_intdigest(label.encode(errors="replace"), parent) >> 1
        self.page.counts[token] = self.page.counts.get(token, 0) + 1
        return token

    def _push(self, open_element: _OpenElement) -> None:
        self._depths[open_element.tag].append(len(self._open))
        self._open.append(open_element)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return a name distinguishing the element from its siblings, and whether it is boilerplate."""
    # A header inside an article contains the headline, so it is not boilerplate.
    allowlist = {"header"} if in_article else set()
    is_boilerplate = tag in BOILERPLATE_TAGS and tag not in allowlist
    if not attributes:
        return "", is_boilerplate
    parsed_attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        parsed_attrs.get(name, "") for name in ("class", "id", "role")
    ).split()
    base_names = " ".join(_QUALIFIER.sub("", name) for name in names)
    words = {word.lower() for word in _NAME_WORD.findall(base_names)} - allowlist
    is_hidden = "hidden" in parsed_attrs or bool(
        _INVISIBLE.search(parsed_attrs.get("style", ""))
    )
    name = _SERIAL_NUMBER.sub("", names[0]) if names else ""
    return name, is_boilerplate or is_hidden or not BOILERPLATE_WORDS.isdisjoint(words)
