"""Tokenize HTML, including malformed markup, into tags and text nodes labelled with their page zone."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Page zones: elements marked as main content, boilerplate (menus, ads, etc.), and everything else.
MAIN = "main"
FURNITURE = "furniture"
ELSEWHERE = "elsewhere"

# Token kinds other than ``<name>`` and ``</name>``.
WORDS = "words"
LINK_WORDS = "link words"
FURNITURE_TAG = "<furniture>"
UNKNOWN_TAG = "<unknown>"

# HTML elements grouped by category.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
INLINE_ELEMENTS = frozenset(
    "a abbr b br cite code em font i img mark q s small span strong sub sup time u".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_ELEMENTS = "iframe noscript script style template textarea title".split()
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_ENDED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Keywords in an id, class or role attribute that usually indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)

# An unterminated comment or tag matches to the end of the page, so the input is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)"""
)
_MAIN_ROLE_PATTERN = re.compile(
    r"""\b(?:role\s*=\s*["']?main|itemprop\s*=\s*["']?articlebody)\b"""
)
_HIDDEN_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _HIDDEN_ELEMENTS
}


class Token(NamedTuple):
    """A tag, or a text node of `size` words. A tag's `text` is its replacement text; None marks a block boundary."""

    kind: str
    zone: str
    size: int
    text: str | None


def tokenize(page: str) -> list[Token]:
    """Tokenize a page and decode its entities, skipping comments, scripts, styles and the title.

    A boilerplate element counts as one tag regardless of its nested markup, so it can't split an article in two.
    """
    tokens, open_elements = [], _OpenElements()
    for text, closing, name, attributes in _scan(page):
        zone = open_elements.zone
        if text:
            text = unescape(text)
            tokens.append(
                Token(
                    LINK_WORDS if open_elements.has("a") else WORDS,
                    zone,
                    len(text.split()),
                    text,
                )
            )
        if not name:
            continue
        if closing:
            open_elements.close(name)
            outer_zone, inner_zone = open_elements.zone, zone
        else:
            outer_zone, inner_zone = open_elements.open(name, attributes)
        replacement = None if name in BLOCK_ELEMENTS else " " if name == "br" else ""
        if inner_zone != FURNITURE:
            is_known_tag = name in BLOCK_ELEMENTS or name in INLINE_ELEMENTS
            tokens.append(
                Token(
                    f"<{closing}{name}>" if is_known_tag else UNKNOWN_TAG,
                    outer_zone,
                    1,
                    replacement,
                )
            )
        elif outer_zone != FURNITURE:
            tokens.append(
                Token(FURNITURE_TAG, outer_zone, 0 if closing else 1, replacement)
            )
    return tokens


def _scan(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (text, closing slash, tag name, attributes) for each text segment and the tag that follows it."""
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        closing, name, attributes = (part.lower() for part in match.groups(""))
        if name in _HIDDEN_END_TAG_PATTERNS:
            if not closing and not attributes.endswith("/"):
                position = _HIDDEN_END_TAG_PATTERNS[name].search(page, position).end()
            name = ""
        yield text, closing, name, attributes
    yield page[position:], "", "", ""


class _OpenElements:
    """Stack of open elements, each paired with the zone of its content."""

    def __init__(self) -> None:
        self._stack = [("", ELSEWHERE)]
        self._counts: Counter[str] = Counter()

    @property
    def zone(self) -> str:
        return self._stack[-1][1]

    def has(self, name: str) -> bool:
        return self._counts.get(name, 0) > 0

    def open(self, name: str, attributes: str) -> tuple[str, str]:
        """Open an element, popping any elements it implicitly closes. Return its outer and inner zones."""
        if name in BLOCK_ELEMENTS:
            self.close("p")
        if name == "a" or (name in _ENDED_BY_SIBLING and self._stack[-1][0] == name):
            self.close(name)
        outer_zone = self.zone
        if (
            name not in _VOID_ELEMENTS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._stack.append((name, _classify_zone(name, attributes, outer_zone)))
            self._counts[name] += 1
        return outer_zone, self.zone

    def close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its descendants."""
        closed = None if self.has(name) else name
        while closed != name:
            closed, _ = self._stack.pop()
            self._counts[closed] -= 1


def _classify_zone(name: str, attributes: str, outer_zone: str) -> str:
    if name == "main" or (attributes and _MAIN_ROLE_PATTERN.search(attributes)):
        return MAIN
    if (
        outer_zone == FURNITURE
        or name in ("html", "body")
        or (name == "header" and outer_zone == MAIN)
    ):
        return outer_zone
    if name in _BOILERPLATE_ELEMENTS or (
        attributes and _has_boilerplate_name(attributes)
    ):
        return FURNITURE
    return MAIN if name == "article" else outer_zone


def _has_boilerplate_name(attributes: str) -> bool:
    names = (
        name
        for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        for name in value.strip("\"'").split()
    )
    # Skip modifier and taxonomy names such as ``has-sidebar`` or ``tag-social``: they don't identify the element.
    candidates = (
        name
        for name in names
        if not name.startswith(("has-", "no-", "with-", "tag-", "category-"))
    )
    return any(
        not _BOILERPLATE_NAMES.isdisjoint(re.split(r"[^a-z]+", name))
        for name in candidates
    )
