"""Parse an HTML page into block elements and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Container tags define page layout; paragraph tags only split the enclosing element's text.
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header main "
    "menu nav ol section table td ul".split()
)
PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr".split()
)
# End-tag patterns for elements that never contain readable text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "button iframe noscript script select style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = dict(
    li="li", dd="dd dt", dt="dd dt", td="td th", th="td th", tr="td th tr"
)
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer form masthead menu "
    "modal nav navbar navigation newsletter notice popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Neutral words ignored when matching boilerplate: "cookie-bar" matches but "related-work" does not.
_QUALIFIERS = frozenset(
    "area articles bar block body bottom box buttons container inline item left links list main "
    "page posts primary reader right section signup site slot stories top user wrap wrapper".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?
    |<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(slots=True)
class Node:
    """An HTML element. ``path`` hashes its DOM path and ``style`` hashes its sequence of children.

    ``kind`` is the tag plus its class, id and role names. ``children`` counts child nodes by kind.
    """

    path: int
    parent: int
    tag: str
    kind: str = ""
    is_furniture: bool = False
    style: int = 0
    children: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A line of text with its node index and link density (the fraction of text inside links)."""

    node: int
    text: str
    linked: float


class PageTree:
    """A parsed page, with ``nodes`` in pre-order and text ``blocks`` in document order.

    Containers, headlines and paragraphs that are hidden or have a class, id or role become nodes.
    Other text blocks belong to the enclosing node.
    """

    def __init__(self, source: str):
        self.nodes = [Node(0, 0, "")]
        self.blocks: list[Block] = []
        self._open = [("", 0)]
        self._depths = Counter()
        self._in_link = False
        self._pieces, self._linked = [], 0
        for text, closing, tag, attributes in _tokenize_html(source):
            if text:
                self._pieces.append(text := _unescape_html(text))
                self._linked += len(text) * (self._in_link and not self._depths["h1"])
            if tag in _CONTAINER_TAGS or tag in PARAGRAPH_TAGS:
                self._end_block()
                self._close(tag) if closing else self._start(tag, attributes)
            elif tag in ("br", "hr", None):
                self._end_block()
            elif tag == "a":
                self._in_link = not closing and "href" in attributes.lower()

    def _end_block(self) -> None:
        if self._pieces:
            raw_text = "".join(self._pieces)
            if text := " ".join(raw_text.split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, self._linked / len(raw_text))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
            self._close(self._open[-1][0])
        names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        index = self._open[-1][1]
        parent = self.nodes[index]
        kind = " ".join([tag, *names])
        parent.style = _hash_text(kind, parent.style)
        if tag in _CONTAINER_TAGS or tag == "h1" or names or is_hidden:
            ordinal = parent.children[kind] = parent.children.get(kind, 0) + 1
            in_article = bool(self._depths["article"] or self._depths["main"])
            path = _hash_text(
                f"{kind} {ordinal * (tag in _CONTAINER_TAGS)}", parent.path
            )
            self.nodes.append(
                Node(
                    path,
                    index,
                    tag,
                    kind,
                    is_hidden or _is_boilerplate(kind, in_article),
                )
            )
            index = len(self.nodes) - 1
        self._open.append((tag, index))
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        self._in_link, depth = False, self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._depths[self._open.pop()[0]] -= 1


def _tokenize_html(source: str) -> Iterator[tuple]:
    """Yield ``(preceding_text, closing, tag, attributes)`` for each tag.

    ``tag`` is an empty string for comments and None at the end of the input.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(source, pos):
        closing, tag, attributes = match.groups("")
        yield source[pos : match.start()], closing, (tag := tag.lower()), attributes
        pos = match.end()
        if (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not closing
            and not attributes.endswith("/")
        ):
            pos = _SKIPPED_TAG_END_PATTERNS[tag].search(source, pos).end()
    yield source[pos:], "", None, ""


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight digits.

    Eight digits is already out of range, and thousands of digits would raise an exception.
    """
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role names without digits, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    raw_names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [
        "-".join(re.findall("[a-z]+", name)) for name in raw_names.split()
    ], is_hidden


def _is_boilerplate(kind: str, in_article: bool) -> bool:
    """Return whether the tag or any complete class, id or role name indicates boilerplate."""
    for name in kind.split():
        words = set(name.split("-")) - _QUALIFIERS
        if (
            words
            and (words if in_article else words - {"header"}) <= _BOILERPLATE_NAMES
        ):
            return True
    return False


def _hash_text(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1
