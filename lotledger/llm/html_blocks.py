"""Parse HTML into leaf text blocks: runs of text between block-level tags, each with its ancestor path."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Number of hash buckets for tag names and attribute tokens.
PATH_BUCKETS = 2**16

# Elements that do not interrupt a line of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each element to the start tags that implicitly close it when they appear directly inside it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr"}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as `has-sidebar` or `category-news` describe an element's state or category, not its role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|type|with)[-_]\S*")
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TextBlock(NamedTuple):
    """A leaf text block. `path` holds the hashed tags and attribute tokens of its ancestors, plus a leaf-tag feature."""

    text: str
    path: frozenset[int]
    link_share: float
    # Number of elements closed and opened since the previous block.
    left: int
    entered: int


class _Element(NamedTuple):
    tag: str
    path: frozenset[int]
    is_unseen: bool


def _hash_token(token: str) -> int:
    return zlib.crc32(token.encode()) % PATH_BUCKETS


def _extract_attribute_tokens(attributes: dict[str, str]) -> list[str]:
    names = " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
    return [f".{word.lower()}" for word in _NAME_WORD.findall(_MODIFIER.sub("", names))]


class _BlockParser(HTMLParser):
    """A lenient parser that, like a browser, tolerates missing or unmatched end tags and unclosed inline elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[TextBlock] = []
        self._open = [_Element("", frozenset(), False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._last_depth = self._lowest_depth = 1

    def end_block(self) -> None:
        raw_text = "".join(self._parts)
        if text := " ".join(raw_text.split()):
            leaf, depth = self._open[-1], len(self._open)
            path = leaf.path | {_hash_token(f">{leaf.tag}")}
            depth_changes = (
                self._last_depth - self._lowest_depth,
                depth - self._lowest_depth,
            )
            self.blocks.append(
                TextBlock(text, path, self._link_chars / len(raw_text), *depth_changes)
            )
            self._last_depth = self._lowest_depth = depth
        self._parts, self._link_chars = [], 0

    def _leave(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._lowest_depth = min(self._lowest_depth, len(self._open))
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        has_hidden_attr = "hidden" in attributes or (
            "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"]) is not None
        )
        is_block = (
            tag not in INLINE_TAGS and tag not in HIDDEN_TAGS and tag not in VOID_TAGS
        )
        if is_block or tag == "hr":
            if not self._open[-1].is_unseen:
                self.end_block()
            while (parent := self._open[-1].tag) in (
                "p",
                "head",
            ) or tag in _IMPLICITLY_CLOSED_BY.get(parent, ()):
                self._leave()
        parent = self._open[-1]
        is_hidden = parent.is_unseen or has_hidden_attr or tag in HIDDEN_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a" and not is_hidden:
            self._in_link = True
        elif tag not in VOID_TAGS and (is_block or is_hidden):
            tokens = (
                _extract_attribute_tokens(attributes)
                if attributes and tag not in ("html", "body")
                else ()
            )
            path = parent.path.union(map(_hash_token, (tag, *tokens)))
            self._open.append(_Element(tag, path, is_hidden))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._open[-1].is_unseen:
                if self._leave() == tag:
                    return
            self.end_block()
            self._in_link = False
            while self._leave() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            self._link_chars += self._in_link * len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would abort parsing the page."""
        return self.parse_bogus_comment(i, report)


def extract_blocks(html: str) -> list[TextBlock]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks
