"""Parse an HTML page into a tree of layout containers, each holding text blocks.

Paragraphs, headings and list items are stored as container content rather than as separate nodes,
and inline markup is dropped. This keeps the tree small and consistent across a site's pages.
The parser tolerates unclosed and unmatched tags and has no nesting depth limit.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol"
    " section table td ul".split()
)
BLOCK_TAGS = frozenset(
    "address blockquote body br caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li p"
    " pre summary th tr".split()
)
# Elements whose content is excluded from the extracted text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset("ad ads advert advertisement adverts".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies footer header masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related replies share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
# Prefixes of class names that describe page state, such as `has-sidebar`.
_STATE_CLASS_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in NON_CONTENT_TAGS
}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated hex names, such as `4ad1`, can cause false keyword matches.
_HEX_NAME = re.compile(r"(?<![0-9A-Za-z])[a-f]*+[0-9]++[a-f][0-9a-f]*+(?![A-Za-z])")
_HIDDEN_OR_AD_HINT = re.compile(r"hidden|none|ad", re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]+")
_TWO_WORDS = re.compile(r"[^\W\d][\W\d]++[^\W\d]")


@dataclass
class Container:
    """A layout tree node. `key` is a hash of its path and is stable across a site's pages."""

    key: int
    parent: int
    tag: str
    label: str = ""
    is_furniture: bool = False
    is_main: bool = False
    in_main: bool = False
    has_title: bool = False
    link_chars: int = 0
    children: list[str] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def chars(self) -> int:
        """The length of this container's text, excluding its descendants."""
        return sum(len(text) for _, text in self.blocks)


def signed_hash(text: str) -> int:
    """Return a signed 64-bit hash that fits Spark's LongType."""
    return xxh3_64_intdigest(text.encode()) - 2**63


def hash_block(text: str) -> int:
    """Hash a text block for matching across pages.

    Numbers within a phrase are normalized because dates and counters vary. A number on its own or
    with just a unit, as in a table cell, is treated as content and hashed unchanged.
    """
    return signed_hash(_DIGITS.sub("0", text) if _TWO_WORDS.search(text) else text)


def parse_layout(site: str, html: str) -> list[Container]:
    """Return the page's containers (parents first) and their numbered blocks in document order."""
    parser, pos = _PageParser(site), 0
    while match := _MARKUP.search(html, pos):
        parser.add_text(html[pos : match.start()])
        pos, tag = match.end(), (match[2] or "").lower()
        if match[1]:
            parser.close(tag)
        elif tag in NON_CONTENT_TAGS:
            pos = parser.skip(tag, match[3], html, pos)
        elif tag:
            parser.open(tag, match[3])
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.containers


class _PageParser:
    """Stateful parser that builds the layout tree for a single page."""

    def __init__(self, site: str) -> None:
        self.containers = [Container(signed_hash(site), -1, "")]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._never_closed: set[str] = set()
        self._parts: list[str] = []
        self._blocks = 0
        self._in_link = False
        # Open-tag stack for a hidden or advertising inline element; cleared when the block ends.
        self._muted: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._muted:
            self._parts.append(unescape(raw_text))
            if self._in_link:
                self.containers[self._open[-1]].link_chars += len(
                    " ".join(self._parts[-1].split())
                )

    def end_block(self) -> None:
        self._muted.clear()
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.containers[self._open[-1]].blocks.append((self._blocks, text))
                self._blocks += 1
            self._parts.clear()

    def skip(self, tag: str, attributes: str, html: str, pos: int) -> int:
        """Skip a non-content element and return the offset at which parsing resumes."""
        if (
            tag in self._never_closed
            or tag not in _RAW_TEXT_TAGS
            and attributes.endswith("/")
        ):
            return pos
        if end_tag := _END_TAGS[tag].search(html, pos):
            return end_tag.end()
        self._never_closed.add(tag)
        return len(html) if tag in _RAW_TEXT_TAGS else pos

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag not in CONTAINER_TAGS and tag not in BLOCK_TAGS:
            if (
                tag in self._muted[:1]
                or not self._muted
                and _is_hidden_or_ad(tag, attributes)
            ):
                self._muted.append(tag)
            return
        self.end_block()
        innermost_tag = self.containers[self._open[-1]].tag
        if tag not in _VOID_TAGS and (
            innermost_tag == "p" or innermost_tag == tag and tag in (*BLOCK_TAGS, "td")
        ):
            self.close(innermost_tag)
        keywords, is_hidden = (
            _parse_attribute_hints(attributes)
            if attributes and tag != "body"
            else ([], False)
        )
        parent = self.containers[self._open[-1]]
        parent.has_title |= tag == "h1"
        # Unlike the page header, an article's header holds its title and is not boilerplate.
        roles = {tag, *keywords} - {"header"} if parent.in_main else {tag, *keywords}
        is_boilerplate = (
            is_hidden
            or bool(roles & BOILERPLATE_WORDS)
            or tag in roles & BOILERPLATE_TAGS
        )
        if tag in CONTAINER_TAGS or is_boilerplate and tag not in _VOID_TAGS:
            label = " ".join([tag, *keywords])
            self._siblings[parent.key, label] += 1
            key = signed_hash(
                f"{parent.key} {label} {self._siblings[parent.key, label]}"
            )
            is_main = (
                tag in ("article", "main")
                or "main" in keywords
                and "role" in attributes
            )
            node = Container(key, self._open[-1], tag, label, is_boilerplate, is_main)
            node.in_main = parent.in_main or is_main
            parent.children.append(label)
            self._open.append(len(self.containers))
            self._open_tags[tag] += 1
            self.containers.append(node)

    def close(self, tag: str) -> None:
        if tag in self._muted[:1]:
            self._muted.pop()
        if tag in CONTAINER_TAGS or tag in BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in CONTAINER_TAGS:
            self._in_link = False
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self.containers[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1


def _is_hidden_or_ad(tag: str, attributes: str) -> bool:
    """Check whether an inline element's text is hidden or marked as an advert."""
    if (
        tag in _VOID_TAGS
        or not _HIDDEN_OR_AD_HINT.search(attributes)
        or attributes.endswith("/")
    ):
        return False
    keywords, is_hidden = _parse_attribute_hints(attributes)
    return is_hidden or not ADVERT_WORDS.isdisjoint(keywords)


def _parse_attribute_hints(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    names = _HEX_NAME.sub(
        "",
        " ".join(name for name in names if not name.startswith(_STATE_CLASS_PREFIXES)),
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return sorted({word.lower() for word in _NAME_WORDS.findall(names)}), is_hidden
