"""Parse the visible blocks of web pages into flat lists of DOM nodes."""

import re
from collections import defaultdict
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class NodeFlag(IntEnum):
    """Features derived from a node's tag, role and attribute tokens. Each value is a bit position."""

    TEXT = 0
    PARAGRAPH = 1
    HEADLINE = 2
    SUBHEADING = 3
    LIST = 4
    TABLE = 5
    ARTICLE = 6
    MAIN = 7
    CONTENT_TOKEN = 8
    HEADER = 9
    CHROME = 10
    CHROME_TOKEN = 11
    COMMENT_TOKEN = 12


def _build_flag_masks(words_by_flag: dict[NodeFlag, str]) -> dict[str, int]:
    return {
        word: 1 << flag
        for flag, words in words_by_flag.items()
        for word in words.split()
    }


# Block-level tags, mapped to their flag bitmasks.
BLOCK_TAGS = dict.fromkeys(
    "address body center details div fieldset figure hgroup html section summary".split(),
    0,
)
BLOCK_TAGS |= _build_flag_masks(
    {
        NodeFlag.PARAGRAPH: "blockquote figcaption p pre",
        NodeFlag.HEADLINE: "h1",
        NodeFlag.SUBHEADING: "h2 h3 h4 h5 h6",
        NodeFlag.LIST: "dd dl dt li ol ul",
        NodeFlag.TABLE: "caption table tbody td tfoot th thead tr",
        NodeFlag.ARTICLE: "article",
        NodeFlag.MAIN: "main",
        NodeFlag.HEADER: "header",
        NodeFlag.CHROME: "aside dialog footer form menu nav",
    }
)

# Tokens in class, id, itemprop and role attributes, mapped to their flag bitmasks.
TOKEN_FLAGS = _build_flag_masks(
    {
        NodeFlag.CONTENT_TOKEN: "article body content entry main post prose story text",
        NodeFlag.HEADER: "head header hdr masthead top topbar",
        NodeFlag.CHROME_TOKEN: (
            "ad ads adsbygoogle adv advert advertisement advertising alert aside author banner bottom breadcrumb "
            "breadcrumbs byline complementary consent contentinfo cookie cookies copyright crumbs cta dialog "
            "disclaimer foot footer ftr gdpr legal login menu meta modal nav navbar navigation newsletter notice "
            "overlay pager pagination paywall popular popup promo rail recommended related search share sharing "
            "side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar trending widget"
        ),
        NodeFlag.COMMENT_TOKEN: "cmt comment commentlist comments discussion disqus replies reply respond responses",
    }
)
NAMING_ATTRIBUTES = frozenset(["class", "id", "itemprop", "role"])

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas head iframe noscript object script select style svg template textarea title video".split()
)

# Open blocks that each start tag implicitly closes. Any block-level tag closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# In training pages, this attribute labels an element and its descendants as `keep` or `drop`.
LABEL_ATTRIBUTE = "data-main-text"

# Modifier classes such as `has-sidebar` or `tag-social` describe related content, not the element itself.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BOILERPLATE_TOKEN_MASK = 1 << NodeFlag.CHROME_TOKEN | 1 << NodeFlag.COMMENT_TOKEN
_TEXT_MASK = 1 << NodeFlag.TEXT


class Node(NamedTuple):
    """An element, or a text run within one `block`. A page's nodes are listed in document order, parents first.

    `cues` is a bitmask of `NodeFlag` bits. `look` is a hash shared by elements with the same class attribute, or
    by classless sections with the same parent. It is 0 for all other nodes.
    """

    parent: int
    cues: int
    look: int = 0
    text: str = ""
    link_chars: int = 0
    block: int = 0
    label: bool | None = None


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the state that its descendants inherit."""

    tag: str
    node: int
    block_level: int
    in_link: bool
    unseen: bool
    label: bool | None


def parse_page_into(html: str, nodes: list[Node]) -> None:
    """Append a root node (parent -1) and the page's nodes to `nodes`. Any string is accepted as HTML."""
    parser = _TreeBuilder(nodes)
    # Sanitize marked sections and character references with thousands of digits, which would make the parser raise.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD", html.replace("<![", "<! [")))
    # A trailing space flushes buffered text. An unterminated tag or comment is ignored, as in a browser.
    parser.feed(" ")
    parser.end_run()


class _TreeBuilder(HTMLParser):
    """Parser that tolerates missing and unmatched end tags. Inline elements become nodes only if flagged as boilerplate."""

    def __init__(self, nodes: list[Node]) -> None:
        super().__init__()
        self.nodes = nodes
        self.stack = [_OpenElement("", len(nodes), 0, False, False, None)]
        self.levels: dict[str, list[int]] = defaultdict(list)
        self.run: list[str] = []
        self.link_chars = self.block = 0
        nodes.append(Node(-1, 0))

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused here and takes a tenth of the parsing time."""
        return end

    def handle_data(self, data: str) -> None:
        current = self.stack[-1]
        if not current.unseen:
            self.run.append(data)
            if current.in_link:
                self.link_chars += len(data.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        flags, is_hidden, label = (
            _parse_attributes(attrs) if attrs else (0, False, None)
        )
        is_block = tag in BLOCK_TAGS
        if is_block:
            if self.levels["head"]:
                self._close(self.levels["head"][0])
            tags_to_close = IMPLIED_END_TAGS.get(tag, ("p",))
            while self.stack[self.stack[-1].block_level].tag in tags_to_close:
                self._close(self.stack[-1].block_level)
        _, node_index, block_level, in_link, is_skipped, parent_label = self.stack[-1]
        is_skipped = is_skipped or is_hidden or tag in NON_CONTENT_TAGS
        if not is_skipped and (
            is_block
            or (
                flags & _BOILERPLATE_TOKEN_MASK
                and not self.levels["pre"]
                and not self.levels["code"]
            )
        ):
            self.end_run(is_block)
            class_hash = hash(
                dict(attrs).get("class") or (tag == "section" and node_index)
            )
            self.nodes.append(
                Node(node_index, flags | BLOCK_TAGS.get(tag, 0), class_hash)
            )
            node_index = len(self.nodes) - 1
        if is_block or tag in NON_CONTENT_TAGS:
            block_level = len(self.stack)
        self.levels[tag].append(len(self.stack))
        in_link = in_link or (tag == "a" and any(name == "href" for name, _ in attrs))
        self.stack.append(
            _OpenElement(
                tag,
                node_index,
                block_level,
                in_link,
                is_skipped,
                parent_label if label is None else label,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        levels = self.levels.get(tag)
        if levels and (
            levels[-1] >= self.stack[-1].block_level
            or tag in BLOCK_TAGS
            or tag in NON_CONTENT_TAGS
        ):
            self._close(levels[-1])
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def _close(self, level: int) -> None:
        """Close the element at this stack level and all of its open descendants."""
        current = self.stack[-1]
        if current.node != self.stack[level - 1].node:
            self.end_run(current.block_level >= level)
        while len(self.stack) > level:
            self.levels[self.stack.pop().tag].pop()

    def end_run(self, ends_block: bool = True) -> None:
        """Flush the buffered text into a text node. Whitespace-only text creates no node and just ends the block."""
        if self.run:
            text, current = "".join(self.run), self.stack[-1]
            if text.isspace():
                ends_block = True
            else:
                self.nodes.append(
                    Node(
                        current.node,
                        _TEXT_MASK,
                        0,
                        text,
                        self.link_chars,
                        self.block,
                        current.label,
                    )
                )
            self.run, self.link_chars = [], 0
        self.block += ends_block


def _parse_attributes(
    attrs: list[tuple[str, str | None]],
) -> tuple[int, bool, bool | None]:
    """Return an element's flag bitmask, whether it is hidden, and its training label."""
    flags, is_hidden, label = 0, False, None
    for name, value in attrs:
        if name in NAMING_ATTRIBUTES:
            for token in _TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", value or "")):
                flags |= TOKEN_FLAGS.get(token.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
        elif name == LABEL_ATTRIBUTE:
            label = value == "keep"
    return flags, is_hidden, label
