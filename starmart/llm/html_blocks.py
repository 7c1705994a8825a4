"""Parse an HTML page into leaf blocks: the text between block-level tags, with features of its tag path.

Blocks that share their nearest container form a group, such as the paragraphs of an article or the author and body
of a comment. Groups capture page structure even without semantic tags or class names.
"""

import re
from bisect import bisect_left
from html import unescape
from typing import NamedTuple

# HTML elements grouped by parsing and layout behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "title noscript template svg canvas iframe object video audio".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_BLOCK_TAGS = frozenset(
    """html head body main article section nav header footer aside form fieldset legend menu dialog div center p pre
    blockquote address figure figcaption details summary hgroup ul ol li dl dt dd table caption thead tbody tfoot tr
    td th button select textarea label br hr""".split()
).union(_HEADING_TAGS)
_CONTAINER_TAGS = frozenset(
    "main article section nav footer aside form div center td".split()
)
BOILERPLATE_TAGS = tuple(
    "nav header footer aside form menu dialog button select textarea label".split()
)

# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened in between).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords in a class, id or role attribute that indicate main content or boilerplate.
CONTENT_NAMES = ("article", "content", "entry", "main", "post", "story")
BOILERPLATE_NAMES = tuple(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog footer header login masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply search share sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_MODIFIERS = frozenset(("has", "no", "with", "without", "tag", "category"))

# Tag-path features: tags on the path, hints from their attributes, and position relative to other blocks.
PATH_FEATURES = (
    *BOILERPLATE_TAGS,
    *"main article section div p pre blockquote figure li table h1 subheading".split(),
    *"named_content named_furniture hidden changes_group beside_headline below_headline".split(),
)
FEATURE_BITS = {name: 1 << i for i, name in enumerate(PATH_FEATURES)}
BOILERPLATE_MASK = sum(
    FEATURE_BITS[name] for name in (*BOILERPLATE_TAGS, "named_furniture", "hidden")
)

_TAG_BITS = FEATURE_BITS | dict.fromkeys(_HEADING_TAGS[1:], FEATURE_BITS["subheading"])
_BLOCK_BOUNDARY_MASK = FEATURE_BITS["named_furniture"] | FEATURE_BITS["hidden"]

# Some sites wrap the whole page in a form, or name the wrapper after its sidebar. These tags clear the inherited bits.
_BITS_CLEARED_BY_TAG = {
    "main": FEATURE_BITS["form"] | FEATURE_BITS["named_furniture"],
    "article": FEATURE_BITS["form"],
}

# Matches a comment, a script or style with its content, a tag, or a declaration, even if truncated at end of input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#([0-9]{16,})")


class Block(NamedTuple):
    """A block's whitespace-normalized text, its tag path as a `FEATURE_BITS` mask, and its link density by character.

    `group_weight` is its group's text length, excluding links and marked boilerplate, relative to the largest group's.
    """

    text: str
    path: int
    link_share: float
    group_weight: float = 0.0


class _BlockGroup(NamedTuple):
    """The indices of a container's direct blocks (`members`) and of all its descendant blocks (`span`)."""

    members: list[int]
    span: range


def _parse_attribute_bits(raw_attributes: str) -> int:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    bits = 0
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        name_words = {word.lower() for word in _NAME_WORD.findall(name)}
        if name_words & _MODIFIERS:
            continue
        if not name_words.isdisjoint(BOILERPLATE_NAMES):
            bits |= FEATURE_BITS["named_furniture"]
        elif not name_words.isdisjoint(CONTENT_NAMES):
            bits |= FEATURE_BITS["named_content"]
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    return bits | FEATURE_BITS["hidden"] if is_hidden else bits


class _BlockParser:
    """Builds blocks in constant time per tag, regardless of nesting depth or missing end tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.groups: list[_BlockGroup] = []
        self._ungrouped: list[int] = []
        self._open: list[tuple[str, int, int]] = [("", 0, 0)]
        self._depths: dict[str, list[int]] = {}
        self._invisible = 0
        self._parts: list[str] = []
        self._linked = 0

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag, path, first_block = self._open[-1]
            if tag in _BLOCK_TAGS or (path ^ self._open[-2][1]) & _BLOCK_BOUNDARY_MASK:
                self.end_block()
            if tag in _CONTAINER_TAGS and len(self.blocks) - first_block > 1:
                self._end_group(first_block)
            self._open.pop()
            self._depths[tag].pop()
            self._invisible -= tag in _INVISIBLE_TAGS

    def _end_group(self, first_block: int) -> None:
        start = bisect_left(self._ungrouped, first_block)
        if members := self._ungrouped[start:]:
            self.groups.append(
                _BlockGroup(members, range(first_block, len(self.blocks)))
            )
            del self._ungrouped[start:]

    def end_page(self) -> None:
        """Close all open elements and flush the final block and group."""
        self._close_from(1)
        self.end_block()
        self._end_group(0)

    def end_block(self) -> None:
        """Flush the buffered text as a block, unless it is blank."""
        raw_text = "".join(self._parts)
        if text := " ".join(raw_text.split()):
            self._ungrouped.append(len(self.blocks))
            self.blocks.append(
                Block(text, self._open[-1][1], min(1.0, self._linked / len(text)))
            )
        self._parts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        """Open an element, first closing any elements whose end tags it implies."""
        attribute_bits = (
            _parse_attribute_bits(attributes)
            if attributes and tag not in ("html", "body")
            else 0
        )
        if not self._invisible:
            if tag in _BLOCK_TAGS or (
                attribute_bits & ~self._open[-1][1] & _BLOCK_BOUNDARY_MASK
                and tag not in _VOID_TAGS
            ):
                self.end_block()
            if tag in _BLOCK_TAGS and tag != "br":
                self._close_from(self._innermost(("p",)))
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if tags_to_close and self._innermost(tags_to_close) > self._innermost(
                scope_tags
            ):
                self._close_from(self._innermost(tags_to_close))
        if tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._depths.setdefault(tag, []).append(len(self._open))
            path = (
                self._open[-1][1] & ~_BITS_CLEARED_BY_TAG.get(tag, 0)
                | _TAG_BITS.get(tag, 0)
                | attribute_bits
            )
            self._open.append((tag, path, len(self.blocks)))
            self._invisible += tag in _INVISIBLE_TAGS

    def close(self, tag: str) -> None:
        """Close the innermost matching open element and its descendants."""
        if tag not in ("html", "body"):
            self._close_from(
                self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
            )

    def add_text(self, raw_text: str) -> None:
        """Buffer the text between two tags, decoding its character references."""
        if raw_text and not self._invisible:
            # Python rejects integers with thousands of digits; eight digits already exceed the largest code point.
            text = unescape(
                _OVERLONG_CHAR_REF.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
                )
            )
            self._parts.append(text)
            self._linked += len(text.strip()) if self._depths.get("a") else 0


def _add_group_features(blocks: list[Block], groups: list[_BlockGroup]) -> list[Block]:
    """Add group-level features to each block. The headline is the `h1` in the highest-weight group that has one."""
    content_lengths = [
        0 if block.path & BOILERPLATE_MASK else len(block.text) * (1 - block.link_share)
        for block in blocks
    ]
    weights = [sum(content_lengths[i] for i in group.members) for group in groups]
    block_to_group = {
        i: group_id for group_id, group in enumerate(groups) for i in group.members
    }
    h1_groups = (
        block_to_group[i]
        for i, block in enumerate(blocks)
        if block.path & FEATURE_BITS["h1"]
    )
    headline_group = max(h1_groups, key=weights.__getitem__, default=None)
    headline_span = () if headline_group is None else groups[headline_group].span
    max_weight = max([1, *weights])
    enriched_blocks = []
    for i, block in enumerate(blocks):
        group_id = block_to_group[i]
        path = block.path | FEATURE_BITS["changes_group"] * (
            group_id != block_to_group.get(i - 1)
        )
        path |= FEATURE_BITS["beside_headline"] * (
            group_id == headline_group
        ) | FEATURE_BITS["below_headline"] * (i in headline_span)
        enriched_blocks.append(
            Block(block.text, path, block.link_share, weights[group_id] / max_weight)
        )
    return enriched_blocks


def leaf_blocks(html: str) -> list[Block]:
    """Parse a page into blocks in document order, skipping scripts, styles and comments.

    The standard library's parser is not used: in many Python releases it raises or takes quadratic time on malformed
    HTML, and one such page would stop the whole job.
    """
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_page()
    return _add_group_features(parser.blocks, parser.groups)
