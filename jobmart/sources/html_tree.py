"""Browser-style HTML parser that builds a tree with no limit on nesting depth.

Handles void elements, raw text, omitted, stray and misnested end tags, and truncated pages. Scripts, styles, templates
and comments are dropped. Head elements are placed in the body, and misplaced table content stays inside its table.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from html import unescape
from html.entities import html5

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre search section summary table ul xmp".split()
)
TABLE_TAGS = frozenset("table caption tbody thead tfoot tr td th".split())
_CELL_TAGS = frozenset("caption td th".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_SKIPPED_TAGS = frozenset("script style template".split())
_ESCAPABLE_TEXT_TAGS = frozenset("title textarea".split())
_RAW_TEXT_TAGS = (
    _SKIPPED_TAGS
    | _ESCAPABLE_TEXT_TAGS
    | frozenset("xmp iframe noembed noframes".split())
)
_IMPLIED_TAGS = frozenset("html head body".split())
_SPECIAL_TAGS = BLOCK_TAGS | TABLE_TAGS

# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_TAG_CACHE_SIZE = 10_000

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?: (/?[a-zA-Z] {_ATTRIBUTES}) >                  # a tag
            | /?[a-zA-Z] .*                                 # a tag that is cut off
            | !--(?:-?>|.*?(?:--!?>|\Z)) | [/!?][^>]*+>? )  # a comment or declaration""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_TAG_NAME = re.compile(r"(/?)([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|\w++(?!=);?)", re.ASCII)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{9,})")


class Node:
    """An HTML element whose ``children`` are nodes or text strings."""

    __slots__ = ("tag", "attributes", "children", "is_open")

    def __init__(self, tag: str, attributes: Mapping[str, str]) -> None:
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.is_open = True


class TagCache(dict):
    """Cache from tag source to its name and attributes (None for end tags), since most tags repeat within pages."""

    def __missing__(self, source: str) -> tuple[str, dict[str, str] | None]:
        if len(self) >= _TAG_CACHE_SIZE:
            self.clear()
        name_match = _TAG_NAME.match(source)
        attributes = {}
        for key, *value_groups in _ATTRIBUTE.findall(source, name_match.end()):
            attributes.setdefault(
                key.lower(), _decode_attribute_value("".join(value_groups))
            )
        self[source] = parsed = name_match[2].lower(), (
            None if name_match[1] else attributes
        )
        return parsed


def parse_html(html: str, tag_cache: TagCache) -> Node:
    """Parse a page and return the root ``html`` element, whose only child is ``body``."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        start, stop = markup.span()
        if start > position:
            text = html[position:start]
            builder.add_text(_decode_entities(text) if "&" in text else text)
        source, position = markup[1], stop
        tag, attributes = tag_cache[source] if source else ("html", None)
        if tag in _IMPLIED_TAGS:
            continue
        if attributes is None:
            builder.end_tag(tag)
            continue
        is_foreign = tag == "svg" or builder.open_counts["svg"] > 0
        is_empty = tag in _VOID_TAGS or (is_foreign and source[-1] == "/")
        if (
            tag not in _RAW_TEXT_TAGS
            or is_empty
            or (is_foreign and tag not in _SKIPPED_TAGS)
        ):
            builder.start_tag(tag, attributes, is_empty)
            continue
        end_match = _END_OF_RAW_TEXT[tag].search(html, position)
        content = html[position : end_match.start()]
        position = end_match.end()
        if tag not in _SKIPPED_TAGS:
            node = builder.start_tag(tag, attributes, is_empty=True)
            node.children.append(
                _decode_entities(content) if tag in _ESCAPABLE_TEXT_TAGS else content
            )
    if position < len(html):
        builder.add_text(_decode_entities(html[position:]))
    return builder.path[0]


def _decode_entities(text: str) -> str:
    # int() rejects thousands of digits. Truncating to eight still leaves the value outside the Unicode range.
    return (
        unescape(
            _LONG_NUMERIC_ENTITY.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
            )
        )
        if "&" in text
        else text
    )


def _decode_attribute_value(value: str) -> str:
    """Decode entities in an attribute value. Unlike in text, the "&copy" in "?a=1&copy=2" is not an entity."""
    return _ENTITY.sub(
        lambda match: (
            _decode_entities(match[0])
            if "#" in match[1]
            else html5.get(match[1], match[0])
        ),
        value,
    )


class _TreeBuilder:
    """Tracks the stack of open elements (``path``) and the active ``formatting`` elements for each open table cell."""

    def __init__(self) -> None:
        self.path = [Node("html", {})]
        self.open_counts: dict[str, int] = defaultdict(int)
        self.formatting: list[list[Node]] = [[]]
        self._open("body", {})

    def add_text(self, text: str) -> None:
        if self.formatting[-1]:
            self._reopen_formatting()
        self.path[-1].children.append(text)

    def start_tag(
        self, tag: str, attributes: Mapping[str, str], is_empty: bool
    ) -> Node:
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCK_TAGS:
            if self.open_counts["p"]:
                self._close(("p",), _SPECIAL_TAGS)
            if tag in HEADING_TAGS and self.path[-1].tag in HEADING_TAGS:
                self._close_innermost()
        elif self.formatting[-1] and tag not in TABLE_TAGS:
            if tag == "a":
                self._end_formatting(tag)
            self._reopen_formatting()
        if tag == "tr" and self.path[-1].tag == "table":
            self._open("tbody", {})
        node = self._open(tag, attributes)
        if is_empty:
            self._close_innermost()
        elif tag in _FORMATTING_TAGS:
            active = self.formatting[-1]
            if (
                len(
                    duplicates := [
                        other
                        for other in active
                        if other.tag == tag and other.attributes == attributes
                    ]
                )
                >= 3
            ):
                active.remove(duplicates[0])
            active.append(node)
        return node

    def end_tag(self, tag: str) -> None:
        innermost = self.path[-1]
        active = self.formatting[-1]
        if active and tag in _FORMATTING_TAGS:
            if active[-1] is innermost and tag == innermost.tag:
                active.pop()
            elif self._end_formatting(tag):
                return
        if tag == innermost.tag:
            self._close_innermost()
        else:
            boundary_tags = (
                {"table"}
                if tag in TABLE_TAGS
                else TABLE_TAGS if tag in BLOCK_TAGS else _SPECIAL_TAGS
            )
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags)

    def _open(self, tag: str, attributes: Mapping[str, str]) -> Node:
        node = Node(tag, attributes)
        self.path[-1].children.append(node)
        self.path.append(node)
        self.open_counts[tag] += 1
        if tag in _CELL_TAGS:
            self.formatting.append([])
        return node

    def _close_innermost(self) -> Node:
        node = self._mark_closed(self.path.pop())
        if node.tag in _CELL_TAGS:
            self.formatting.pop()
        return node

    def _mark_closed(self, node: Node) -> Node:
        node.is_open = False
        self.open_counts[node.tag] -= 1
        return node

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        """Close the innermost open element matching ``tags``, unless one of ``boundary_tags`` is open inside it."""
        if any(map(self.open_counts.get, tags)):
            nearest = next(
                node
                for node in reversed(self.path)
                if node.tag in tags or node.tag in boundary_tags
            )
            while nearest.tag in tags and nearest.is_open:
                self._close_innermost()

    def _reopen_formatting(self) -> None:
        """Reopen active formatting elements that were implicitly closed with their enclosing block."""
        active = self.formatting[-1]
        for index, node in enumerate(active):
            if not node.is_open:
                active[index] = self._open(node.tag, node.attributes)

    def _end_formatting(self, tag: str) -> bool:
        """Close the last active ``tag`` element, if any. Open blocks inside it are reparented and keep their formatting."""
        active = self.formatting[-1]
        node = next((node for node in reversed(active) if node.tag == tag), None)
        if node is None:
            return False
        active.remove(node)
        while node.is_open and node is not self.path[-1]:
            node_index = self.path.index(node)
            block_index = next(
                (
                    i
                    for i in range(node_index, len(self.path))
                    if self.path[i].tag in _SPECIAL_TAGS
                ),
                None,
            )
            if block_index is None:
                break
            block = self.path[block_index - 1].children.pop()
            clone = Node(tag, node.attributes)
            clone.children, block.children = block.children, [clone]
            self.path[node_index - 1].children.append(block)
            for ancestor in self.path[node_index:block_index]:
                self._mark_closed(ancestor)
            self.path[node_index : block_index + 1], node = [block, clone], clone
        while node.is_open:
            self._close_innermost()
        return True
