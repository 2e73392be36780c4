"""Build a page tree with text, tag and link counts per node, and remove boilerplate identified by its markup."""

import re
from collections.abc import Iterator, Mapping
from itertools import takewhile

from jobmart.sources.html_tree import Node

# Tags that render no body text, followed by the tags, ARIA roles and class or id words that indicate boilerplate.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog iframe noembed noframes noscript object select svg textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "topbar widget".split()
)
# A class such as "has-sidebar" describes the layout, and one such as "post-header" marks part of the article.
_LAYOUT_WORDS = frozenset("and has no with without".split())
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Reader comments are detected by class or id words, a thread heading, or a short byline with a name and date.
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
_COMMENT_HEADING_RE = re.compile(
    r"[\d\W]*(?:readers?'? )?(?:comments?|repl(?:y|ies)|responses|kommentare?|commentaires?|comentarios?)[\d\W]*",
    re.IGNORECASE,
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_SHORT_LINE_CHARS = 60


class Box:
    """An HTML element, or a text node if it has no tag. ``count`` computes the totals for its subtree."""

    def __init__(
        self,
        parent: "Box | None",
        tag: str | None,
        attributes: Mapping[str, str],
        text: str = "",
    ) -> None:
        self.parent = parent
        self.tag = tag
        self.attributes = attributes
        self.text = text
        self.children: list[Box] = []
        self.is_link = tag == "a" and "href" in attributes
        self.in_link = self.is_link or bool(parent and parent.in_link)
        self.in_story = tag in ("article", "main") or bool(parent and parent.in_story)
        self.chars = len(" ".join(text.split()))
        self.link_chars = self.chars if self.in_link else 0
        self.tags = self.links = 0
        self.holds_headline = self.holds_story = False

    def upwards(self) -> Iterator["Box"]:
        """Yield this box and its ancestors, up to the body."""
        box = self
        while box:
            yield box
            box = box.parent

    def downwards(self) -> Iterator["Box"]:
        """Yield this box and its descendants in document order. Callers may modify the current box's children."""
        stack = [self]
        while stack:
            box = stack.pop()
            yield box
            stack += reversed(box.children)

    def parts(self) -> list["Box"]:
        """Return the children that contain text."""
        return [child for child in self.children if child.chars]

    def count(self) -> None:
        """Recompute the totals for this box and its descendants."""
        for box in reversed([box for box in self.downwards() if box.tag]):
            box.chars = box.link_chars = box.tags = box.links = 0
            box.holds_headline, box.holds_story = box.tag == "h1", box.tag == "main"
            for child in box.children:
                box.chars += child.chars
                box.link_chars += child.link_chars
                box.tags += child.tags + bool(child.tag)
                box.links += child.links + child.is_link
                box.holds_headline |= child.holds_headline
                box.holds_story |= child.holds_story
            box.holds_story |= box.tag == "article" and box.holds_headline


def extract_visible_body(root: Node) -> Box:
    """Return the body of a parsed page, excluding hidden and non-text elements."""
    body = Box(None, "body", {})
    stack = [(root.children[0], body)]
    while stack:
        node, box = stack.pop()
        for child in node.children:
            if isinstance(child, str):
                box.children.append(Box(box, None, {}, child))
            elif child.tag not in _NON_TEXT_TAGS and not _is_hidden(child.attributes):
                box.children.append(Box(box, child.tag, child.attributes))
                stack.append((child, box.children[-1]))
    body.count()
    return body


def clear_boilerplate_nodes(body: Box) -> None:
    """Clear boilerplate elements, and comment threads that follow a paragraph, unless they wrap the main content."""
    non_link_chars = body.chars - body.link_chars
    after_paragraph = False
    for box in body.downwards():
        is_wrapper = box.holds_story or (
            box.holds_headline and 2 * (box.chars - box.link_chars) > non_link_chars
        )
        if (
            box.children
            and not is_wrapper
            and (_is_boilerplate(box) or (after_paragraph and _is_comment_thread(box)))
        ):
            box.tag, box.children = (
                "div" if box.tag in ("h1", "main") else box.tag
            ), []
        elif box.tag in ("h1", "p") and box.chars:
            after_paragraph = box.tag == "p"
    body.count()


def _is_hidden(attributes: Mapping[str, str]) -> bool:
    style_match = _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style_match)
    )


def _extract_name_words(box: Box) -> set[str]:
    names = f"{box.attributes.get('class', '')} {box.attributes.get('id', '')}".split()
    word_sets = [
        set(map(str.lower, _NAME_WORD_RE.findall(name)))
        for name in names
        if not re.search(r"\d[a-z]", name)
    ]
    return set().union(
        *(words for words in word_sets if words.isdisjoint(_LAYOUT_WORDS))
    )


def _is_boilerplate(box: Box) -> bool:
    words = _extract_name_words(box)
    markers = (words & _BOILERPLATE_WORDS) | ({box.tag} & _BOILERPLATE_TAGS)
    markers |= {box.attributes.get("role")} & _BOILERPLATE_ROLES
    if box.in_story or not words.isdisjoint(_ARTICLE_WORDS):
        markers.discard("header")
    return bool(markers)


def _is_comment_thread(box: Box) -> bool:
    """Return whether a box has only reader comments and an optional heading. Direct child paragraphs indicate prose."""
    if (
        box.tag not in ("div", "ol", "section", "ul")
        or box.holds_headline
        or len(children := box.parts()) < 2
    ):
        return False
    if children[0].tag not in _SUBHEADING_TAGS:
        return all(map(_is_comment, children))
    heading, *entries = children
    if heading.chars <= _SHORT_LINE_CHARS and _COMMENT_HEADING_RE.fullmatch(
        "".join(node.text for node in heading.downwards())
    ):
        return all(entry.tag not in (None, "p") for entry in entries)
    if all(
        not _extract_name_words(entry).isdisjoint(_COMMENT_WORDS) for entry in entries
    ):
        return True
    candidates = entries if len(entries) > 1 else entries[0].parts()
    return len(candidates) > 1 and all(map(_is_comment, candidates))


def _is_comment(box: Box) -> bool:
    """Return whether a box's text follows a byline: a short non-heading line with a time tag or multiple text nodes."""
    if box.tag not in ("article", "div", "li"):
        return False
    children = box.parts()
    byline = list(
        takewhile(
            lambda child: child.tag != "p" and child.chars <= _SHORT_LINE_CHARS,
            children,
        )
    )
    if (
        len(byline) == len(children)
        or sum(child.chars for child in byline) > _SHORT_LINE_CHARS
    ):
        return False
    byline_nodes = [node for child in byline for node in child.downwards()]
    tags = {node.tag for node in byline_nodes}
    num_text_nodes = sum(any(map(str.isalnum, node.text)) for node in byline_nodes)
    return tags.isdisjoint(_SUBHEADING_TAGS) and (
        "time" in tags or (num_text_nodes > 1 and all(child.tag for child in byline))
    )
