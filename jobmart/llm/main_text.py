"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalised by its proportion of links. The main content is the node whose
children have the largest density sum. The minimum density on the path from that node to the body is the threshold for
including other parts of the article. Nodes that the markup identifies as boilerplate are ignored.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.llm.page_boxes import Box, clear_boilerplate_nodes, extract_visible_body
from jobmart.llm.tasks import Worker, map_texts
from jobmart.sources.html_tree import BLOCK_TAGS, TABLE_TAGS, TagCache, parse_html

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LIST_TAGS = frozenset("div dl ol section table ul".split())
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_TAGS | {"br"}
# The density logarithm needs a non-zero page link ratio. Nodes around the headline are more likely to be content.
_MIN_LINK_RATIO = 0.05
_HEADLINE_BONUS = 3
# Minimum link count and link text ratio for a list inside the content to be treated as a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.8


def extract_main_text(
    pages_df: DataFrame,
    html_col: str = "html",
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each row's ``passthrough_cols`` and extracted article ``text``, with one line per block.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null HTML and pages with
    no article produce an empty string. There is no limit on page length or depth, and ties go to the first node.
    Duplicate rows are preserved and other columns are ignored. No shuffle is needed.
    """

    def create_worker() -> Worker:
        tag_cache = TagCache()
        return lambda raw_pages: [
            [
                extract_page_text(raw_html.decode(errors="replace"), tag_cache)
                for raw_html in raw_pages
            ]
        ]

    return map_texts(
        pages_df, html_col, passthrough_cols, {"text": pa.string()}, create_worker
    )


def extract_page_text(html: str, tag_cache: TagCache) -> str:
    """Extract the main text of a single page."""
    body = extract_visible_body(parse_html(html, tag_cache))
    link_ratio = max(body.link_chars / max(body.chars, 1), _MIN_LINK_RATIO)
    clear_boilerplate_nodes(body)
    density = {box: composite_density(box, link_ratio) for box in body.downwards()}
    return "\n".join(
        filter(None, _iter_content_lines(body, _select_content_nodes(body, density)))
    )


def composite_density(box: Box, link_ratio: float) -> float:
    """Return characters per tag, weighted by a log factor that falls to 0 as links make up all the text and tags."""
    if not box.chars:
        return 0.0
    n_tags = max(box.tags, 1)
    non_link_chars = max(box.chars - box.link_chars, 1)
    base = math.log(
        box.chars / non_link_chars * box.link_chars + link_ratio * box.chars + math.e
    )
    return (
        box.chars
        / n_tags
        * math.log(
            box.chars / max(box.link_chars, 1) * n_tags / max(box.links, 1), base
        )
    )


def _select_content_nodes(body: Box, density: dict[Box, float]) -> set[Box]:
    """Select the nodes that make up the article. ``density`` must contain every node in document order."""
    headlines = [
        box
        for box in density
        if box.tag == "h1" and (box.in_story or box.chars > box.link_chars)
    ]
    headline_containers = set(map(_find_container, headlines))
    best = _find_max_density_sum_node(body, density, headline_containers)
    threshold = min(density[box] for box in best.upwards())
    main = _narrow_to_article(_find_container(best), headline_containers)
    low_density = {
        box
        for box in _find_non_content_blocks(main, density)
        if density[box] < threshold and not box.holds_headline
    }
    content = set(main.children) - low_density
    if main.tag == "article" and main.holds_headline:
        return content

    ancestors = set(main.upwards())
    high_density = {box for box in density if density[box] >= threshold} - ancestors
    preceding = list(takewhile(lambda box: box is not main, density))
    nearby_headlines = {
        box
        for box in headlines
        if not main.holds_headline and {box.parent, box.parent.parent} & ancestors
    }
    lead = preceding[
        max(
            (idx for idx, box in enumerate(preceding) if box in nearby_headlines),
            default=len(preceding),
        ) :
    ]
    return {
        *content,
        *lead[:1],
        *high_density.intersection(lead),
        *(box for box in high_density if _is_continuation(box, main)),
    }


def _find_max_density_sum_node(
    body: Box, density: dict[Box, float], headline_containers: Collection[Box]
) -> Box:
    """Return the first node whose children have the largest density sum, weighted by the headline bonus."""
    density_sums, bonus = {}, {None: 1}
    for box in density:
        bonus[box] = (
            _HEADLINE_BONUS if box in headline_containers else bonus[box.parent]
        )
        # The body spans the whole page, so score it only on its non-container children.
        children = [
            child
            for child in box.children
            if box is not body or child.tag not in _CONTAINER_TAGS
        ]
        density_sums[box] = bonus[box] * sum(map(density.get, children))
    return max(density_sums, key=density_sums.get)


def _narrow_to_article(main: Box, headline_containers: Collection[Box]) -> Box:
    """Narrow ``main`` to the headline container inside it, since a wrapper can outscore a short article."""
    candidates = (
        box
        for box in main.downwards()
        if box in headline_containers
        and (box.tag == "article" or 2 * box.chars > main.chars)
    )
    return next((box for box in candidates if box.tags > 1), main)


def _find_container(box: Box) -> Box:
    """Return the enclosing article, or else the nearest block container. A lone paragraph is not an article."""
    containers = [
        ancestor for ancestor in box.upwards() if ancestor.tag in _CONTAINER_TAGS
    ]
    return next(
        (ancestor for ancestor in containers if ancestor.tag == "article"),
        containers[0],
    )


def _find_non_content_blocks(main: Box, density: dict[Box, float]) -> list[Box]:
    """Return divs directly under the body, or divs among an article's paragraphs that have links but no paragraph.

    Unless their text density is high, these are ads, notices or comment threads.
    """
    divs = [box for box in main.children if box.tag == "div"]
    if main.tag == "body":
        return divs
    if sum(density[box] for box in main.children if box.tag == "p") <= sum(
        map(density.get, divs)
    ):
        return []
    return [
        box
        for box in divs
        if box.links and all(child.tag != "p" for child in box.children)
    ]


def _is_continuation(box: Box, main: Box) -> bool:
    """Check whether a node's markup matches the main node's, as when ads split an article into sections."""
    css_class = main.attributes.get("class")
    is_sibling_section = box.tag == "section" and box.parent is main.parent
    return (
        box.tag == main.tag
        and box.attributes.get("class") == css_class
        and (bool(css_class) or is_sibling_section)
    )


def _is_menu(box: Box) -> bool:
    return (
        box.tag in _LIST_TAGS
        and box.links >= _MENU_LINKS
        and box.link_chars >= _MENU_SHARE * box.chars
    )


def _iter_content_lines(body: Box, content: set[Box]) -> Iterator[str]:
    fragments = []
    stack = [(None, False), (body, False)]
    while stack:
        box, is_content = stack.pop()
        if box is None or box.tag in _LINE_BREAK_TAGS:
            yield " ".join("".join(fragments).split())
            fragments = []
        if box is None or _is_menu(box):
            continue
        if box.tag in _LINE_BREAK_TAGS:
            stack.append((None, False))
        is_content = is_content or box in content
        fragments.append(box.text if is_content else "")
        stack += [(child, is_content) for child in reversed(box.children)]
