"""Identify the wrapper nodes that contain the article and extract their text from a page."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, takewhile
from typing import NamedTuple

from basketline.llm.markup import CONTAINER_TAGS, HEADING_TAGS, Block
from basketline.llm.wrappers import GROUP, LINK, TEXT, Node, align

MIN_TEMPLATE_PAGES = 3
MIN_TEMPLATE_SHARE = 0.3
MIN_PROSE_SHARE = 1 / 3
# Score multipliers for candidates that contain these tags.
TAG_WEIGHTS = {"article": 1000, "main": 1000, "h1": 3}
_MENU_TAGS = frozenset("center div ol section table ul".split())
_CAPTION_TAGS = frozenset("caption dt h2 h3 h4 h5 h6 th thead".split())


class ContentCandidate(NamedTuple):
    """A page node that may contain the article, weighted by its average non-template text length."""

    node: Node
    weight: float
    tags: frozenset[str]
    children: list[ContentCandidate]


def extract_article_text(page: Node, wrapper: Node | None = None) -> str:
    """Return the article's text blocks in document order, one per line.

    Each node is scored using the site-wide statistics of its matching ``wrapper`` node, or its own
    if there is no match. Text that is constant across different articles is dropped as template
    text, along with boilerplate and link-only containers. The container with most of the remaining
    text is selected as the article.
    """
    wrapper = wrapper or page
    candidates = list(_find_candidates(page, wrapper, wrapper.pages))
    if not candidates:
        return ""
    article = _find_article(candidates[0])
    blocks = sorted(_iter_blocks(article))
    if not any("h1" in candidate.tags for candidate in article):
        # If the article has its own heading, treat a linked h1 above it as the site name.
        has_heading = any("h2" in candidate.tags for candidate in article)
        titles = (
            block
            for block in _iter_titles(candidates[0])
            if not (has_heading and block.is_link)
        )
        blocks = sorted(block for block in titles if block < blocks[0])[-1:] + blocks
    return "\n".join(block.text for block in blocks)


def _is_template(node: Node, site_pages: int) -> bool:
    is_common = node.pages >= max(MIN_TEMPLATE_PAGES, MIN_TEMPLATE_SHARE * site_pages)
    return is_common and len(node.contents) == 1 and len(node.stories) > 1


def _find_candidates(
    node: Node, wrapper: Node, site_pages: int
) -> Iterator[ContentCandidate]:
    """Yield the candidate for ``node`` unless filtered out. For a group, yield those of its members."""
    if node.is_furniture:
        return
    if node.tag in (TEXT, LINK):
        if not _is_template(wrapper, site_pages):
            yield ContentCandidate(
                node,
                (node.tag == TEXT) * wrapper.chars / wrapper.pages,
                frozenset(),
                [],
            )
        return
    candidates_by_child = [
        (
            page_child,
            list(_find_candidates(page_child, wrapper_child or page_child, site_pages)),
        )
        for page_child, wrapper_child in align(node.children, wrapper.children)
        if page_child
    ]
    children = list(_resolve_captions(candidates_by_child))
    weight = sum(child.weight for child in children)
    if node.tag == GROUP:
        yield from children
    elif weight or (children and node.tag not in _MENU_TAGS):
        # Down-weight repeated records so a list of comments or teasers does not score as a long article.
        tags = frozenset([node.tag]).union(*(child.tags for child in children))
        if (
            wrapper.repeated
            and node.tag in ("article", "div", "li")
            and "h1" not in tags
        ):
            tags -= {"article"}
            weight *= wrapper.pages / wrapper.count if len(children) > 1 else 1
        yield ContentCandidate(node, weight, tags, children)


def _resolve_captions(
    siblings: list[tuple[Node, list[ContentCandidate]]],
) -> Iterator[ContentCandidate]:
    """Yield sibling candidates, keeping or dropping each caption with the content that follows it.

    For example, "Ingredients" is kept even though every recipe has it, while the heading of a link
    list is dropped.
    """
    for (node, candidates), (next_node, next_candidates) in pairwise(siblings):
        is_header_row = node.tag == "tr" and all(
            cell.tag == "th" for cell in node.children
        )
        if node.is_furniture or not (node.tag in _CAPTION_TAGS or is_header_row):
            yield from candidates
        elif not candidates and any(
            item.weight and "h1" not in item.tags for item in next_candidates
        ):
            yield _make_zero_weight_candidate(node)
        elif next_candidates or next_node.tag not in ("ol", "ul") or node.tag == "h2":
            yield from candidates
    if siblings:
        yield from siblings[-1][1]


def _make_zero_weight_candidate(node: Node) -> ContentCandidate:
    children = [_make_zero_weight_candidate(child) for child in node.children]
    return ContentCandidate(node, 0, frozenset([node.tag]), children)


def _score_candidate(box: ContentCandidate) -> float:
    return box.weight * max((TAG_WEIGHTS.get(tag, 1) for tag in box.tags), default=1)


def _find_article(current: ContentCandidate) -> list[ContentCandidate]:
    """Descend into the highest-scoring container until the article spans multiple siblings."""
    while current.node.tag != "article" or "article" in _inner_tags(current):
        boxes = [
            child for child in current.children if child.node.tag in CONTAINER_TAGS
        ]
        if not boxes:
            break
        best = max(boxes, key=_score_candidate)
        prose = [
            child
            for child in current.children
            if child.node.tag not in CONTAINER_TAGS and child.weight
        ]
        related_siblings = _find_related_siblings(boxes, best)
        spans_siblings = len(related_siblings) > 1 or _is_article_text(prose, best)
        if spans_siblings and best.tags.isdisjoint(("article", "main")):
            include_related = best.weight >= sum(
                candidate.weight for candidate in prose
            )
            tables = [box for box in boxes if prose and box.node.tag == "table"]
            return _select_span(
                current.children, prose + tables + related_siblings * include_related
            )
        current = best
    return [current]


def _find_related_siblings(
    boxes: list[ContentCandidate], best: ContentCandidate
) -> list[ContentCandidate]:
    """Return ``best``, siblings with the same name, and adjacent siblings that continue its text."""

    def is_body_text(box: ContentCandidate) -> bool:
        return (
            CONTAINER_TAGS.isdisjoint(_inner_tags(box))
            and box.weight >= MIN_PROSE_SHARE * best.weight
        )

    def is_continuation(box: ContentCandidate) -> bool:
        both_text_only = not _inner_tags(box) and not _inner_tags(best)
        return is_body_text(box) and (
            box.node.label == best.node.label or both_text_only
        )

    best_index = next(i for i, box in enumerate(boxes) if box is best)
    sides = (reversed(boxes[:best_index]), boxes[best_index + 1 :])
    adjacent_ids = {
        id(best),
        *(id(box) for side in sides for box in takewhile(is_continuation, side)),
    }
    best_label = best.node.name and best.node.label
    return [
        box for box in boxes if id(box) in adjacent_ids or box.node.label == best_label
    ]


def _inner_tags(candidate: ContentCandidate) -> set[str]:
    return {tag for child in candidate.children for tag in child.tags}


def _is_article_text(prose: list[ContentCandidate], box: ContentCandidate) -> bool:
    """Return whether the sibling text of ``box`` belongs to the article."""
    headings = [
        candidate.node for candidate in prose if candidate.node.tag in HEADING_TAGS
    ]
    has_title = any(node.tag == "h1" for node in headings)
    if "h1" not in box.tags and (has_title or sum(node.count for node in headings) > 1):
        return True
    return sum(
        candidate.weight for candidate in prose
    ) >= MIN_PROSE_SHARE * _score_candidate(box)


def _select_span(
    siblings: list[ContentCandidate], selected: list[ContentCandidate]
) -> list[ContentCandidate]:
    """Return the smallest contiguous slice of ``siblings`` that includes all of ``selected``."""
    selected_ids = set(map(id, selected))
    indices = [
        i for i, candidate in enumerate(siblings) if id(candidate) in selected_ids
    ]
    return siblings[indices[0] : indices[-1] + 1]


def _iter_blocks(candidates: Iterable[ContentCandidate]) -> Iterator[Block]:
    for candidate in candidates:
        yield from candidate.node.blocks
        yield from _iter_blocks(candidate.children)


def _iter_titles(candidate: ContentCandidate) -> Iterator[Block]:
    if candidate.node.tag == "h1":
        yield from _iter_blocks([candidate])
    for child in candidate.children:
        if "h1" in child.tags:
            yield from _iter_titles(child)
