"""Lenient HTML parsing into a tree of block elements and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

BAND_LEVELS = 20
MIN_UNCLOSED_RUN = 3
LINK_DENSITY_THRESHOLD = 0.7

# HTML tags, grouped by their role in the text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form header main section table tbody td tr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p
    pre summary tfoot th thead ul""".split()
    )
)
BREAK_TAGS = frozenset("body br head hr html".split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
NON_RENDERED_TAGS = (
    "iframe noframes noscript script style template textarea title".split()
)
# Maps a start tag to the tags it implicitly closes and the ancestor tags that bound the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(NON_RENDERED_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_REFERENCE = re.compile(r"&#\d{100,};?")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PREFIX = re.compile(r"(?:category|has|no|tag|with)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A text block, with its sequence ``number`` in the page and whether it is mostly link text."""

    number: int
    text: str
    is_link: bool


@dataclass
class Element:
    """A block element. ``name`` is its first class, or else its id, with multi-digit numbers removed."""

    tag: str
    name: str = ""
    is_furniture: bool = False
    children: list[Element | Block] = field(default_factory=list)
    chars: int = 0
    free_chars: int = 0
    has_title: bool = False
    n_blocks: int = 0
    # The innermost enclosing tag and the text of the first text block.
    opening: tuple[str, str] | None = None

    def walk(self) -> list[Element]:
        """Return this element and its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += [
                child for child in element.children if isinstance(child, Element)
            ]
        return elements


def parse_page(html: str) -> Element:
    """Parse HTML into a tree, repairing missing, unmatched and misnested tags without raising.

    Inline markup is flattened into its block. Character references are decoded and whitespace is
    collapsed. Scripts, styles, comments and controls produce no text. Tree depth is unbounded.
    """
    builder, position = _TreeBuilder(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > position:
            builder.text(html[position : token.start()])
        position = token.end()
        _, closing, tag, attributes = token.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    builder.close_from(1)
    return builder.open[0]


def limit_tree_depth(page: Element) -> None:
    """Unwrap plain containers in the middle of deep branches so the tree is safe to recurse over.

    Each branch keeps its first two and last two bands of ``BAND_LEVELS`` levels, plus the outermost
    ``article`` and ``main`` between them. All text and boilerplate are preserved in order. Removing
    whole bands keeps a site's pages aligned even when their depths differ slightly.
    """
    element_depths = [(page, 0)]
    for element, depth in element_depths:
        if not element.is_furniture:
            element_depths += [
                (child, depth + 1)
                for child in element.children
                if isinstance(child, Element)
            ]
    if element_depths[-1][1] <= 2 * BAND_LEVELS:
        return
    deepest_band = {}
    unwrap_ids = _find_unclosed_runs(element_depths)
    for element, depth in reversed(element_depths):
        band = depth // BAND_LEVELS
        child_bands = (deepest_band.get(id(child), band) for child in element.children)
        deepest_band[id(element)] = max(child_bands, default=band)
        if 2 <= band <= deepest_band[id(element)] - 2:
            unwrap_ids.add(id(element))
    queue = [(page, frozenset(("article", "main")))]
    for parent, landmarks in queue:
        stack, parent.children = parent.children[::-1], []
        while stack:
            child = stack.pop()
            if id(child) not in unwrap_ids:
                parent.children.append(child)
                if isinstance(child, Element):
                    queue.append((child, landmarks))
            elif child.tag in landmarks:
                parent.children.append(child)
                queue.append((child, landmarks - {child.tag}))
            else:
                stack += reversed(child.children)


def _find_unclosed_runs(element_depths: list[tuple[Element, int]]) -> set[int]:
    """Return the ids of elements in deeply nested chains likely caused by unclosed tags.

    Each element in a chain has the same tag and name as its parent and continues the parent's text.
    """
    runs: dict[tuple[int, int], list[int]] = {}
    for element, depth in element_depths:
        last = (
            element.children[-1]
            if element.children and not element.is_furniture
            else None
        )
        if not isinstance(last, Element) or last.is_furniture or last.has_title:
            continue
        if (last.tag, last.name) == (
            element.tag,
            element.name,
        ) and last.chars < element.chars:
            run = runs[id(last), depth + 1] = runs.pop((id(element), depth), [])
            run.append(id(last))
    deep_runs = (run for (_, depth), run in runs.items() if depth > 2 * BAND_LEVELS)
    return {
        element_id
        for run in deep_runs
        if len(run) >= MIN_UNCLOSED_RUN
        for element_id in run
    }


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name and whether its attributes mark it as boilerplate or hidden."""
    parsed = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = parsed.get("class", "").split() + parsed.get("id", "").split()
    hints = [
        name
        for name in (*names, parsed.get("role", ""))
        if not _MODIFIER_CLASS_PREFIX.match(name)
    ]
    is_boilerplate = (
        not BOILERPLATE_KEYWORDS.isdisjoint(
            map(str.lower, _WORD.findall(" ".join(hints)))
        )
        or "hidden" in parsed
        or parsed.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(parsed.get("style", "")))
    )
    return re.sub(r"\d{2,}", "", names[0])[:40] if names else "", is_boilerplate


class _TreeBuilder:
    """Builds the element tree from a page's tokens in document order."""

    def __init__(self) -> None:
        self.open = [Element("body")]
        # Maps each tag to the indices of its elements in the ``open`` stack.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.n_blocks = self.link_chars = 0
        self.in_link = False
        self.muted: list[str] = []
        # Maps (tag, depth) to the (parent, child index) where an open link or suppressed element began.
        self.spans: dict[tuple[str, int], tuple[Element, int]] = {}

    def text(self, raw: str) -> None:
        if not self.muted:
            self.pieces.append(
                unescape(_LONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            self.link_chars += self.in_link and len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.end_implied(tag)
            name, is_boilerplate = (
                _parse_attributes(attributes) if attributes else ("", False)
            )
            self.descend(Element(tag, name, is_boilerplate or tag in BOILERPLATE_TAGS))
        elif tag in BREAK_TAGS:
            self.end_block()
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
            self.start_span(tag, self.in_link)
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            is_boilerplate = (
                attributes
                and self.open[-1].tag != "pre"
                and _parse_attributes(attributes)[1]
            )
            if is_boilerplate or tag in CONTROL_TAGS or self.muted[-1:] == [tag]:
                self.muted.append(tag)
            self.start_span(tag, is_boilerplate or tag in CONTROL_TAGS)

    def start_span(self, tag: str, should_track: bool) -> None:
        if should_track:
            self.spans[tag, len(self.open)] = self.open[-1], len(self.open[-1].children)
        else:
            self.spans.pop((tag, len(self.open)), None)

    def end_span(self, tag: str) -> None:
        """Mark block elements inside a suppressed element or multi-block link (teaser) as boilerplate.

        Marking is deferred until the end tag so that an unclosed element cannot exclude the article.
        """
        parent, start_index = self.spans.pop((tag, len(self.open)), (None, 0))
        if parent is not self.open[-1]:
            return
        enclosed = [
            child
            for child in parent.children[start_index:]
            if isinstance(child, Element)
        ]
        n_blocks = sum(child.n_blocks for child in enclosed)
        if any(child.has_title for child in enclosed) or (tag == "a" and n_blocks < 2):
            return
        for child in enclosed:
            child.is_furniture = True

    def descend(self, element: Element) -> None:
        self.depths[element.tag].append(len(self.open))
        self.open[-1].children.append(element)
        self.open.append(element)

    def end(self, tag: str) -> None:
        self.end_span(tag)
        if tag == "a":
            self.in_link = False
        elif self.muted[-1:] == [tag]:
            self.muted.pop()
        elif tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self.end_block()
            self.close_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def end_implied(self, tag: str) -> None:
        if self.open[-1].tag == "p" or self.open[-1].tag in HEADING_TAGS:
            self.close_from(len(self.open) - 1)
        if tag in IMPLIED_END_TAGS:
            self.close_nearest(*IMPLIED_END_TAGS[tag])

    def innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def close_nearest(self, tags, scope_tags=()) -> None:
        if self.open[-1].tag in tags and len(self.open) > 1:
            self.close_from(len(self.open) - 1)
        elif (depth := self.innermost(tags)) > self.innermost(scope_tags):
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        self.end_block()
        self.muted, self.in_link = [], False
        while len(self.open) > depth:
            closed = self.open.pop()
            self.depths[closed.tag].pop()
            self.open[-1].chars += closed.chars
            self.open[-1].n_blocks += closed.n_blocks
            self.open[-1].opening = self.open[-1].opening or closed.opening
            self.open[-1].has_title |= closed.has_title or closed.tag in ("h1", "main")

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                is_link = self.link_chars > LINK_DENSITY_THRESHOLD * len(text)
                self.open[-1].children.append(Block(self.n_blocks, text, is_link))
                self.open[-1].chars += len(text)
                self.open[-1].n_blocks += 1
                self.open[-1].opening = self.open[-1].opening or (
                    self.open[-1].tag,
                    text,
                )
                self.n_blocks += 1
            self.pieces, self.link_chars = [], 0
