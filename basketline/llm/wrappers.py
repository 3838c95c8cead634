"""Wrapper induction: union-free regular expressions over the tag streams of a site's pages.

An expression is a sequence of tags and text slots, in which a group may be optional or repeated.
It is stored as a tree, since tags nest. The first page of a site is its initial wrapper. Each later
page is aligned with it, and the mismatches generalise it: differing text makes a slot variable,
consecutive repeats become a repeated group, and a part missing from either side becomes
optional (after Crescenzi, Mecca and Merialdo, 2001).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from zlib import crc32

from basketline.llm.furniture import mark_boilerplate
from basketline.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    parse_page,
    limit_tree_depth,
)

TEXT, LINK, GROUP = "#text", "#link", "#group"
MAX_PERIOD = 4
MAX_ALIGNED_PAIRS = 10_000
MAX_WRAPPER_NODES = 500


@dataclass
class Node:
    """A wrapper tree node (a tag with its content, a text slot or a group) with match statistics.

    The node matched ``count`` times on ``pages`` pages. A slot also tracks its total ``chars`` and
    checksums of its own text (``contents``) and of those pages' main content (``stories``). At most
    two of each are stored, which is enough to detect variation. A page's main content is the text
    of its largest slot. In the expression of a single page, a slot holds that page's ``blocks``.
    """

    tag: str
    name: str = ""
    is_furniture: bool = False
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    count: int = 1
    chars: int = 0
    contents: list[int] = field(default_factory=list)
    stories: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str, bool]:
        return self.tag, self.name, self.is_furniture

    def walk(self) -> list[Node]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children)
        return nodes

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.tag in (TEXT, LINK):
            inner = self.tag
        elif self.tag != GROUP:
            name = f".{self.name}" if self.name else ""
            inner = f"<{'!' * self.is_furniture}{self.tag}{name}>{inner}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner

    def absorb(self, other: Node) -> None:
        """Generalise this expression so that it also matches what ``other`` matches."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.pages += other.pages
        self.count += other.count
        self.chars += other.chars
        self.blocks += other.blocks
        if other.contents:
            self.contents = sorted({*self.contents, *other.contents})[:2]
            self.stories = sorted({*self.stories, *other.stories})[:2]
        merged = []
        for left, right in align(self.children, other.children):
            if left and right:
                left.absorb(right)
            else:
                (left or right).optional = True
            merged.append(left or right)
        self.children = merged

    def trim(self) -> None:
        """Prune the least frequent nodes beyond ``MAX_WRAPPER_NODES``.

        Pages do not lose the text that falls in pruned nodes.
        """
        nodes = self.walk()
        if len(nodes) > MAX_WRAPPER_NODES:
            retained_ids = set(
                map(id, sorted(nodes, key=lambda node: -node.pages)[:MAX_WRAPPER_NODES])
            )
            for node in nodes:
                node.children = [
                    child for child in node.children if id(child) in retained_ids
                ]

    def to_json(self) -> str:
        return json.dumps(self, default=lambda node: list(vars(node).values())[:-1])

    @staticmethod
    def from_json(text: str) -> Node:
        def build_node(fields: list) -> Node:
            return Node(*fields[:-1], children=list(map(build_node, fields[-1])))

        return build_node(json.loads(text))


def page_expression(html: str | None) -> Node:
    """Build the expression that matches a single page, with consecutive repeats collapsed."""
    page = parse_page(html or "")
    mark_boilerplate(page)
    limit_tree_depth(page)
    root = _element_to_node(page)
    nodes = root.walk()
    for node in nodes:
        node.pages = 1
        if node.blocks:
            text = "".join(block.text for block in node.blocks)
            node.chars, node.contents = len(text), [crc32(text.encode())]
    main_content_checksums = _find_largest_slot(root).contents
    for node in nodes:
        node.stories = main_content_checksums if node.blocks else []
    return root


def _find_largest_slot(node: Node) -> Node:
    slots = (
        _find_largest_slot(child) for child in node.children if not child.is_furniture
    )
    return max(slots, key=lambda slot: slot.chars, default=node)


def _element_to_node(element: Element) -> Node:
    """Convert an element to a node. Boilerplate becomes a leaf, so its content needs no alignment."""
    if element.is_furniture:
        return Node(element.tag, element.name, is_furniture=True)
    children = [
        (
            _element_to_node(child)
            if isinstance(child, Element)
            else Node(
                LINK if child.is_link and element.tag not in HEADING_TAGS else TEXT,
                blocks=[child],
            )
        )
        for child in element.children
        if not isinstance(child, Element) or child.chars
    ]
    return Node(element.tag, element.name, children=_collapse_repeats(children))


def _collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Replace consecutive repeats of up to ``MAX_PERIOD`` nodes with one repeated node or group."""
    for period in range(1, MAX_PERIOD + 1):
        if len(nodes) < 2 * period:
            break
        collapsed, start = [], 0
        while start < len(nodes):
            pattern, end = nodes[start : start + period], start + period
            while sum(map(_are_similar, pattern, nodes[end : end + period])) == period:
                end += period
            if end == start + period:
                collapsed.append(nodes[start])
                start += 1
                continue
            repeats = [
                _make_group(nodes[i : i + period]) for i in range(start, end, period)
            ]
            for repeat in repeats[1:]:
                repeats[0].absorb(repeat)
            repeats[0].repeated = True
            collapsed.append(repeats[0])
            start = end
        nodes = collapsed
    return nodes


def _are_similar(one: Node, other: Node) -> bool:
    """Check whether two siblings match. Containers are generic, so their first children must too."""
    if one.label != other.label:
        return False
    return (
        one.is_furniture
        or one.tag not in CONTAINER_TAGS
        or _are_similar(one.children[0], other.children[0])
    )


def _make_group(members: list[Node]) -> Node:
    if len(members) == 1:
        return members[0]
    name = " ".join(f"{member.tag}.{member.name}" for member in members)
    pages = max(member.pages for member in members)
    return Node(GROUP, name, pages=pages, count=pages, children=members)


def align(
    left: list[Node], right: list[Node]
) -> Iterator[tuple[Node | None, Node | None]]:
    """Align two node sequences in order, pairing each unmatched node with None."""
    if [node.label for node in left] == [node.label for node in right]:
        yield from zip(left, right)
        return
    left, right = _match_groups(left, right), _match_groups(right, left)
    left_start = right_start = 0
    for left_index, right_index in _common_subsequence(left, right):
        yield from ((node, None) for node in left[left_start:left_index])
        yield from ((None, node) for node in right[right_start:right_index])
        yield left[left_index], right[right_index]
        left_start, right_start = left_index + 1, right_index + 1
    yield from ((node, None) for node in left[left_start:])
    yield from ((None, node) for node in right[right_start:])


def _match_groups(nodes: list[Node], other_nodes: list[Node]) -> list[Node]:
    """Wrap each run of ``nodes`` that matches a group in ``other_nodes`` in a group of its own."""
    group_names = {node.name for node in other_nodes if node.tag == GROUP}
    if not group_names:
        return nodes
    regrouped, start = [], 0
    while start < len(nodes):
        candidates = (
            _make_group(nodes[start : start + size])
            for size in range(MAX_PERIOD, 1, -1)
        )
        matches = (
            group
            for group in candidates
            if group is not nodes[start] and group.name in group_names
        )
        matched_group = next(matches, None)
        regrouped.append(matched_group or nodes[start])
        start += len(matched_group.children) if matched_group else 1
    return regrouped


def _common_subsequence(left: list[Node], right: list[Node]) -> list[tuple[int, int]]:
    """Return the index pairs of a common subsequence of labels, preferring similar subtrees."""
    if len(left) * len(right) > MAX_ALIGNED_PAIRS:
        matcher = SequenceMatcher(
            None, *([node.label for node in side] for side in (left, right))
        )
        blocks = matcher.get_matching_blocks()
        return [
            (block.a + offset, block.b + offset)
            for block in blocks
            for offset in range(block.size)
        ]
    left_labels = [{descendant.label for descendant in node.walk()} for node in left]
    right_labels = [{descendant.label for descendant in node.walk()} for node in right]
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].label == right[j].label:
                jaccard = len(left_labels[i] & right_labels[j]) / len(
                    left_labels[i] | right_labels[j]
                )
                scores[i][j] = max(scores[i][j], jaccard + scores[i + 1][j + 1])
    pairs, i, j = [], 0, 0
    while scores[i][j]:
        if scores[i][j] == scores[i + 1][j]:
            i += 1
        elif scores[i][j] == scores[i][j + 1]:
            j += 1
        else:
            pairs.append((i, j))
            i, j = i + 1, j + 1
    return pairs
