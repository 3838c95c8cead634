"""Boilerplate detection based on a single page's markup, headings and labels."""

from __future__ import annotations

import re

from basketline.llm.markup import CONTAINER_TAGS, HEADING_TAGS, Block, Element

MAX_ADVERT_CHARS = 400
MIN_ARTICLE_CHARS = 100
_ARTICLE_NAMES = ("article", "entry", "post", "story")
_CONTAINER_TAGS = frozenset("article div form main section".split())

# English, German, French and Spanish labels for comments, related content and adverts.
_BOILERPLATE_HEADING = re.compile(
    r"""(?:\d+\s|no\s)?(?:readers?'?\s|user\s)?
    (?: comments? | replies | responses | kommentare? | commentaires? | comentarios?
      | leave\sa\s(?:comment|reply)
      | related(?:\s(?:articles|links|posts|stories))? | you\s(?:may|might)\salso\slike
    )[\s:(\d)]*""",
    re.IGNORECASE | re.VERBOSE,
)
_ADVERT_LABEL = re.compile(
    r"(?:advert(?:isement)?|sponsored(?: content| links?)?|anzeige|werbung|publicité|publicidad)"
    r"(?:$|\s?[:|–—])",
    re.IGNORECASE,
)


def mark_boilerplate(page: Element) -> None:
    """Finalise ``is_furniture``, which the parser sets without page-level context."""
    for element in reversed(page.walk()):
        _mark_labelled_sections(element)
    _unmark_article(page)


def _first_child(element: Element) -> Element | Block:
    return next(
        child for child in element.children if isinstance(child, Block) or child.chars
    )


def _mark_labelled_sections(element: Element) -> None:
    """Mark labelled adverts and the sections under a heading such as "3 Comments".

    Such a heading right below the title only counts the comments, and opens no section. The text
    that could still be the story is summed up in ``free_chars``, so children must be marked first.
    """
    section_tag, previous_tag = None, None
    for child in element.children:
        if isinstance(child, Block):
            element.free_chars += len(child.text)
        elif child.chars:
            tag, text = child.opening
            is_higher_heading = tag in HEADING_TAGS and tag < (section_tag or tag)
            if child.has_title or child.tag == "main" or is_higher_heading:
                section_tag = None
            if child.tag in HEADING_TAGS and child.tag == (section_tag or child.tag):
                is_boilerplate_heading = child.tag != "h1" and bool(
                    _BOILERPLATE_HEADING.fullmatch(text)
                )
                child.is_furniture |= is_boilerplate_heading
                section_tag = (
                    child.tag
                    if is_boilerplate_heading and previous_tag != "h1"
                    else None
                )
            elif not child.has_title:
                child.is_furniture |= bool(section_tag) or _is_advert(child, text)
            if not child.is_furniture or (
                child.has_title and child.tag in _CONTAINER_TAGS
            ):
                element.free_chars += child.free_chars
            previous_tag = child.tag


def _is_advert(element: Element, first_text: str) -> bool:
    """Return whether a small element has its own advert label, rather than a nested advert's."""
    if element.chars > MAX_ADVERT_CHARS or not _ADVERT_LABEL.match(first_text):
        return False
    first = _first_child(element)
    has_own_label = isinstance(first, Block) or (
        first.tag not in CONTAINER_TAGS
        and not first.name
        and bool(_ADVERT_LABEL.fullmatch(first_text))
    )
    return (
        has_own_label
        and len(element.children) <= 2
        and element.tag not in ("article", "main")
    )


def _unmark_article(page: Element) -> None:
    """Unmark the article's containers and header. Nested articles are treated as comments."""
    queue = [(page, frozenset([page.tag]))]
    for parent, ancestors in queue:
        for child in parent.children:
            if isinstance(child, Block):
                continue
            if child.is_furniture or (
                child.tag == "article" and "article" in ancestors
            ):
                is_content = _wraps_article(child, page) or _is_article_header(
                    child, parent, ancestors
                )
                child.is_furniture = not is_content
            if not child.is_furniture:
                queue.append((child, ancestors | {child.tag}))


def _wraps_article(element: Element, page: Element) -> bool:
    """Whether a mark such as ``content-sidebar-wrap`` or a form only surrounds the story."""
    if element.has_title and 2 * element.chars > page.chars:
        return True
    wraps_page = element.free_chars < element.chars == page.chars
    has_most_text = element.free_chars > max(page.free_chars / 2, MIN_ARTICLE_CHARS)
    return (
        element.tag in _CONTAINER_TAGS
        and has_most_text
        and (element.has_title or wraps_page)
    )


def _is_article_header(
    element: Element, parent: Element, ancestors: frozenset[str]
) -> bool:
    """Return whether ``element`` is an article header rather than a site header."""
    if "header" not in element.tag + element.name.lower():
        return False
    has_article_name = any(
        node.name.lower().startswith(_ARTICLE_NAMES) for node in (element, parent)
    )
    if "article" in ancestors or has_article_name:
        return element.has_title or not HEADING_TAGS.isdisjoint(_child_tags(element))
    has_sibling_paragraph = parent.tag != "body" and "p" in _child_tags(parent)
    return element.has_title and ("main" in ancestors or has_sibling_paragraph)


def _child_tags(element: Element) -> set[str]:
    return {child.tag for child in element.children if isinstance(child, Element)}
