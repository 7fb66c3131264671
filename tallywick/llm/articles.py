"""Main content extraction: identify article blocks from a page's alignment with its host's wrapper (template)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from tallywick.llm.markup import HEADINGS, BoilerplateLevel
from tallywick.llm.wrappers import Term, pop_last

_CONTAINERS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_PROSE = HEADINGS | frozenset("blockquote p pre".split())
_STRUCTURED = _PROSE | frozenset("caption dd dt figcaption li td th".split())
# Apparent boilerplate that holds the title and at least this fraction of its parent's text is the article's container.
_MAIN_CONTAINER_MIN_RATIO = 0.7
# A page with less than this fraction of variable text is a near duplicate, so its shared text is not template text.
_OWN_TEXT_RATIO = 0.05


@dataclass(slots=True, eq=False)
class _Region:
    """A page subtree that contains non-boilerplate text.

    ``weight`` is the amount of variable text in the region across the whole host. ``chars``, ``varying`` and
    ``structured`` are character counts for this page: in total, in template slots, and in paragraphs, headings, lists
    and tables. ``links`` counts the characters in excluded link lists.
    """

    term: Term
    parts: list[_Region] = field(default_factory=list)
    weight: int = 0
    chars: int = 0
    varying: int = 0
    structured: int = 0
    links: int = 0
    has_title: bool = False

    def outermost(self, predicate: Callable[[_Region], object]) -> Iterator[_Region]:
        stack = [self]
        while stack:
            if predicate(region := stack.pop()):
                yield region
            else:
                stack.extend(region.parts)


def find_article_blocks(aligned_root: Term, blocks: Sequence[str]) -> list[int]:
    """Return the indices of the ``blocks`` that belong to the article, in no particular order."""
    page = _build_region_tree(aligned_root, blocks)
    if not page.chars:
        page = _build_region_tree(
            aligned_root,
            blocks,
            spared=_find_misclassified_article(aligned_root, blocks),
        )
    is_near_duplicate = page.varying < _OWN_TEXT_RATIO * page.chars
    scope = [page]
    for tag in ("main", "article"):
        scope = _select_regions_by_tag(scope, tag) or scope
    if scope[0] is page:
        scope = _select_main_regions(page, is_near_duplicate)
    return _select_content_blocks(scope, is_near_duplicate)


def _build_region_tree(
    aligned_root: Term, blocks: Sequence[str], spared: Term | None = None
) -> _Region:
    stack = [(aligned_root, False, False)]
    visited = []
    regions = []
    while stack:
        term, in_prose, in_structure = entry = stack.pop()
        visited.append(entry)
        in_prose, in_structure = (
            in_prose or term.tag in _PROSE,
            in_structure or term.tag in _STRUCTURED,
        )
        stack += [(child, in_prose, in_structure) for child in term.body]
    for term, in_prose, in_structure in reversed(visited):
        if term.texts:
            regions.append(_build_text_region(term, blocks, in_prose, in_structure))
        else:
            regions.append(
                _build_parent_region(term, pop_last(regions, len(term.body)), spared)
            )
    return regions[0]


def _build_text_region(
    term: Term, blocks: Sequence[str], in_prose: bool, in_structure: bool
) -> _Region:
    stats = term.texts
    chars = sum(len(blocks[i]) for i in term.blocks or ())
    if not chars or (stats.is_links and not in_prose):
        return _Region(term, links=chars)
    is_slot = not stats.is_constant
    return _Region(
        term,
        [],
        is_slot * (1 + stats.chars - stats.link_chars),
        chars,
        is_slot * chars,
        in_structure * chars,
    )


def _build_parent_region(
    term: Term, children: list[_Region], spared: Term | None
) -> _Region:
    region = _Region(term)
    total_weight = sum(child.weight for child in children)
    for child in children:
        if (
            child.term.furniture >= BoilerplateLevel.BY_NAME
            and child.term is not spared
        ):
            # Keep the article's own header and its enclosing container, even though they look like boilerplate.
            if not (
                child.has_title
                and (
                    term.tag == "article"
                    or child.weight >= _MAIN_CONTAINER_MIN_RATIO * total_weight
                )
            ):
                continue
        region.links += child.links
        if child.chars:
            region.parts.append(child)
            region.weight, region.chars = (
                region.weight + child.weight,
                region.chars + child.chars,
            )
            region.varying, region.structured = (
                region.varying + child.varying,
                region.structured + child.structured,
            )
            region.has_title |= child.has_title or (
                term.tag in ("h1", "main") and child.weight > 0
            )
    return region


def _find_misclassified_article(
    aligned_root: Term, blocks: Sequence[str]
) -> Term | None:
    """Find the largest article, or region with a heading, that was flagged as boilerplate by name alone.

    Used as a fallback when boilerplate removal leaves a page with no text.
    """
    flagged, stack = [], [aligned_root]
    while stack:
        if (term := stack.pop()).furniture < BoilerplateLevel.BY_NAME:
            stack.extend(term.body)
        elif term.furniture == BoilerplateLevel.BY_NAME:
            flagged.append(_build_region_tree(term, blocks))
    candidates = (
        region
        for region in flagged
        if region.term.tag == "article" or any(region.outermost(_is_heading))
    )
    return max(candidates, key=lambda region: region.chars, default=_Region(None)).term


def _is_heading(region: _Region) -> bool:
    return region.term.tag in HEADINGS


def _select_regions_by_tag(scope: list[_Region], tag: str) -> list[_Region]:
    """Select ``tag`` elements containing the title, or else all of them plus the title if they hold most text."""
    candidates = [
        match
        for region in scope
        for match in region.outermost(lambda node: node.term.tag in (tag, "h1"))
    ]
    tag_matches = [region for region in candidates if region.term.tag == tag]
    if title_matches := [region for region in tag_matches if region.has_title]:
        return title_matches
    has_most_text = any(
        2 * sum(getattr(region, metric) for region in tag_matches)
        > sum(getattr(region, metric) for region in scope)
        for metric in ("varying", "structured")
    )
    return (
        tag_matches + [region for region in candidates if region.has_title]
        if has_most_text
        else []
    )


def _select_main_regions(region: _Region, is_near_duplicate: bool) -> list[_Region]:
    """Select the innermost container with most of the host's variable text, plus siblings that continue the article."""

    def get_weight(node: _Region) -> int:
        return node.chars if is_near_duplicate else node.weight

    scope, total_weight = [], get_weight(region)
    while (
        region.parts
        and 2 * get_weight(largest := max(region.parts, key=get_weight)) > total_weight
    ):
        if largest.term.tag not in _CONTAINERS:
            break
        scope += [
            child
            for child in region.parts
            if child is not largest and _is_article_continuation(child, largest)
        ]
        region = largest
    return [*scope, region]


def _is_article_continuation(sibling: _Region, main_region: _Region) -> bool:
    """Return whether a sibling of the main region is part of the article.

    A sibling is excluded only if it has a boilerplate name, has high link density, or is a container of unstructured
    text next to mostly structured content.
    """
    if (
        sibling.has_title
        or sibling.term.label == main_region.term.label
        or sibling.term.tag not in _CONTAINERS
    ):
        return True
    is_unstructured = (
        not sibling.structured and 2 * main_region.structured > main_region.chars
    )
    return not (
        sibling.term.furniture or 2 * sibling.links > sibling.chars or is_unstructured
    )


def _select_content_blocks(
    scope: Iterable[_Region], is_near_duplicate: bool
) -> list[int]:
    """Return the block indices of template slots and of constant prose that belongs to the article.

    Inside an article element, all constant prose is kept. Elsewhere, only prose between two slots and a subheading
    directly before the first slot are kept, unless they are in a ``div`` with no slots.
    """
    selected, candidates, subheadings = [], [], set()
    stack = [(region, is_near_duplicate, False) for region in scope]
    while stack:
        region, in_article, in_subheading = stack.pop()
        tag = region.term.tag
        block_indices = region.term.blocks or ()
        if region.varying or is_near_duplicate or (region.structured and in_article):
            selected += block_indices
        elif region.structured:
            candidates += block_indices
            subheadings.update(block_indices if in_subheading else ())
        in_article, in_subheading = in_article or tag == "article", in_subheading or (
            tag in HEADINGS and tag != "h1"
        )
        if in_article or region.varying or tag != "div":
            stack += [(child, in_article, in_subheading) for child in region.parts]
    first = min(selected, default=0)
    last = max(selected, default=0)
    return selected + [
        i
        for i in candidates
        if first < i < last or (i + 1 == first and i in subheadings)
    ]
