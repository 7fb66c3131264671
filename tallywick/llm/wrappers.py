"""Wrapper induction: union-free regular expressions over the tags and text of a host's pages (Crescenzi et al., 2001).

A page is converted to an expression by collapsing repeats into groups. Two expressions are aligned left to right:
text mismatches become slots, and tag mismatches become repeated or optional groups.
Malformed pages can nest arbitrarily deep, so trees are traversed with explicit stacks instead of recursion.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tallywick.llm.markup import Element, BoilerplateLevel, Text

_TEXT, _GROUP = "#text", "#group"
_MIN_CONSTANT_PAGES = 3
# These are general-purpose layout tags, so siblings only count as repeats if their structure also matches.
_GENERIC_TAGS = frozenset("div section table tbody td tr".split())


class TextStats(NamedTuple):
    """Aggregate text statistics for one wrapper position. A hash becomes ``None`` as soon as two values differ."""

    count: int
    chars: int
    link_chars: int
    text_hash: int | None
    page_hash: int | None

    def plus(self, other: TextStats) -> TextStats:
        return TextStats(
            self.count + other.count,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.text_hash if self.text_hash == other.text_hash else None,
            self.page_hash if self.page_hash == other.page_hash else None,
        )

    @property
    def is_links(self) -> bool:
        return 2 * self.link_chars > self.chars

    @property
    def is_constant(self) -> bool:
        """Whether this is template text: identical across enough pages, not all of which are duplicates."""
        return (
            self.text_hash is not None
            and self.page_hash is None
            and self.count >= _MIN_CONSTANT_PAGES
        )


@dataclass(slots=True)
class Term:
    """An element, sibling group or text node. ``blocks`` indexes the current page's text blocks at this position.

    ``has_twin`` is set if the term has a sibling with the same label on any page.
    """

    tag: str
    label: str
    body: Sequence[Term] = ()
    texts: TextStats | None = None
    furniture: int = BoilerplateLevel.NO
    is_optional: bool = False
    is_repeated: bool = False
    has_twin: bool = False
    blocks: list[int] | None = None
    index: _BodyIndex | None = field(default=None, compare=False, repr=False)

    def __str__(self) -> str:
        rendered: list[str] = []
        for term in reversed(list(self.walk())):
            if term.texts:
                inner = "CONSTANT" if term.texts.is_constant else "SLOT"
            else:
                inner = " ".join(pop_last(rendered, len(term.body)))
                inner = (
                    inner if term.tag == _GROUP else f"<{term.tag}>{inner}</{term.tag}>"
                )
            quantifier = ("", "?", "+", "*")[term.is_optional + 2 * term.is_repeated]
            rendered.append(f"({inner}){quantifier}" if quantifier else inner)
        return rendered[0]

    def walk(self) -> Iterator[Term]:
        """Yield terms in right-to-left pre-order. Reversing the result gives a post-order traversal."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(term.body)

    def to_json(self) -> str:
        return json.dumps(list(map(_fields, self.walk())), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Term:
        stack: list[Term] = []
        for tag, label, num_children, stats, *flags in reversed(json.loads(text)):
            stack.append(
                cls(
                    tag,
                    label,
                    pop_last(stack, num_children),
                    stats and TextStats(*stats),
                    *flags,
                )
            )
        return stack[0]


def pop_last(stack: list, count: int) -> list:
    """Remove the last ``count`` items and return them in their original order."""
    start = len(stack) - count
    items = stack[start:]
    del stack[start:]
    return items


def build_page_expression(page: Element, pages: int = 1) -> tuple[Term, list[str]]:
    """Return the page's expression and text blocks. The expression matches only this page, up to repeat counts.

    ``pages`` is the page count recorded for each text. Pass 0 when aligning with a wrapper that already includes
    this page.
    """
    blocks: list[str] = []
    stack: list[Term] = []
    # Treat pages that differ only in digits (e.g. dates or counters) as duplicates.
    page_hash = xxh3_64_intdigest(
        "\n".join(_fingerprint_texts(page)).encode().translate(None, b"0123456789")
    )
    for node in reversed(list(page.walk())):
        if isinstance(node, Element):
            body = _collapse_repeats(
                _mark_duplicate_siblings(pop_last(stack, len(node.children)))
            )
            stack.append(Term(node.tag, node.label, body, None, node.furniture))
        else:
            stats = TextStats(
                pages,
                len(node.text),
                node.link_chars,
                xxh3_64_intdigest(node.text.encode()),
                page_hash,
            )
            stack.append(Term(_TEXT, _TEXT, texts=stats, blocks=[len(blocks)]))
            blocks.append(node.text)
    for term in stack[0].walk():
        if term.texts and term.texts.count > pages:
            term.texts = term.texts._replace(count=pages)
    return stack[0], blocks


def generalise(left: Term, right: Term) -> Term:
    """Merge two terms with the same label into an expression matching both, which takes ownership of their blocks."""
    unaligned: list[tuple[Term, Term, Term]] = []
    result = _merge(left, right, unaligned)
    while unaligned:
        merged, left, right = unaligned.pop()
        merged.body = _align(left.body, right.body, unaligned)
    return result


def align_page(wrapper: Term, page: Term) -> Term:
    """Merge the page's terms with the matching wrapper terms, skipping unmatched wrapper terms."""
    unaligned: list[tuple[Term, Term, Term]] = []
    result = _merge(wrapper, page, unaligned)
    while unaligned:
        merged, left, right = unaligned.pop()
        left.index = left.index or _BodyIndex(left.body)
        merged.body = _align(left.index.body, right.body, unaligned, left.index)
    return result


class _BodyIndex:
    """Index of positions in a body: ``places`` by term label, and ``groups`` by the label of a group's first term.

    Merging layouts in different orders can leave a named element that occurs at most once per page at several
    positions, each covering a subset of its pages. In ``body``, all of those positions share one merged term.
    """

    def __init__(self, body: Sequence[Term]):
        self.body = list(body)
        self.places = {}
        self.groups = {}
        for pos, term in enumerate(body):
            self.places.setdefault(term.label, []).append(pos)
            if term.tag == _GROUP:
                self.groups.setdefault(term.body[0].label, []).append(pos)
        for label, positions in self.places.items():
            terms = [body[pos] for pos in positions]
            is_named = terms[0].tag not in (label.removesuffix("."), _GROUP)
            if is_named and not any(term.has_twin for term in terms):
                merged = reduce(generalise, terms)
                for pos in positions:
                    self.body[pos] = merged

    def stops(self, terms: Sequence[Term]) -> list[int]:
        """Return the sorted positions where a match with any of ``terms`` could start, then the end position."""
        labels = {term.label for term in terms} | {
            term.body[0].label for term in terms if term.tag == _GROUP
        }
        candidates = (
            pos
            for label in labels
            for lookup in (self.places, self.groups)
            for pos in lookup.get(label, ())
        )
        return [*sorted(candidates), len(self.body)]


def _merge(left: Term, right: Term, unaligned: list[tuple[Term, Term, Term]]) -> Term:
    """Merge two terms, leaving the body empty. Non-text terms are added to ``unaligned`` for later alignment."""
    blocks = left.blocks or right.blocks
    if left.blocks and right.blocks:
        blocks.extend(right.blocks)
    merged = Term(
        left.tag,
        left.label,
        (),
        left.texts and left.texts.plus(right.texts),
        left.furniture,
        left.is_optional or right.is_optional,
        left.is_repeated or right.is_repeated,
        left.has_twin or right.has_twin,
        blocks,
    )
    if not left.texts:
        unaligned.append((merged, left, right))
    return merged


def _align(
    left: Sequence[Term],
    right: Sequence[Term],
    unaligned: list[tuple[Term, Term, Term]],
    index: _BodyIndex | None = None,
) -> list[Term]:
    """Align two term sequences. If an ``index`` of ``left`` is given, unmatched left terms are omitted."""
    result, i, j = [], 0, 0
    left_positions = index.places if index else {}
    right_positions = {}
    candidates = None
    while i < len(left) and j < len(right):
        if left[i].label == right[j].label:
            result.append(_merge(left[i], right[j], unaligned))
            i, j = i + 1, j + 1
        elif occurrence := _match_group_occurrence(left[i], right, j):
            result.append(_merge(left[i], occurrence, unaligned))
            i, j = i + 1, j + len(occurrence.body)
        elif occurrence := _match_group_occurrence(right[j], left, i):
            result.append(_merge(occurrence, right[j], unaligned))
            i, j = i + len(occurrence.body), j + 1
        elif _distance_to_match(
            left, left_positions, i, right[j]
        ) <= _distance_to_match(right, right_positions, j, left[i]):
            if index:
                candidates = candidates or index.stops(right)
                i = candidates[bisect_left(candidates, i + 1)]
            else:
                result.append(_as_optional(left[i]))
                i += 1
        else:
            result.append(_as_optional(right[j]))
            j += 1
    if i < len(left) or j < len(right):
        result += map(_as_optional, right[j:] if index else [*left[i:], *right[j:]])
    return result


def _match_group_occurrence(
    group: Term, terms: Sequence[Term], start: int
) -> Term | None:
    """Return the terms at ``start`` as a single occurrence of the repeated ``group``, or ``None`` on a mismatch."""
    if group.tag == _GROUP and terms[start].label == group.body[0].label:
        if (
            candidate := _group(terms[start : start + len(group.body)])
        ).label == group.label:
            return candidate
    return None


def _distance_to_match(
    terms: Sequence[Term], positions: dict[str, list[int]], start: int, target: Term
) -> float:
    """Return the number of terms to skip from ``start`` to match ``target``, or infinity if there is no match.

    ``positions`` indexes ``terms`` by label and is populated on first use.
    """
    if not positions:
        for pos, term in enumerate(terms):
            positions.setdefault(term.label, []).append(pos)
    matches = positions.get(target.label, ())
    return (
        matches[next_match] - start
        if (next_match := bisect_left(matches, start)) < len(matches)
        else math.inf
    )


def _mark_duplicate_siblings(terms: list[Term]) -> list[Term]:
    first_by_label: dict[str, Term] = {}
    for term in terms:
        if (first := first_by_label.setdefault(term.label, term)) is not term:
            first.has_twin = term.has_twin = True
    return terms


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each run of matching siblings, or matching sibling sequences of any length, into one repeated term."""
    period, signatures = 0, None
    while 2 * (period := period + 1) <= len(terms):
        signatures = signatures or [
            (
                term.label,
                term.tag in _GENERIC_TAGS and list(map(_term_signature, term.body)),
            )
            for term in terms
        ]
        collapsed, prev_end = [], 0
        for start, end in _find_tandem_repeats(signatures, period):
            body = terms[start : start + period]
            for repeat_start in range(start + period, end, period):
                body = list(
                    map(generalise, body, terms[repeat_start : repeat_start + period])
                )
            collapsed += [
                *terms[prev_end:start],
                body[0] if period == 1 else _group(body),
            ]
            collapsed[-1].is_repeated, prev_end = True, end
        if collapsed:
            terms, signatures = collapsed + terms[prev_end:], None
    return terms


def _find_tandem_repeats(
    signatures: Sequence, period: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges, left to right, where a sequence of ``period`` signatures occurs at least twice in a row.

    Probing every ``period`` positions is sufficient, since a run's first occurrence must contain one of them.
    """
    probe, prev_end = period - 1, 0
    while probe + period < len(signatures):
        start = end = probe
        while (
            end + period < len(signatures)
            and signatures[end] == signatures[end + period]
        ):
            end += 1
        while (
            prev_end < start
            and probe < end
            and signatures[start - 1] == signatures[start - 1 + period]
        ):
            start -= 1
        if end - start >= period:
            yield start, (prev_end := end + period - (end - start) % period)
        probe = max(probe, prev_end - 1) + period


def _term_signature(term: Term) -> tuple:
    return term.label, term.texts and term.texts.is_links


def _group(body: Sequence[Term]) -> Term:
    return Term(_GROUP, f"({' '.join(term.label for term in body)})", body)


def _as_optional(term: Term) -> Term:
    if term.is_optional:
        return term
    flags = term.furniture, True, term.is_repeated, term.has_twin
    return Term(term.tag, term.label, term.body, term.texts, *flags, term.blocks)


def _fields(term: Term) -> list:
    flags = term.furniture, term.is_optional, term.is_repeated, term.has_twin
    return [term.tag, term.label, len(term.body), term.texts, *flags]


def _fingerprint_texts(page: Element) -> Iterator[str]:
    """Yield the texts used to detect duplicate pages. Skips menus and ads, which may differ between duplicates."""
    stack: list[Element | Text] = [page]
    while stack:
        if isinstance(node := stack.pop(), Element):
            stack.extend(
                ()
                if node.furniture >= BoilerplateLevel.BY_NAME
                else reversed(node.children)
            )
        elif 2 * node.link_chars <= len(node.text):
            yield node.text
