"""Build the word-level suffix subtree for one group of suffixes and use it to find repeated spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ROOT = 0


@dataclass(frozen=True)
class Subtree:
    """A compacted trie. Its internal nodes have a ``parent`` and a ``depth`` in words, and the root is node 0.

    Suffix ``i`` is a leaf of the node ``leaf_parent[i]``. The path to an internal node is a right-maximal repeat:
    extending it to the right would lose at least one occurrence.
    """

    parent: np.ndarray
    depth: np.ndarray
    leaf_parent: np.ndarray

    @classmethod
    def build(cls, words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> Subtree:
        """Build the tree of the suffixes ``words[start : start + length]`` top-down, one word at a time.

        Each suffix is only read until its prefix is unique, which usually takes a few words.
        """
        parent, depth, leaf_counts = np.zeros((3, len(starts) + 1), dtype=np.int64)
        leaf_parent = np.full(len(starts), _ROOT)
        active = np.arange(len(starts))
        num_nodes, level = 1, 0
        while len(active := active[lengths[active] > level]):
            branch_ids, first_indices, counts = _factorize_pairs(
                leaf_parent[active], _encode_words(words, starts[active] + level)
            )
            nodes = leaf_parent[active[first_indices]]
            # If all suffixes of a node take the same branch, extend its incoming edge instead of adding a child.
            splits = np.flatnonzero((counts > 1) & (counts != leaf_counts[nodes]))
            new_nodes = num_nodes + np.arange(len(splits))
            parent[new_nodes], leaf_counts[new_nodes], nodes[splits] = (
                nodes[splits],
                counts[splits],
                new_nodes,
            )
            num_nodes = num_nodes + len(splits)
            level = level + 1
            depth[nodes[counts > 1]] = level
            is_shared = counts[branch_ids] > 1
            active = active[is_shared]
            leaf_parent[active] = nodes[branch_ids[is_shared]]
        return cls(parent[:num_nodes], depth[:num_nodes], leaf_parent)


def find_repeated_spans(
    words: pa.Array,
    starts: np.ndarray,
    lengths: np.ndarray,
    context_lengths: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the span around each suffix covered by repeats of at least ``min_words`` shared with an earlier suffix.

    Suffixes must be in corpus order. Each has ``lengths`` words (at most ``min_words``) and ``context_lengths`` words
    of left context (fewer than ``min_words``). Returns the start and exclusive end of each span, relative to the start
    of the suffix; they are equal if there is no repeat.

    A node of depth ``min_words - n`` is a long enough repeat for leaves that share ``n`` words of left context, so
    each suffix moves toward the root as its repeat is extended to the left.
    """
    tree = Subtree.build(words, starts, lengths)
    span_starts, span_ends = np.zeros((2, len(starts)), dtype=np.int64)
    active = np.flatnonzero(tree.depth[tree.leaf_parent] + context_lengths >= min_words)
    nodes = tree.leaf_parent[active]
    context_ids = np.zeros(len(active), dtype=np.int64)
    extension = 0
    while len(active):
        min_depth = min_words - extension
        nodes = np.where(
            tree.depth[tree.parent[nodes]] >= min_depth, tree.parent[nodes], nodes
        )
        candidates = np.flatnonzero(tree.depth[nodes] >= min_depth)
        _, first_indices, _ = _factorize_pairs(
            nodes[candidates], context_ids[candidates]
        )
        duplicates = active[np.delete(candidates, first_indices)]
        span_starts[duplicates], span_ends[duplicates] = -extension, np.maximum(
            span_ends[duplicates], min_depth
        )

        extension += 1
        extendable = np.flatnonzero(context_lengths[active] >= extension)
        context_ids, _, counts = _factorize_pairs(
            context_ids[extendable],
            _encode_words(words, starts[active[extendable]] - extension),
        )
        is_shared = counts[context_ids] > 1
        active = active[extendable[is_shared]]
        nodes = nodes[extendable[is_shared]]
        context_ids = context_ids[is_shared]
    return span_starts, span_ends


def _encode_words(words: pa.Array, positions: np.ndarray) -> np.ndarray:
    """Dictionary-encode the words at ``positions``, giving each distinct word its own integer code."""
    return words.take(positions).dictionary_encode().indices.to_numpy()


def _factorize_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an integer code for each pair, plus the first index and count of each distinct pair."""
    pairs = major << 32 | minor
    _, first_indices, codes, counts = np.unique(
        pairs, return_index=True, return_inverse=True, return_counts=True
    )
    return codes, first_indices, counts
