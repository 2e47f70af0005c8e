"""Signature trees over token sets, and a similarity join by dual-tree traversal. This code runs on executors.

Each node stores the bitwise OR of the token bitmaps in its subtree and the range of set sizes. The
intersection of two node bitmaps is an upper bound on the overlap of any two sets in their subtrees,
so a node pair is pruned with all its descendants when that bound is too low for its sizes. Each
token has its own bit, so the bound is the exact overlap at the leaves.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from termwise.llm.shingles import ShingleSets

FANOUT = 4

# Limits on the node pairs and the 64-bit bitmap words compared in one traversal step.
_PAIRS_PER_STEP = 4096
_WORDS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class Level:
    """One level of a signature tree. The children of node ``i`` start at index ``FANOUT * i`` in the level below."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_bits: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Level":
        child_offsets = np.arange(0, len(self), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.min_size, child_offsets),
            np.maximum.reduceat(self.max_size, child_offsets),
            np.maximum.reduceat(self.max_bits, child_offsets),
        )


def build_tree(sets: ShingleSets, vocabulary: np.ndarray, height: int) -> list[Level]:
    """Build the tree levels, leaves first, preserving the order of ``sets``. Only tokens in ``vocabulary`` get a bit."""
    bits = np.minimum(np.searchsorted(vocabulary, sets.tokens), len(vocabulary) - 1)
    has_bit = vocabulary[bits] == sets.tokens
    set_ids = sets.owners[has_bit]
    bits = bits[has_bit]
    num_words = -(-len(vocabulary) // 64)
    bitmaps = np.zeros(len(sets.sizes) * num_words, np.uint64)
    np.add.at(
        bitmaps,
        set_ids * num_words + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    levels = [
        Level(
            bitmaps.reshape(-1, num_words),
            sets.sizes,
            sets.sizes,
            np.bincount(set_ids, minlength=len(sets.sizes)),
        )
    ]
    while len(levels) <= height:
        levels.append(levels[-1].parents())
    return levels


def find_similar_pairs(
    left: ShingleSets,
    right: ShingleSets,
    threshold: Fraction,
    should_prune: Callable[[int, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left and right indexes of the set pairs with Jaccard similarity of at least ``threshold``.

    In a self-join (both sides are the same object), each pair is yielded once. The optional callback
    ``should_prune(span, a, b)`` returns a mask of node pairs to skip, where each node covers ``span`` sets.
    """
    vocabulary = (
        _repeated_tokens(left.tokens)
        if left is right
        else _repeated_tokens(
            np.append(_distinct_tokens(left), _distinct_tokens(right))
        )
    )
    if not len(vocabulary):
        return
    height = 0
    while FANOUT**height < max(len(left.sizes), len(right.sizes)):
        height += 1
    left_tree = build_tree(left, vocabulary, height)
    right_tree = left_tree if left is right else build_tree(right, vocabulary, height)
    batch_size = min(
        _PAIRS_PER_STEP, 1 + _WORDS_PER_STEP // left_tree[0].bitmaps.shape[1]
    )

    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, a, b = stack.pop()
        is_candidate = (a < len(left_tree[height])) & (b < len(right_tree[height]))
        if left is right:
            is_candidate &= a <= b if height else a < b
        a, b = a[is_candidate], b[is_candidate]
        if should_prune:
            is_candidate = ~should_prune(FANOUT**height, a, b)
            a, b = a[is_candidate], b[is_candidate]
        a, b = _filter_candidate_pairs(
            left_tree[height], a, right_tree[height], b, threshold
        )
        if height:
            child_pairs = np.arange(FANOUT * FANOUT)
            a, b = (FANOUT * a[:, None] + child_pairs // FANOUT).ravel(), (
                FANOUT * b[:, None] + child_pairs % FANOUT
            ).ravel()
            stack += [
                (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                for i in range(0, len(a), batch_size)
            ][::-1]
        elif len(a):
            yield a, b


def find_spanning_edges(
    left: ShingleSets,
    left_groups: np.ndarray,
    right: ShingleSets,
    right_groups: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest over the groups with the same connected components as the full set of similar pairs.

    Node pairs whose sets are all in one component already are pruned, so a large cluster of
    near-duplicates costs about one comparison per set.
    """
    groups, codes = np.unique(np.append(left_groups, right_groups), return_inverse=True)
    left_codes = codes[: len(left_groups)]
    right_codes = codes[len(left_groups) :]
    roots = np.arange(len(groups))

    def get_common_root(
        group_codes: np.ndarray, span: int, sentinel: int
    ) -> np.ndarray:
        set_roots = roots[group_codes]
        node_offsets = np.arange(0, len(group_codes), span)
        min_roots = np.minimum.reduceat(set_roots, node_offsets)
        return np.where(
            min_roots == np.maximum.reduceat(set_roots, node_offsets),
            min_roots,
            sentinel,
        )

    def is_same_component(span: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (
            get_common_root(left_codes, span, -1)[a]
            == get_common_root(right_codes, span, -2)[b]
        )

    for a, b in find_similar_pairs(left, right, threshold, is_same_component):
        _union_groups(roots, left_codes[a], right_codes[b])
    is_merged = roots != np.arange(len(groups))
    return groups[is_merged], groups[roots[is_merged]]


def _filter_candidate_pairs(
    left: Level, a: np.ndarray, right: Level, b: np.ndarray, threshold: Fraction
):
    """Keep the node pairs that may contain similar sets. The size filter runs first as it is cheaper than the bitmap filter."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(
        -numerator * (left.min_size[a] + right.min_size[b]) // (numerator + denominator)
    )
    is_candidate = (
        (np.minimum(left.max_bits[a], right.max_bits[b]) >= min_overlap)
        & (denominator * left.max_size[a] >= numerator * right.min_size[b])
        & (denominator * right.max_size[b] >= numerator * left.min_size[a])
    )
    a, b = a[is_candidate], b[is_candidate]
    is_candidate = (
        np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(axis=1, dtype=np.int64)
        >= min_overlap[is_candidate]
    )
    return a[is_candidate], b[is_candidate]


def _union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the groups of each pair in place, compressing paths so that ``roots`` points to each group's lowest member."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _distinct_tokens(sets: ShingleSets) -> np.ndarray:
    return np.unique_counts(sets.tokens).values


def _repeated_tokens(tokens: np.ndarray) -> np.ndarray:
    values, counts = np.unique(tokens, return_counts=True)
    return values[counts > 1]
