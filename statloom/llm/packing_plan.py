"""Compute a sequence packing plan from the histogram of chunk lengths.

A *pattern* is a combination of up to three lengths that fills a sequence exactly. The repeat count
of each pattern is found by non-negative least squares against the histogram (Krell et al., 2021).
The counts are rounded, and the remaining chunks are packed greedily. The cost depends on the
sequence length, not on the number of chunks.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from statloom.llm.words import sizes_to_offsets

_PRICING_ROUNDS = 12
_STEPS_PER_PRICING = 60

Pattern = tuple[tuple[int, ...], int]
"""The chunk lengths in a sequence, and the number of sequences with that layout."""


@dataclass(frozen=True)
class Placement:
    """Maps each chunk to its global token position in the concatenation of all sequences.

    Chunks are indexed by length, then by rank. Run ``i`` starts at chunk index ``firsts[i]``: its
    first chunk is at ``positions[i]``, and subsequent chunks are ``strides[i]`` tokens apart.
    """

    first_of_length: np.ndarray
    firsts: np.ndarray
    positions: np.ndarray
    strides: np.ndarray

    def position(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each chunk's global position, given its rank among chunks of the same length."""
        chunk_indices = self.first_of_length[lengths] + ranks
        runs = np.searchsorted(self.firsts, chunk_indices, side="right") - 1
        return (
            self.positions[runs]
            + (chunk_indices - self.firsts[runs]) * self.strides[runs]
        )


def plan_packing(histogram: np.ndarray, max_gap: int) -> Placement:
    """Pack ``histogram[n]`` chunks of each length ``n`` into sequences of ``len(histogram) - 1``.

    Chunks whose sequence would need more than ``max_gap`` padding tokens are instead concatenated
    after all the others, where they may cross sequence boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.tolist()
    patterns = exact_patterns(histogram)
    selected = [
        *_round_pattern_counts(patterns, solve_repeats(patterns, histogram), remaining),
        *_pack_greedily(remaining),
    ]

    length_offsets = sizes_to_offsets(histogram)
    next_chunk = length_offsets.tolist()
    runs = []
    position = 0
    for lengths, repeats in (
        pattern for pattern in selected if window - sum(pattern[0]) <= max_gap
    ):
        for length, offset in zip(lengths, sizes_to_offsets(lengths).tolist()):
            runs.append((next_chunk[length], position + offset, window))
            next_chunk[length] += repeats
        position += repeats * window
    for length in range(window, 0, -1):
        if n_unassigned := length_offsets[length + 1] - next_chunk[length]:
            runs.append((next_chunk[length], position, length))
            position += n_unassigned * length
    return Placement(
        length_offsets, *np.array(sorted(runs), np.int64).reshape(-1, 3).T.copy()
    )


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate descending triples of observed lengths that fill a sequence; 0 is an empty slot."""
    window = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    lengths = np.flatnonzero(is_present)
    patterns = [np.empty((0, 3), np.int64)]
    for longest in lengths[3 * lengths >= window]:
        remainder = window - longest
        middle = lengths[
            (2 * lengths >= remainder) & (lengths <= min(longest, remainder))
        ]
        middle = middle[is_present[remainder - middle]]
        patterns.append(
            np.column_stack([np.full(len(middle), longest), middle, remainder - middle])
        )
    return np.concatenate(patterns)


def solve_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses an active-set method. Each round adds, for each length, the pattern that would reduce the
    error fastest, optimises the active patterns' counts, and drops those that reach zero.
    """
    repeats = np.zeros(len(patterns))
    slots = np.ascontiguousarray(patterns.T)
    # Many patterns tie initially. Jitter the gains to spread the selection across lengths.
    jitter = np.random.default_rng(0).uniform(0.9, 1, len(patterns))
    for _ in range(_PRICING_ROUNDS):
        active = np.flatnonzero(repeats)
        gains = (
            _compute_residual(slots[:, active], repeats[active], histogram)[slots].sum(
                axis=0
            )
            * jitter
        )
        best_gains = np.zeros(len(histogram))
        for lengths in slots:
            np.maximum.at(best_gains, lengths, gains)
        active = np.flatnonzero(
            (repeats > 0) | (gains > 1e-6) & (gains == best_gains[slots]).any(axis=0)
        )
        repeats[active] = _projected_gradient_descent(
            slots[:, active], repeats[active], histogram
        )
    return repeats


def _compute_residual(
    slots: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        slots.ravel(), np.tile(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    slots: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent on the repeat counts.

    Each pattern's step size is limited by how often its lengths occur across the patterns.
    """
    usage_counts = np.bincount(slots.ravel(), minlength=len(histogram))
    usage_counts[0] = 0
    step_sizes = 1 / usage_counts[slots].sum(axis=0)
    lookahead = repeats
    for step in range(_STEPS_PER_PRICING):
        updated = np.maximum(
            lookahead
            + step_sizes
            * _compute_residual(slots, lookahead, histogram)[slots].sum(axis=0),
            0,
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def _round_pattern_counts(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> Iterator[Pattern]:
    """Round counts by the largest remainder method, limited by the ``remaining`` chunks."""
    active = np.flatnonzero(repeats)
    fractions, floors = np.modf(repeats[active])
    floor_counts = [
        (i, int(floors[i])) for i in np.argsort(-floors, kind="stable") if floors[i]
    ]
    increments = [(i, 1) for i in np.argsort(-fractions, kind="stable")]
    for i, n_requested in floor_counts + increments:
        lengths = tuple(filter(None, patterns[active[i]].tolist()))
        if n_allocated := _allocate_pieces(lengths, n_requested, remaining):
            yield lengths, n_allocated


def _pack_greedily(remaining: list[int]) -> Iterator[Pattern]:
    """Fill sequences with the longest chunks that fit, repeating each until a length runs out."""
    lengths = [length for length, count in enumerate(remaining) if count]
    while lengths:
        pattern, capacity, index = [], len(remaining) - 1, len(lengths)
        while index := bisect_right(lengths, capacity, hi=index):
            index -= 1
            n_chunks = min(remaining[lengths[index]], capacity // lengths[index])
            pattern += [lengths[index]] * n_chunks
            capacity -= lengths[index] * n_chunks
        yield tuple(pattern), _allocate_pieces(
            tuple(pattern), remaining[pattern[0]], remaining
        )
        for length in {length for length in pattern if not remaining[length]}:
            lengths.remove(length)


def _allocate_pieces(
    lengths: tuple[int, ...], max_repeats: int, remaining: list[int]
) -> int:
    """Deduct chunks for up to ``max_repeats`` sequences from ``remaining``, in place.

    Returns the number of sequences allocated.
    """
    required = Counter(lengths)
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in required.items())
    )
    for length, count in required.items():
        remaining[length] -= count * repeats
    return repeats
