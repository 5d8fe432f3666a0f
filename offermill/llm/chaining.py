"""Seed chaining and alignment, for finding approximately matching passages in two texts.

Positions are word offsets. A *match* is a run of identical words, and a *chain* is a list of
matches that appear in the same order in both texts.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

GAP_PENALTY = 0.05


class Match(NamedTuple):
    at: int
    source_at: int
    length: int


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def chain_seeds(seeds: Sequence[tuple[int, int]], seed_words: int) -> list[list[Match]]:
    """Group seeds, given as (text position, source position) pairs, into collinear chains.

    A chain's score is its matched word count minus ``GAP_PENALTY`` per word skipped in either text.
    The penalty is separable by match, so a sweep over the text finds each match's best predecessor
    with a prefix-maximum query on a Fenwick tree of source positions. Chains are extracted in
    descending score order, and every match belongs to exactly one chain.
    """
    matches = _merge_overlapping_seeds(sorted(seeds), seed_words)
    source_ends = sorted({match.source_at + match.length for match in matches})
    pending = sorted(
        range(len(matches)), key=lambda i: -matches[i].at - matches[i].length
    )
    tree = _MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for pos, source_pos, length in matches:
        while (ended := matches[pending[-1]]).at + ended.length <= pos:
            index = pending.pop()
            source_end = ended.source_at + ended.length
            adjusted_score = scores[index] + GAP_PENALTY * (
                ended.at + ended.length + source_end
            )
            tree.offer(bisect_right(source_ends, source_end), (adjusted_score, index))
        adjusted_score, index = tree.best(bisect_right(source_ends, source_pos))
        gain = adjusted_score - GAP_PENALTY * (pos + source_pos)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)
    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=lambda i: -scores[i]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align(
    text: Sequence[int],
    source: Sequence[int],
    chain: list[Match],
    edit_cost: int,
    lookahead_edits: int,
    min_words: int = 0,
) -> Iterator[Passage]:
    """Yield the aligned passages of a chain, each with at most one edit per ``edit_cost`` words.

    A match is extended to the left, and to the right across the chain's gaps, to maximize the
    score: the word count minus ``edit_cost`` per edit. Extension stops after ``lookahead_edits``
    edits without improvement, and a new passage starts at the next match not yet covered.
    If a passage is shorter than twice ``min_words``, part of it could be dropped as too short, so
    the extension is retried with a lookahead of as many edits as that length allows.
    """
    covered_end = 0
    for pos, source_pos, length in chain:
        if pos + length <= covered_end:
            continue
        for lookahead in lookahead_edits, max(
            lookahead_edits, 2 * min_words // edit_cost
        ):
            left, source_left, left_edits = _extend_alignment(
                text, source, pos, source_pos, -1, edit_cost, lookahead
            )
            right, source_right, right_edits = _extend_alignment(
                text, source, pos, source_pos, 1, edit_cost, lookahead
            )
            if left + right >= 2 * min_words:
                break
        covered_end = pos + right
        edits = left_edits + right_edits
        yield Passage(
            pos - left,
            covered_end,
            source_pos - source_left,
            source_pos + source_right,
            edits,
        )


def compute_alignment_extents(
    text: np.ndarray,
    source: np.ndarray,
    pos: np.ndarray,
    source_pos: np.ndarray,
    edit_cost: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best left and right alignment lengths, in text words, at each pair of positions.

    Computes the full Smith-Waterman tables. Each cell packs a score in its high bits and a length
    in its low bits. Each column is offset by its cumulative gap cost, so a running maximum handles
    skipped source words. The forward and reverse tables are stacked horizontally, with the reverse
    table offset to exceed every cell of the forward one.
    """
    score_unit = 1 << len(text).bit_length()
    width = 2 * len(source) + 2
    gap_cost = edit_cost * score_unit
    reverse_offset = (gap_cost + 2 * score_unit) * (len(source) + 2)
    dtype = np.int32 if 2 * reverse_offset < 2**31 else np.int64
    is_match = text[:, None] == source
    gains = np.hstack(
        [is_match, np.zeros((len(text), 1), bool), is_match[::-1, ::-1]]
    ) * dtype(gap_cost)
    gains += score_unit + 1
    col_offsets = np.arange(len(source) + 1, dtype=dtype) * gap_cost
    skip_gain = np.full(width - 1, 1 - gap_cost, dtype)
    table = np.tile(
        np.concatenate([col_offsets, col_offsets + reverse_offset]), (len(text) + 1, 1)
    )
    for diagonal, above, row, gain in zip(
        table[:, :-1], table[:, 1:], table[1:, 1:], gains
    ):
        gain += diagonal
        np.maximum(gain, above + skip_gain, out=gain)
        np.maximum.accumulate(np.maximum(gain, row, out=gain), out=row)
    indices = pos * width + source_pos
    return table.take(indices) & (score_unit - 1), table.take(
        table.size - 1 - indices
    ) & (score_unit - 1)


class _MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix-maximum queries."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        while index < len(self._nodes) and self._nodes[index] < value:
            self._nodes[index] = value
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        prefix_max = self._nodes[0]
        while index:
            prefix_max = max(prefix_max, self._nodes[index])
            index &= index - 1
        return prefix_max


def _merge_overlapping_seeds(
    seeds: Sequence[tuple[int, int]], seed_words: int
) -> list[Match]:
    """Merge seeds that overlap on the same diagonal into a single match."""
    matches = []
    for pos, source_pos in seeds:
        last = matches[-1] if matches else None
        if last and pos - last.at == source_pos - last.source_at <= last.length:
            matches[-1] = Match(last.at, last.source_at, pos - last.at + seed_words)
        else:
            matches.append(Match(pos, source_pos, seed_words))
    return matches


def _extend_alignment(
    text: Sequence[int],
    source: Sequence[int],
    pos: int,
    source_pos: int,
    step: int,
    edit_cost: int,
    lookahead_edits: int,
) -> tuple[int, int, int]:
    """Return (text words, source words, edits) for the best extension in the direction ``step``.

    For each edit count, a wavefront stores the furthest offset reached on each diagonal (Ukkonen,
    1985), so matching runs cost one comparison per word. Diagonals scoring far below the best are
    pruned (X-drop), and the search stops once the remaining words cannot offset the edit cost.
    """
    text_limit = len(text) - pos if step > 0 else pos
    source_limit = len(source) - source_pos if step > 0 else source_pos
    pos = pos - (step < 0)
    source_pos = source_pos - (step < 0)
    wavefront = {0: 0}
    edits = 0
    best = (0, 0, 0)
    best_score = 0
    max_words = min(text_limit, source_limit)
    x_drop = lookahead_edits * (edit_cost - 1)
    while (
        wavefront
        and edits <= best[2] + lookahead_edits
        and max_words - edit_cost * edits >= best_score
    ):
        next_wavefront, cost = {}, edit_cost * edits
        for diagonal, offset in wavefront.items():
            limit = (
                text_limit
                if text_limit + diagonal < source_limit
                else source_limit - diagonal
            )
            if offset > limit:
                continue
            source_start = source_pos + step * diagonal
            while (
                offset < limit
                and text[pos + step * offset] == source[source_start + step * offset]
            ):
                offset += 1
            score = (offset + diagonal if diagonal < 0 else offset) - cost
            if score >= best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
            if score >= best_score - x_drop:
                if next_wavefront.get(diagonal, -1) <= offset:
                    next_wavefront[diagonal] = offset + 1
                if next_wavefront.get(diagonal - 1, -1) <= offset:
                    next_wavefront[diagonal - 1] = offset + 1
                if next_wavefront.get(diagonal + 1, -1) < offset:
                    next_wavefront[diagonal + 1] = offset
        wavefront, edits = next_wavefront, edits + 1
    return best
