"""Prefilter the excerpts that could share a passage with a text, without running any alignment.

A word missing from the other side requires an edit. So does a missing bigram, either at one of its
words or between them. This gives an upper bound on the score of any alignment, and therefore on how
far a passage can extend from a shared seed. The bound produces no false negatives.
"""

from collections import defaultdict

import numpy as np

from offermill.llm import arrays, words
from offermill.llm.dense_seeds import DenseSeedFinder

# An index entry is a hash whose lowest bits are replaced by an excerpt id.
_EXCERPT_ID_MASK = np.uint64(2**24 - 1)
_MAX_BATCH_CELLS = 2**18


class ExcerptIndex:
    """An inverted index of the unigrams, bigrams and seeds of excerpts given as word codes."""

    def __init__(
        self, excerpts: list[bytes], seed_finder: DenseSeedFinder, edit_cost: int
    ):
        self._dense = seed_finder
        self._edit_cost = edit_cost
        self._lengths = np.array([len(excerpt) // 4 for excerpt in excerpts], np.int64)
        offsets = arrays.lengths_to_offsets(self._lengths)
        codes = np.frombuffer(b"".join(excerpts), np.uint32)
        self._places, self._grams = _grams(codes, offsets, seed_finder.width)
        self._offsets = self._places.searchsorted(offsets)
        self._index = _index(self._grams, self._offsets)

    def prospects(
        self, text: np.ndarray, is_target: np.ndarray, id_limit: int
    ) -> dict[int, list]:
        """Map excerpt ids below ``id_limit`` to text slices where they may match a target word."""
        seeds = self._dense.hashes(text).view(np.uint64) & ~_EXCERPT_ID_MASK
        entries = self._index.searchsorted(seeds)
        counts = self._index.searchsorted(seeds + np.uint64(id_limit)) - entries
        target_cumsum = arrays.lengths_to_offsets(is_target)
        candidates = defaultdict(list)
        for positions in self._stretches(np.flatnonzero(counts), target_cumsum):
            rare_seeds = self._rarest(positions, counts, target_cumsum)
            rare_seeds = rare_seeds[
                np.unique(entries[rare_seeds], return_index=True)[1]
            ]
            excerpt_ids = (
                self._index[
                    arrays.concat_ranges(entries[rare_seeds], counts[rare_seeds])
                ]
                & _EXCERPT_ID_MASK
            )
            excerpt_ids, _ = arrays.count_sorted(np.sort(excerpt_ids).view(np.int64))
            offset = int(positions[0])
            stop = int(positions[-1]) + self._dense.width
            for excerpt_id, start, end in self._narrow(
                text[offset:stop], target_cumsum[offset:], excerpt_ids
            ):
                candidates[excerpt_id].append(slice(offset + start, offset + end))
        return candidates

    def _stretches(
        self, positions: np.ndarray, target_cumsum: np.ndarray
    ) -> list[np.ndarray]:
        regions = self._dense.stretches(positions)
        width = self._dense.width
        return [
            region
            for region in regions
            if target_cumsum[region[-1] + width] > target_cumsum[region[0]]
        ]

    def _rarest(
        self, region: np.ndarray, counts: np.ndarray, target_cumsum: np.ndarray
    ) -> np.ndarray:
        """Select rare seeds such that every passage covering a target word contains one.

        Only excerpts that contain a selected seed are checked.
        """
        selected, pending = [], [region]
        while pending:
            positions = pending.pop()
            is_rare = counts[positions] <= 4 * counts[positions].min()
            selected.append(positions[is_rare])
            pending += self._stretches(positions[~is_rare], target_cumsum)
        return np.concatenate(selected)

    def _narrow(
        self, text: np.ndarray, target_cumsum: np.ndarray, excerpt_ids: np.ndarray
    ) -> list[list]:
        """Bound passages in the text, then in the excerpts, then in the text using those ranges."""
        positions, ngrams = _grams(text, np.array([0, len(text)]), self._dense.width)
        excerpt_ids, starts, ends = self._in_text(
            self._index, excerpt_ids, positions, ngrams, target_cumsum
        )
        if not len(excerpt_ids):
            return []
        n_started, n_ended = (
            np.sort(bounds).searchsorted(positions, "right")
            for bounds in (starts, ends)
        )
        excerpt_ids, _ = arrays.count_sorted(excerpt_ids)
        range_starts, range_ends = self._in_excerpts(
            excerpt_ids, np.sort(ngrams[:, n_started > n_ended], None)
        )
        ngram_indices = arrays.concat_ranges(range_starts, range_ends - range_starts)
        index = _index(
            self._grams[:, ngram_indices],
            arrays.lengths_to_offsets(range_ends - range_starts),
        )
        candidates = self._in_text(
            index, np.arange(len(range_starts)), positions, ngrams, target_cumsum
        )
        candidates[0] = (
            self._offsets.searchsorted(range_starts[candidates[0]], "right") - 1
        )
        return candidates.T.tolist()

    def _in_text(
        self, index, excerpt_ids, positions, ngrams, target_cumsum
    ) -> np.ndarray:
        """Return the excerpt ids, starts and ends of candidate matches that cover a target word."""
        candidates = [np.empty((3, 0), np.int64)]
        batch_size = max(_MAX_BATCH_CELLS // len(positions), 1)
        for batch_start in range(0, len(excerpt_ids), batch_size):
            batch_ids = excerpt_ids[batch_start : batch_start + batch_size]
            is_shared = _isin_sorted(
                index, ngrams[:, :, None] | batch_ids.view(np.uint64)
            ).transpose(0, 2, 1)
            rows, starts, ends = _compute_seed_extents(
                positions, self._gains(positions, is_shared), is_shared[2]
            )
            is_valid = (ends - starts >= self._dense.min_words) & (
                target_cumsum[ends] > target_cumsum[starts]
            )
            candidates.append(np.array([batch_ids[rows], starts, ends])[:, is_valid])
        return np.concatenate(candidates, 1)

    def _in_excerpts(
        self, excerpt_ids: np.ndarray, text_ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram index ranges of the given excerpts that may match ``text_ngrams``."""
        sizes = self._offsets[excerpt_ids + 1] - self._offsets[excerpt_ids]
        ngram_indices = arrays.concat_ranges(self._offsets[excerpt_ids], sizes)
        lengths = self._lengths[excerpt_ids]
        positions = self._places[ngram_indices]
        is_shared = _isin_sorted(text_ngrams, self._grams[:, None, ngram_indices])
        gains = self._gains(positions, is_shared)
        # The penalty for crossing an excerpt boundary exceeds what both excerpts could gain.
        gains[0, np.cumsum(sizes[:-1]) - 1] = -2 * (lengths[:-1] + lengths[1:])
        _, starts, ends = _compute_seed_extents(positions, gains, is_shared[2])
        is_valid = (
            ends - starts
            >= self._dense.min_words - self._dense.min_words // self._edit_cost
        )
        starts, ends = starts[is_valid], ends[is_valid]
        is_disjoint = np.ones(len(starts) + 1, bool)
        is_disjoint[1:-1] = starts[1:] >= ends[:-1]
        return tuple(
            self._places.searchsorted([starts[is_disjoint[:-1]], ends[is_disjoint[1:]]])
        )

    def _gains(self, positions: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
        """Return twice the maximum score gain between consecutive positions.

        The cost of an edit is split evenly between its two sides.
        """
        is_missing = (~is_shared[0]).astype(np.int64)
        half_edits = np.maximum(
            is_missing[:, :-1] + is_missing[:, 1:], ~is_shared[1, :, :-1]
        )
        return (2 - self._edit_cost * half_edits) * (positions[1:] - positions[:-1])


def _grams(
    codes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and their unigram, bigram and seed hashes, collapsing runs of one word."""
    padded = np.concatenate([codes, np.zeros(width, np.uint32)])
    ngrams = np.array(
        [words.ngram_hashes(padded, size)[: len(codes)] for size in (1, 2, width)]
    )
    is_new = arrays.run_start_mask(ngrams[1]) | arrays.run_start_mask(ngrams[2])
    is_new[offsets[:-1]] = is_new[offsets[1:] - 1] = True
    return np.flatnonzero(is_new), ngrams[:, is_new] & ~_EXCERPT_ID_MASK


def _index(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    entries = np.sort(
        ngrams | arrays.offsets_to_row_indices(offsets).view(np.uint64), None
    )
    return entries[arrays.run_start_mask(entries)]


def _isin_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(sorted_values.searchsorted(queries), mode="clip") == queries
    )


def _compute_seed_extents(
    positions: np.ndarray, gains: np.ndarray, is_seed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return rows, starts and ends, from the lowest score before each seed to the highest after."""
    scores = np.zeros(is_seed.shape, np.int64)
    np.cumsum(gains, 1, out=scores[:, 1:])
    scores = scores << 32 | positions
    seeds = np.nonzero(is_seed)
    starts = np.minimum.accumulate(scores, 1)[seeds] & 0xFFFFFFFF
    ends = (np.maximum.accumulate(scores[:, ::-1], 1)[:, ::-1][seeds] & 0xFFFFFFFF) + 1
    is_new = (
        arrays.run_start_mask(seeds[0])
        | arrays.run_start_mask(starts)
        | arrays.run_start_mask(ends)
    )
    return seeds[0][is_new], starts[is_new], ends[is_new]
