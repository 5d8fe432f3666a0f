"""Simple-8b encoding (Anh and Moffat, 2010) with escapes, in independently decodable blocks.

The top four bits of each 64-bit word select the count and bit width of the ids packed into the
other 60, lowest bits first. An all-ones slot is an escape: its id is the next entry in a separate
list. This keeps one large id from forcing its small neighbors into wide slots.
"""

from dataclasses import dataclass

import numpy as np

from offermill.llm import arrays

BLOCK_IDS = 1024

# For each selector, the number of ids in a word and their width in bits.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_LAYOUTS = list(enumerate(zip(SELECTOR_COUNTS.tolist(), SELECTOR_BIT_WIDTHS.tolist())))
_BLOCKS_PER_BATCH = 512
# Cost of a zero-run selector that covers a nonzero id, since zero-width slots cannot be escaped.
_INFEASIBLE_COST = 4_000 << 4


@dataclass(frozen=True)
class EncodedIds:
    """Encoded ids. Block ``b`` starts at id ``b * BLOCK_IDS`` and at its word and escape offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the ids in ``[start, end)``, reading only the blocks that contain them."""
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> 60).astype(np.uint8)
        offsets = arrays.lengths_to_offsets(SELECTOR_COUNTS[selectors])
        ids = np.zeros(offsets[-1], "<u4")
        is_escaped = np.zeros(offsets[-1], bool)
        for selector, (count, width) in _LAYOUTS[2:]:
            word_indices = np.flatnonzero(selectors == selector)
            slot_mask = 2**width - 1
            slots = words[word_indices] >> _bit_shifts(count, width) & slot_mask
            positions = offsets[word_indices] + np.arange(count)[:, None]
            ids[positions], is_escaped[positions] = slots, slots == slot_mask
        ids[is_escaped] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids. Escapes use 16 bits each if all ids fit, and 32 otherwise."""
    ids = ids.astype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    full_block_ids, remainder = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
    blocks = full_block_ids.reshape(-1, BLOCK_IDS)
    batches = np.split(blocks, range(_BLOCKS_PER_BATCH, len(blocks), _BLOCKS_PER_BATCH))
    batches += [remainder[None]] if len(remainder) else []
    words, escapes, *counts = map(np.concatenate, zip(*map(_encode_blocks, batches)))
    return EncodedIds(words, escapes, *map(arrays.lengths_to_offsets, counts))


def _encode_blocks(blocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encode equal-length blocks, returning words, escapes and the per-block counts of each."""
    ids = blocks.ravel()
    best_selectors = _choose_selectors(blocks).ravel()
    is_word_start = np.zeros(len(ids), bool)
    is_escaped = np.zeros(len(ids), bool)
    positions = np.arange(0, len(ids), blocks.shape[1])
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[positions % blocks.shape[1] != 0]
    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype("<u8") << 60
    for selector, (count, width) in _LAYOUTS[2:]:
        word_indices = np.flatnonzero(selectors == selector)
        slot_mask = 2**width - 1
        positions = starts[word_indices] + np.arange(count)[:, None]
        slots = np.minimum(ids[positions].astype(np.uint64), slot_mask)
        is_escaped[positions] = slots == slot_mask
        words[word_indices] |= np.bitwise_or.reduce(slots << _bit_shifts(count, width))
    block_counts = [
        flags.reshape(blocks.shape).sum(axis=1) for flags in (is_word_start, is_escaped)
    ]
    return words, ids[is_escaped], *block_counts


def _choose_selectors(blocks: np.ndarray) -> np.ndarray:
    """For a word starting at each id, choose the selector with the fewest bits per id.

    Costs include escapes, and a word never crosses a block boundary. Costs are in units of 1/40
    bit, which leaves the low four bits of a 16-bit integer free for the selector.
    """
    min_costs = np.full(blocks.shape, np.iinfo(np.uint16).max, np.uint16)
    for selector, (count, width) in _LAYOUTS:
        if count > blocks.shape[1]:
            continue
        overflow_counts = _window_sums(
            (blocks >= max(2**width - 1, 1)).view(np.uint8), count
        )
        if width:
            cost = overflow_counts * np.uint16(40 * 8 * blocks.itemsize // count << 4)
        else:
            cost = (overflow_counts > 0) * np.uint16(_INFEASIBLE_COST)
        cost += 40 * 64 // count << 4 | selector
        in_bounds_costs = min_costs[:, : cost.shape[1]]
        np.minimum(in_bounds_costs, cost, out=in_bounds_costs)
    return (min_costs & 15).astype(np.uint8)


def _window_sums(rows: np.ndarray, window_size: int) -> np.ndarray:
    """Compute sliding window sums along each row by recursively combining half-size windows."""
    if window_size == 1:
        return rows
    if window_size % 2:
        return _window_sums(rows, window_size - 1)[:, :-1] + rows[:, window_size - 1 :]
    half_sums = _window_sums(rows, window_size // 2)
    return half_sums[:, : -window_size // 2] + half_sums[:, window_size // 2 :]


def _bit_shifts(count: int, width: int) -> np.ndarray:
    return (np.arange(count, dtype=np.uint64) * width)[:, None]
