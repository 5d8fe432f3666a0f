"""Vectorized Viterbi segmentation of words into subword pieces.

Words of equal length are batched into a matrix and processed one character per step. At each step,
the hashes of all substrings ending at that character are looked up in a sorted index of the pieces.
A single argmax over the candidates selects each word's best last piece, which is stored as the
backpointer.

For a unigram model, this is exactly the model's encoding. For a BPE model, scores are merge ranks
instead, so a transition is allowed only if BPE merging would keep the piece separate from the
previous one. That leaves a single valid path, which is the BPE encoding.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

from offermill.llm import arrays
from offermill.llm.piece_model import PieceType, PieceModel

NO_PIECE = -1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN_PENALTY = 10.0
_CHARS_PER_BATCH = 2**16
_MAX_BATCHED_LENGTH = 256


class Segmenter:
    """Segments words using lookup tables precomputed from one model.

    Tables indexed by piece id end with a sentinel entry, which ``NO_PIECE`` (-1) selects.
    """

    def __init__(self, model: PieceModel):
        normal_ids = np.flatnonzero(np.array(model.kinds) == PieceType.NORMAL)
        code_points, offsets = arrays.decode_code_points(pa.array(model.pieces))
        self._lengths = np.append(np.diff(offsets), 1)
        self._longest = int(self._lengths[normal_ids].max())
        self._hashes = np.zeros(len(self._lengths), np.uint64)
        for depth in range(self._longest):
            active = normal_ids[self._lengths[normal_ids] > depth]
            self._hashes[active] = _extend_hashes(
                self._hashes[active], code_points[offsets[active] + depth]
            )
        self._pieces = _SortedKeyIndex(self._hashes[normal_ids], normal_ids)
        pair_starts = arrays.concat_ranges(
            offsets[normal_ids], self._lengths[normal_ids] - 1
        )
        self._pairs = _SortedKeyIndex(
            _pair_hashes(code_points)[pair_starts], pair_starts
        )
        scores = np.array(model.scores)
        self._scores = np.append(scores, scores[normal_ids].min() - _UNKNOWN_PENALTY)
        self._ids = {model.pieces[piece]: piece for piece in normal_ids.tolist()}
        self._halves = _find_final_merges(model, self._ids) if model.is_bpe else None
        self._merge_times = np.where(self._lengths > 1, -self._scores, -np.inf)
        self._powers = _HASH_MULTIPLIER ** self._lengths.astype(np.uint64)

    def segment(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids of all words in order, and the index of each piece's last character.

        Out-of-vocabulary characters map to ``NO_PIECE``. Words are first split between adjacent
        characters that no piece contains as a pair, so that text without whitespace does not turn
        into one long sequential search.
        """
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._pairs.probe(_pair_hashes(code_points)) == NO_PIECE
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        pieces = np.zeros(len(code_points), np.int32)
        on_path = np.zeros(len(code_points), bool)
        for length in np.unique(lengths).tolist():
            word_starts = starts[lengths == length]
            batch_size = max(_CHARS_PER_BATCH // length, 1)
            search = (
                self._backpointers
                if length <= _MAX_BATCHED_LENGTH
                else self._one_by_one
            )
            for batch_start in range(0, len(word_starts), batch_size):
                positions = (
                    word_starts[batch_start : batch_start + batch_size]
                    + np.arange(length)[:, None]
                )
                pieces[positions] = search(code_points[positions])
        positions = boundaries[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[pieces[positions]]
            positions = positions[~is_boundary[positions + 1]]
        return pieces[on_path], np.flatnonzero(on_path)

    def _backpointers(self, code_points: np.ndarray) -> np.ndarray:
        """Return the best piece ending at each character (row) of each word (column)."""
        length, n_words = code_points.shape
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), NO_PIECE)
        hashes = np.zeros((length, n_words), np.uint64)
        word_indices = np.arange(n_words)
        for end in range(1, length + 1):
            starts = slice(max(end - self._longest, 0), end)
            hashes[starts] = _extend_hashes(hashes[starts], code_points[end - 1])
            candidates = self._pieces.probe(hashes[starts])
            allowed = candidates != NO_PIECE
            allowed[-1] = True
            allowed[allowed] = self._may_follow(
                backpointers[starts][allowed], candidates[allowed]
            )
            scores = np.where(
                allowed, best_scores[starts] + self._scores[candidates], -np.inf
            )
            best_rows = scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                scores[best_rows, word_indices],
                candidates[best_rows, word_indices],
            )
        return backpointers[1:]

    def _one_by_one(self, code_points: np.ndarray) -> np.ndarray:
        """Compute ``_backpointers`` word by word, for very long words too rare to fill a batch."""

        @lru_cache(maxsize=2**16)
        def may_follow(prev_piece: int, piece: int) -> bool:
            return self._may_follow(np.array([prev_piece]), np.array([piece]))[0]

        def compute_backpointers(word: str) -> list[int]:
            best_scores, backpointers = [0.0], [NO_PIECE]
            for end in range(1, len(word) + 1):
                best_score, best_piece = -np.inf, NO_PIECE
                for start in range(max(end - self._longest, 0), end):
                    piece = self._ids.get(word[start:end], NO_PIECE)
                    if (piece != NO_PIECE or start == end - 1) and may_follow(
                        backpointers[start], piece
                    ):
                        if (
                            score := best_scores[start] + self._scores[piece]
                        ) > best_score:
                            best_score, best_piece = score, piece
                best_scores.append(best_score)
                backpointers.append(best_piece)
            return backpointers[1:]

        return np.array(
            [
                compute_backpointers(word.tobytes().decode("utf-32-le"))
                for word in code_points.T
            ]
        ).T

    def _may_follow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._halves is None:
            return np.ones(len(pieces), bool)
        allowed = (self._lengths[pieces] == 1) | (self._halves[pieces, 0] != NO_PIECE)
        needs_check = allowed & (prev_pieces != NO_PIECE) & (pieces != NO_PIECE)
        allowed[needs_check] = self._stay_apart(
            prev_pieces[needs_check], pieces[needs_check]
        )
        return allowed

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the concatenation of two pieces gives the same two pieces.

        Merges next to the boundary are undone in reverse order. The pieces stay separate unless the
        parts that become adjacent form a piece that would have been merged earlier. Ties go to the
        leftmost merge.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), np.inf)
        while len(pending):
            merged_hashes = (
                self._hashes[left] * self._powers[right] + self._hashes[right]
            )
            merged_pieces = self._pieces.probe(merged_hashes)
            would_merge = (merged_pieces != NO_PIECE) & (
                self._merge_times[merged_pieces] < rank_limit
            )
            is_separate[pending[would_merge]] = False
            left_rank = self._merge_times[left]
            right_rank = self._merge_times[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~would_merge & (undo_left | (right_rank > -np.inf)))
            rank_limit = np.where(
                undo_left, left_rank, np.nextafter(right_rank, np.inf)
            )[active]
            left = np.where(undo_left, self._halves[left, 1], left)[active]
            right = np.where(undo_left, right, self._halves[right, 0])[active]
            pending = pending[active]
        return is_separate


class _SortedKeyIndex:
    """Index of sorted 64-bit keys. Lookups use a radix table on the high bits, then scan ahead."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys, first_indices = np.unique(keys, return_index=True)
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        self._values = np.append(values[first_indices], NO_PIECE)
        self._shift = 61 - len(keys).bit_length()
        prefixes = np.arange(2 ** (64 - self._shift), dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(keys, prefixes).astype(np.int32)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        queries = hashes.ravel()
        positions = self._directory[(queries >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[positions] < queries)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < queries[pending]]
        values = np.where(
            self._keys[positions] == queries, self._values[positions], NO_PIECE
        )
        return values.reshape(hashes.shape)


def _extend_hashes(hashes, code_points: np.ndarray) -> np.ndarray:
    return hashes * _HASH_MULTIPLIER + arrays.mix64(code_points + 1)


def _pair_hashes(code_points: np.ndarray) -> np.ndarray:
    return _extend_hashes(arrays.mix64(code_points[:-1] + 1), code_points[1:])


def _find_final_merges(model: PieceModel, vocab: dict[str, int]) -> np.ndarray:
    """Return the pair that BPE merges to form each piece, or ``NO_PIECE`` if no merge forms it."""
    merge_pairs = np.full((len(model.pieces) + 1, 2), NO_PIECE)
    for text, piece in vocab.items():
        symbols = list(text)
        while len(symbols) > 2:
            candidates = [
                (i, vocab.get(symbols[i] + symbols[i + 1]))
                for i in range(len(symbols) - 1)
            ]
            ranked = [
                (-model.scores[merged_id], i)
                for i, merged_id in candidates
                if merged_id is not None
            ]
            if not ranked:
                break
            _, i = min(ranked)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        if len(symbols) == 2:
            merge_pairs[piece] = [vocab.get(symbol, NO_PIECE) for symbol in symbols]
    return merge_pairs
