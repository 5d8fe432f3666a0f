"""Encode text with a tokenizer file, caching the token ids of each distinct word per worker.

Natural language repeats words often, and a cache lookup is much cheaper than tokenization. Texts
are split only where the tokenizer itself would split, so the ids match those of the whole text.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from offermill.llm import arrays

TEXT_SLICE_BYTES = 4 * 2**20

_WORDS_PER_CALL = 8_192
_PROBE_TEXT = (
    "It's  a\ttest, e.g. of the cuts:\n\n1234 words , ÉTÉ\N{NO-BREAK SPACE} x \n y \n"
)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caches token ids by word. When full, evicts words with no hits since the last eviction."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], capacity: int = 750_000
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._reused = np.zeros(0, bool)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> pa.Array:
        """Return each text's token ids, splitting it into words at the given byte positions."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = arrays.from_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        # Otherwise Arrow retains the memory of its hash tables for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return arrays.to_lists(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        query_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(misses.cast(pa.string()))]
        )
        self._reused = np.concatenate(
            [self._reused | (query_indices >= 0), np.zeros(len(misses), bool)]
        )
        ids = self._ids.take(cache_indices)
        if len(self._words) > self._capacity:
            retained = np.flatnonzero(self._reused)
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._reused = np.zeros(len(retained), bool)
        return ids


@dataclass(frozen=True)
class TextEncoder:
    """Wraps a Hugging Face ``tokenizers`` tokenizer and appends ``end_id`` to each document.

    No other special tokens are added. Special token strings in a text map to their special ids
    unless ``specials_as_text`` is set. The tokenizer definition is serialized with the job, so
    executors do not need access to the file.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, specials_as_text: bool = False
    ) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_as_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and the per-text offsets."""
        ids, offsets = arrays.from_lists(
            _load_encoder(self.definition, self.specials_as_text)(texts)
        )
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype("<u4")
        return terminated_ids, offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _load_encoder(
    definition: str, specials_as_text: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts word by word through a cache.

    Falls back to encoding whole texts if a probe shows that tokenization crosses word boundaries.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text

    def encode_uncached(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts.slice(start, _WORDS_PER_CALL).to_pylist()
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def encode_cached(texts: pa.Array) -> pa.Array:
        data, offsets = arrays.from_binary(texts)
        spaces = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
        space_splits = spaces[~is_space_suffix[data[spaces - 2], data[spaces - 1]]]
        punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        punct_splits = punct[
            (data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))
        ]
        return cache.encode(data, offsets, np.concatenate([space_splits, punct_splits]))

    # Spark allocates one core per task, so the library's own threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    cache = WordCache(encode_uncached)
    is_space_suffix = _build_whitespace_suffix_table()
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_cached
        if encode_cached(probe).equals(encode_uncached(probe))
        else encode_uncached
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character.

    U+3000 is the highest whitespace code point.
    """
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        *_, prev_byte, last_byte = chain([slice(None)], space.encode())
        table[prev_byte, last_byte] = True
    return table
