"""Vectorized word hashing, shingling and minimizer selection for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offermill.llm import arrays

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = arrays.mix64(np.arange(1, 65)) | 3


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offset into them."""
    data, offsets = arrays.from_binary(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.append(arrays.run_start_mask(in_word), True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return _hash_ranges(data, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` values, built by doubling the window."""
    hashes, span = arrays.mix64(values), 1
    for multiplier in _HASH_MULTIPLIERS[: (width - 1).bit_length()]:
        step = min(span, width - span)
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes, span = combined, span + step
    return arrays.mix64(hashes)


def shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``width``-word shingles. A shorter, non-empty text yields one shingle."""
    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(lengths)) * width
    padded = np.zeros(len(words) + len(lengths) * width, np.uint64)
    padded[arrays.concat_ranges(starts, lengths)] = words
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return ngram_hashes(padded, width)[
        arrays.concat_ranges(starts, counts)
    ], arrays.lengths_to_offsets(counts)


def shingle_sets(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the text offsets."""
    hashes, offsets = shingles(words, offsets, width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.append(arrays.run_start_mask(hashes), True)
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``window_size`` hashes.

    Only the upper 32 bits are compared, and ties go to the leftmost hash. The result depends only
    on the window's contents, so identical windows select the same element at any position.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in the first chunk."""
    chunks = arrays.sliding_uint64(data)
    lengths = ends - starts
    hashes = arrays.mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    counts = (lengths[long_indices] - 1) // 8
    chunk_offsets = arrays.concat_ranges(1, counts) * 8
    chunk_sizes = np.minimum(
        np.repeat(lengths[long_indices], counts) - chunk_offsets, 8
    )
    chunk_hashes = arrays.mix64(
        chunks[np.repeat(starts[long_indices], counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[chunk_sizes]
    )
    chunk_hashes = arrays.mix64(chunk_hashes + chunk_offsets.view(np.uint64))
    hashes[long_indices] += np.add.reduceat(
        chunk_hashes, arrays.lengths_to_offsets(counts)[:-1]
    )
    return arrays.mix64(hashes)
