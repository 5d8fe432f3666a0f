"""Document fingerprinting with one-permutation MinHash.

Each word shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe
sequence (optimal densification; Shrivastava, 2017). Only the lowest bits of each bin are stored,
and the similarity estimate corrects for chance collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm import arrays, tasks, words
from offermill.llm.documents import doc_id, text_or_empty

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins`` values of ``bits`` bits each, packed into an array of longs.

    Only A-Z is lowercased, and a text shorter than one shingle is treated as a single shingle.
    Null texts and texts without words get an all-zero fingerprint. Long texts are not truncated.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and the bins fill whole longs"
            )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and fingerprint for every input row, regardless of its id or other columns."""
        return docs.select(
            doc_id(), self.fingerprint(text_or_empty()).alias("fingerprint")
        )

    def fingerprint(self, text: Column) -> Column:
        return tasks.map_column(
            F.coalesce(text, F.lit("")), self._sketch, "array<bigint>"
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(int(np.uint64(lowest_bits).view(np.int64)))

        def count_mismatched_bins(left_long: Column, right_long: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(left_long.bitwiseXOR(right_long), n)
                for n in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(mask)
            )

        mismatches_per_long = F.zip_with(left, right, count_mismatched_bins)
        mismatches = F.aggregate(mismatches_per_long, F.lit(0), lambda acc, x: acc + x)
        expected_random_mismatches = self.bins * (1 - 2**-self.bits)
        return F.greatest(1 - mismatches / expected_random_mismatches, F.lit(0.0))

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = words.shingles(
            *words.word_hashes(texts), self.shingle_words
        )
        hashes = arrays.mix64(shingles + np.uint64(self.seed))
        bins = ((hashes >> 32) * self.bins >> 32).view(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes,
            arrays.offsets_to_row_indices(offsets) * self.bins + bins,
            hashes,
        )
        values = self._densify(min_hashes.reshape(-1, self.bins)) & (2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed = np.bitwise_or.reduce(values.reshape(-1, len(shifts)) << shifts, axis=1)
        longs_per_text = self.bins // len(shifts)
        return arrays.to_lists(
            packed.view(np.int64), np.arange(len(texts) + 1) * longs_per_text
        )

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill empty bins one probe at a time, vectorized across all texts.

        Each copied value is rehashed with its target bin. Otherwise two short texts whose few
        hashes collide in the low bits would match in every bin that copies them.
        """
        random_keys = arrays.mix64(
            np.arange(1, self.bins**2 + 1) + self.seed * self.bins**2
        )
        probes = np.argsort(random_keys.reshape(self.bins, self.bins), axis=0)
        is_filled = min_hashes != _EMPTY_BIN
        dense = np.where(is_filled, min_hashes, 0)
        rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for source_bins in probes:
            if not len(rows):
                break
            candidates = min_hashes[rows, source_bins[bins]]
            is_hit = candidates != _EMPTY_BIN
            dense[rows[is_hit], bins[is_hit]] = arrays.mix64(
                candidates[is_hit] + bins[is_hit].view(np.uint64)
            )
            rows, bins = rows[~is_hit], bins[~is_hit]
        return dense


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_parts = F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0"))
    return F.lower(F.array_join(hex_parts, ""))
