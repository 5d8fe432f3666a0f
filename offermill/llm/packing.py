"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Each document is split into full-length chunks plus a shorter remainder. The chunks are hash
partitioned into groups of a few thousand, and each group is packed independently. Every group
approximates the corpus's length distribution, so the result is nearly as dense as a global packing.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from offermill.llm import arrays, tasks
from offermill.llm.documents import doc_id, text_or_empty
from offermill.llm.tokenizing import TEXT_SLICE_BYTES, TextEncoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, draw long"
)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the first bin it fits. Return the bin indices and offsets.

    Uses a tournament tree whose leaves hold each bin's free space and whose internal nodes hold the
    maximum of their children, so finding a bin and updating it are both O(log n).
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` token ids.

    Groups average at most ``group_size`` chunks. Every row is a separate document, even if its id
    is null or duplicated. A null or empty text yields only the end-of-text token, and a long text
    is spread over many groups. Chunks of equal length are ordered by their seeded hash (``draw``),
    so only the placement of exact duplicate rows depends on the input partitioning. Empty input
    produces no chunks, and extra columns are dropped.
    """

    encoder: TextEncoder
    capacity: int = 2048
    group_size: int = 8192
    seed: int = 0

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return one row per chunk: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

        ``ids`` holds little-endian unsigned 32-bit integers.
        """
        texts = docs.select(
            doc_id(),
            F.make_valid_utf8(text_or_empty()).alias("text"),
            F.xxhash64(F.lit(self.seed), doc_id(), text_or_empty()).alias("draw"),
        )
        n_groups = self._group_count(docs)
        chunks = tasks.map_batches(texts, self._cut, _PIECE_SCHEMA).select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "ids",
            "draw",
            F.pmod("draw", F.lit(n_groups)).alias("group"),
        )
        output_schema = StructType(chunks.schema.fields[:-2])
        output_schema.add("sequence_id", LongType()).add("offset", LongType())
        capacity = self.capacity

        def pack_group(group: pa.RecordBatch) -> list:
            group = group.sort_by([("length", "descending"), ("draw", "ascending")])
            bins, offsets = first_fit(group["length"].to_pylist(), capacity)
            sequence_ids = np.array(bins) * n_groups + group["group"][0].as_py()
            return [*group.columns[:-2], sequence_ids, offsets]

        return tasks.map_groups(chunks, ["group"], pack_group, output_schema.toDDL())

    def sequences(self, chunks: DataFrame, pad_id: int = 0) -> DataFrame:
        """Concatenate packed chunks into rows of sequence_id, n_tokens, doc_ids, offsets and ids.

        Each sequence is padded to ``capacity`` unless its length is a power of two.
        """
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        ).alias("parts")
        grouped = chunks.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"), sorted_chunks
        )
        pad_length = F.when(
            F.bit_count("n_tokens") > 1, self.capacity - F.col("n_tokens")
        )
        padding = F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int")
        )
        hex_ids = F.concat_ws(
            "", F.transform("parts.ids", lambda chunk_ids: F.hex(chunk_ids)), padding
        )
        return grouped.select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.unhex(hex_ids).alias("ids"),
        )

    def _group_count(self, docs: DataFrame) -> int:
        """Estimate the number of groups, assuming one token per byte to avoid tokenizing twice."""
        max_chunks = docs.agg(
            F.sum(F.octet_length(text_or_empty()) / self.capacity + 1)
        ).first()[0]
        return math.ceil((max_chunks or 1) / self.group_size)

    def _cut(self, batches):
        for batch in batches:
            hashes = _salt_duplicate_hashes(batch["draw"].to_numpy())
            for row_slice in tasks.iter_column_slices(batch["text"], TEXT_SLICE_BYTES):
                token_ids, offsets = self.encoder.encode(batch["text"][row_slice])
                token_counts = np.diff(offsets)
                chunk_counts = -(-token_counts // self.capacity)
                doc_indices = arrays.offsets_to_row_indices(
                    arrays.lengths_to_offsets(chunk_counts)
                )
                starts = arrays.concat_ranges(0, chunk_counts) * self.capacity
                chunk_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
                yield [
                    batch["doc_id"][row_slice].take(doc_indices),
                    starts,
                    np.diff(chunk_offsets),
                    token_counts[doc_indices],
                    arrays.to_binary(token_ids, chunk_offsets),
                    arrays.mix64(hashes[row_slice][doc_indices] + starts).view(
                        np.int64
                    ),
                ]


def _salt_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Salt each hash with its occurrence index so that duplicate rows do not skew a single group."""
    occurrences, salts = Counter(), []
    for row_hash in hashes.tolist():
        salts.append(occurrences[row_hash])
        occurrences[row_hash] += 1
    return hashes ^ arrays.mix64(np.array(salts)).view(np.int64)
