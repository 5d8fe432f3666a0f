"""Prefix filtering: select each document's rarest shingles by corpus-wide frequency.

Under any global ordering, two sets with Jaccard similarity t share a shingle within the first
(1 - t) fraction of each. With the rarest shingles first, a prefix includes a common passage only if
the document contains little else, and most prefixes do not overlap at all.

Counting shuffles about five bytes per shingle. Documents are stored in bundles of a few megabytes.
A bundle sends each counting bucket one packed request with its distinct shingles for that bucket,
and receives their frequencies in the same order, so no document ids are shuffled with the shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm import arrays, tasks, words
from offermill.llm.documents import wrap_with_doc_key, text_or_empty
from offermill.llm.staging import ScratchDir

_BUNDLE_BYTES = 4 * 2**20
_SHINGLES_PER_BUCKET = 2**20
_BUNDLE_SCHEMA = (
    "bundle long, doc_id array<long>, text_hash array<long>, n_shingles array<long>,"
    " digest array<binary>, codes binary, offsets binary"
)
_REQUEST_SCHEMA = "bundle long, bucket long, keys binary, counts binary"
_RESPONSE_SCHEMA = "bundle long, bucket long, classes binary"
_CANDIDATE_SCHEMA = "member long, doc_id long, digest binary, n_shingles long, codes binary, prefix array<long>"


@dataclass(frozen=True)
class PrefixFilter:
    """Finds documents that may be ``percent`` similar to another, on ``width``-word shingles."""

    width: int
    percent: int

    def bundles(self, docs: DataFrame) -> DataFrame:
        """Bundle documents as 64-bit word codes, with the size and digest of each shingle set."""
        texts_df = wrap_with_doc_key(docs).select(
            F.monotonically_increasing_id().alias("member"),
            F.col("row.doc_id").cast("long").alias("doc_id"),
            "text_hash",
            text_or_empty("row.text").alias("text"),
        )
        return tasks.map_batches(texts_df, self._bundle, _BUNDLE_SCHEMA)

    @staticmethod
    def members(bundles: DataFrame) -> DataFrame:
        """Explode bundles into one row per document: doc_id, text_hash, n_shingles and digest."""
        return bundles.select(
            F.inline(F.arrays_zip("doc_id", "text_hash", "n_shingles", "digest"))
        )

    def candidates(self, bundles: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return the documents in materialized bundles whose prefix has a non-unique shingle."""
        total_shingles = self.members(bundles).agg(F.sum("n_shingles")).first()[0] or 0
        num_buckets = tasks.choose_bucket_count(
            bundles.sparkSession, total_shingles, _SHINGLES_PER_BUCKET
        )
        encoded_df = bundles.select("bundle", "doc_id", "digest", "codes", "offsets")
        requests_df = tasks.map_batches(
            encoded_df, lambda batches: self._ask(batches, num_buckets), _REQUEST_SCHEMA
        )
        responses_df = tasks.map_buckets(
            requests_df, num_buckets, _answer_frequency_requests, _RESPONSE_SCHEMA
        )
        ordered_classes = F.sort_array(F.collect_list(F.struct("bucket", "classes")))[
            "classes"
        ]
        frequencies_df = scratch.table(
            responses_df.groupBy("bundle").agg(ordered_classes.alias("classes"))
        )
        return tasks.map_batches(
            encoded_df.join(frequencies_df, "bundle"), self._prefixes, _CANDIDATE_SCHEMA
        )

    def _bundle(self, batches):
        for batch in batches:
            for row_slice in tasks.iter_column_slices(batch["text"], _BUNDLE_BYTES):
                chunk = batch[row_slice]
                codes, offsets = words.word_hashes(chunk["text"])
                shingles, set_offsets = words.shingle_sets(codes, offsets, self.width)
                digests = map(
                    xxhash.xxh3_128_digest, np.split(shingles, set_offsets[1:-1])
                )
                doc_columns = (
                    chunk["doc_id"],
                    chunk["text_hash"],
                    np.diff(set_offsets),
                    pa.array(digests),
                )
                yield [
                    chunk["member"][:1],
                    *[
                        arrays.to_lists(values, [0, len(chunk)])
                        for values in doc_columns
                    ],
                    [codes.tobytes()],
                    [offsets.tobytes()],
                ]

    def _unbundle(self, batches):
        for batch in batches:
            for row in range(len(batch)):
                bundle = batch.slice(row, 1)
                codes, _ = arrays.from_binary(bundle["codes"], np.uint64)
                offsets, _ = arrays.from_binary(bundle["offsets"], np.int64)
                encoded_docs = arrays.to_binary(codes, offsets)
                yield bundle, encoded_docs, *words.shingle_sets(
                    codes, offsets, self.width
                )

    def _ask(self, batches, num_buckets: int):
        """Yield frequency requests, bucketed by each hash's upper 32 bits and sending the lower 32.

        Colliding shingles are counted together, which can add a candidate but never loses a match.
        """
        for bundle, _, shingles, _ in self._unbundle(batches):
            distinct_shingles, counts = arrays.count_sorted(np.sort(shingles))
            bucket_ids, sizes = arrays.count_sorted(
                ((distinct_shingles >> 32) * num_buckets >> 32).view(np.int64)
            )
            bucket_offsets = arrays.lengths_to_offsets(sizes)
            yield [
                pa.repeat(bundle["bundle"][0], len(bucket_ids)),
                bucket_ids,
                arrays.to_binary(distinct_shingles.astype(np.uint32), bucket_offsets),
                arrays.to_binary(_frequency_class(counts), bucket_offsets),
            ]

    def _prefixes(self, batches):
        for bundle, encoded_docs, shingles, offsets in self._unbundle(batches):
            response_classes, _ = arrays.from_binary(bundle["classes"].flatten())
            classes = response_classes[np.unique(shingles, return_inverse=True)[1]]
            sizes = np.diff(offsets)
            singleton_counts = np.diff(arrays.lengths_to_offsets(classes == 0)[offsets])
            prefix_lengths = np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)
            candidate_indices, prefixes = (
                np.flatnonzero(singleton_counts < prefix_lengths),
                [],
            )
            for doc in candidate_indices.tolist():
                doc_slice = slice(offsets[doc], offsets[doc + 1])
                rarest = np.argsort(classes[doc_slice], kind="stable")[
                    singleton_counts[doc] : prefix_lengths[doc]
                ]
                prefixes.append(shingles[doc_slice][rarest].view(np.int64))
            member_ids = bundle["bundle"][0].as_py() + candidate_indices
            doc_columns = [
                bundle[name].flatten().take(candidate_indices)
                for name in ("doc_id", "digest")
            ]
            yield [
                member_ids,
                *doc_columns,
                sizes[candidate_indices],
                encoded_docs.take(candidate_indices),
                prefixes,
            ]


def _answer_frequency_requests(messages: pa.RecordBatch) -> list:
    keys, offsets = arrays.from_binary(messages["keys"], np.uint32)
    classes, _ = arrays.from_binary(messages["counts"])
    _, key_indices = np.unique(keys, return_inverse=True)
    total_classes = _frequency_class(
        np.bincount(key_indices, np.exp2(np.arange(256) / 6)[classes])
    )
    return [
        messages["bundle"],
        messages["bucket"],
        arrays.to_binary(total_classes[key_indices], offsets),
    ]


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    """Log-quantize counts to one byte, six steps per doubling. Only a count of 1 is class 0."""
    return np.rint(6 * np.log2(counts)).astype(np.uint8)
