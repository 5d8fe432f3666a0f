"""Select the word n-grams to look up so that no near-duplicate passage is missed.

Every n-gram of ``width`` words is a seed. A passage with one edit per ``width + 1`` words starts
and ends with a seed from its source, and has enough seeds in between to offset its edit cost. Seeds
shared by chance are rarely that close together, so few seeds are ever materialized as rows.

Documents are sorted and packed into bundles. Each bundle sends one packed request to each counting
bucket and receives, per seed, the number of earlier documents that contain it. This shuffles five
bytes per word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm import arrays, tasks, words
from offermill.llm.documents import DOC_KEY_COLUMNS
from offermill.llm.staging import ScratchDir

PASSAGES_TYPE = "array<struct<start: long, end: long, source: long>>"
SEEDS_TYPE = "array<struct<seed: long, start: int, end: int>>"

_BUNDLE_BYTES = 2 * 2**20
_SEEDS_PER_BUCKET = 2**20
_BUNDLE_SCHEMA = (
    "bundle long, n_words long, doc_key array<long>, text_hash array<long>, codes array<binary>,"
    f" passages array<{PASSAGES_TYPE}>"
)
_REQUEST_SCHEMA = "bundle long, bucket long, keys binary"
_RESPONSE_SCHEMA = "bundle long, bucket long, answers binary"
_LOOKUP_SCHEMA = (
    f"doc_key long, text_hash long, held_codes binary, held {SEEDS_TYPE}, probes {SEEDS_TYPE},"
    f" codes binary, earlier binary, passages {PASSAGES_TYPE}"
)
# A response byte packs two flags and the bit length of the count of earlier documents with the seed.
_SHARED, _WANTED, _EARLIER = 0x80, 0x40, 0x3F


@dataclass(frozen=True)
class DenseSeedFinder:
    """Finds candidates for remaining passages of ``min_words``, using seeds of ``width`` words.

    A seed is *open* if at least one of its words has not been removed yet.
    """

    width: int
    min_words: int

    def lookups(self, bundles: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return each document's seeds to look up (``probes``) and seeds to index (``held``).

        Documents with neither are dropped. The excerpts of indexed seeds are positions within
        ``held_codes``, the slice of the text that they span.
        """
        total_words = bundles.agg(F.sum("n_words")).first()[0] or 0
        num_buckets = tasks.choose_bucket_count(
            bundles.sparkSession, total_words, _SEEDS_PER_BUCKET
        )
        requests = tasks.map_batches(
            bundles, lambda batches: self._ask(batches, num_buckets), _REQUEST_SCHEMA
        )
        responses = tasks.map_buckets(
            requests, num_buckets, _answer_seed_requests, _RESPONSE_SCHEMA
        )
        sorted_responses = F.sort_array(F.collect_list(F.struct("bucket", "answers")))[
            "answers"
        ]
        bundle_responses = scratch.table(
            responses.groupBy("bundle").agg(sorted_responses.alias("answers"))
        )
        return tasks.map_batches(
            bundles.join(bundle_responses, "bundle"), self._lookups, _LOOKUP_SCHEMA
        )

    def probes(self, earlier_counts: np.ndarray, passages: list[tuple]) -> np.ndarray:
        """Return positions of rare open seeds, at least one for each passage with an open seed.

        Seeds are selected rarest first until the rest cannot form such a passage on their own.
        A frequent line that is too short to be a passage is therefore never looked up.
        """
        is_open = self._open(len(earlier_counts), passages)
        selected = [np.empty(0, np.int64)]
        stack = [np.flatnonzero(earlier_counts)]
        while stack:
            for positions in self.stretches(stack.pop()):
                if (open_mask := is_open[positions]).any():
                    is_rarest = open_mask & (
                        earlier_counts[positions]
                        == earlier_counts[positions[open_mask]].min()
                    )
                    selected.append(positions[is_rarest])
                    stack.append(positions[~is_rarest])
        return np.concatenate(selected)

    def pending(self, earlier_counts: np.ndarray, passages: list[tuple]) -> np.ndarray:
        """Return positions that may be probed, now or as seeds are resolved and words removed."""
        positions = np.concatenate(
            [np.empty(0, np.int64), *self.stretches(np.flatnonzero(earlier_counts))]
        )
        return positions[self._open(len(earlier_counts), passages)[positions]]

    def stretches(
        self, positions: np.ndarray, in_source: bool = False
    ) -> list[np.ndarray]:
        """Return the segments of sorted seed positions that are dense enough to be a passage.

        In a gap without seeds, at least one in every ``width`` words is edited, which bounds the
        score of any alignment. The result is the maximal-scoring segments under that bound (Ruzzo
        and Tompa, 1999). On the source side, a passage may be shorter by its inserted words.
        """
        min_span = self._least_span(in_source)
        if not len(positions) or positions[-1] - positions[0] < min_span:
            return []
        if positions[-1] - positions[0] == len(positions) - 1:
            return [positions]
        deltas = positions[1:] - positions[:-1]
        scores = arrays.lengths_to_offsets(self._gains(deltas))
        run_offsets = np.concatenate(
            [[0], np.flatnonzero(deltas > 1) + 1, [len(positions)]]
        )
        run_firsts = run_offsets[:-1]
        run_lasts = run_offsets[1:] - 1
        segments = []
        runs = run_firsts, run_lasts, scores[run_firsts], scores[run_lasts]
        for first, last, low, high in zip(*[column.tolist() for column in runs]):
            prev_index = len(segments) - 1
            while prev_index >= 0:
                prev_first, _, prev_low, prev_high, prev_link = segments[prev_index]
                if prev_low <= low:
                    if prev_high > high:
                        break
                    first, low = prev_first, prev_low
                    del segments[prev_index:]
                prev_index = prev_link
            segments.append((first, last, low, high, prev_index))
        return [
            positions[i : j + 1]
            for i, j, *_ in segments
            if positions[j] - positions[i] >= min_span
        ]

    def excerpts(
        self, seeds: np.ndarray, shared: np.ndarray, selected: np.ndarray
    ) -> list[tuple]:
        """Return (seed, start, end) for each distinct seed at the ``selected`` positions.

        The range is an excerpt covering that seed's selected positions. ``shared`` is nonzero
        where a seed may be part of a passage.
        """
        by_seed = {}
        margin = 4 * self.min_words
        is_selected = np.zeros(len(shared), bool)
        if len(selected):
            is_selected[selected] = True
            for positions in self.stretches(np.flatnonzero(shared), in_source=True):
                start = int(positions[0])
                end = int(positions[-1]) + self.width
                positions = positions[is_selected[positions]]
                for seed, pos in zip(seeds[positions].tolist(), positions.tolist()):
                    excerpt_start = (
                        by_seed[seed][1]
                        if seed in by_seed
                        else max(start, pos - margin)
                    )
                    by_seed[seed] = seed, excerpt_start, min(end, pos + margin)
        return list(by_seed.values())

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        return words.ngram_hashes(codes, self.width).view(np.int64)

    def _least_span(self, in_source: bool) -> int:
        return (
            self.min_words
            - self.width
            - in_source * (self.min_words // (self.width + 1))
        )

    def _gains(self, deltas: np.ndarray) -> np.ndarray:
        return np.where(deltas > 1, np.minimum(self.width + 1 - deltas, 0), self.width)

    def _may_hold(self, shared: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of texts that may have source-side ``stretches``, in one vectorized pass.

        A segment must span enough words, and its score must be no lower at its end than its start.
        """
        positions = np.flatnonzero(shared)
        rows = arrays.offsets_to_row_indices(positions.searchsorted(offsets))
        # The penalty for crossing a text boundary exceeds the maximum score of any single text.
        penalties = rows * (self.width * np.diff(offsets).max() + 1)
        scores = arrays.lengths_to_offsets(self._gains(np.diff(positions))) - penalties
        suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
        ends = positions.searchsorted(positions + self._least_span(in_source=True))
        starts = np.flatnonzero(ends < len(positions))
        return arrays.count_sorted(
            rows[starts[suffix_max[ends[starts]] >= scores[starts]]]
        )[0]

    def _open(self, n_words: int, passages: list[tuple]) -> np.ndarray:
        is_retained = np.ones(n_words + self.width, bool)
        for start, end, _ in passages:
            is_retained[start:end] = False
        prefix_sums = arrays.lengths_to_offsets(is_retained)
        return prefix_sums[self.width : -1] > prefix_sums[:n_words]

    def _unbundle(self, batches):
        """Yield each bundle with its seed positions sorted by hash, then by position.

        ``is_first`` marks the first occurrence of each seed within a text.
        """
        for batch in batches:
            for row in range(len(batch)):
                bundle = batch.slice(row, 1)
                codes, offsets = arrays.from_binary(
                    bundle["codes"].flatten(), np.uint32
                )
                seed_counts = np.maximum(np.diff(offsets) - self.width + 1, 0)
                hashes = words.ngram_hashes(codes, self.width)
                positions, sorted_hashes = _sort_by_hash(
                    hashes, arrays.concat_ranges(offsets[:-1], seed_counts)
                )
                rows = arrays.offsets_to_row_indices(offsets)[positions]
                is_first = arrays.run_start_mask(sorted_hashes) | arrays.run_start_mask(
                    rows
                )
                passages = [
                    structs_to_tuples(structs)
                    for structs in bundle["passages"].flatten().to_pylist()
                ]
                yield bundle, passages, offsets, hashes, positions, is_first

    def _ask(self, batches, num_buckets: int):
        """Yield the seed count requests of each bundle, one per bucket.

        The upper 32 bits of a hash select the bucket. The lower bits are sent as the key, shifted
        left so that the last bit flags an open seed. Seeds with colliding keys are counted
        together, which can cause an extra lookup but never a missed passage.
        """
        for bundle, passages, offsets, hashes, positions, is_first in self._unbundle(
            batches
        ):
            is_open = np.ones(offsets[-1], bool)
            for start, end, doc_passages in zip(offsets, offsets[1:], passages):
                if doc_passages:
                    is_open[start:end] = self._open(end - start, doc_passages)
            seeds = hashes[positions[is_first]]
            open_flags = np.logical_or.reduceat(
                is_open[positions], np.flatnonzero(is_first)
            )
            bucket_ids, sizes = arrays.count_sorted(
                ((seeds >> 32) * num_buckets >> 32).view(np.int64)
            )
            keys = arrays.to_binary(
                seeds.astype(np.uint32) << 1 | open_flags,
                arrays.lengths_to_offsets(sizes),
            )
            yield [pa.repeat(bundle["bundle"][0], len(bucket_ids)), bucket_ids, keys]

    def _lookups(self, batches):
        for bundle, passages, offsets, hashes, positions, is_first in self._unbundle(
            batches
        ):
            seed_responses, _ = arrays.from_binary(bundle["answers"].flatten())
            responses, records = np.zeros(offsets[-1], np.uint8), []
            responses[positions] = seed_responses[np.cumsum(is_first) - 1]
            rows = self._may_hold(responses, offsets)
            doc_columns = [
                bundle[name].flatten().take(rows).to_pylist()
                for name in (*DOC_KEY_COLUMNS, "codes")
            ]
            for row, *key, codes in zip(rows.tolist(), *doc_columns):
                start = offsets[row]
                end = offsets[row + 1]
                doc_passages = passages[row]
                doc_responses = responses[start:end]
                seeds = hashes[start:end].view(np.int64)
                if indexed_seeds := self.excerpts(
                    seeds, doc_responses, np.flatnonzero(doc_responses & _WANTED)
                ):
                    earlier_counts = doc_responses & _EARLIER
                    probes = self.excerpts(
                        seeds, earlier_counts, self.probes(earlier_counts, doc_passages)
                    )
                    state = (
                        (codes, earlier_counts.tobytes(), doc_passages)
                        if probes
                        else (None, None, None)
                    )
                    records.append(
                        (*key, *_trim_to_excerpts(codes, indexed_seeds), probes, *state)
                    )
            if records:
                yield [list(column) for column in zip(*records)]


def bundle_documents(encoded_docs: DataFrame, removed_passages: DataFrame) -> DataFrame:
    """Pack each document's word codes and previously removed passages into bundles."""
    combined = encoded_docs.unionByName(
        removed_passages, allowMissingColumns=True
    ).repartitionByRange(*DOC_KEY_COLUMNS)
    first_non_null = [
        F.first(name, ignorenulls=True).alias(name) for name in ("codes", "passages")
    ]
    sorted_docs = (
        combined.groupBy(*DOC_KEY_COLUMNS)
        .agg(*first_non_null)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
    )
    sorted_docs = sorted_docs.withColumn("member", F.monotonically_increasing_id())
    return tasks.map_batches(sorted_docs, _bundle, _BUNDLE_SCHEMA)


def structs_to_tuples(structs: list[dict] | None) -> list[tuple]:
    return [tuple(struct.values()) for struct in structs or ()]


def _sort_by_hash(
    hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort ascending positions by hash, and return them with their hashes.

    ``np.sort`` is several times faster than ``np.argsort``, so each position is packed into the low
    bits of its hash. The argsort fallback is needed only if hashes differ in those bits alone.
    """
    low_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    positions = (
        np.sort(hashes[positions] & ~low_mask | positions.view(np.uint64)) & low_mask
    ).view(np.int64)
    sorted_hashes = hashes[positions]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = np.argsort(sorted_hashes, kind="stable")
        return positions[order], sorted_hashes[order]
    return positions, sorted_hashes


def _trim_to_excerpts(codes: bytes, excerpts: list[tuple]) -> tuple[bytes, list[tuple]]:
    """Trim ``codes`` to the range the excerpts span, and make their positions relative to it."""
    min_start = min(start for _, start, _ in excerpts)
    max_end = max(end for *_, end in excerpts)
    shifted = [
        (seed, start - min_start, end - min_start) for seed, start, end in excerpts
    ]
    return codes[4 * min_start : 4 * max_end], shifted


def _bundle(batches):
    for batch in batches:
        for row_slice in tasks.iter_column_slices(batch["codes"], _BUNDLE_BYTES):
            chunk = batch[row_slice]
            codes, _ = arrays.from_binary(chunk["codes"], np.uint32)
            column_names = *DOC_KEY_COLUMNS, "codes", "passages"
            list_columns = [
                arrays.to_lists(chunk[name], [0, len(chunk)]) for name in column_names
            ]
            yield [chunk["member"][:1], [len(codes)], *list_columns]


def _answer_seed_requests(messages: pa.RecordBatch) -> list:
    """Compute the response byte for each seed requested from one bucket.

    A seed is flagged ``_WANTED`` if it is open in any document but the first one containing it.
    """
    messages = messages.sort_by("bundle")
    keys, offsets = arrays.from_binary(messages["keys"], np.uint32)
    sorted_keys = np.sort((keys >> 1).astype(np.int64) << 32 | np.arange(len(keys)))
    order, (_, doc_counts) = sorted_keys & 0xFFFFFFFF, arrays.count_sorted(
        sorted_keys >> 32
    )
    order = order[np.repeat(doc_counts > 1, doc_counts)]
    doc_counts = doc_counts[doc_counts > 1]
    earlier_counts = arrays.concat_ranges(0, doc_counts)
    open_prefix_sums = arrays.lengths_to_offsets(
        (earlier_counts > 0) & (keys[order] & 1 > 0)
    )
    is_wanted = np.repeat(
        np.diff(open_prefix_sums[arrays.lengths_to_offsets(doc_counts)]) > 0, doc_counts
    )
    responses = np.zeros(len(keys), np.uint8)
    responses[order] = _SHARED | _WANTED * is_wanted | np.frexp(earlier_counts)[1]
    return [
        messages["bundle"],
        messages["bucket"],
        arrays.to_binary(responses, offsets),
    ]
