"""Exact substring deduplication using partitioned suffix arrays.

A *window* is any ``length``-byte substring of a text. Its *anchor* is its minimizer: the position
of the n-gram with the smallest hash. Identical windows have the same anchor at the same offset, so
only suffixes that start at anchors need sorting, and the anchor hash serves as the partition key.
Consecutive windows that share an anchor are grouped into a *segment*.

1. Split the texts into segments, storing only their hashes and positions.
2. Drop anchors that occur only once, then count identical segments and fetch their bytes once.
3. Sort each partition's suffixes with ``deep_shallow``, forward and backward from the anchor. A
   window is a duplicate if it shares a deep enough longest common prefix (LCP) interval with
   another window in both suffix arrays.
4. Handle skewed anchors, which have too many distinct segments for one task, recursively: treat
   their segments as texts and split them again with longer anchors. At the last level the anchor
   is the whole window, so no anchor can be skewed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm import arrays, spans, tasks, words
from offermill.llm.deep_shallow import sort_suffixes
from offermill.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_with_doc_key,
    text_or_empty,
    join_results,
)
from offermill.llm.hot_keys import aggregate_by_key
from offermill.llm.staging import ScratchDir, keep

_SEGMENT_KEY_COLUMNS = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = (
    "doc_key long, text_hash long, at int, anchor long, digest long,"
    " windows int, lead int, copies long, stretch int"
)
_REPEAT_SCHEMA = "anchor long, digest long, start long, end long"
_WINDOWS_PER_BATCH = 2**16
_SEGMENTS_PER_BUCKET = 8_192


@dataclass(frozen=True)
class SuffixDedup:
    """Removes every byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, so no tie-breaking is needed. Occurrences are matched against the
    original input. They may overlap or lie within one text, but never span texts.

    Each row is a separate text, so duplicate rows count as repeats of each other, and null ids get
    no special handling. Null texts are treated as empty, and long texts are not truncated. Empty
    input gives empty output, and extra columns are dropped.

    ``crowd`` is the skew threshold: the maximum number of distinct segments per anchor that one
    task sorts. It affects performance only, not the result.
    """

    length: int = 400
    crowd: int = 2_048

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_bytes, removed (maximal byte spans) and kept (remaining bytes) per row.

        ``kept`` is binary because a span boundary may fall inside a multi-byte character.
        """
        data = text_or_empty("row.text").cast("binary").alias("data")
        texts = wrap_with_doc_key(docs).select(
            *DOC_KEY_COLUMNS, F.col("row.doc_id").cast("long").alias("doc_id"), data
        )
        anchor_ranges = sorted(
            {min(size, -(-self.length * 2 // 3)) for size in (1, 16, 256)}
        )[::-1]
        with ScratchDir(docs.sparkSession, "suffix-dedup") as scratch:
            weighted_texts = texts.select(
                *DOC_KEY_COLUMNS, "data", F.lit(1).cast("long").alias("copies")
            )
            windows = self._repeated_windows(weighted_texts, anchor_ranges, scratch)
            byte_spans = F.collect_set(
                spans.span(F.col("start"), F.col("end") + self.length - 1)
            )
            removed = windows.groupBy(*DOC_KEY_COLUMNS).agg(
                spans.merge_spans(byte_spans).alias("removed")
            )
            removed = keep(removed, "repeated-bytes")
        removed_spans = spans.spans_or_empty(F.col("removed"))
        return join_results(texts, removed).select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            removed_spans.alias("removed"),
            spans.let(
                F.col("data"), lambda data: _remove_byte_spans(data, removed_spans)
            ).alias("kept"),
        )

    def _repeated_windows(
        self, texts: DataFrame, anchor_ranges: Sequence[int], scratch: ScratchDir
    ) -> DataFrame:
        """Return the spans of positions in each text at which a duplicate window starts.

        Anchors are chosen from the first ``anchor_ranges[0]`` positions of each window. The
        remaining ranges are used to recurse on skewed anchors.
        """
        anchor_range, *next_ranges = anchor_ranges
        segmented = tasks.map_batches(
            texts, lambda batches: self._cut(batches, anchor_range), _OCCURRENCE_SCHEMA
        )
        occurrences = scratch.table(segmented)
        repeated_anchors = aggregate_by_key(
            occurrences, "anchor", times=F.sum("copies")
        ).filter(F.col("times") > 1)
        occurrences = scratch.table(
            occurrences.join(repeated_anchors, "anchor", "left_semi")
        )
        segments = scratch.table(self._fetch(occurrences, texts))
        is_skewed = (F.col("variants") > self.crowd) & F.lit(bool(next_ranges))
        n_skewed, n_segments = segments.agg(F.count_if(is_skewed), F.count("*")).first()
        n_buckets = tasks.choose_bucket_count(
            texts.sparkSession, n_segments - n_skewed, _SEGMENTS_PER_BUCKET
        )
        bucketed = segments.filter(~is_skewed).withColumn(
            "bucket", F.pmod("anchor", F.lit(n_buckets))
        )
        repeats = tasks.map_buckets(
            bucketed,
            n_buckets,
            lambda batch: self._sort(batch, anchor_range),
            _REPEAT_SCHEMA,
        )
        if n_skewed:
            skewed_segments = segments.filter(is_skewed).select(
                *_SEGMENT_KEY_COLUMNS, "data", "copies"
            )
            skewed_repeats = self._repeated_windows(
                skewed_segments.toDF(*texts.columns), next_ranges, scratch
            )
            repeats = repeats.union(skewed_repeats)
        return occurrences.join(repeats, _SEGMENT_KEY_COLUMNS).select(
            *DOC_KEY_COLUMNS,
            (F.col("at") + F.col("start")).alias("start"),
            (F.col("at") + F.col("end") + F.col("stretch")).alias("end"),
        )

    def _cut(self, batches, anchor_range: int):
        """Split texts into segments, in chunks whose size is bounded regardless of text length."""
        for batch in batches:
            data, offsets = arrays.from_binary(batch["data"])
            for row_slice in arrays.iter_row_slices(offsets, tasks.SLICE_SIZE):
                chunks = [
                    self._segments(data, offsets, start, end, anchor_range)
                    for start, end in _iter_byte_ranges(
                        offsets[row_slice.start : row_slice.stop + 1]
                    )
                ]
                rows, *segment_columns, repeats, extra_windows = map(
                    np.concatenate, zip(*chunks)
                )
                keys = [batch[name].take(rows) for name in DOC_KEY_COLUMNS]
                yield [
                    *keys,
                    *segment_columns,
                    batch["copies"].to_numpy()[rows] * repeats,
                    extra_windows,
                ]

    def _segments(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        start: int,
        end: int,
        anchor_range: int,
    ):
        """Return the segments for the windows that start in the byte range ``[start, end)``.

        Periodic text produces the same segment many times in a row. Such a run is run-length
        encoded as one occurrence that counts all the copies and covers all their windows.
        """
        chunk = data[start : end + self.length - 1]
        hashes = words.ngram_hashes(chunk, self.length - anchor_range + 1)
        anchors = words.minimizers(hashes, anchor_range)
        rows, starts, n_windows = self._runs_of_one_anchor(anchors, offsets - start)
        view = memoryview(chunk)
        ends = starts + n_windows + self.length - 1
        segment_bytes = map(
            view.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, segment_bytes), np.uint64
        ).view(np.int64)
        runs = np.flatnonzero(
            arrays.run_start_mask(digests) | arrays.run_start_mask(rows)
        )
        repeats = np.diff(runs, append=len(rows))
        rows = rows[runs]
        starts = starts[runs]
        n_windows = n_windows[runs]
        digests = digests[runs]
        anchor_hashes = arrays.mix64(hashes[anchors[starts]]).view(np.int64)
        positions = start + starts - offsets[rows]
        anchor_offsets = anchors[starts] - starts
        return (
            rows,
            positions,
            anchor_hashes,
            digests,
            n_windows,
            anchor_offsets,
            repeats,
            (repeats - 1) * n_windows,
        )

    def _runs_of_one_anchor(self, anchors: np.ndarray, offsets: np.ndarray):
        """Return the row index, start and window count of each run of windows sharing an anchor.

        Runs never cross a text boundary.
        """
        is_boundary = np.append(arrays.run_start_mask(anchors), True)
        for breaks in (offsets, offsets - self.length + 1):
            is_boundary[breaks[(breaks >= 0) & (breaks < len(anchors))]] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + self.length <= offsets[rows + 1]
        return (
            rows[in_bounds],
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds],
        )

    def _fetch(self, occurrences: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each distinct segment with its bytes and its anchor's distinct segment count."""
        first_values = [
            F.first(name).alias(name)
            for name in (*DOC_KEY_COLUMNS, "at", "windows", "lead")
        ]
        distinct = occurrences.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
            F.sum("copies").alias("copies"), *first_values
        )
        variant_counts = aggregate_by_key(distinct, "anchor", variants=F.count("*"))
        request = F.struct(
            *_SEGMENT_KEY_COLUMNS, "copies", "variants", "at", "windows", "lead"
        )
        requests_by_doc = distinct.join(variant_counts, "anchor").groupBy(
            *DOC_KEY_COLUMNS
        )
        requests_by_doc = requests_by_doc.agg(F.collect_list(request).alias("requests"))

        def extract_segments(data: Column) -> Column:
            def attach_bytes(segment: Column) -> Column:
                size = segment["windows"] + self.length - 1
                return segment.withField(
                    "data", F.substring(data, segment["at"] + 1, size)
                )

            return F.transform("requests", attach_bytes)

        source_texts = join_results(texts, requests_by_doc, "inner")
        return source_texts.select(F.inline(spans.let(F.col("data"), extract_segments)))

    def _sort(self, segments: pa.RecordBatch, anchor_range: int) -> list:
        """Return the runs of duplicate windows in each segment, relative to its first window."""
        data, offsets = arrays.from_binary(segments["data"])
        anchor_offsets = segments["lead"].to_numpy()
        n_windows = segments["windows"].to_numpy()
        anchors = offsets[:-1] + anchor_offsets
        anchor_length = self.length - anchor_range + 1
        forward_index = sort_suffixes(data.tobytes(), anchors, self.length)
        reversed_ends = len(data) - anchors - anchor_length
        backward_index = sort_suffixes(data[::-1].tobytes(), reversed_ends, self.length)
        is_repeated = np.zeros((len(segments), anchor_range + 2), bool)
        copies = segments["copies"].to_numpy()
        for shift in range(anchor_range):
            candidates = np.flatnonzero(
                (shift <= anchor_offsets) & (shift > anchor_offsets - n_windows)
            )
            suffix_ids = _lcp_interval_ids(*forward_index, self.length - shift)[
                candidates
            ]
            prefix_ids = _lcp_interval_ids(*backward_index, anchor_length + shift)[
                candidates
            ]
            _, window_ids = np.unique(
                suffix_ids << 32 | prefix_ids, return_inverse=True
            )
            duplicates = candidates[
                np.bincount(window_ids, copies[candidates])[window_ids] > 1
            ]
            is_repeated[duplicates, 1 + anchor_offsets[duplicates] - shift] = True
        rows, boundaries = np.nonzero(is_repeated[:, 1:] != is_repeated[:, :-1])
        return [
            *[segments[name].take(rows[::2]) for name in _SEGMENT_KEY_COLUMNS],
            boundaries[::2],
            boundaries[1::2],
        ]


def _iter_byte_ranges(offsets: np.ndarray):
    """Yield byte ranges that each cover several short texts or part of one long text."""
    for row_slice in arrays.iter_row_slices(offsets, _WINDOWS_PER_BATCH):
        slice_start = offsets[row_slice.start]
        slice_end = offsets[row_slice.stop]
        for start in range(
            slice_start, max(slice_end, slice_start + 1), _WINDOWS_PER_BATCH
        ):
            yield start, min(start + _WINDOWS_PER_BATCH, slice_end)


def _lcp_interval_ids(
    suffix_order: np.ndarray, lcp: np.ndarray, depth: int
) -> np.ndarray:
    """Assign ids such that two suffixes share one exactly if their first ``depth`` bytes match."""
    interval_ids = np.empty(len(suffix_order), np.int64)
    interval_ids[suffix_order] = np.cumsum(lcp < depth)
    return interval_ids


def _remove_byte_spans(data: Column, removed_spans: Column) -> Column:
    def extract_gap(gap: Column) -> Column:
        return F.substring(data, gap["start"] + 1, spans.span_length(gap)).cast(
            "string"
        )

    fragments = F.transform(spans.between(removed_spans, F.length(data)), extract_gap)
    return F.array_join(fragments, "").cast("binary")
