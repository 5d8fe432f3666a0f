"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams by descending frequency. The distance between a
document and a language is the out-of-place measure: the sum of their n-gram rank differences. Texts
are lowercased, and each run of non-letter characters is collapsed into a single word boundary.
"""

import sys
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.llm import arrays, tasks
from offermill.llm.documents import text_or_empty
from offermill.session import use_default_settings

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 1_000

_BOUNDARY = np.uint32(0x20)
_FACTOR = np.uint32(0x9E3779B1)
_TEXT_SLICE_BYTES = 2**19
_MAX_BUFFERED_COUNTS = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language profiles, each stored as sorted n-gram hashes and their frequency ranks."""

    profiles: dict[str, tuple[np.ndarray, np.ndarray]]
    profile_size: int
    document_size: int

    @classmethod
    def learn(
        cls, docs: DataFrame, profile_size: int = 3_000, document_size: int = 300
    ) -> Self:
        """Train a profile for each ``lang`` from the most frequent n-grams in its full texts.

        Rows whose language is null or ``und`` are ignored, and duplicate rows are each counted.
        Frequency ties are broken by hash. Raises ValueError for more than ``MAX_LANGUAGES`` labels.
        """
        labelled_docs = docs.select(
            F.col("lang").cast("string"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        ).filter(F.col("lang") != UNDETERMINED)
        counts = tasks.map_batches(
            labelled_docs, _count_ngrams, "lang string, gram long, times long"
        )
        frequency_window = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
        top_ngrams = (
            counts.groupBy("lang", "gram")
            .agg(F.sum("times").alias("times"))
            .withColumn("place", F.row_number().over(frequency_window))
            .filter(F.col("place") <= profile_size)
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("gram", "place"))).alias("top"))
            .select("lang", "top.gram", "top.place")
        )
        # Push down the rank limit so each task shuffles only its local top n-grams per language.
        window_limit_conf = {
            "spark.sql.optimizer.windowGroupLimitThreshold": str(profile_size)
        }
        with use_default_settings(docs.sparkSession, window_limit_conf):
            profile_rows = top_ngrams.take(MAX_LANGUAGES + 1)
        if len(profile_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        profiles = {
            lang: (np.array(ngrams, np.uint32), np.array(ranks) - 1)
            for lang, ngrams, ranks in sorted(profile_rows)
        }
        return cls(profiles, profile_size, min(document_size, profile_size))

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` (the nearest language) and ``score`` (from 0 to 1).

        The score is ``1 - distance / maximum possible distance``. Ties are broken by language name
        in ascending order. The result is ``und`` with a score of 0 if the text is null or has no
        letters, or if there are no trained profiles. Long texts are not truncated.
        """
        text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
        return_type = "struct<lang_pred: string, score: double>"
        return tasks.map_column(text, self._nearest, return_type, _TEXT_SLICE_BYTES)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        doc_profiles = [
            _top_ngrams(ngrams, self.document_size) for ngrams in _hash_ngrams(texts)
        ]
        sizes = np.array([len(profile) for profile in doc_profiles])
        ngrams = np.concatenate(doc_profiles)
        doc_ranks = arrays.concat_ranges(0, sizes)
        doc_indices = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(sizes))
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        best_langs = np.full(len(texts), UNDETERMINED, object)
        best_scores = np.full(len(texts), -1.0)
        for lang, (lang_ngrams, lang_ranks) in self.profiles.items():
            positions = np.minimum(
                np.searchsorted(lang_ngrams, distinct), len(lang_ngrams) - 1
            )
            rank_diffs = np.abs(lang_ranks[positions][inverse] - doc_ranks)
            rank_diffs[(lang_ngrams[positions] != distinct)[inverse]] = (
                self.profile_size
            )
            distances = np.bincount(doc_indices, rank_diffs, len(texts))
            scores = 1 - distances / (np.maximum(sizes, 1) * self.profile_size)
            is_better = (scores > best_scores) & (sizes > 0)
            best_langs[is_better], best_scores[is_better] = lang, scores[is_better]
        return pa.StructArray.from_arrays(
            [best_langs, np.maximum(best_scores, 0)], ["lang_pred", "score"]
        )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.3
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for a trained language.

    Texts that are null or have no letters are always dropped. With no profiles, all others are kept.
    """
    if not profiles.profiles:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = profiles.identify(text_or_empty())
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _hash_ngrams(texts: pa.Array) -> list[np.ndarray]:
    """Return the 32-bit hashes of all character n-grams in each text."""
    code_points, offsets = arrays.decode_code_points(texts)
    chars = np.insert(
        _build_case_fold_table()[code_points], np.repeat(offsets, 2)[1:-1], _BOUNDARY
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    keep_mask = (chars != _BOUNDARY) | arrays.run_start_mask(chars)
    keep_mask[offsets[:-1]] = True
    chars, offsets = chars[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )
    hashes_by_length = [chars * _FACTOR]
    for shift in range(1, MAX_NGRAM_LENGTH):
        hashes_by_length.append((hashes_by_length[-1][:-1] + chars[shift:]) * _FACTOR)
    return [
        (
            np.concatenate(
                [
                    hashes[start : end - shift]
                    for shift, hashes in enumerate(hashes_by_length)
                ]
            )
            if end - start > 1
            else chars[:0]
        )
        for start, end in pairwise(offsets.tolist())
    ]


def _top_ngrams(ngrams: np.ndarray, limit: int) -> np.ndarray:
    distinct, counts = arrays.count_sorted(np.sort(ngrams))
    return np.sort(-counts << 32 | distinct)[:limit].astype(np.uint32)


def _count_ngrams(batches):
    """Yield n-gram counts per language, pre-aggregated within the task to reduce shuffle size."""
    buffer = []

    def flush_counts() -> list:
        grouped = pa.concat_tables(buffer).group_by(["lang", "gram"], use_threads=False)
        buffer.clear()
        return [
            column.combine_chunks()
            for column in grouped.aggregate([("times", "sum")]).columns
        ]

    for batch in batches:
        for chunk in tasks.iter_column_slices(batch["text"]):
            ngrams_by_lang = defaultdict(list)
            for lang, ngrams in zip(
                batch["lang"][chunk].to_pylist(), _hash_ngrams(batch["text"][chunk])
            ):
                ngrams_by_lang[lang].append(ngrams)
            for lang, ngrams in ngrams_by_lang.items():
                distinct, counts = arrays.count_sorted(np.sort(np.concatenate(ngrams)))
                columns = [pa.repeat(lang, len(counts)), distinct, counts]
                buffer.append(pa.table(columns, ["lang", "gram", "times"]))
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield flush_counts()
    if buffer:
        yield flush_counts()


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping letters to lowercase and other code points to the word boundary."""
    table = np.full(sys.maxunicode + 1, _BOUNDARY)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table
