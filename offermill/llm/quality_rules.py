"""Quality filtering by weak supervision, using only native column expressions.

Each rule votes that a document is good or bad, or abstains. No labels are needed: expectation-
maximisation estimates each rule's accuracy from the agreement between rules (Dawid and Skene,
1979), and documents are classified by their posterior probability of being good. A single
unreliable rule therefore cannot reject a document, as it could if all rules had to pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm import spans
from offermill.llm.documents import NON_SPACE, SPACE, doc_id, text_or_empty
from offermill.llm.staging import keep

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRule:
    """Votes good if ``measure`` is at most ``good_up_to``, and bad if it is at least ``bad_from``.

    Abstains between the thresholds and on null. ``measure`` returns an expression over the output
    columns of ``compute_text_signals``.
    """

    name: str
    measure: Callable[[], Column]
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        value = self.measure()
        label = F.when(value <= self.good_up_to, GOOD).when(value >= self.bad_from, BAD)
        return label.otherwise(ABSTAIN)


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(numerator, denominator)


def _heaps_exponent() -> Column:
    """Return the Heaps' law exponent. Unlike the distinct-word ratio, it is robust to text length."""
    return F.try_divide(F.log("n_distinct_words"), F.log("n_words"))


QUALITY_RULES = (
    QualityRule("symbols", lambda: _safe_ratio("n_symbols", "n_words"), 0.05, 0.2),
    QualityRule(
        "few_letters", lambda: 1 - _safe_ratio("n_letters", "word_chars"), 0.08, 0.11
    ),
    QualityRule(
        "few_plain_words",
        lambda: 1 - _safe_ratio("n_plain_words", "n_words"),
        0.15,
        0.3,
    ),
    QualityRule("capitals", lambda: _safe_ratio("n_capitals", "n_letters"), 0.15, 0.4),
    QualityRule(
        "odd_word_length",
        lambda: F.abs(_safe_ratio("word_chars", "n_words") - 5.5),
        1.5,
        2.2,
    ),
    QualityRule(
        "few_short_words",
        lambda: 1 - _safe_ratio("n_short_words", "n_words"),
        0.85,
        0.92,
    ),
    QualityRule("few_distinct_words", lambda: 1 - _heaps_exponent(), 0.12, 0.15),
    QualityRule("echoes", lambda: _safe_ratio("n_echoes", "n_words"), 0.1, 0.3),
    QualityRule(
        "repeated_lines", lambda: _safe_ratio("n_dup_lines", "n_lines"), 0.1, 0.3
    ),
    QualityRule(
        "repeated_phrases", lambda: _safe_ratio("n_repeat_words", "n_words"), 0.1, 0.3
    ),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return doc_id and these counts over each row's full text; all are 0 for null or empty text.

    - n_words, n_distinct_words and word_chars (code points in words);
    - n_echoes: words equal to the previous word;
    - n_plain_words: alphabetic words with at most one trailing punctuation mark;
    - n_short_words: words of 2 or 3 characters;
    - n_symbols (``#*$%&|<>``), n_letters and n_capitals;
    - n_lines: non-blank lines; n_dup_lines: those that duplicate an earlier line;
    - n_repeat_words: words covered by an 8-gram that occurs more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(doc_id(), text_or_empty().alias("text")).select(
        "*",
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE)).alias(
            "lines"
        ),
    )

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    plain_word_pattern = (
        rf"(?<!{NON_SPACE})[\p{{L}}\p{{M}}'’-]++[.,;:!?]?(?!{NON_SPACE})"
    )
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_echoes": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_plain_words": F.regexp_count(text, F.lit(plain_word_pattern)),
        "n_short_words": F.size(
            F.filter(words, lambda word: F.length(word).between(2, 3))
        ),
        "n_letters": count_chars(r"\p{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    return tokenized.select(
        "doc_id", *[signal.cast("long").alias(name) for name, signal in signals.items()]
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's accuracy on good and bad documents."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @classmethod
    def fit(
        cls,
        signals: DataFrame,
        rules: Sequence[QualityRule] = QUALITY_RULES,
        n_iterations: int = 500,
    ) -> Self:
        """Fit the model on all rows by expectation-maximisation.

        Rows with the same votes have the same posterior, so the corpus is aggregated once into a
        count per vote pattern, of which there are at most ``3 ** MAX_RULES``. Each estimate is
        smoothed with a prior of ten pseudo-documents on which the rule is mostly correct. This
        determines which class is the good one and keeps estimates stable for tiny or uniform input.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules")
        pattern_counts = (
            signals.groupBy(F.array(*[rule.vote() for rule in rules])).count().collect()
        )
        votes = np.array([pattern for pattern, _ in sorted(pattern_counts)]).reshape(
            -1, len(rules)
        )
        counts = np.array([count for _, count in sorted(pattern_counts)])
        good_votes = votes == GOOD
        bad_votes = votes == BAD
        model = cls(rules, 0.8, np.full(len(rules), 0.95), np.full(len(rules), 0.6))
        for _ in range(n_iterations):
            prior, good_weights, bad_weights = model._log_odds()
            expected_good = counts / (
                1
                + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
            )
            expected_bad = counts - expected_good
            has_voted = good_votes | bad_votes
            accuracy_on_good = (expected_good @ good_votes + 9.5) / (
                expected_good @ has_voted + 10
            )
            accuracy_on_bad = (expected_bad @ bad_votes + 6) / (
                expected_bad @ has_voted + 10
            )
            good_share = (expected_good.sum() + 8) / (counts.sum() + 10)
            # Clamp the accuracy so a rule can become uninformative but its votes are never inverted.
            model = cls(
                rules,
                good_share,
                accuracy_on_good,
                np.maximum(accuracy_on_bad, 1 - accuracy_on_good),
            )
        return model

    def probability(self) -> Column:
        """Return the posterior probability that a row from ``compute_text_signals`` is good."""
        prior, good_weights, bad_weights = self._log_odds()
        evidence = [
            F.get(F.lit([bad_weight, 0.0, good_weight]), rule.vote() - BAD)
            for rule, good_weight, bad_weight in zip(
                self.rules, good_weights.tolist(), bad_weights.tolist()
            )
        ]
        return 1 / (1 + F.exp(-sum(evidence, F.lit(float(prior)))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good and each rule's log-likelihood ratios for good and bad votes."""
        accuracy_on_good = np.asarray(self.accuracy_on_good)
        accuracy_on_bad = np.asarray(self.accuracy_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(accuracy_on_good / (1 - accuracy_on_bad)),
            np.log((1 - accuracy_on_good) / accuracy_on_bad),
        )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the ``compute_text_signals`` columns plus base_failed, quality (the posterior) and kept.

    A text fails the base check, and is never kept, if it has fewer than 20 words or over 30% of
    them are in repeated 8-grams; null and empty texts therefore fail. Rows with null or duplicate
    ids are scored like any other, and each duplicate counts towards the fit. ``min_probability``
    is inclusive. Empty input returns no rows, and other columns are dropped. No text is shuffled.
    """
    signals = keep(compute_text_signals(docs), "quality-signals")
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    quality = LabelModel.fit(signals, rules).probability()
    scored = signals.withColumns({"base_failed": base_failed, "quality": quality})
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting the n-grams only if two of them have the same hash."""

    def find_repeated_spans(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        return F.transform(
            starts, lambda start: spans.span(start, start + WINDOW_WORDS)
        )

    def count_repeated_words(words: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            text = F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
            return F.struct(text.alias("text"), start.alias("start"))

        n_ngrams = F.size(words) - WINDOW_WORDS + 1
        hashes = F.slice(_window_hashes(words), 1, n_ngrams)
        ngrams = F.sort_array(F.transform(F.sequence(F.lit(1), n_ngrams), build_ngram))
        repeated_spans = spans.let(ngrams, find_repeated_spans)
        return (
            F.when(n_ngrams < 2, 0)
            .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
            .otherwise(spans.total_span_length(spans.merge_spans(repeated_spans)))
        )

    return spans.let(words, count_repeated_words)


def _window_hashes(words: Column) -> Column:
    """Hash the 8-gram starting at each word by doubling the window width three times."""

    def double_window(hashes: Column, width: Column) -> Column:
        return F.transform(
            hashes, lambda left_hash, i: F.xxhash64(left_hash, F.get(hashes, i + width))
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.aggregate(F.lit([1, 2, 4]), word_hashes, double_window)
