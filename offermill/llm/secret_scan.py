"""Detect and redact credentials using only column expressions.

Regular expressions match secrets in known formats. For the rest, two character-level Markov chains
are trained, one on random strings and one on ordinary identifiers, and a long token is a secret if
it is far more likely under the first. Scanning takes a single pass over the texts, with no shuffle.
"""

import codecs
import json
import math
import re
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.literals import create_literal_df
from offermill.llm import spans
from offermill.llm.documents import (
    doc_id,
    wrap_with_doc_key,
    unwrap_with_new_text,
    text_or_empty,
)

ALPHABET = string.ascii_letters + string.digits + "+/_-"
SECRET_KINDS = ("assign", "access", "hex", "random")

_TOKEN_CHARS = r"\w+/-"
_START_STATE = len(ALPHABET)
_MIN_DISTINCT_CHARS = 6
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class SecretPattern:
    """A regex ending in its only capture group, which is a secret if it meets ``min_length``."""

    kind: str
    regex: str
    min_length: int

    def find(
        self, text: Column, predicate: Callable[[Column], Column] | None = None
    ) -> Column:
        """Return a ``_finding_struct`` for each leftmost non-overlapping match that is a secret.

        Spark returns the matched text but not its position. End offsets are the cumulative length
        of the matches and the gaps between them, computed only if at least one match is a secret.
        """

        def is_secret(value: Column) -> Column:
            is_long_enough = F.length(value) >= self.min_length
            return is_long_enough & predicate(value) if predicate else is_long_enough

        def to_finding(value: Column, match_span: Column) -> Column:
            start = match_span["end"] - F.length(value)
            end = match_span["end"]
            return F.when(
                is_secret(value),
                _finding_struct(self.kind, start, end, match_span["start"]),
            )

        def to_span(match: Column, end: Column) -> Column:
            return spans.span(end - F.length(match), end)

        def locate_findings(values: Column) -> Column:
            matches = F.regexp_extract_all(text, F.lit(self.regex), 0)
            gaps = F.slice(F.split(text, self.regex), 1, F.size(values))
            lengths = F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
            match_spans = F.zip_with(matches, spans.prefix_sums(lengths), to_span)
            findings = F.array_compact(F.zip_with(values, match_spans, to_finding))
            return F.when(F.exists(values, is_secret), findings).otherwise(F.array())

        return spans.let(
            F.regexp_extract_all(text, F.lit(self.regex), 1), locate_findings
        )


# Values assigned to a name that suggests a credential, cloud access key ids, and long hex strings.
# The lookahead is only an optimization: it avoids trying five alternatives at every character.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i:(?=[psta][aeop])(?:password|passwd|secret|token|api_?key))"
        r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", "([0-9a-f]{24,})", 24),
)
LONG_TOKEN_PATTERN = SecretPattern(
    "random", f"(?<![{_TOKEN_CHARS}])([{_TOKEN_CHARS}]{{16,}})", 16
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every character transition.

    A token is random if its ratios sum to at least ``min_total`` and average at least ``min_mean``.
    Numbers and placeholders (no letters, or fewer than six distinct characters) are never random.
    """

    log_ratios: tuple[float, ...]
    min_total: float = 10.0
    min_mean: float = 0.4

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 0.05) -> Self:
        """Fit the model by counting transitions in rows of ``token`` and ``is_random``.

        Rows with nulls and characters outside ``ALPHABET`` are skipped. Unless both classes have
        samples, no token is classified as random. At most 8,844 counts are collected to the driver.
        Each chain is mixed with a uniform distribution of weight ``smoothing``, so that no single
        unseen transition dominates the score.
        """
        token = F.regexp_replace("token", f"[^{_TOKEN_CHARS}]", "")
        transitions_df = samples.select(
            "is_random", F.explode(_transition_indices(token)).alias("step")
        )
        count_rows = (
            transitions_df.dropna().groupBy("is_random", "step").count().collect()
        )
        counts, totals = Counter(), Counter()
        for label, transition, count in count_rows:
            counts[label, transition] = count
            totals[label, transition // len(ALPHABET)] += count

        def log_prob(label: bool, transition: int) -> float:
            total = totals[label, transition // len(ALPHABET)] + len(ALPHABET)
            prob = (counts[label, transition] + 1) / total
            return math.log((1 - smoothing) * prob + smoothing / len(ALPHABET))

        all_transitions = range((_START_STATE + 1) * len(ALPHABET))
        if len({row.is_random for row in count_rows}) < 2:
            return cls((0.0,) * len(all_transitions))
        return cls(
            tuple(
                log_prob(True, transition) - log_prob(False, transition)
                for transition in all_transitions
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a token made of ``ALPHABET`` characters."""
        ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + ratios[index],
        )

    def is_random(self, token: Column) -> Column:
        threshold = F.greatest(F.lit(self.min_total), F.length(token) * self.min_mean)
        has_enough_distinct = (
            F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARS
        )
        return (
            token.rlike("[A-Za-z]")
            & has_enough_distinct
            & (self.log_ratio(token) >= threshold)
        )


def build_training_samples(docs: DataFrame, max_phrases: int = 5_000) -> DataFrame:
    """Generate training rows of ``token`` and ``is_random`` from an unlabeled corpus.

    Up to ``max_phrases`` distinct three-word phrases are drawn from hash-sampled documents and
    supplemented with source code vocabulary. Each phrase is formatted in common identifier styles,
    and its digest in common key encodings.
    """
    text, words = text_or_empty(), F.col("words")
    sample_fraction = max_phrases / 10 / max(docs.count(), 1)
    sampled_df = docs.filter(
        F.pmod(F.xxhash64(text), F.lit(2**40)) < sample_fraction * 2**40
    )
    phrase_regex = F.lit(
        r"(?<!\S)[A-Za-z]{2,20} [A-Za-z]{2,20} [A-Za-z]{2,20}(?![^\s.,])"
    )
    phrases_df = (
        sampled_df.select(
            F.explode(F.regexp_extract_all(text, phrase_regex, 0)).alias("phrase")
        )
        .distinct()
        .orderBy(F.xxhash64("phrase"))
        .limit(max_phrases)
        .union(
            create_literal_df(
                docs.sparkSession, zip(_get_pyspark_api_phrases()), {"phrase": "string"}
            )
        )
        .repartition(_TRAINING_TASKS, "phrase")
        .select(
            F.split(F.lower("phrase"), " ").alias("words"),
            F.sha1("phrase").alias("digest"),
        )
    )
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    numeric_suffix = F.pmod(F.xxhash64("digest"), F.lit(2100)).cast("string")
    identifier_tokens = [
        F.array_join(words, ""),
        F.array_join(words, "_"),
        F.upper(F.array_join(words, "_")),
        pascal_case,
        F.concat(words[0], F.initcap(words[1]), numeric_suffix),
        F.concat(
            words[0],
            F.lit("/"),
            words[1],
            F.lit("-"),
            words[2],
            F.lit("-"),
            numeric_suffix,
        ),
    ]
    base64 = F.base64(F.unhex("digest"))
    base62 = F.translate(base64, "+/", "")
    random_tokens = [
        F.col("digest"),
        F.upper("digest"),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    random_tokens += [F.lower(base62), F.upper(base62)]
    samples = [
        F.struct(token.alias("token"), F.lit(label).alias("is_random"))
        for label, tokens in ((False, identifier_tokens), (True, random_tokens))
        for token in tokens
    ]
    return phrases_df.select(F.inline(F.array(*samples)))


def find_secrets(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return secrets as structs of kind, start and end, sorted by start and then ``SECRET_KINDS``.

    Offsets are zero-based code point positions with an exclusive end. Known-format secrets may
    overlap. A random token is included unless one of them has exactly the same span. The span of an
    assignment covers its value or, with ``whole_matches``, runs from its name through its value.
    """

    def pack_spans(findings: Column) -> Column:
        return F.transform(
            findings, lambda finding: F.shiftleft(finding["start"], 32) + finding["end"]
        )

    def to_random_finding(packed_span: Column) -> Column:
        start = F.shiftright(packed_span, 32)
        return _finding_struct(
            LONG_TOKEN_PATTERN.kind, start, packed_span.bitwiseAND(2**32 - 1), start
        )

    def add_random_findings(known_findings: Column) -> Column:
        new_spans = F.array_except(
            pack_spans(LONG_TOKEN_PATTERN.find(text, model.is_random)),
            pack_spans(known_findings),
        )
        return F.concat(known_findings, F.transform(new_spans, to_random_finding))

    def to_output_struct(finding: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[finding["rank"]].alias("kind")
        return F.struct(
            kind, finding["start"].alias("start"), finding["end"].alias("end")
        )

    known_findings = F.concat(
        *[pattern.find(text) for pattern in KNOWN_SECRET_PATTERNS]
    )
    findings = spans.let(known_findings, add_random_findings)
    if whole_matches:
        findings = F.transform(
            findings, lambda finding: finding.withField("start", finding["match_start"])
        )
    return F.transform(F.sort_array(findings), to_output_struct)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Return each row's doc_id and the result of ``find_secrets`` on its full, untruncated text.

    Null and empty texts have no secrets. Rows with null or duplicate ids are scanned normally,
    empty input produces no rows, and extra columns are dropped.
    """
    return docs.select(
        doc_id(), find_secrets(text_or_empty(), model, whole_matches).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each merged span of secrets with ``replacement`` and update ``n_chars``.

    Rows without secrets, including those with null text, and all other columns are unchanged.
    """
    text = text_or_empty("row.text")

    def redact(merged_spans: Column) -> Column:
        # UTF-32 is fixed-width, so a code point can be located without scanning from the start.
        def extract_segments(utf32_text: Column) -> Column:
            def extract_segment(gap: Column) -> Column:
                segment_bytes = F.substring(
                    utf32_text, gap["start"] * 4 + 1, spans.span_length(gap) * 4
                )
                return F.decode(
                    F.concat(F.lit(codecs.BOM_UTF32_BE), segment_bytes), "UTF-32"
                )

            return F.transform(
                spans.between(merged_spans, F.length(text)), extract_segment
            )

        clean_segments = spans.let(
            F.encode(F.make_valid_utf8(text), "UTF-32"), extract_segments
        )
        return F.when(
            F.size(merged_spans) > 0, F.array_join(clean_segments, replacement)
        )

    return unwrap_with_new_text(
        wrap_with_doc_key(docs),
        spans.let(spans.merge_spans(find_secrets(text, model)), redact),
    )


def _get_pyspark_api_phrases() -> list[str]:
    """Return three-word phrases from PySpark API names, to cover vocabulary missing from prose."""
    names = " ".join(
        name
        for namespace in (F, Column, DataFrame, SparkSession)
        for name in dir(namespace)
    )
    words = re.findall("[A-Z]?[a-z]{2,}", names)
    return [" ".join(trigram) for trigram in zip(words, words[1:], words[2:])]


def _finding_struct(
    kind: str, start: Column, end: Column, match_start: Column
) -> Column:
    """Build a finding struct that sorts by start and then by kind."""
    rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
    return F.struct(
        start.alias("start"), rank, end.alias("end"), match_start.alias("match_start")
    )


def _transition_indices(token: Column) -> Column:
    """Return the flattened transition matrix index of each (previous, current) character pair."""

    def to_transitions(codes: Column) -> Column:
        def to_transition(code: Column, i: Column) -> Column:
            return (
                F.coalesce(F.get(codes, i - 1), F.lit(_START_STATE)) * len(ALPHABET)
                + code
            )

        return F.transform(codes, to_transition)

    characters = F.array_remove(F.split(token, ""), "")
    return spans.let(
        F.transform(characters, lambda char: F.instr(F.lit(ALPHABET), char) - 1),
        to_transitions,
    )
