import numpy as np
import pytest
from pyspark.sql import functions as F

from offermill.llm.fingerprints import MinHasher, fingerprint_to_hex
from tests.helpers import collect_rows
from tests.llm.corpora import documents, generate_text, get_shingles


def test_fingerprints_match_iff_shingle_sets_match(spark, texts):
    docs_df = documents(spark, texts)
    rows = collect_rows(
        docs_df.select(
            "text",
            fingerprint_to_hex(MinHasher().fingerprint(F.col("text"))).alias("hex"),
        )
    )
    pairs = {(frozenset(get_shingles(row["text"])), row["hex"]) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert all(
        (fingerprint == "0" * 256) == (not shingles) for shingles, fingerprint in pairs
    )
    assert MinHasher().fingerprints(docs_df).count() == len(texts)


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("n_words", [12, 60, 2_000])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, n_words):
    """The shorter texts leave most bins empty, which exercises densification."""
    pairs = []
    for seed in range(150):
        words = generate_text(seed, n_words).split()
        n_shared = n_words * (2 + seed % 3) // 5
        pairs.append(
            (
                " ".join(words),
                f"{' '.join(words[:n_shared])} {generate_text(~seed, n_words - n_shared)}",
            )
        )
    hasher = MinHasher(bins=512, bits=bits)
    similarity = hasher.likeness(
        hasher.fingerprint(F.col("a")), hasher.fingerprint(F.col("b"))
    )
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .select("*", similarity)
        .collect()
    )
    scored_pairs = [
        (get_shingles(a), get_shingles(b), estimate) for a, b, estimate in rows
    ]
    errors = np.array(
        [estimate - len(a & b) / len(a | b) for a, b, estimate in scored_pairs]
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.06 if bits == 1 else 0.035)


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError):
        MinHasher(bins=100, bits=1)
