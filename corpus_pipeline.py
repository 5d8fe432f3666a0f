"""From a table of raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are materialized to Parquet, so losing an executor recomputes at most part of one stage.
All stages except the last preserve their input columns, including extra ones. Null ids and other
null values pass through, long texts are not truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from offermill.llm.documents import read_documents
from offermill.llm.jaccard_join import JaccardJoin
from offermill.llm.language_id import LanguageProfiles, filter_by_language_score
from offermill.llm.packing import SequencePacker
from offermill.llm.passage_dedup import PassageDedup
from offermill.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    redact_secrets,
)
from offermill.llm.staging import materialize_to_parquet
from offermill.llm.tokenizing import TextEncoder, tokenizer_path
from offermill.session import build_session
from offermill.workspace import new_scratch_path


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_by_language_score(docs, LanguageProfiles.learn(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per cluster of exact or near duplicates and repeated rows."""
    return JaccardJoin().drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each only in its first document."""
    return PassageDedup().cut_repeats(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No documents are dropped."""
    return redact_secrets(docs, RandomnessModel.train(build_training_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token ids to a 2,048-token sequence."""
    return SequencePacker(
        TextEncoder.from_file(tokenizer_path("byte_bpe_50k.json"), end_id=1)
    ).pack(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, each into a new table in ``output``."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
