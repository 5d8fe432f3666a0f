"""Ready-made jobs over ``<data_dir>/documents.parquet``, one for each operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.llm import spans
from offermill.llm.documents import doc_id, read_documents, text_or_empty
from offermill.llm.jaccard_join import JaccardJoin
from offermill.llm.language_id import LanguageProfiles
from offermill.llm.packing import SequencePacker
from offermill.llm.passage_dedup import PassageDedup
from offermill.llm.piece_model import PieceModel
from offermill.llm.quality_rules import assess_quality
from offermill.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from offermill.llm.sentence_pieces import encode_documents
from offermill.llm.suffix_dedup import SuffixDedup
from offermill.llm.token_files import read_token_files, write_token_files
from offermill.llm.tokenizing import TextEncoder, tokenizer_path
from offermill.workspace import new_scratch_path


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edges at 0.8 Jaccard on five-word shingles."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for known patterns."""
    docs = read_documents(spark, data_dir)
    scanned = scan_secrets(
        docs, RandomnessModel.train(build_training_samples(docs)), whole_matches=True
    )
    known_kinds = [pattern.kind for pattern in KNOWN_SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with 20% of documents held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.coalesce(
        F.crc32(doc_id().cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )
    profiles = LanguageProfiles.learn(docs.filter(~is_held_out))
    prediction = profiles.identify(text_or_empty()).alias("found")
    return docs.select(doc_id(), is_held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "found.*"
    )


def encode_sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.from_file(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    encoded = encode_documents(read_documents(spark, data_dir), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def compute_packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document chunk packed into 2,048-token sequences."""
    encoder = TextEncoder.from_file(
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )
    chunks = SequencePacker(encoder).pack(read_documents(spark, data_dir))
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in earlier documents."""
    return (
        PassageDedup()
        .report(read_documents(spark, data_dir))
        .select(
            "doc_id",
            spans.total_span_length(F.col("removed")).alias("n_removed_words"),
            F.size("removed").cast("long").alias("n_spans"),
            "removed",
            "source_ids",
            "text",
        )
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, with its basic counts and probability."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = assess_quality(read_documents(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def round_trip_token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    encoder = TextEncoder.from_file(
        tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    output = output or new_scratch_path(spark, "token-ids")
    write_token_files(read_documents(spark, data_dir), encoder, output)
    stored = read_token_files(spark, output)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning removal counts and a digest of the remaining text."""
    return (
        SuffixDedup()
        .deduplicate(read_documents(spark, data_dir))
        .select(
            "doc_id",
            "n_bytes",
            spans.total_span_length(F.col("removed")).alias("n_removed"),
            F.size("removed").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )
