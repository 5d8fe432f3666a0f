import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from offermill.llm import queries
from offermill.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from offermill.llm.sentence_pieces import (
    UNKNOWN_TEXT,
    PieceCodec,
    decode,
    encode,
    encode_documents,
)
from offermill.llm.tokenizing import tokenizer_path
from tests.helpers import assert_same_rows, index_by, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    read_stored_texts,
)

# Protobuf fields that override a serialized model's algorithm or normalisation when appended to it.
AS_UNIGRAM = b"\x12\x02\x18\x01"
WITH_RULES = b"\x1a\x03\x12\x01x"
COLLAPSING = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def content():
    return tokenizer_path("piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return PieceModel.from_bytes(content)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


def test_encoding_matches_sentencepiece_and_is_lossless(spark, model, library, texts):
    expected = [
        {"doc_id": n, "ids": library.encode(t or ""), "lossless": True}
        for n, t in texts
    ]
    assert_same_rows(
        collect_rows(encode_documents(documents(spark, texts), model)), expected
    )


def test_query_matches_sentencepiece(spark, library, typical_dir):
    actual = index_by(
        "doc_id", collect_rows(queries.encode_sentencepiece_ids(spark, typical_dir))
    )
    expected = {
        doc_id: library.encode(text) for doc_id, text in read_stored_texts(typical_dir)
    }
    assert {doc_id: row["ids"] for doc_id, row in actual.items()} == expected
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["ids"])
        for row in actual.values()
    )


def test_column_encode_decode_round_trip(spark, model):
    decoded_col = decode(encode(F.col("text"), model), model).alias("back")
    rows = collect_rows(
        documents(spark, make_edge_case_texts()).select("text", decoded_col)
    )
    assert all(row["back"] == (row["text"] or "") for row in rows)


def test_decoding_skips_nulls_and_control_ids(spark, model, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("two words"), None, 2],
        [library.piece_to_id("<0xFF>")],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    actual = [text for (text,) in ids_df.select(decode(F.col("ids"), model)).collect()]
    assert actual == ["", "", "two words", "\N{REPLACEMENT CHARACTER}"]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(f"ab -=.\n{SPACE_MARK}", max_size=60), min_size=1))
def test_arbitrary_text_encoding_matches_sentencepiece(codec, library, input_texts):
    assert codec.encode(pa.array(input_texts)).to_pylist() == library.encode(
        input_texts
    )


def test_single_and_concatenated_piece_encoding_matches_sentencepiece(
    model, codec, library
):
    rng = random.Random(0)
    pieces = [piece.replace(SPACE_MARK, " ") for piece in model.pieces]
    samples = pieces + [
        "".join(rng.choices(pieces, k=4)).replace(" ", "") for _ in range(20_000)
    ]
    samples += [
        f"x{char * n}{suffix}"
        for char in " -=*a"
        for n in range(70)
        for suffix in ("", "the")
    ]
    samples += [
        "".join(rng.choices(alphabet, k=5_000))
        for alphabet in ("ACGT", "aeinst", "a", " ")
    ]
    assert codec.encode(pa.array(samples)).to_pylist() == library.encode(samples)


def test_unigram_model_selects_highest_scoring_segmentation(content):
    # SentencePiece sums scores in float32, so this model's -1e9 scores would round away the others.
    patched_proto = content.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    model = PieceModel.from_bytes(patched_proto + AS_UNIGRAM + COLLAPSING)
    reference = SentencePieceProcessor(
        model_proto=patched_proto + AS_UNIGRAM + COLLAPSING
    )
    samples = [f"  {generate_text(n, 4)}   {generate_text(-n, 4)} " for n in range(300)]
    actual = PieceCodec(model).encode(pa.array(samples)).to_pylist()
    for ids, expected_ids in zip(actual, reference.encode(samples), strict=True):
        assert reference.decode(ids) == reference.decode(expected_ids)
        assert sum(model.scores[n] for n in ids) == sum(
            model.scores[n] for n in expected_ids
        )


def test_consecutive_oov_characters_become_one_unknown_token_without_byte_fallback():
    pieces = ("<unk>", SPACE_MARK, "a", "b", "ab")
    codec = PieceCodec(
        PieceModel(
            pieces, (0, -1, -1, -1, -2), (PieceType.UNKNOWN, *[PieceType.NORMAL] * 4)
        )
    )
    ids = codec.encode(pa.array(["abxyb z"]))
    assert ids.to_pylist() == [[1, 4, 0, 3, 1, 0]]
    assert codec.decode(ids).to_pylist() == [
        f"ab{UNKNOWN_TEXT}b {UNKNOWN_TEXT}".encode()
    ]


def test_rejects_model_with_normalisation_rules(content):
    with pytest.raises(ValueError, match="normalisation"):
        PieceModel.from_bytes(content + WITH_RULES)
