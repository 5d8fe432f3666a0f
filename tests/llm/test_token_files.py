import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offermill.llm import queries, simple8b
from offermill.llm.token_files import TokenFile, read_token_files, write_token_files
from offermill.llm.tokenizing import TextEncoder, tokenizer_path
from offermill.session import use_default_settings
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import documents, read_stored_texts


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(tokenizer_path("word_bpe_49k.json"), end_id=2)


def expected_ids(encoder: TextEncoder, texts) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def test_token_files_round_trip_all_ids_in_document_order(
    spark, encoder, texts, tmp_path
):
    path = str(tmp_path / "a folder, 100% é")
    with use_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, texts), encoder, path, ids_per_file=5_000)
    actual = sorted(
        collect_rows(read_token_files(spark, path)), key=lambda row: row["start"]
    )
    doc_ids = [row["doc_id"] for row in actual]
    lengths = [row.pop("n_tokens") for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.pop("start") for row in actual] == list(accumulate(lengths, initial=0))[
        :-1
    ]
    assert lengths == [len(row["ids"]) // 4 for row in actual]
    expected = zip(texts, expected_ids(encoder, texts))
    assert_same_rows(
        actual, [{"doc_id": n, "ids": ids.tobytes()} for (n, _), ids in expected]
    )


def test_query_and_memory_mapped_file_match_reference_tokenizer(
    spark, encoder, small_dir, tmp_path
):
    texts = sorted(read_stored_texts(small_dir))
    all_ids = expected_ids(encoder, texts)
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        for (doc_id, _), ids, start in zip(
            texts, all_ids, accumulate(map(len, all_ids), initial=0)
        )
    ]
    result_df = queries.round_trip_token_files(spark, small_dir, output=str(tmp_path))
    assert_same_rows(collect_rows(result_df), expected)
    first_file = TokenFile.from_bytes(np.memmap(min(tmp_path.glob("*.s8b")), mode="r"))
    assert first_file.ids_of(17).tolist() == all_ids[17].tolist()
    with pytest.raises(FileExistsError):
        queries.round_trip_token_files(spark, small_dir, output=str(tmp_path))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700), st.booleans())),
    st.data(),
)
def test_simple8b_decodes_arbitrary_ranges(runs, data):
    rng = np.random.default_rng(0)
    parts = [
        np.full(count, 2**bits - 1) if all_ones else rng.integers(0, 2**bits, count)
        for bits, count, all_ones in runs
    ]
    ids = np.concatenate([[], *parts]).astype(np.uint32)
    encoded = simple8b.encode(ids)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert encoded.decode(0, len(ids)).tolist() == ids.tolist()
    assert encoded.decode(start, end).tolist() == ids[start:end].tolist()


def test_simple8b_packs_variable_counts_per_word_and_escapes_large_ids():
    assert simple8b.encode(np.zeros(360, np.uint32)).words.tolist() == [0, 1 << 60]
    encoded = simple8b.encode(np.array([*range(1, 15), 40_000]))
    assert encoded.words.tolist() == [
        0x5FEDCBA987654321
    ] and encoded.escapes.tolist() == [40_000]


def test_rejects_invalid_token_file():
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile.from_bytes(bytes(100))
