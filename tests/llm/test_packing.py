import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offermill.llm import queries
from offermill.llm.packing import SequencePacker, first_fit
from offermill.llm.tokenizing import TextEncoder, tokenizer_path
from tests.helpers import assert_same_rows, index_by, collect_rows
from tests.llm.corpora import documents, generate_text, read_stored_texts


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(tokenizer_path("byte_bpe_50k.json"), end_id=1)


def expected_pieces(encoder: TextEncoder, texts, capacity: int) -> list[dict]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    pieces = []
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            metadata = {
                "start": start,
                "length": len(chunk),
                "doc_tokens": len(token_ids),
            }
            pieces.append({"doc_id": doc_id, **metadata, "ids": chunk.tobytes()})
    return pieces


def pop_and_check_positions(pieces: list[dict], capacity: int) -> list[int]:
    """Pop and validate each piece's sequence_id and offset, and return the sequence lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequence_id = piece.pop("sequence_id")
        assert piece.pop("offset") == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += piece["length"]
    assert all(length <= capacity for length in sequence_lengths.values())
    return list(sequence_lengths.values())


def test_every_token_is_in_exactly_one_piece(spark, encoder, texts):
    pieces = collect_rows(
        SequencePacker(encoder, capacity=300, group_size=200).pack(
            documents(spark, texts)
        )
    )
    pop_and_check_positions(pieces, 300)
    assert_same_rows(pieces, expected_pieces(encoder, texts, 300))


def test_packing_query_has_low_padding_overhead(spark, encoder, typical_dir):
    pieces = collect_rows(queries.compute_packing_layout(spark, typical_dir))
    assert np.mean(pop_and_check_positions(pieces, 2048)) > 0.99 * 2048
    expected = expected_pieces(encoder, read_stored_texts(typical_dir), 2048)
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    assert_same_rows(pieces, expected)


def test_checksums_match_token_ids_returned_by_packer(spark, small_dir, monkeypatch):
    original_pack = SequencePacker.pack
    packed_dfs = []

    def pack_spy(*args, **kwargs):
        packed_dfs.append(original_pack(*args, **kwargs))
        return packed_dfs[-1]

    monkeypatch.setattr(SequencePacker, "pack", pack_spy)
    pieces = collect_rows(queries.compute_packing_layout(spark, small_dir))
    expected = collect_rows(*packed_dfs)
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    assert_same_rows(pieces, expected)


def test_packing_is_independent_of_partitioning(spark, encoder):
    docs_df = documents(
        spark, [(n, generate_text(n % 20, 5 + n % 20)) for n in range(300)]
    )
    packer = SequencePacker(encoder, capacity=128, group_size=100)
    assert_same_rows(
        collect_rows(packer.pack(docs_df.coalesce(1))),
        collect_rows(packer.pack(docs_df)),
    )


def test_duplicate_rows_are_distributed_across_groups(spark, encoder):
    docs_df = documents(spark, [(1, None)] * 1_000)
    pieces = collect_rows(SequencePacker(encoder, group_size=100).pack(docs_df))
    assert max(pop_and_check_positions(pieces, 2048)) < 250


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, encoder):
    packer = SequencePacker(encoder, capacity=10)
    pieces_df = packer.pack(
        documents(spark, [(n, " a" * (n - 1)) for n in (3, 7, 8, 9, 4)])
    )
    ids_by_sequence = defaultdict(list)
    for piece in sorted(collect_rows(pieces_df), key=lambda piece: piece["offset"]):
        ids_by_sequence[piece["sequence_id"]].append(piece["ids"])
    sequences = index_by(
        "n_tokens", collect_rows(packer.sequences(pieces_df, pad_id=258))
    )
    assert (sequences[10]["doc_ids"], sequences[10]["offsets"]) == ([7, 3], [0, 7])
    for n_tokens, padding in {10: b"", 9: b"\2\1\0\0", 8: b"", 4: b""}.items():
        sequence = sequences[n_tokens]
        assert (
            sequence["ids"]
            == b"".join(ids_by_sequence[sequence["sequence_id"]]) + padding
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(n for n, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected
