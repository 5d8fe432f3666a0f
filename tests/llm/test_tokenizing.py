import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offermill.llm import arrays
from offermill.llm.tokenizing import TextEncoder, WordCache, tokenizer_path
from tests.llm.corpora import generate_text

WHITESPACE_CHARS = (
    " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
)
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ9é.,ßΣ😀\N{COMBINING ACUTE ACCENT}",
    "'s",
    "<|endoftext|>",
]


def encode_to_id_lists(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder.from_file(tokenizer_path(request.param), end_id=7)


@pytest.fixture(scope="module")
def library(encoder):
    return Tokenizer.from_str(encoder.definition)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, input_texts):
    expected = library.encode_batch(input_texts, add_special_tokens=False)
    assert encode_to_id_lists(encoder, input_texts) == [
        [*encoding.ids, 7] for encoding in expected
    ]


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(tokenizer_path("byte_bpe_50k.json").read_text())
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "> "}
    definition = json.dumps(tokenizer_config)
    text = generate_text(0, 30)
    expected = Tokenizer.from_str(definition).encode(text).ids
    assert encode_to_id_lists(TextEncoder(definition, end_id=7), [text]) == [
        [*expected, 7]
    ]


def test_full_cache_encodes_correctly_and_retains_frequent_words():
    cache_misses = []

    def encode_as_bytes(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, capacity=100)
    for text in (f"{generate_text(n, 30)} always" for n in range(30)):
        data, offsets = arrays.from_binary(pa.array([text]))
        ids = cache.encode(data, offsets, np.flatnonzero(data == 0x20))
        assert ids.to_pylist() == [list(text.encode())]
    assert cache_misses.count(" always") == 1
