"""SentencePiece encoding and decoding of documents, using the batched search in ``viterbi``.

Token ids match those of the SentencePiece library. Null and empty texts both encode to an empty
array, and long texts are not truncated. Ties between segmentations are broken in favor of the
longer final piece.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm import arrays, tasks
from offermill.llm.documents import doc_id, text_or_empty
from offermill.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from offermill.llm.tokenizing import WordCache
from offermill.llm.viterbi import NO_PIECE, Segmenter

UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

_TEXT_SLICE_BYTES = 2 * 2**20


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text as token ids.

    Unknown characters use byte fallback if available, and otherwise one unknown id per run.
    """
    return tasks.map_column(
        _prepare_text(text),
        lambda texts: _get_codec(model).encode(texts),
        "array<int>",
        _TEXT_SLICE_BYTES,
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. Nulls and control ids are skipped; invalid ids raise an error."""
    ids = F.array_compact(F.coalesce(ids, F.array()).cast("array<int>"))
    decoded = tasks.map_column(
        ids, lambda id_lists: _get_codec(model).decode(id_lists), "binary"
    )
    return F.make_valid_utf8(decoded.cast("string"))


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return doc_id, ids and lossless (whether the text survives a round trip) for each row.

    ``lossless`` is false only when the model itself loses information, as with a literal space
    marker. Rows with null or duplicate ids are encoded normally, empty input produces no rows, and
    extra columns are dropped. No shuffle is required.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        codec = _get_codec(model)
        ids = codec.encode(texts)
        lossless = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    return_type = "struct<ids: array<int>, lossless: boolean>"
    encoded = tasks.map_column(
        _prepare_text(text_or_empty()),
        encode_and_verify,
        return_type,
        _TEXT_SLICE_BYTES,
    )
    return docs.select(doc_id(), encoded.alias("coded")).select("doc_id", "coded.*")


class PieceCodec:
    """Encodes and decodes Arrow arrays. Each distinct word is segmented once and then cached."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model)
        self._cache = WordCache(self._encode_words)
        self._bytes_of = pa.array(
            map(_decode_piece, model.pieces, model.kinds), pa.binary()
        )
        byte_ids = np.flatnonzero(np.array(model.kinds) == PieceType.BYTE)
        self._byte_ids = byte_ids[
            pc.sort_indices(self._bytes_of.take(byte_ids)).to_numpy()
        ]
        self._spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.pieces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._model.collapses_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        data, offsets = arrays.from_binary(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._model.adds_leading_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], 0x20)
            offsets = offsets + arrays.lengths_to_offsets(has_text)
        is_word_start = (
            (data[1:] == 0x20) & (data[:-1] != 0x20) & (not self._spans_words)
        )
        return self._cache.encode(data, offsets, np.flatnonzero(is_word_start) + 1)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes."""
        ids, offsets = arrays.from_lists(id_lists)
        data, piece_offsets = arrays.from_binary(self._bytes_of.take(ids))
        offsets = piece_offsets[offsets]
        starts = offsets[:-1][(np.diff(offsets) > 0) & self._model.adds_leading_space]
        leading_spaces = starts[data[starts] == 0x20]
        return arrays.to_binary(
            np.delete(data, leading_spaces),
            offsets - np.searchsorted(leading_spaces, offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, offsets = arrays.decode_code_points(
            pc.replace_substring(words, " ", SPACE_MARK)
        )
        pieces, positions = self._segmenter.segment(code_points, offsets)
        is_unknown = pieces == NO_PIECE
        counts = np.ones(len(pieces), np.int64)
        if len(self._byte_ids):
            unknown_code_points = code_points[positions[is_unknown]]
            counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_code_points, "right"
            )
            utf8_bytes = unknown_code_points.tobytes().decode("utf-32-le").encode()
            fallback_ids = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        else:
            counts[is_unknown & ~arrays.run_start_mask(is_unknown)] = 0
            fallback_ids = self._model.kinds.index(PieceType.UNKNOWN)
        ids = np.repeat(pieces, counts)
        ids[ids == NO_PIECE] = fallback_ids
        return arrays.to_lists(
            ids, arrays.lengths_to_offsets(counts)[np.searchsorted(positions, offsets)]
        )


@lru_cache(maxsize=1)
def _get_codec(model: PieceModel) -> PieceCodec:
    return PieceCodec(model)


def _prepare_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == PieceType.BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    special_texts = {PieceType.UNKNOWN: UNKNOWN_TEXT, PieceType.CONTROL: ""}
    return special_texts.get(kind, piece.replace(SPACE_MARK, " ")).encode()
