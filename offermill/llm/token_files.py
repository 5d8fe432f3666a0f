"""Store a corpus as Simple-8b encoded token ids in seekable, memory-mappable files for training.

Read in name order, the files in a directory hold the documents in ascending ``doc_id`` order. Each
file is little-endian and has the following sections, each padded to a multiple of eight bytes:

====================  =====================================================================
magic                 ``S8BTOK01``
counts                five int64: documents, blocks, words, escapes, and bytes per escape
doc_ids, has_id       one int64 and one validity byte per document
doc_offsets           one int64 token offset per document, plus an end offset
word_offsets          one int64 per block, plus an end offset
escape_offsets        one int64 per block, plus an end offset
words, escapes        the encoded token ids; see ``simple8b``
====================  =====================================================================

A Parquet table named ``manifest`` is written last, in the same directory. It lists every file with
its global token offset. A directory without a manifest is incomplete.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.folders import Folder
from offermill.llm import arrays, simple8b, tasks
from offermill.llm.documents import doc_id, text_or_empty
from offermill.llm.staging import ScratchDir
from offermill.llm.tokenizing import TEXT_SLICE_BYTES, TextEncoder
from offermill.operators.ordering import SlicedOrdering, sum_before

MAGIC = b"S8BTOK01"

_FILE_SCHEMA = "name string, n_docs long, n_ids long, n_bytes long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class TokenFile:
    """In-memory representation of one token file."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    coded: simple8b.EncodedIds

    @classmethod
    def from_bytes(cls, buffer) -> Self:
        """Parse a file's bytes or memory map without copying or decoding the token ids."""
        if bytes(buffer[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a token file")
        position = len(MAGIC)

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal position
            values = np.frombuffer(buffer, dtype, count, position)
            position += values.nbytes + -values.nbytes % 8
            return values

        n_docs, n_blocks, n_words, n_escapes, bytes_per_escape = read_section(
            "<i8", 5
        ).tolist()
        doc_ids = pa.array(read_section("<i8", n_docs), mask=~read_section("?", n_docs))
        doc_offsets = read_section("<i8", n_docs + 1)
        block_offsets = read_section("<i8", n_blocks + 1), read_section(
            "<i8", n_blocks + 1
        )
        payload = read_section("<u8", n_words), read_section(
            f"<u{bytes_per_escape}", n_escapes
        )
        return cls(doc_ids, doc_offsets, simple8b.EncodedIds(*payload, *block_offsets))

    def sections(self) -> Iterator[bytes]:
        encoded = self.coded
        counts = len(self.doc_ids), len(encoded.word_offsets) - 1, len(encoded.words)
        yield MAGIC
        for values in (
            np.array([*counts, len(encoded.escapes), encoded.escapes.itemsize]),
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            self.doc_offsets,
            encoded.word_offsets,
            encoded.escape_offsets,
            encoded.words,
            encoded.escapes,
        ):
            yield values.astype(values.dtype.newbyteorder("<"), copy=False).tobytes()
            yield bytes(-values.nbytes % 8)

    def ids_of(self, doc_index: int) -> np.ndarray:
        """Decode the token ids of the document at ``doc_index`` in this file."""
        return self.coded.decode(*self.doc_offsets[doc_index : doc_index + 2].tolist())


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, path: str, ids_per_file: int = 2**22
) -> None:
    """Tokenize documents and write them to a new directory on any file system PyArrow supports.

    Each row is one document. Null ids sort last, and ties on id are broken by a hash of the text.
    A null or empty text is stored as just the end-of-document token, and a document is never split
    across files. Empty input produces an empty manifest, and extra columns are dropped.

    Task retries are idempotent: a retry rewrites the same files, and each file is renamed to its
    final name only after it is fully written.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path).qualified()
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    uri = folder.uri()

    def write_partition(batches):
        for file_index, file in enumerate(
            _build_token_files(batches, encoder, ids_per_file)
        ):
            name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}.s8b"
            yield [
                [name],
                [len(file.doc_ids)],
                file.doc_offsets[-1:],
                [_write_file(file, uri, name)],
            ]

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with ScratchDir(spark, "token-files") as scratch:
        files = scratch.table(
            tasks.map_batches(sorted_texts, write_partition, _FILE_SCHEMA)
        )
        manifest = SlicedOrdering(files, ["name"]).running(
            files, start=sum_before(F.col("n_ids"))
        )
        manifest.fillna({"start": 0}).write.parquet((folder / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: doc_id, start (global token offset), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path).qualified()
    uri = folder.uri()
    manifest = spark.read.parquet((folder / "manifest").path)

    def read_partition(batches):
        file_system, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['name']}") as source:
                file = TokenFile.from_bytes(source.read())
            for row_slice in arrays.iter_row_slices(
                file.doc_offsets, tasks.SLICE_SIZE // 4
            ):
                offsets = file.doc_offsets[row_slice.start : row_slice.stop + 1]
                ids = arrays.to_binary(
                    file.coded.decode(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield [
                    file.doc_ids[row_slice],
                    entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]

    n_partitions = tasks.choose_bucket_count(spark, manifest.count(), 4)
    return tasks.map_batches(
        manifest.repartition(n_partitions, "name"), read_partition, _DOCUMENT_SCHEMA
    )


def _build_token_files(
    batches, encoder: TextEncoder, ids_per_file: int
) -> Iterator[TokenFile]:
    doc_ids, lengths, id_chunks = [], [], []

    def flush() -> TokenFile:
        offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
        token_ids = np.concatenate(id_chunks)
        file = TokenFile(pa.concat_arrays(doc_ids), offsets, simple8b.encode(token_ids))
        del doc_ids[:], lengths[:], id_chunks[:]
        return file

    for batch in batches:
        for row_slice in tasks.iter_column_slices(
            batch["text"], min(TEXT_SLICE_BYTES, ids_per_file)
        ):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            doc_ids.append(batch["doc_id"][row_slice])
            lengths.append(np.diff(offsets))
            id_chunks.append(token_ids)
            if sum(map(len, id_chunks)) >= ids_per_file:
                yield flush()
    if id_chunks:
        yield flush()


def _write_file(file: TokenFile, folder_uri: str, name: str) -> int:
    file_system, root = FileSystem.from_uri(folder_uri)
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink:
        bytes_written = sum(sink.write(section) for section in file.sections())
    file_system.move(temp_path, f"{root}/{name}")
    return bytes_written
