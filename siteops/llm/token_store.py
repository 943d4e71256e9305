"""Token id storage in seekable Zstandard files, with random access to individual documents.

A store is a directory containing:

- ``tokens-<partition>-<number>.zst``: one frame of little-endian token ids per document, a
  skippable frame with the document ids as JSON, and the seek table. Decompressing the files in
  name order gives the full training stream. Ids use two bytes if the vocabulary fits, else four.
- ``index``: a Parquet table mapping each ``doc_id`` to its ``file`` and ``frame``.
- ``manifest``: a Parquet table with each file's ``start`` offset in the stream. It is written
  last, so a store without a manifest is incomplete.

Executors read and write through Arrow file systems. Each file is written to a temporary path and
renamed once complete. Retries are idempotent: they write the same bytes under the same name.
"""

import json
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    isnull,
    lit,
    regexp_substr,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from siteops.llm.arrays import (
    lengths_to_offsets,
    from_binaries,
    iter_text_chunks,
    to_binaries,
)
from siteops.llm.frames import materialize_and_cleanup, with_offsets
from siteops.llm.pieces import PieceCache, supports_piecewise_encoding
from siteops.llm.seekable import SeekableReader, SeekableWriter
from siteops.llm.tasks import CHUNK_BYTES, WorkerSingleton
from siteops.operators.parallelism import repartition_by_keys
from siteops.storage.files import Files

_MAX_FILE_DOCS = 1 << 20
# Tokenizer encodings use a lot of memory, so limit the batch size.
_PIECES_PER_CALL = 512
_INDEX_SCHEMA = "doc_id long, file string, frame long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_json: str,
        end_id: int,
        order: Sequence[Column] | None = None,
        file_tokens: int = 1 << 27,
    ) -> None:
        """Tokenize each document without truncation, append ``end_id`` and write it to the store.

        Documents are range-partitioned and sorted by ``order``, if given, then by id (nulls last)
        and text hash. Duplicate rows are kept; a null or empty text encodes to just ``end_id``.
        Files roll over on reaching ``file_tokens`` tokens. The output directory must not exist.
        """
        if Files(self.spark, self.folder).exists(self.folder):
            raise FileExistsError(self.folder)
        sort_key = struct(*(order or ()), isnull("doc_id"), "doc_id", xxhash64("text"))
        keyed_df = docs.select(
            sort_key.alias("place"), col("doc_id").cast("long"), "text"
        )
        encoder = WorkerSingleton(
            self.spark, lambda: TokenEncoder(tokenizer_json, end_id)
        )
        location = self._location()

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            documents = _encode_batches(batches, encoder.get())
            for file_index, first_doc in enumerate(documents):
                file_name = (
                    f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.zst"
                )
                remaining_docs = chain([first_doc], documents)
                yield _write_file(
                    location,
                    file_name,
                    remaining_docs,
                    encoder.get().dtype,
                    file_tokens,
                )

        sorted_df = (
            keyed_df.repartitionByRange("place")
            .sortWithinPartitions("place")
            .drop("place")
        )
        sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )
        files_df = (
            self._index().groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        manifest_df = with_offsets(
            materialize_and_cleanup(files_df), ["file"], start=col("n_tokens")
        )
        manifest_df.write.parquet(f"{self.folder}/manifest")

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read all documents, or only the frames of those whose ``doc_id`` is in ``doc_ids``.

        Each row has its ``start`` offset in the stream, ``n_tokens``, and ``ids`` as little-endian
        unsigned 32-bit integers. A frame checksum mismatch fails the job.
        """
        files_df = self.spark.read.schema("file string, start long").parquet(
            f"{self.folder}/manifest"
        )
        if doc_ids is not None:
            matched_df = self._index().join(
                doc_ids.select("doc_id"), "doc_id", "left_semi"
            )
            frames_df = matched_df.groupBy("file").agg(
                collect_list("frame").alias("frames")
            )
            files_df = files_df.join(frames_df, "file")
        location = self._location()

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in batch.to_pylist():
                    yield from _read_file(
                        location, file["file"], file["start"], file.get("frames")
                    )

        return repartition_by_keys(files_df, "file").mapInArrow(
            read_files, _DOCUMENTS_SCHEMA
        )

    def checksums(self) -> DataFrame:
        """Read every document, replacing its token ids with their CRC-32 checksum."""
        return self.read().withColumn("ids_crc32", crc32("ids")).drop("ids")

    def _index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def _location(self) -> str:
        return Files(self.spark, self.folder).absolute(self.folder)


def stored_order(docs: DataFrame) -> list[Column]:
    """Return sort keys that restore Spark's write order for a direct Parquet scan, else ``[]``."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return []
    part_number = regexp_substr(metadata["file_name"], lit("[0-9]+")).try_cast("long")
    return [part_number, metadata["file_name"], metadata["row_index"]]


class TokenEncoder:
    """Encodes texts by tokenizing each distinct piece and concatenating the token ids."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end = np.array(end_id, self.dtype).tobytes()
        self._cache = PieceCache(
            self._encode_pieces, supports_piecewise_encoding(tokenizer_json)
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        text_offsets, piece_indices, encoded_pieces = self._cache.apply(texts)
        byte_offsets, token_bytes = from_binaries(
            pa.array(encoded_pieces, pa.binary()).take(piece_indices), np.uint8
        )
        stream = token_bytes.tobytes()
        return [
            stream[start:end] + self._end
            for start, end in pairwise(byte_offsets[text_offsets].tolist())
        ]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        token_ids = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_ids += [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(chain.from_iterable(token_ids), self.dtype)
        encoded_pieces = to_binaries(
            lengths_to_offsets(list(map(len, token_ids))), flat_ids
        )
        return encoded_pieces.to_numpy(zero_copy_only=False).tolist()


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder
) -> Iterator[tuple]:
    for batch in batches:
        for chunk_slice in iter_text_chunks(batch["text"], CHUNK_BYTES):
            docs = batch[chunk_slice]
            yield from zip(docs["doc_id"].to_pylist(), encoder.encode(docs["text"]))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else location)


def _write_file(
    location: str,
    file_name: str,
    documents: Iterator[tuple],
    dtype: np.dtype,
    file_tokens: int,
) -> pa.RecordBatch:
    """Write documents until the token or document limit is reached; return their index entries."""
    filesystem, store_dir = _resolve_filesystem(location)
    filesystem.create_dir(store_dir)
    temp_path = f"{store_dir}/_draft-{uuid.uuid4().hex}"
    doc_ids, lengths, total_tokens = [], [], 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = SeekableWriter(stream)
        for doc_id, token_bytes in documents:
            writer.add(token_bytes)
            doc_ids.append(doc_id)
            lengths.append(len(token_bytes) // dtype.itemsize)
            total_tokens += lengths[-1]
            if total_tokens >= file_tokens or len(doc_ids) == _MAX_FILE_DOCS:
                break
        writer.add_note(json.dumps({"dtype": dtype.str, "doc_ids": doc_ids}).encode())
        writer.finish()
    filesystem.move(temp_path, f"{store_dir}/{file_name}")
    columns = [
        pa.array(doc_ids, pa.int64()),
        [file_name] * len(doc_ids),
        range(len(doc_ids)),
        lengths,
    ]
    return pa.record_batch(columns, ["doc_id", "file", "frame", "n_tokens"])


def _read_file(
    location: str, file_name: str, start_offset: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    filesystem, store_dir = _resolve_filesystem(location)
    with filesystem.open_input_file(f"{store_dir}/{file_name}") as file:
        reader = SeekableReader(file)
        frame_sizes = reader.content_sizes[:-1]
        metadata = json.loads(reader.note(len(frame_sizes)))
        dtype = np.dtype(metadata["dtype"])
        doc_ids = pa.array(metadata["doc_ids"], pa.int64())
        offsets = lengths_to_offsets(frame_sizes // dtype.itemsize)
        frames = np.arange(len(frame_sizes)) if frames is None else np.sort(frames)
        is_batch_boundary = (np.diff(frames) > 1) | (
            np.diff(offsets[frames] * 4 // CHUNK_BYTES) > 0
        )
        for batch_frames in np.split(frames, np.flatnonzero(is_batch_boundary) + 1):
            first, stop = batch_frames[0], batch_frames[-1] + 1
            token_ids = np.frombuffer(
                b"".join(reader.contents(first, stop)), dtype
            ).astype("<u4")
            batch_offsets = offsets[first : stop + 1]
            columns = [
                doc_ids[first:stop],
                start_offset + batch_offsets[:-1],
                np.diff(batch_offsets),
            ]
            yield pa.record_batch(
                [*columns, to_binaries(batch_offsets - batch_offsets[0], token_ids)],
                ["doc_id", "start", "n_tokens", "ids"],
            )
