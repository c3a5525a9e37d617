"""Write a corpus as compressed token ids, with random access to its documents.

The high bits of token ids vary far less than the low bits, so ids are split into fixed-size
chunks, each chunk is transposed into byte planes or bit planes, and each plane is compressed
independently with Zstandard. The file format is little-endian and consists of:

* the compressed planes, chunk by chunk, least significant first;
* the chunk index: the 64-bit offset of each plane, followed by the end offset of the last plane;
* the number of ids (64 bits), ids per chunk and bits per plane (32 bits each), and ``TOKPLANE``.

A corpus is a directory with token files under ``tokens``, whose names sort in document order, and
a Parquet table ``index`` with the location of each document. Each task attempt writes to a unique
file name and the index is written last, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from wavelift.llm.arrays import pack, iter_chunk_bounds, unpack
from wavelift.llm.frames import to_internal_columns, ship_library, materialise
from wavelift.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)
from wavelift.operators.ordering import add_running_total
from wavelift.session import get_parallelism
from wavelift.sources.files import Folder

_MAGIC = b"TOKPLANE"
_TRAILER = struct.Struct("<QII8s")
_POSITION_DTYPE = np.dtype("<u8")
_TEXT_BATCH_BYTES = 8 << 20
_READ_BATCH_TOKENS = 1 << 21
_INDEX_SCHEMA = "doc_id long, file string, position long, n_tokens long"


@dataclass(frozen=True)
class PlaneLayout:
    """Token file layout: ids per chunk, ``bits`` per plane (8 or 1), and compression level."""

    chunk_ids: int = 1 << 16
    bits: int = 8
    level: int = 1

    def __post_init__(self) -> None:
        if self.bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "a plane holds 1 or 8 bits of each id, and a chunk at least one id"
            )

    @property
    def count(self) -> int:
        """Number of planes per chunk."""
        return 8 * TOKEN_ID_DTYPE.itemsize // self.bits

    def split(self, ids: np.ndarray) -> list[bytes]:
        """Split one chunk of token ids into planes."""
        planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
        )
        if self.bits == 1:
            planes = [
                np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
            ]
        return [plane.tobytes() for plane in planes]

    def join(self, planes: list[bytes], num_ids: int) -> np.ndarray:
        """Reconstruct the ``num_ids`` token ids of one chunk from its planes."""
        ids = np.zeros(num_ids, TOKEN_ID_DTYPE)
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            values = np.unpackbits(values, count=num_ids) if self.bits == 1 else values
            ids |= values.astype(TOKEN_ID_DTYPE) << (plane_index * self.bits)
        return ids


class TokenWriter:
    """Appends token ids to a stream, buffering less than one chunk."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self.size = 0
        self._stream, self._planes = stream, layout
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._positions = [0]

    def append(self, ids: np.ndarray) -> None:
        """Add ``ids`` to the buffer and flush all complete chunks."""
        self.size += len(ids)
        ids = np.concatenate((self._waiting, ids))
        chunk_size = self._planes.chunk_ids
        *chunks, self._waiting = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        for chunk in chunks:
            self._write(chunk)

    def finish(self) -> None:
        """Write the last chunk, the chunk index and the trailer."""
        if len(self._waiting):
            self._write(self._waiting)
        self._stream.write(np.array(self._positions, _POSITION_DTYPE).tobytes())
        layout = self._planes
        self._stream.write(
            _TRAILER.pack(self.size, layout.chunk_ids, layout.bits, _MAGIC)
        )

    def _write(self, chunk: np.ndarray) -> None:
        for plane in self._planes.split(chunk):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._positions.append(self._positions[-1] + bytes_written)


def read_token_ids(file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
    """Read the token ids in ``[start, stop)``, fetching and decompressing only the chunks needed."""
    trailer_offset = file.size() - _TRAILER.size
    num_ids, chunk_size, bits, magic = _TRAILER.unpack(
        file.read_at(_TRAILER.size, trailer_offset)
    )
    if magic != _MAGIC or not 0 <= start < stop <= num_ids:
        raise ValueError(f"not a finished token file with the ids {start} to {stop}")
    layout = PlaneLayout(chunk_size, bits)
    decompressor = zstandard.ZstdDecompressor()
    chunks = range(start // chunk_size, -(-stop // chunk_size))
    entry_size = layout.count * _POSITION_DTYPE.itemsize
    index_offset = (
        trailer_offset
        - _POSITION_DTYPE.itemsize
        - (-(-num_ids // chunk_size) - chunks[0]) * entry_size
    )
    index_bytes = file.read_at(
        len(chunks) * entry_size + _POSITION_DTYPE.itemsize, index_offset
    )
    offsets = np.frombuffer(index_bytes, _POSITION_DTYPE)
    compressed = memoryview(
        file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
    )
    planes = (
        decompressor.decompress(compressed[a:b])
        for a, b in pairwise(offsets - offsets[0])
    )
    chunk_lengths = (min(chunk_size, num_ids - chunk * chunk_size) for chunk in chunks)
    ids = [
        layout.join(list(islice(planes, layout.count)), length)
        for length in chunk_lengths
    ]
    return np.concatenate(ids)[start % chunk_size :][: stop - start]


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    layout: PlaneLayout | None = None,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids ordered by ``doc_id``.

    Null or empty text produces only ``end_id``, text is never truncated, and empty input produces
    an empty index. Null document ids sort last. Rows that share a ``doc_id``, including exact
    duplicates, are all written, ordered by text hash. Other columns are ignored.

    Args:
        docs: The documents to tokenize.
        corpus_dir: Output directory, which must not already contain a corpus. Executors access it
            through ``pyarrow.fs``, so it may be on HDFS, S3, GCS or a shared mount.
        tokenizer_path: Path to a ``tokenizers`` definition file on the driver.
        end_id: The end-of-document token id.
        layout: The token file layout.
    """
    target, layout = Folder(docs.sparkSession, corpus_dir), layout or PlaneLayout()
    if target.exists("index"):
        raise FileExistsError(target.path("index"))
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = encoder_for(tokenizer_broadcast.value)
            yield from _write_file(
                chain([first_batch], batches), uri, encoder, end_id, layout
            )

    # The last two keys let range partitioning split large groups of duplicate ids or even rows.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    df = to_internal_columns(docs).select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    df = df.withColumn("origin", spark_partition_id())
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    doc_locations = materialise(sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA))
    file_stats = doc_locations.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    file_stats, _ = add_running_total(file_stats, [col("file")], "size", "before")
    index = doc_locations.join(file_stats, "file").withColumn(
        "start", col("before") + col("position")
    )
    index.select(*doc_locations.columns, "start").write.parquet(target.path("index"))


def read_token_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``file``, ``position`` in it, ``n_tokens`` and corpus offset ``start``."""
    return spark.read.schema(f"{_INDEX_SCHEMA}, start long").parquet(
        Folder(spark, corpus_dir).path("index")
    )


def read_token_files(
    spark: SparkSession, corpus_dir: str, index: DataFrame | None = None
) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` and ``ids`` (32-bit little-endian) per document.

    To read a subset of documents, pass their rows from :func:`read_token_index` as ``index``.
    """
    ship_library(spark)
    uri = Folder(spark, corpus_dir).uri

    def read_batch(index_rows: pa.Table) -> pa.Table:
        starts = index_rows["position"].to_numpy()
        boundaries = np.union1d(starts, starts + index_rows["n_tokens"].to_numpy())
        fs, root = FileSystem.from_uri(uri)
        with fs.open_input_file(f"{root}/tokens/{index_rows['file'][0]}") as file:
            ids = read_token_ids(file, int(boundaries[0]), int(boundaries[-1]))
        doc_tokens = pack(ids, boundaries - boundaries[0]).take(
            np.searchsorted(boundaries, starts)
        )
        return index_rows.select(["doc_id", "start"]).append_column("ids", doc_tokens)

    index = read_token_index(spark, corpus_dir) if index is None else index
    index = index.withColumn("stretch", expr(f"position div {_READ_BATCH_TOKENS}"))
    batches = index.repartition(get_parallelism(spark), "file", "stretch").groupBy(
        "file", "stretch"
    )
    return batches.applyInArrow(read_batch, "doc_id long, start long, ids binary")


def _write_file(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    end_id: int,
    layout: PlaneLayout,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to a new token file and yield their index rows."""
    file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tok"
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/tokens")
    with fs.open_output_stream(f"{root}/tokens/{file_name}") as stream:
        writer = TokenWriter(stream, layout)
        for batch in batches:
            for start, stop in iter_chunk_bounds(
                unpack(batch["text"])[1], _TEXT_BATCH_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][start:stop], end_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start:stop],
                        "file": pa.repeat(file_name, stop - start),
                        "position": writer.size + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                writer.append(ids)
        writer.finish()
