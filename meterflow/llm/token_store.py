"""Token id storage as compressed byte or bit planes, with a chunk index for random access.

The ids of all documents form one stream, in ascending ``doc_id`` order. Each task writes one shard of the stream in
fixed-size chunks; only a shard's last chunk may be shorter. Each chunk is transposed into byte or bit planes, and each
plane is one Zstandard frame. Parquet is only the container format, so that Spark can commit and split the files on any
file system. A store directory contains:

- ``chunks``: ``shard``, ``offset`` within the shard, ``n_ids``, ``planes``, ``checksum`` and the chunk's ``documents``;
- ``shards``: each shard's starting position in the stream, ``base``;
- ``index``: each chunk's ``start`` in the stream, ``n_ids``, ``stored_bytes`` and ``file``;
- ``format.json``: the chunk format. It is written last and serves as the commit marker.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from meterflow.llm.arrays import to_byte_buffer
from meterflow.llm.corpus import map_packed, iter_packed_rows, text_or_empty
from meterflow.llm.planes import from_planes, to_planes
from meterflow.llm.tokens import TextEncoder
from meterflow.operators.joins import join_dimension
from meterflow.sources.folders import SharedPath

_CHUNKS_SCHEMA = (
    "shard int, offset long, n_ids int, stored_bytes int, checksum long, planes array<binary>, "
    "documents array<struct<doc_id: long, offset: long, n_tokens: long>>"
)
_PARTS_SCHEMA = "doc_id long, start long, n_tokens long, part_start long, ids binary"
_ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class ChunkFormat:
    """Chunk encoding settings: ids per chunk, bytes per id, bits per plane (8 or 1) and Zstandard level."""

    chunk_ids: int
    id_bytes: int
    plane_bits: int
    level: int

    def encode(self, ids: np.ndarray) -> dict:
        """Compress one chunk of token ids and return the fields to store."""
        compressor = zstandard.ZstdCompressor(level=self.level)
        planes = [
            compressor.compress(plane)
            for plane in to_planes(ids, self.id_bytes, self.plane_bits)
        ]
        checksum = zlib.crc32(ids.astype("<u4"))
        return {
            "n_ids": len(ids),
            "stored_bytes": sum(map(len, planes)),
            "checksum": checksum,
            "planes": planes,
        }

    def decode(self, chunk: dict) -> np.ndarray:
        """Decode a stored chunk into little-endian uint32 token ids. Raises an error if the chunk is corrupt."""
        planes = [
            np.frombuffer(zstandard.decompress(plane), np.uint8)
            for plane in chunk["planes"]
        ]
        ids = from_planes(planes, chunk["n_ids"], "<u4", self.plane_bits)
        if zlib.crc32(ids) != chunk["checksum"]:
            raise ValueError(
                f"The chunk at offset {chunk['offset']} of shard {chunk['shard']} fails its checksum."
            )
        return ids


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. Readers return ``ids`` as a binary column of little-endian uint32 values."""

    folder: SharedPath
    format: ChunkFormat

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: TextEncoder,
        path: str,
        chunk_ids: int = 1 << 16,
        plane_bits: int = 8,
        level: int = 3,
    ) -> TokenStore:
        """Encode all documents into a new store at ``path``. Texts are shuffled once and tokenised once.

        An empty text encodes to just the end token. Null ``doc_id`` values sort first, and ties are ordered by text.
        """
        if chunk_ids < 1 or plane_bits not in (1, 8):
            raise ValueError("Need a positive chunk_ids, and plane_bits of 1 or 8.")
        spark = docs.sparkSession
        fmt = ChunkFormat(chunk_ids, encoder.id_bytes, plane_bits, level)
        store = cls(SharedPath(spark, path), fmt)
        encoder_bc = spark.sparkContext.broadcast(encoder)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        chunks = map_packed(
            sorted_texts,
            lambda batches: _chunk_shard(encoder_bc.value.encode(batches), fmt),
            _CHUNKS_SCHEMA,
        )
        options = {
            "compression": "none",
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.enable.dictionary": False,
        }
        chunks.write.options(**options).parquet((store.folder / "chunks").uri)
        store._write_index()
        (store.folder / "format.json").write_text_once(json.dumps(asdict(fmt)))
        return store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open an existing store. Raises ``FileNotFoundError`` if it is missing or incomplete."""
        folder = SharedPath(spark, path)
        if not (folder / "format.json").exists():
            raise FileNotFoundError(f"{path} holds no complete token store.")
        return cls(
            folder, ChunkFormat(**json.loads((folder / "format.json").read_text()))
        )

    def index(self) -> DataFrame:
        """Read the chunk index."""
        return self._table("index")

    def documents(self) -> DataFrame:
        """Decode every document: ``doc_id``, its ``start`` in the stream, ``n_tokens`` and ``ids``.

        Only documents that cross a chunk boundary are shuffled for reassembly.
        """
        sorted_parts = sort_array(collect_list(struct("part_start", "ids")))["ids"]
        merged_ids = aggregate(
            sorted_parts, lit(b""), lambda acc, part: concat(acc, part)
        )
        reassembled = (
            self._parts(crossing=True)
            .groupBy("doc_id", "start", "n_tokens")
            .agg(merged_ids.alias("ids"))
        )
        return self._parts(crossing=False).drop("part_start").unionByName(reassembled)

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read stream positions ``[start, stop)`` as one row of ``start`` and ``ids`` per chunk.

        The index is used to prune files, and only chunks that overlap the range are decoded.
        """
        overlaps = greatest("start", lit(start)) < least(
            col("start") + col("n_ids"), lit(stop)
        )
        file_rows = self.index().filter(overlaps).select("file").distinct().collect()
        files = [(self.folder / "chunks" / row.file).uri for row in file_rows]
        chunks = self._placed(
            self.folder.spark.read.schema(_CHUNKS_SCHEMA).parquet(*files)
        )
        fmt = self.format

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for chunk in iter_packed_rows(batches):
                slice_start = max(start, chunk["start"])
                ids = fmt.decode(chunk)[
                    slice_start - chunk["start"] : stop - chunk["start"]
                ]
                yield {"start": slice_start, "ids": ids.tobytes()}

        return map_packed(
            chunks.filter(overlaps).drop("documents"), decode, "start long, ids binary"
        )

    def _table(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).uri)

    def _placed(self, chunks: DataFrame) -> DataFrame:
        with_base = join_dimension(chunks, self._table("shards"), ["shard"], "offset")
        return with_base.withColumn("start", col("base") + col("offset"))

    def _write_index(self) -> None:
        file_name = col("_metadata.file_name").alias("file")
        chunks = self._table("chunks").select(
            "shard", "offset", "n_ids", "stored_bytes", file_name
        )
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shard_sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        shards = shard_sizes.select(
            "shard", zeroifnull(F.sum("n_ids").over(preceding_shards)).alias("base")
        )
        shards.write.parquet((self.folder / "shards").uri)
        self._placed(chunks).drop("base").write.parquet((self.folder / "index").uri)

    def _parts(self, crossing: bool) -> DataFrame:
        """Decode the per-chunk parts of multi-chunk documents if ``crossing``, otherwise of single-chunk documents."""
        fmt = self.format

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for chunk in iter_packed_rows(batches):
                ids = fmt.decode(chunk)
                for document in chunk["documents"]:
                    start = document["offset"] - chunk["offset"]
                    end = start + document["n_tokens"]
                    if (start < 0 or end > len(ids)) == crossing:
                        part = ids[max(start, 0) : end].tobytes()
                        yield {
                            **document,
                            "start": chunk["start"] + start,
                            "part_start": chunk["start"],
                            "ids": part,
                        }

        return map_packed(self._placed(self._table("chunks")), decode, _PARTS_SCHEMA)


def _chunk_shard(
    encoded_batches: Iterator[pa.RecordBatch], fmt: ChunkFormat
) -> Iterator[dict]:
    """Split one partition's encoded documents into chunks."""
    shard = TaskContext.get().partitionId()
    chunk_bytes = fmt.chunk_ids * fmt.id_bytes
    buffer, documents, offset = bytearray(), [], 0

    def build_chunk() -> dict:
        ids = np.frombuffer(buffer[:chunk_bytes], f"<u{fmt.id_bytes}")
        return {
            "shard": shard,
            "offset": offset,
            "documents": documents,
            **fmt.encode(ids),
        }

    for batch in encoded_batches:
        data, byte_offsets = to_byte_buffer(batch["ids"])
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(),
            byte_offsets.tolist(),
            byte_offsets[1:].tolist(),
        ):
            doc_offset = offset + len(buffer) // fmt.id_bytes
            documents.append(
                {
                    "doc_id": doc_id,
                    "offset": doc_offset,
                    "n_tokens": (end - start) // fmt.id_bytes,
                }
            )
            buffer += data[start:end].data
            while len(buffer) >= chunk_bytes:
                yield build_chunk()
                del buffer[:chunk_bytes]
                documents, offset = (
                    documents[-1:] if buffer else []
                ), offset + fmt.chunk_ids
    if buffer:
        yield build_chunk()
