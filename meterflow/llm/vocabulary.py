"""Build the vocabulary for a set of language models and encode texts as trigrams of token ids.

A token is a run of letters and digits, or a run of punctuation. Every token that meets the minimum training count gets
its own id, with no cap on vocabulary size. Out-of-vocabulary tokens fall back to their shape: the classes of their first
and last bytes and their length bucket. Ids are disjoint across models, so a trigram needs no separate model key.

The vocabulary is never collected on one machine. It is sharded by token hash, and each block of texts sends lookup
requests for its distinct tokens to the shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from meterflow.llm.arrays import (
    counts_to_offsets,
    classify_bytes,
    to_byte_buffer,
    concat_ranges,
    run_starts,
    mix64,
    split_batches,
    hash_spans,
    count_distinct_rows,
    token_spans,
)
from meterflow.llm.corpus import map_packed, reduce_packed, stage
from meterflow.llm.planes import pack_table, unpack_table

PACKED_TABLES_SCHEMA = (
    "shard long, lane long, kind int, block long, load long, table binary"
)

# Packed table kinds, in the order in which a shard or a block must process them.
_ENTRIES, _QUESTIONS, _ROSTER, _TOKENS, _STAND_INS, _ANSWERS = range(6)
# A token's key is its hash with this bit set. A reserved id is its own key.
_HASHED_KEY_FLAG = 1 << 62
_BLOCK_BYTES = 8 << 20
_SLICE_BYTES = 1 << 19
_LOWER, _UPPER, _DIGIT, _WIDE, _MARK = _KINDS = range(5)
_LENGTH_BUCKET_BOUNDS = (2, 4, 8, 16)
_NUM_SHAPES = len(_KINDS) ** 2 * (len(_LENGTH_BUCKET_BOUNDS) + 1)
# Each model reserves ids for its shapes, followed by the start-of-text and end-of-text markers.
START, END = _NUM_SHAPES, _NUM_SHAPES + 1
NUM_RESERVED_IDS = _NUM_SHAPES + 2


def _classify_byte(byte: bytes) -> int:
    checks = {
        _LOWER: byte.islower(),
        _UPPER: byte.isupper(),
        _DIGIT: byte.isdigit(),
        _WIDE: not byte.isascii(),
    }
    return next((kind for kind, matches in checks.items() if matches), _MARK)


_BYTE_KINDS = np.array([_classify_byte(bytes([byte])) for byte in range(256)])
_TOKEN_CLASSES = bytes(
    0 if bytes([byte]).isspace() else 1 + int(_BYTE_KINDS[byte] == _MARK)
    for byte in range(256)
)


@dataclass(frozen=True)
class EncodedBlock:
    """A block of texts encoded as token ids.

    ``roster`` holds one row of metadata per text: its non-text columns, ``n_tokens`` and ``repeated_share``. ``entries``
    has one column per distinct token, holding its id and any other vocabulary fields. ``tokens`` indexes those columns,
    with each text padded by two start markers and two end markers.
    """

    number: int
    roster: pa.RecordBatch
    entries: np.ndarray
    tokens: np.ndarray

    def trigrams(self) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the sorted distinct ids, the trigrams as three arrays of indices into them, and each trigram's text index.

        A text has two more trigrams than tokens. Indices are local to the block, so they stay small for any vocabulary size.
        """
        ids, indices = np.unique(self.entries[0], return_inverse=True)
        return ids, *_extract_trigrams(
            indices.astype(np.int32)[self.tokens], self.roster["n_tokens"].to_numpy()
        )


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts, each padded by two start markers and two end markers.

    ``places`` indexes the distinct ``words``, ``shapes`` holds each word's shape id, and ``counts`` the tokens per text.
    """

    places: np.ndarray
    words: np.ndarray
    shapes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary. ``words`` has one row per id: the key ``word``, ``id``, ``model`` and any extra integer columns."""

    words: DataFrame
    shards: int

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        num_models: int,
        min_count: int,
        num_shards: int,
        exit_stack: ExitStack | None = None,
    ) -> Vocabulary:
        """Count the tokens in ``text`` per ``model`` and keep those that occur at least ``min_count`` times."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, "text", _BLOCK_BYTES):
                tokens, words, shapes, _ = _joined(_tokenize_in_slices(block))
                frequencies = np.bincount(tokens, minlength=len(words))
                yield pa.record_batch(
                    [words, shapes // NUM_RESERVED_IDS, frequencies],
                    ["word", "model", "count"],
                )

        counts = texts.mapInArrow(
            count_tokens, "word long, model long, count long"
        ).where(col("word") >= _HASHED_KEY_FLAG)
        counts = (
            counts.groupBy("word", "model")
            .agg(F.sum("count").alias("count"))
            .where(col("count") >= min_count)
        )
        # Assign small ids to frequent tokens so that they pack compactly.
        shard = col("word") % num_shards
        rank = (
            row_number()
            .over(Window.partitionBy(shard).orderBy(desc("count"), "word"))
            .cast("long")
            - 1
        )
        words = counts.select(
            "word",
            (num_models * NUM_RESERVED_IDS + rank * num_shards + shard).alias("id"),
            "model",
        )
        reserved = texts.sparkSession.range(num_models * NUM_RESERVED_IDS).selectExpr(
            "id", "id", f"id div {NUM_RESERVED_IDS}"
        )
        return cls(stage(words.union(reserved), "words", exit_stack), num_shards)

    def map_blocks(
        self, texts: DataFrame, func: Callable[[EncodedBlock], Iterable[dict]]
    ) -> DataFrame:
        """Encode each non-null ``text`` with the vocabulary of its ``model``, then map blocks to packed tables with ``func``."""
        num_shards = self.shards
        num_fields = len(self.words.columns) - 1
        entries = pack_shards(
            self.words.withColumn("shard", col("word") % num_shards), _ENTRIES
        )
        requests = map_packed(
            texts,
            lambda batches: _emit_lookup_requests(batches, num_shards),
            PACKED_TABLES_SCHEMA,
        )
        tables = requests.unionByName(entries, allowMissingColumns=True)
        responses = reduce_packed(
            tables,
            ["shard", "lane"],
            lambda _, rows: _resolve_lookup_requests(rows),
            PACKED_TABLES_SCHEMA,
            ["kind"],
        )
        return reduce_packed(
            responses,
            ["block"],
            lambda key, rows: func(_assemble_block(*key, rows, num_fields)),
            PACKED_TABLES_SCHEMA,
            ["kind"],
        )


def pack_shards(df: DataFrame, kind: int) -> DataFrame:
    """Build one packed table per ``shard`` from the remaining columns, sorted by the first. All must be integers."""
    value_cols = [name for name in df.columns if name != "shard"]

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(value_cols[0])
        packed = pack_table(*(table[name].to_numpy() for name in value_cols))
        return pa.table({"shard": table["shard"][:1], "table": [packed]})

    return (
        df.groupBy("shard")
        .applyInArrow(pack_shard, "shard long, table binary")
        .withColumn("kind", lit(kind))
    )


def partition_by_owner(
    owners: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Partition rows by owner id, preserving row order within each partition."""
    owners = owners.astype(np.min_scalar_type(owners.max()))
    order = np.argsort(owners, kind="stable")
    for row_indices in np.split(order, run_starts(owners[order])[1:]):
        yield int(owners[row_indices[0]]), [column[row_indices] for column in columns]


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch of any schema to Arrow IPC bytes so that it can be shuffled as a single value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`serialize_batch`."""
    return pa.ipc.open_stream(payload).read_next_batch()


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[dict]:
    """Emit per-shard lookup requests for each block's distinct tokens. The dictionary-encoded texts bypass the shards."""
    partition_id = TaskContext.get().partitionId()
    for block_index, docs in enumerate(split_batches(batches, "text", _BLOCK_BYTES)):
        block_id = partition_id << 32 | block_index
        parts = _tokenize_in_slices(docs)
        repeat_ratios = np.concatenate(
            [_repeated_trigram_ratios(part) for part in parts]
        )
        tokens, words, shapes, counts = _joined(parts)
        indices = np.argsort(words)
        for shard, table in partition_by_owner(
            words[indices] % num_shards, words[indices], indices
        ):
            yield {
                "shard": shard,
                "kind": _QUESTIONS,
                "block": block_id,
                "table": pack_table(*table),
            }
        metadata = (
            docs.drop_columns("text")
            .append_column("n_tokens", counts)
            .append_column("repeated_share", repeat_ratios)
        )
        passthrough_keys = {"shard": -1, "lane": block_id, "block": block_id}
        yield passthrough_keys | {"kind": _ROSTER, "table": serialize_batch(metadata)}
        for kind, indices in (
            (_TOKENS, tokens),
            (_STAND_INS, pd.Index(words).get_indexer(shapes)),
        ):
            yield passthrough_keys | {
                "kind": kind,
                "table": pack_table(np.zeros_like(indices), indices),
            }


def _resolve_lookup_requests(tables: Iterator[dict]) -> Iterator[dict]:
    """Look up each block's requested tokens in one shard and yield the matching entries. Other rows pass through."""
    word_index, entries = pd.Index([], np.int64), []
    for row in tables:
        if row["kind"] == _ENTRIES:
            keys, *entries = unpack_table(row["table"])
            word_index = pd.Index(keys)
        elif row["kind"] == _QUESTIONS:
            requested_keys, block_indices = unpack_table(row["table"])
            shard_indices, order = word_index.get_indexer(requested_keys), np.argsort(
                block_indices
            )
            if len(matched := order[shard_indices[order] >= 0]):
                table = pack_table(
                    block_indices[matched],
                    *(column[shard_indices[matched]] for column in entries),
                )
                yield {"kind": _ANSWERS, "block": row["block"], "table": table}
        else:
            yield row


def _assemble_block(
    block_id: int, tables: Iterator[dict], num_fields: int
) -> EncodedBlock:
    """Assemble a block from the lookup responses. Out-of-vocabulary tokens fall back to the entry for their shape."""
    metadata = deserialize_batch(next(tables)["table"])
    _, tokens = unpack_table(next(tables)["table"])
    _, entry_indices = unpack_table(next(tables)["table"])
    entries = np.zeros((num_fields, len(entry_indices)), np.int64)
    for row in tables:
        indices, *columns = unpack_table(row["table"])
        entries[:, indices], entry_indices[indices] = columns, indices
    return EncodedBlock(
        block_id, metadata, entries[:, entry_indices], tokens.astype(np.int32)
    )


def _tokenize_in_slices(block: pa.RecordBatch) -> list[_TokenizedTexts]:
    """Tokenize a block in small slices, so that only one slice's tokens are held in memory as 64-bit keys at a time."""
    return [_tokenize(texts) for texts in split_batches([block], "text", _SLICE_BYTES)]


def _joined(parts: list[_TokenizedTexts]) -> _TokenizedTexts:
    """Merge tokenized slices using a shared dictionary, sorted by descending frequency, that includes their shape ids."""
    words, shapes = np.concatenate(
        [(part.words, part.shapes) for part in parts], axis=1
    )
    reserved_ids = pd.unique(shapes)
    codes, words = pd.factorize(np.append(words, reserved_ids))
    frequencies = np.concatenate(
        [*(np.bincount(part.places) for part in parts), np.zeros_like(reserved_ids)]
    )
    order = np.argsort(-np.bincount(codes, frequencies), kind="stable")
    codes, word_shapes = np.argsort(order).astype(np.int32)[codes], np.empty_like(words)
    word_shapes[codes] = np.append(shapes, reserved_ids)
    offsets = counts_to_offsets([len(part.words) for part in parts])
    tokens = np.concatenate(
        [codes[offset:].take(part.places) for offset, part in zip(offsets, parts)]
    )
    return _TokenizedTexts(
        tokens,
        words[order],
        word_shapes,
        np.concatenate([part.counts for part in parts]),
    )


def _extract_trigrams(
    tokens: np.ndarray, counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    text_ends = np.cumsum(counts + 4)
    is_trigram_start = np.ones(len(tokens), bool)
    is_trigram_start[text_ends - 2] = is_trigram_start[text_ends - 1] = False
    text_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts + 2)
    return [
        tokens[np.roll(is_trigram_start, offset)] for offset in range(3)
    ], text_indices


def _repeated_trigram_ratios(tokenized: _TokenizedTexts) -> np.ndarray:
    """Return the fraction of each text's trigrams that repeat an earlier one, comparing tokens without shape fallback."""
    trigrams, text_indices = _extract_trigrams(tokenized.places, tokenized.counts)
    return 1 - np.bincount(count_distinct_rows(text_indices, *trigrams)[0]) / (
        tokenized.counts + 2
    )


def _tokenize(batch: pa.RecordBatch) -> _TokenizedTexts:
    """Tokenize a batch of texts. A word's key depends on the ``model`` of its text."""
    data, byte_offsets = to_byte_buffer(batch["text"])
    starts, lengths, counts = token_spans(
        classify_bytes(data, _TOKEN_CLASSES), byte_offsets
    )
    text_starts, model_offsets = (
        counts_to_offsets(counts + 4)[:-1],
        batch["model"].to_numpy().astype(np.int64) * NUM_RESERVED_IDS,
    )
    hashes = hash_spans(data, starts, lengths) ^ np.repeat(
        mix64(model_offsets.view(np.uint64)), counts
    )
    keys = np.repeat(model_offsets + END, counts + 4)
    token_positions = concat_ranges(text_starts + 2, counts)
    keys[text_starts] = keys[text_starts + 1] = model_offsets + START
    keys[token_positions] = (hashes >> np.uint64(2)).view(np.int64) | _HASHED_KEY_FLAG
    codes, words = pd.factorize(keys, size_hint=len(keys) // 8)
    # All occurrences of a word have the same shape, so compute it from any one of them.
    representatives = np.empty_like(words)
    shapes = words.copy()
    is_hashed = words >= _HASHED_KEY_FLAG
    representatives[codes[token_positions]] = np.arange(len(token_positions))
    starts, lengths, model_offsets = (
        column[representatives[is_hashed]]
        for column in (starts, lengths, np.repeat(model_offsets, counts))
    )
    boundary_kinds = (
        _BYTE_KINDS[data[starts]] * len(_KINDS)
        + _BYTE_KINDS[data[starts + lengths - 1]]
    )
    shapes[is_hashed] = (
        model_offsets
        + boundary_kinds * (len(_LENGTH_BUCKET_BOUNDS) + 1)
        + sum(lengths >= bound for bound in _LENGTH_BUCKET_BOUNDS)
    )
    return _TokenizedTexts(codes.astype(np.int32), words, shapes, counts)
