"""Trigram language models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Let ``c`` be a trigram's count, or a shorter n-gram's continuation count (the number of distinct preceding tokens)::

    P(w | h) = (c(h w) - D(c(h w))) / c(h .) + backoff(h) * P(w | h without its first token)

``D`` is one of three discounts, for counts of 1, 2 and 3+, and ``backoff(h)`` is the discounted probability mass.

Counts are never pruned or collected on one machine. They are sharded by a trigram's first two tokens. To score a
corpus, each block of documents sends its trigrams to their shards, which join them with the counts and return partial
sums of log probabilities. Per-word statistics are stored in the vocabulary shards and in each count shard that
references the word; only a few parameters per model are broadcast. Counts and requests are shuffled as sorted, packed
tables of a few bytes per trigram.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    try_element_at,
    xxhash64,
)

from meterflow.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    argsort_sorted_runs,
    argsort_rows,
    run_starts,
    count_distinct_rows,
)
from meterflow.llm.corpus import (
    iter_packed_rows,
    reduce_packed,
    get_shuffle_partitions,
    stage,
    text_hash,
)
from meterflow.llm.planes import pack_sorted, pack_table, unpack_sorted, unpack_table
from meterflow.llm.vocabulary import (
    NUM_RESERVED_IDS,
    START,
    PACKED_TABLES_SCHEMA,
    EncodedBlock,
    Vocabulary,
    partition_by_owner,
    serialize_batch,
    pack_shards,
    deserialize_batch,
)
from meterflow.runtime import repartition_for_compute

# Packed table kinds, in the order in which a shard must process them.
_WORDS, _PAIRS, _TRIGRAMS, _REQUESTS, _ROSTER, _SUMS = range(6)
_SCORES_SCHEMA = "n_tokens long, repeated_share double, perplexity double"
# Log probabilities are summed as integer multiples of this unit, so scores do not depend on summation order.
_LOG_UNIT = 2.0**-16
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MAX_SPLIT_SHARDS = 10_000
# Per-word statistics: the number of bigrams ending in the word, the total count and number of bigrams starting with it,
# and the counts of counts (1 to 4) of the bigrams and trigrams starting with it.
_SMALL_COUNTS = range(1, 5)
_COUNT_OF_COUNTS_COLS = [
    f"{order}_{count}" for order in ("pairs", "trigrams") for count in _SMALL_COUNTS
]
_SUMMARY_COLS = ["predecessors", "total", "followers", *_COUNT_OF_COUNTS_COLS]
_WORD_STATS_COLS = [
    "id",
    "model",
    "predecessors",
    "total",
    "followers",
    "pairs_1",
    "pairs_2",
]


@dataclass(frozen=True)
class _SmoothingParams:
    """Per-model parameters: the number of predictable ids, the number of distinct bigrams, the total unigram discount,
    and the discounts for counts of 0, 1, 2 and 3+. Instance methods take one array row per ``_WORD_STATS_COLS`` entry.
    """

    outcomes: np.ndarray
    pairs: np.ndarray
    freed: np.ndarray
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    trigram_discounts: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> _SmoothingParams:
        """Estimate the discounts from each word's ``model`` and ``_SUMMARY_COLS``."""
        predecessors = col("predecessors")
        count_of_counts = [
            *(count_if(predecessors == count) for count in _SMALL_COUNTS),
            *map(F.sum, _COUNT_OF_COUNTS_COLS),
        ]
        totals_df = words.groupBy("model").agg(
            F.count("*"),
            F.sum(predecessors),
            count_if(predecessors > 2),
            *count_of_counts,
        )
        _, vocab_sizes, num_bigrams, num_frequent, *count_of_counts = np.array(
            sorted(totals_df.collect())
        ).T
        discounts = [
            modified_discounts(counts)
            for counts in np.split(np.column_stack(count_of_counts), 3, axis=1)
        ]
        discount_mass = (
            discounts[0][:, 1:] * np.column_stack([*count_of_counts[:2], num_frequent])
        ).sum(axis=1)
        return cls(vocab_sizes - 1, num_bigrams, discount_mass, *discounts)

    def unigram(self, words: np.ndarray) -> np.ndarray:
        """Return each word's unigram probability. The start token has probability 1."""
        ids, models, predecessors, *_ = words
        uniform = 1 / self.outcomes[models]
        num_bigrams = self.pairs[models]
        discounted = (
            predecessors - self.word_discounts[models, np.minimum(predecessors, 3)]
        )
        probs = np.where(
            num_bigrams > 0,
            (discounted + self.freed[models] * uniform) / np.maximum(num_bigrams, 1),
            uniform,
        )
        return np.where(ids == models * NUM_RESERVED_IDS + START, 1, probs)

    def backoff(self, words: np.ndarray) -> np.ndarray:
        """Return the backoff weight given to the unigram distribution after each word."""
        _, models, _, totals, followers, n1, n2 = words
        count_of_counts = np.column_stack([n1, n2, followers - n1 - n2])
        return np.where(
            totals > 0,
            (self.pair_discounts[models, 1:] * count_of_counts).sum(axis=1)
            / np.maximum(totals, 1),
            1,
        )


class _ShardVocabulary:
    """Statistics for the words referenced by one shard's counts."""

    def __init__(self, words: np.ndarray, smoothing: _SmoothingParams) -> None:
        self._ids = pd.Index(words[0])
        self._models = words[1]
        self._totals = words[3]
        self._unigram = smoothing.unigram(words)
        self._backoff = smoothing.backoff(words)
        self._smoothing = smoothing

    def places(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Map columns of word ids to the shard-local indices that the other methods take."""
        return [self._ids.get_indexer(ids) for ids in columns]

    def bigram(
        self, first: np.ndarray, second: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        """Return ``P(second | first)`` for each bigram, given its continuation count."""
        discounted = counts - self._discounts(
            self._smoothing.pair_discounts, first, counts
        )
        return discounted / self._totals.take(first) + self._backoff.take(
            first
        ) * self._unigram.take(second)

    def trigram_discounts(self, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each trigram's discount, given its first token and count."""
        return self._discounts(self._smoothing.trigram_discounts, first, counts)

    def _discounts(
        self, model_discounts: np.ndarray, first: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        return model_discounts.take(
            (self._models * model_discounts.shape[1]).take(first)
            + np.minimum(counts, 3)
        )


class _NGramTable:
    """A lookup table from distinct n-grams to values, with each n-gram encoded as one integer key.

    If a key would overflow int64, its prefix is dictionary-encoded first, so any vocabulary size is supported.
    """

    def __init__(
        self, ngrams: Sequence[np.ndarray] = (), values: np.ndarray | None = None
    ) -> None:
        self._levels = []
        self._values = values
        keys = np.zeros(1, np.int64)
        key_space = 1
        for column in ngrams:
            # Id radix - 1 represents all out-of-range ids, and prefix 0 represents all unknown prefixes.
            prefixes = None
            radix = int(column.max(initial=0)) + 2
            if key_space * radix >= 1 << 63:
                keys, prefixes = pd.Index(keys).factorize()
                keys, key_space = keys + 1, len(prefixes) + 1
            keys = keys * radix + column
            key_space = key_space * radix
            self._levels.append((prefixes, radix))
        self._keys = pd.Index(keys)

    def get(
        self, ngrams: Sequence[np.ndarray], default: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the value of each n-gram, or ``default`` where it is missing."""
        if not self._levels:
            return default
        keys = 0
        for (prefixes, radix), column in zip(self._levels, ngrams, strict=True):
            keys = (
                keys if prefixes is None else prefixes.get_indexer(keys) + 1
            ) * radix + np.minimum(column, radix - 1)
        indices = self._keys.get_indexer(keys)
        return np.where(indices < 0, default, self._values.take(indices))


def modified_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from rows of how many n-grams occur 1, 2, 3 and 4 times.

    Falls back to fixed discounts where there are too few n-grams for a valid estimate.
    """
    counts = np.arange(1, 4)
    clamped = np.maximum(count_of_counts, 1)
    ratio = clamped[:, :1] / (clamped[:, :1] + 2 * clamped[:, 1:2])
    estimates = counts - (counts + 1) * ratio * clamped[:, 1:] / clamped[:, :-1]
    is_valid = (count_of_counts > 0).all(axis=1) & (estimates > 0).all(axis=1)
    return np.insert(
        np.where(is_valid[:, None], estimates, _FALLBACK_DISCOUNTS), 0, 0, axis=1
    )


@dataclass(frozen=True)
class TrigramModels:
    """Independent trigram models, numbered from 0, whose ``counts`` are staged in shared scratch storage.

    ``lanes`` maps each skewed shard, which holds far more training text than average, to the number of tasks
    across which its requests are salted.
    """

    vocabulary: Vocabulary
    counts: DataFrame
    smoothing: Broadcast
    shards: int
    lanes: dict[int, int]

    @classmethod
    def train(
        cls,
        texts_df: DataFrame,
        num_models: int,
        *,
        min_count: int = 3,
        shard_bytes: int = 8 << 20,
        until: ExitStack | None = None,
    ) -> TrigramModels:
        """Train each ``model`` on its non-null ``text`` values, with at least one shard per ``shard_bytes`` of text.

        A model's vocabulary contains all tokens that occur at least ``min_count`` times in its texts. The staged tables
        are deleted when ``until`` closes.
        """
        texts_df = texts_df.select("model", "text")
        total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_shards = max(
            get_shuffle_partitions(texts_df), math.ceil(total_bytes / shard_bytes)
        )
        vocabulary = Vocabulary.fit(texts_df, num_models, min_count, num_shards, until)
        # Lookup results identify a token by its index in a block, which must be stable across task retries.
        sorted_df = texts_df.sortWithinPartitions("model", xxhash64("text"))
        by_suffix_df = vocabulary.map_blocks(
            sorted_df, lambda block: _count_trigrams(block, num_shards)
        )
        counts_df = reduce_packed(
            by_suffix_df,
            ["shard"],
            lambda key, rows: _count_continuations(key[0], rows, num_shards),
            PACKED_TABLES_SCHEMA,
        )
        counts_df = stage(counts_df, "counts", until)
        partial_stats_df = stage(_summarize_shard_words(counts_df), "mentions", until)
        summary_df = partial_stats_df.groupBy("id").agg(
            *(F.sum(name).alias(name) for name in _SUMMARY_COLS)
        )
        word_stats_df = stage(
            vocabulary.words.join(summary_df, "id", "left").fillna(0),
            "word-figures",
            until,
        )
        shard_words_df = (
            partial_stats_df.select("id", "shard")
            .join(word_stats_df, "id")
            .select("shard", *_WORD_STATS_COLS)
        )
        shard_words_df = stage(
            pack_shards(shard_words_df, _WORDS), "shard-words", until
        )
        mean_load = (counts_df.agg(F.sum("load")).first()[0] or 1) / num_shards
        lanes_df = counts_df.groupBy("shard").agg(
            F.round(F.sum("load") / mean_load).cast("long").alias("lanes")
        )
        lanes_df = (
            lanes_df.where(col("lanes") > 1)
            .orderBy(desc("lanes"))
            .limit(_MAX_SPLIT_SHARDS)
        )
        return cls(
            Vocabulary(word_stats_df.select("word", *_WORD_STATS_COLS), num_shards),
            counts_df.unionByName(shard_words_df, allowMissingColumns=True),
            texts_df.sparkSession.sparkContext.broadcast(
                _SmoothingParams.of(word_stats_df)
            ),
            num_shards,
            dict(lanes_df.collect()),
        )

    def perplexities(self, texts_df: DataFrame) -> DataFrame:
        """Score each non-null ``text`` with its ``model``.

        Returns the other columns, ``text_hash``, ``n_tokens``, ``repeated_share`` (the fraction of trigrams that occur
        earlier in the same text), and the per-token ``perplexity``, which counts the end of the text as an extra token.
        """
        smoothing = self.smoothing
        num_shards = self.shards
        lanes = self.lanes
        docs_df = texts_df.select("*", text_hash())
        passthrough_schema = docs_df.drop("text").schema
        # Requests identify a document by its index in a block, which must be stable across task retries.
        docs_df = docs_df.sortWithinPartitions("model", *passthrough_schema.names)
        requests_df = self.vocabulary.map_blocks(
            docs_df,
            lambda block: _build_score_requests(
                block, smoothing.value, num_shards, lanes
            ),
        )
        lanes_by_shard = map_from_arrays(
            *(lit(list(items)).cast("array<long>") for items in (lanes, lanes.values()))
        )
        last_lane = coalesce(try_element_at(lanes_by_shard, col("shard")), lit(1)) - 1
        salted_counts_df = self.counts.withColumn(
            "lane", explode(sequence(lit(0), last_lane))
        )

        def score_shard(_: tuple, tables: Iterator[dict]) -> Iterator[dict]:
            return _score_requests(tables, smoothing.value)

        sums_df = reduce_packed(
            salted_counts_df.unionByName(requests_df),
            ["shard", "lane"],
            score_shard,
            PACKED_TABLES_SCHEMA,
            ["kind"],
        )
        schema = f"{passthrough_schema.toNullable().toDDL()}, {_SCORES_SCHEMA}"
        return reduce_packed(
            sums_df,
            ["block"],
            lambda _, tables: _sum_shard_scores(tables),
            schema,
            ["kind"],
        )


def _assign_shards(
    first: np.ndarray, second: np.ndarray, num_shards: int
) -> np.ndarray:
    """Hash each bigram to a shard."""
    hashes = first.view(np.uint64) * GOLDEN_RATIO_64
    hashes += second.view(np.uint64)
    hashes *= GOLDEN_RATIO_64
    hashes >>= np.uint64(32)
    hashes *= np.uint64(num_shards)
    hashes >>= np.uint64(32)
    return hashes.astype(np.min_scalar_type(num_shards))


def _count_trigrams(block: EncodedBlock, num_shards: int) -> Iterator[dict]:
    """Count a block's trigrams, excluding those with two end tokens, and partition them by their last two tokens."""
    last_indices = np.cumsum(block.roster["n_tokens"].to_numpy() + 2) - 1
    ids, trigrams = block.trigrams()[:2]
    trigrams = [np.delete(column, last_indices) for column in trigrams]
    *trigrams, counts = count_distinct_rows(*trigrams)
    for shard, table in partition_by_owner(
        _assign_shards(ids[trigrams[1]], ids[trigrams[2]], num_shards),
        *trigrams,
        counts,
    ):
        yield {
            "shard": shard,
            "table": pack_sorted(
                [ids.take(indices) for indices in table[:3]], table[3]
            ),
        }


def _concat_tables(rows: Iterable[dict], num_keys: int) -> list[np.ndarray]:
    """Unpack and concatenate tables that have ``num_keys`` key columns."""
    return [
        np.concatenate(parts)
        for parts in zip(*(unpack_sorted(row["table"], num_keys) for row in rows))
    ]


def _merge_sorted_tables(rows: Iterable[dict], num_keys: int) -> list[np.ndarray]:
    """Unpack and merge tables into one, sorted by the first ``num_keys`` columns."""
    columns = _concat_tables(rows, num_keys)
    order = argsort_sorted_runs(*columns[:num_keys])
    return [column.take(order) for column in columns]


def _sum_counts(rows: Iterator[dict]) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum counts by trigram. Tables are merged incrementally, so memory scales with the number of distinct trigrams."""

    def merge_counts(tables: list[dict]) -> tuple[list[np.ndarray], np.ndarray]:
        *trigrams, counts = _merge_sorted_tables(tables, 3)
        starts = run_starts(*trigrams)
        return [column[starts] for column in trigrams], np.add.reduceat(counts, starts)

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["table"])
        if buffered_bytes > max(1 << 20, len(buffer[0]["table"])):
            buffer = [{"table": pack_sorted(*merge_counts(buffer))}]
            buffered_bytes = 0
    return merge_counts(buffer)


def _count_continuations(
    shard: int, rows: Iterator[dict], num_shards: int
) -> Iterator[dict]:
    """Compute bigram continuation counts, attach them to trigrams by suffix, and reshard the trigrams by prefix."""
    trigrams, counts = _sum_counts(rows)
    order = argsort_rows(*trigrams[1:])
    suffix_counts = np.empty_like(counts)
    starts = run_starts(*(column[order] for column in trigrams[1:]))
    bigrams = [column[order[starts]] for column in trigrams[1:]]
    continuations = np.diff(starts, append=len(order))
    suffix_counts[order] = np.repeat(continuations, continuations)
    yield {
        "shard": shard,
        "kind": _PAIRS,
        "load": 0,
        "table": pack_sorted(bigrams, continuations),
    }
    for target_shard, table in partition_by_owner(
        _assign_shards(*trigrams[:2], num_shards), *trigrams, counts, suffix_counts
    ):
        packed = pack_sorted(table[:3], *table[3:])
        yield {
            "shard": target_shard,
            "kind": _TRIGRAMS,
            "load": int(table[3].sum()),
            "table": packed,
        }


def _summarize_shard_words(counts_df: DataFrame) -> DataFrame:
    """Return one row per ``shard`` and word ``id`` in its counts, with partial aggregates of ``_SUMMARY_COLS``."""
    output_cols = ["id", "shard", *_SUMMARY_COLS]

    def summarize_shard(shard: int, tables: Iterator[dict]) -> pa.RecordBatch:
        columns_by_kind = {
            _PAIRS: np.empty((3, 0), np.int64),
            _TRIGRAMS: np.empty((4, 0), np.int64),
        }
        for kind, rows in groupby(tables, lambda row: row["kind"]):
            columns_by_kind[kind] = _concat_tables(rows, 2 if kind == _PAIRS else 3)
        (*bigrams, continuations), (*trigrams, trigram_counts) = (
            columns_by_kind[_PAIRS],
            columns_by_kind[_TRIGRAMS][:4],
        )
        ids = pd.Index(np.sort(pd.unique(np.concatenate([*bigrams, *trigrams]))))
        first, second, trigram_first = map(ids.get_indexer, (*bigrams, trigrams[0]))
        count_buckets = [first[continuations == count] for count in _SMALL_COUNTS]
        count_buckets += [
            trigram_first[trigram_counts == count] for count in _SMALL_COUNTS
        ]
        predecessors, *other_stats = (
            np.bincount(indices, minlength=len(ids))
            for indices in (second, first, *count_buckets)
        )
        totals = np.bincount(first, continuations, len(ids)).astype(np.int64)
        return pa.record_batch(
            [
                ids.to_numpy(),
                np.full(len(ids), shard),
                predecessors,
                totals,
                *other_stats,
            ],
            output_cols,
        )

    # A second Python UDF in this stage would double the Python workers, which executors keep alive with their memory.
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            summarize_shard(*group)
            for group in groupby(iter_packed_rows(batches), lambda row: row["shard"])
        )

    sorted_df = repartition_for_compute(counts_df, "shard").sortWithinPartitions(
        "shard", "kind"
    )
    return sorted_df.mapInArrow(
        summarize_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def _surprisal(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log(probabilities) / _LOG_UNIT).astype(np.int64)


def _build_score_requests(
    block: EncodedBlock, smoothing: _SmoothingParams, num_shards: int, lanes: dict
) -> Iterator[dict]:
    """Convert a block into (trigram, document, count) requests and a document metadata table.

    The metadata holds each document's baseline surprisal, which treats all bigrams as unseen and uses only each token's
    unigram probability and backoff weight.
    """
    ids, trigrams, doc_indices = block.trigrams()
    *trigrams, doc_indices, counts = count_distinct_rows(*trigrams, doc_indices)
    for shard, table in partition_by_owner(
        _assign_shards(ids[trigrams[0]], ids[trigrams[1]], num_shards),
        *trigrams,
        doc_indices,
        counts,
    ):
        lane = sum(divmod(block.number, 1 << 32)) % lanes.get(shard, 1)
        packed = pack_sorted([ids.take(indices) for indices in table[:3]], *table[3:])
        yield {
            "shard": shard,
            "lane": lane,
            "kind": _REQUESTS,
            "block": block.number,
            "table": packed,
        }
    surprisals = _surprisal(
        smoothing.unigram(block.entries) * smoothing.backoff(block.entries)
    )[block.tokens]
    offsets = counts_to_offsets(block.roster["n_tokens"].to_numpy() + 4)
    # Texts are padded with two start and two end tokens; count only one of each.
    surprisals[offsets[:-1]] = surprisals[offsets[1:] - 1] = 0
    doc_metadata = serialize_batch(
        block.roster.append_column(
            "surprisal", np.add.reduceat(surprisals, offsets[:-1])
        )
    )
    yield {
        "shard": -1,
        "lane": block.number,
        "kind": _ROSTER,
        "block": block.number,
        "table": doc_metadata,
    }


def _compute_bigram_lifts(rows: Iterator[dict], words: _ShardVocabulary) -> _NGramTable:
    *bigrams, continuations = _merge_sorted_tables(rows, 2)
    indices = words.places(bigrams)
    return _NGramTable(
        bigrams, words.bigram(*indices, continuations) / words.bigram(*indices, 0)
    )


def _compute_trigram_lifts(
    rows: Iterator[dict], words: _ShardVocabulary
) -> tuple[_NGramTable, _NGramTable]:
    """Return lookup tables for the backoff weight of each two-token context and the lift of each trigram."""
    *trigrams, counts, suffix_counts = _merge_sorted_tables(rows, 3)
    starts, (first, *suffixes) = run_starts(*trigrams[:2]), words.places(trigrams)
    followers = np.diff(starts, append=len(counts))
    totals = np.add.reduceat(counts, starts)
    discounts = words.trigram_discounts(first, counts)
    backoffs = np.add.reduceat(discounts, starts) / totals
    bigram_probs = words.bigram(*suffixes, suffix_counts)
    lifts = (counts - discounts) / np.repeat(
        totals, followers
    ) / bigram_probs + np.repeat(backoffs, followers)
    return _NGramTable([ids[starts] for ids in trigrams[:2]], backoffs), _NGramTable(
        trigrams, lifts
    )


def _score_requests(
    tables: Iterator[dict], smoothing: _SmoothingParams
) -> Iterator[dict]:
    """Join one shard's requests with its counts and yield partial surprisal sums per document.

    A trigram ``u v w`` contributes the lifts ``P(v | u) / (backoff(u) P(v))`` and ``P(w | u v) / P(w | v)``.
    Multiplying the baseline probability by these lifts gives the text's probability. Both need only data local to the
    shard of ``u v``: an unseen bigram's lift is 1, and an unseen trigram's lift is the backoff weight.
    """
    bigram_lifts = trigram_lifts = backoffs = _NGramTable()
    for kind, rows in groupby(tables, lambda row: row["kind"]):
        if kind == _WORDS:
            words = _ShardVocabulary(np.array(_merge_sorted_tables(rows, 1)), smoothing)
        elif kind == _PAIRS:
            bigram_lifts = _compute_bigram_lifts(rows, words)
        elif kind == _TRIGRAMS:
            backoffs, trigram_lifts = _compute_trigram_lifts(rows, words)
        elif kind == _REQUESTS:
            for row in rows:
                *trigrams, doc_indices, counts = unpack_sorted(row["table"], 3)
                lift = bigram_lifts.get(trigrams[:2], 1) * trigram_lifts.get(
                    trigrams, backoffs.get(trigrams[:2], 1)
                )
                sums = np.bincount(doc_indices, counts * _surprisal(lift))
                nonzero_indices = np.flatnonzero(sums)
                # Magnitudes and signs compress better as separate columns.
                packed = pack_table(
                    nonzero_indices,
                    np.abs(sums[nonzero_indices]),
                    sums[nonzero_indices] < 0,
                )
                yield {"kind": _SUMS, "block": row["block"], "table": packed}
        else:
            yield from rows


def _sum_shard_scores(tables: Iterator[dict]) -> list[dict]:
    """Aggregate one block's partial sums into perplexities. The document metadata table must come first."""
    doc_metadata = deserialize_batch(next(tables)["table"])
    surprisal = doc_metadata["surprisal"].to_numpy().copy()
    for row in tables:
        doc_indices, magnitudes, is_negative = unpack_table(row["table"])
        surprisal[doc_indices] += np.where(is_negative, -magnitudes, magnitudes)
    perplexity = np.exp(
        surprisal * _LOG_UNIT / (doc_metadata["n_tokens"].to_numpy() + 1)
    )
    return (
        doc_metadata.drop_columns("surprisal")
        .append_column("perplexity", perplexity)
        .to_pylist()
    )
