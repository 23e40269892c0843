"""Predefined corpus queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from meterflow.llm.chat import rotate_perspectives
from meterflow.llm.corpus import read_corpus
from meterflow.llm.exact_dedup import find_exact_duplicates
from meterflow.llm.lsh_forest import LSHForestConfig, cluster_near_duplicates
from meterflow.llm.mixing import round_robin_weights, plan_mixture
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import score_quality, get_trusted_ids
from meterflow.llm.repeats import remove_repeats
from meterflow.llm.token_store import TokenStore
from meterflow.llm.tokens import TextEncoder, resolve_tokenizer_path
from meterflow.sources.outputs import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)


def load_packing_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the word-level BPE encoder used for sequence packing, with end-of-document token id 1."""
    return TextEncoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    metadata_cols = "doc_tokens", "sequence_id", "offset", "source"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *metadata_cols,
        "ids",
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = 1.5,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Mix sources with weights assigned round-robin, and report the words sampled from each document."""
    mixture = plan_mixture(
        read_corpus(spark, data_dir), round_robin_weights(weights), [budget], max_epochs
    )
    return mixture.report().drop("budget")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into sequences that each match the corpus's source mix, and return each piece's position."""
    pieces = pack_documents(
        read_corpus(spark, data_dir), load_packing_encoder(tokenizer_dir), window
    )
    return with_checksum(pieces).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as the one to keep."""
    duplicates = find_exact_duplicates(read_corpus(spark, data_dir), keep_largest=True)
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the trusted documents, and flag whether to keep it."""
    trusted_ids = get_trusted_ids(read_corpus(spark, data_dir, "labels"))
    return score_quality(read_corpus(spark, data_dir), trusted_ids).drop("text_hash")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per role, with that role as the assistant."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def repeated_strings(
    spark: SparkSession, data_dir: str, *, min_length: int = 400
) -> DataFrame:
    """Remove long repeated substrings, and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeats(read_corpus(spark, data_dir), min_length).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's position and checksum."""
    encoder = TextEncoder(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    path = resolve_output_folder(spark, output_dir, "token-store").uri
    TokenStore.write(read_corpus(spark, data_dir), encoder, path)
    documents = TokenStore.open(spark, path).documents()
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles, and return each one's cluster and link count."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), LSHForestConfig(threshold)
    ).drop("text_hash")
