"""Tests for per-word encoding against full-text tokenization, and for exact token store round trips."""

from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from meterflow.llm import queries
from meterflow.llm.corpus import read_corpus
from meterflow.llm.planes import pack_table, unpack_table
from meterflow.llm.token_store import ChunkFormat, TokenStore
from meterflow.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.helpers import get_sample_dir
from tests.helpers import override_settings as session_settings
from tests.llm.corpora import sort_rows, make_edge_case_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aZ.,!'~é́Σ7😀\x00",
    "  ",
    "'s",
    " ~",
    " the",
    "<|endoftext|>",
]


@cache
def load_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def make_encoder(name, end_id=0):
    return TextEncoder(resolve_tokenizer_path(name), end_id)


def reference_token_ids(text, name, end_id=0):
    return [
        *load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def encode_texts(encoder, texts):
    batches = encoder.encode([pa.record_batch({"text": pa.array(texts, pa.string())})])
    return [
        np.frombuffer(ids, encoder.dtype).tolist()
        for batch in batches
        for ids in batch["ids"].to_pylist()
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert make_encoder(name).by_word
    assert encode_texts(make_encoder(name), texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_cross_word_merges_use_full_text_encoding_and_large_ids_use_four_bytes(
    tmp_path,
):
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 70_000}, [("f", " ")])).save(
        str(tmp_path / "joining.json")
    )
    encoder = TextEncoder(str(tmp_path / "joining.json"), end_id=9)
    assert not encoder.by_word and encode_texts(encoder, ["f f", ""]) == [
        [70_000, 0, 9],
        [9],
    ]


@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(-(2**63), 2**63 - 1))))
def test_packed_tables_round_trip(rows):
    columns = np.array(sorted(rows), np.int64).reshape(-1, 2).T
    np.testing.assert_array_equal(unpack_table(pack_table(*columns)), columns)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("plane_bits", "chunk_ids"), [(8, 1024), (1, 333)])
def test_edge_case_rows_round_trip_across_chunks_and_shards(
    spark, odd_docs, tmp_path, plane_bits, chunk_ids
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        TokenStore.write(
            odd_docs, make_encoder(BYTE_BPE), str(tmp_path), chunk_ids, plane_bits
        )
    store = TokenStore.open(spark, str(tmp_path))
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()),
    )
    ids = [reference_token_ids(row[1], BYTE_BPE) for row in rows]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    actual = (
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist())
        for row in store.documents().collect()
    )
    assert sort_rows(actual) == sort_rows(expected)

    index = store.index().toPandas().sort_values("start")
    stream = sum(ids, [])
    assert list(index.start) == [0, *index.n_ids.cumsum()][
        :-1
    ] and index.n_ids.sum() == len(stream)
    assert (index.n_ids != chunk_ids).sum() <= index.shard.nunique() > 1
    assert index.stored_bytes.sum() < 3 * len(stream)
    for start, stop in [
        (5, 6),
        (700, 4000),
        (len(stream) - 3, len(stream) + 9),
        (10**9, 10**10),
    ]:
        parts = sorted(store.read_range(start, stop).collect())
        assert (
            np.frombuffer(b"".join(part.ids for part in parts), "<u4").tolist()
            == stream[start:stop]
        )


def test_sample_is_stored_in_doc_id_order(spark):
    rows = sorted(read_corpus(spark, get_sample_dir()).collect())
    ids = [np.array(reference_token_ids(row.text, BYTE_BPE), "<u4") for row in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        (row.doc_id for row in rows), offsets, map(len, ids), map(zlib.crc32, ids)
    )
    assert sorted(queries.stored_token_ids(spark, get_sample_dir()).collect()) == list(
        expected
    )


def test_swapped_planes_fail_checksum_validation():
    chunk_format = ChunkFormat(chunk_ids=8, id_bytes=2, plane_bits=8, level=1)
    chunk = chunk_format.encode(np.arange(8, dtype="<u2")) | {"shard": 0, "offset": 0}
    with pytest.raises(ValueError, match="checksum"):
        chunk_format.decode(chunk | {"planes": chunk["planes"][::-1]})


def test_missing_store_raises_and_empty_store_is_readable(spark, no_docs, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    assert (
        TokenStore.write(no_docs, make_encoder(BYTE_BPE), str(tmp_path))
        .documents()
        .isEmpty()
    )


def test_trailing_whitespace_encoding_is_independent_of_next_text():
    texts = ["\n\n", "", "0", "a\n\n", "b"]
    assert encode_texts(make_encoder(BYTE_BPE), texts) == [
        reference_token_ids(text, BYTE_BPE) for text in texts
    ]
