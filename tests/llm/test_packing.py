"""Tests for sequence packing using exact round trips and a sequential deficit round-robin simulation."""

from __future__ import annotations

import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.corpus import read_corpus
from meterflow.llm.mixing import weights_by_name
from meterflow.llm.packing import (
    CREDIT_BITS,
    RoundRobinSchedule,
    assemble_windows,
    pack_documents,
)
from tests.helpers import get_sample_dir, override_settings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.test_tokens import WORD_BPE, make_encoder, reference_token_ids


def simulate_deficit_round_robin(schedule):
    """Yield the per-queue token counts for each window, carrying deficits over between windows."""
    remaining = list(schedule.tokens)
    deficits = [Fraction(0)] * len(schedule.tokens)
    while any(remaining):
        capacity = min(schedule.window, sum(remaining))
        allocations = []
        for i, share in enumerate(schedule.shares):
            deficits[i] += Fraction(capacity * share, 2**CREDIT_BITS)
            allocated = min(
                remaining[i], max(deficits[i] // 1, capacity - sum(remaining[i + 1 :]))
            )
            deficits[i], remaining[i], capacity = (
                deficits[i] - allocated,
                remaining[i] - allocated,
                capacity - allocated,
            )
            allocations.append(allocated)
        yield allocations


@given(
    st.lists(st.tuples(st.integers(1, 300), st.floats(0.1, 9)), min_size=1, max_size=5),
    st.integers(1, 40),
)
def test_schedule_resumes_at_any_window_without_replay(queues, window_size):
    schedule = RoundRobinSchedule.of(
        {str(i): queue for i, queue in enumerate(queues)}, window_size
    )
    expected = np.cumsum(list(simulate_deficit_round_robin(schedule)), axis=0)
    window_indices, queue_indices = np.indices(expected.shape).reshape(2, -1)
    assert (
        schedule.given(queue_indices, window_indices + 1)[0].tolist()
        == expected.ravel().tolist()
    )


def test_credit_is_exact_for_trillions_of_tokens():
    schedule = RoundRobinSchedule.of({"a": (10**13, 1.0), "b": (4 * 10**13, 3.0)}, 2048)
    assert schedule.given(np.array([0, 1]), np.full(2, 10**10))[0].tolist() == [
        512 * 10**10,
        1536 * 10**10,
    ]


def assert_valid_packing(pieces, rows, window_size):
    """Assert that each token is packed exactly once, windows have no gaps, and only the last may be partial."""
    packed_tokens = Counter()
    window_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == window_lengths[
            piece.sequence_id
        ] and 0 < 4 * piece.length == len(piece.ids)
        window_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    encoded = [(row[0], reference_token_ids(row[1], WORD_BPE, 1)) for row in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    *full_lengths, last_length = (
        window_lengths[sequence_id] for sequence_id in range(len(window_lengths))
    )
    assert set(full_lengths) == {window_size} and 0 < last_length <= window_size


@pytest.mark.usefixtures("as_if_large")
def test_packs_edge_case_rows(odd_docs):
    assert_valid_packing(
        pack_documents(odd_docs, make_encoder(WORD_BPE, 1)).collect(),
        make_edge_case_rows(),
        2048,
    )


def test_windows_match_target_mixture_regardless_of_partitioning(spark):
    rows = [
        (n, generate_text(20 + n % 50, n), "en", ["web", "web", "books", None][n % 4])
        for n in range(120)
    ]
    weights = weights_by_name({"web": 5, "books": 2, None: 1})
    pieces = pack_documents(
        documents(spark, rows), make_encoder(WORD_BPE, 1), 250, weights
    )
    assert_valid_packing(pieces.collect(), rows, 250)
    token_counts = (
        pieces.fillna("none")
        .toPandas()
        .pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
    )
    windows_with_all_sources = token_counts[(token_counts > 0).all(axis=1)].iloc[:-1]
    assert len(windows_with_all_sources) > 20
    assert (
        windows_with_all_sources - {"web": 156.25, "books": 62.5, "none": 31.25}
    ).abs().max(axis=None) < 2
    with override_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repacked_df = pack_documents(
            documents(spark, rows, partitions=1),
            make_encoder(WORD_BPE, 1),
            250,
            weights,
        )
        assert collect_sorted_rows(repacked_df) == collect_sorted_rows(pieces)

    *full_windows, last_window = sorted(
        assemble_windows(pieces, 250, pad_id=7).collect()
    )
    stream = b"".join(
        piece.ids for piece in pieces.orderBy("sequence_id", "offset").collect()
    )
    assert b"".join(
        row.ids for row in [*full_windows, last_window]
    ) == stream + b"\7\0\0\0" * (250 - last_window.n_tokens)


def test_shared_queue_respects_source_weights(spark):
    weights = {f"site{n}": 1 + n % 2 for n in range(140)} | {"web": 100, "unwanted": 0}
    rows = [
        (n, generate_text(12, "any"), "en", source)
        for n, source in enumerate(list(weights) * 8)
    ]
    pieces = pack_documents(
        documents(spark, rows),
        make_encoder(WORD_BPE, 1),
        weight=weights_by_name(weights),
    ).collect()
    assert_valid_packing(pieces, rows, 2048)
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    source_order = [
        piece.source
        for piece in sorted_pieces
        if piece.start == 0 and piece.source != "web"
    ]
    doc_counts = Counter()
    assert source_order[-8:] == ["unwanted"] * 8
    for source in source_order[:-8]:
        pending_sites = (
            site for site in weights if site.startswith("site") and doc_counts[site] < 8
        )
        assert doc_counts[source] / weights[source] <= min(
            (doc_counts[site] + 1) / weights[site] for site in pending_sites
        )
        doc_counts[source] += 1
    with override_settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        repacked_df = pack_documents(
            documents(spark, rows, 1),
            make_encoder(WORD_BPE, 1),
            weight=weights_by_name(weights),
        )
        assert sorted(repacked_df.collect()) == sorted(pieces)


def test_sample_piece_checksums_match_reference(spark):
    ids = {
        row.doc_id: reference_token_ids(row.text, WORD_BPE, 1)
        for row in read_corpus(spark, get_sample_dir()).collect()
    }
    pieces = queries.packed_pieces(spark, get_sample_dir()).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )


def test_handles_empty_input(no_docs):
    assert assemble_windows(
        pack_documents(no_docs, make_encoder(WORD_BPE, 1))
    ).isEmpty()
