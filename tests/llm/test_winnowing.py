"""Tests for winnowing fingerprints against a brute-force sliding-window reference."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from meterflow.llm.arrays import GOLDEN_RATIO_64
from meterflow.llm.winnowing import (
    DEFAULT_GRAM_SIZE,
    DEFAULT_WINDOW_SIZE,
    Winnower,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    find_shared_passages,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


def reference_fingerprints(
    text, gram_size=DEFAULT_GRAM_SIZE, window_size=DEFAULT_WINDOW_SIZE
):
    gram_size = min(gram_size, len(text))
    powers = [pow(int(GOLDEN_RATIO_64), gram_size - i, 2**64) for i in range(gram_size)]
    gram_starts = range(len(text) - gram_size + 1 if text else 0)
    hashes = [
        sum(
            ord(char) * power
            for char, power in zip(text[pos : pos + gram_size], powers)
        )
        % 2**64
        for pos in gram_starts
    ]
    keys = [(value >> 16, -pos) for pos, value in enumerate(hashes)]
    window_starts = range(max(1, len(keys) - window_size + 1) if keys else 0)
    positions = sorted(
        {-min(keys[start : start + window_size])[1] for start in window_starts}
    )
    return [(hashes[pos] + 2**63) % 2**64 - 2**63 for pos in positions], positions


@settings(deadline=None)
@given(st.text("ab😀", max_size=60), st.integers(1, 5), st.integers(1, 9))
def test_selects_rightmost_minimum_in_each_window(text, gram_size, window_size):
    fingerprints = Winnower(gram_size, window_size).pick(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    assert (
        fingerprints.hashes.tolist(),
        fingerprints.positions.tolist(),
    ) == reference_fingerprints(text, gram_size, window_size)


def test_fingerprints_edge_case_rows_and_multi_block_texts(odd_docs):
    expected = sort_rows(
        (row[0], *reference_fingerprints(row[1] or "")) for row in make_edge_case_rows()
    )
    assert collect_sorted_rows(fingerprint_documents(odd_docs)) == expected


def test_finds_passages_at_guarantee_threshold_but_not_below_gram_size(spark):
    def generate_noise(seed):
        return "".join(
            map(chr, np.random.default_rng(seed).integers(0x4E00, 0x9FFF, 50 + seed))
        )

    passage = generate_text(40, "passage")[
        : DEFAULT_GRAM_SIZE + DEFAULT_WINDOW_SIZE - 1
    ]
    texts = {
        n: generate_noise(n)
        + (passage if n < 30 else passage[: DEFAULT_GRAM_SIZE - 1])
        + generate_noise(n + 100)
        for n in range(40)
    }
    matches = find_shared_passages(
        fingerprint_documents(documents(spark, list(texts.items())))
    ).collect()
    assert {row.doc_id for row in matches if row.first_doc_id == 0} == set(range(1, 30))
    for doc_id, position, first_id, first_position in matches:
        assert (
            doc_id < 30
            and texts[doc_id][position:][:DEFAULT_GRAM_SIZE]
            == texts[first_id][first_position:][:DEFAULT_GRAM_SIZE]
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_a = generate_text(600, 1)
    text_b = generate_text(600, 2)
    pairs = [
        (text_a, text_a),
        (text_a, text_a[: len(text_a) // 2]),
        (text_a, text_b),
        (None, ""),
        (text_a, None),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    identical, half_overlap, disjoint, both_empty, one_empty = (
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(fingerprint(col("a")), fingerprint(col("b")))
        ).collect()
    )
    assert (identical, disjoint, both_empty, one_empty) == (
        1,
        0,
        1,
        0,
    ) and 0.4 < half_overlap < 0.6


def test_handles_empty_input(no_docs):
    assert find_shared_passages(fingerprint_documents(no_docs)).isEmpty()
