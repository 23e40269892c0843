"""Tests for the run-length index and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.arrays import counts_to_offsets
from meterflow.llm.corpus import read_corpus
from meterflow.llm.repeats import remove_repeats
from meterflow.llm.run_index import RunIndex
from tests.helpers import get_sample_dir
from tests.helpers import override_settings as session_settings
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text


def build_run_index(strings, copies=1):
    offsets = counts_to_offsets([len(string) for string in strings])
    return RunIndex.build(
        np.frombuffer(b"".join(strings), np.uint8),
        offsets,
        np.broadcast_to(copies, len(strings)),
    )


def reference_remove_repeats(rows, min_length):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    hash_counts = Counter(
        hash(text[i : i + min_length])
        for _, text in texts
        for i in range(len(text) - min_length + 1)
    )
    for doc_id, text in texts:
        is_repeated = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if hash_counts[hash(text[i : i + min_length])] > 1:
                is_repeated[i : i + min_length] = True
        bounds = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), list(zip(bounds[::2], bounds[1::2])), np.frombuffer(
            text, np.uint8
        )[~is_repeated].tobytes()


def assert_repeats_removed(result_df, rows, min_length):
    actual = (
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, min_length))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababababa"])).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_matching_statistics(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert build_run_index(strings).matching_statistics().tolist() == expected


def test_duplicate_strings_add_few_runs():
    text = generate_text(100, "copied").encode()
    assert (
        len(build_run_index([text] * 50).heads)
        < len(build_run_index([text]).heads) + 50
    )


def test_copy_counts_are_equivalent_to_explicit_duplicates():
    match_lengths = build_run_index(
        [b"banana", b"bandana"], [2, 1]
    ).matching_statistics()
    assert (
        match_lengths.tolist()
        == build_run_index([b"banana", b"bandana", b"banana"])
        .matching_statistics()[:13]
        .tolist()
    )


def test_sample_repeats_match_reference(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in reference_remove_repeats(
            read_corpus(spark, get_sample_dir()).collect(), 400
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert sorted(
        queries.repeated_strings(spark, get_sample_dir()).collect()
    ) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_matches_at_length_threshold(spark, odd_docs):
    long_match, short_match, split_match = (
        generate_text(120, seed).replace("é", "e")
        for seed in ("enough", "short", "halves")
    )
    boundary_rows = [
        (20, f"<{long_match[:400]}>{short_match[:399]}<"),
        (21, f"[{long_match[:400]}]{short_match[:399]}["),
        # These two trailing characters share their first UTF-8 byte, so the match ends mid-character.
        (22, long_match[201:600] + "ä"),
        (23, long_match[201:600] + "ö"),
        (24, split_match[:300]),
        (25, split_match[300:600]),
        (26, split_match[:600]),
        (27, "start " + "abc" * 134 + "a end"),
    ]
    docs = odd_docs.unionByName(
        documents(spark, boundary_rows), allowMissingColumns=True
    )
    assert_repeats_removed(
        remove_repeats(docs), [*make_edge_case_rows(), *boundary_rows], 400
    )


@pytest.mark.parametrize("length", [1, 26])
def test_skewed_anchors_are_split_without_losing_matches(spark, length):
    rng = random.Random(8)

    def generate_padding():
        return "".join(rng.choices("abcd", k=rng.randrange(30)))

    rows = [
        (
            n,
            f"{generate_padding()}a common passage{generate_padding()}{'na' * rng.randrange(16)}",
        )
        for n in range(300)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        assert_repeats_removed(
            remove_repeats(documents(spark, rows), length, shard_bytes=210),
            rows,
            length,
        )


def test_handles_empty_input(no_docs):
    assert remove_repeats(no_docs).isEmpty()
