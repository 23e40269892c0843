"""Test the LSH Forest Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import lsh_forest, queries
from meterflow.llm.components import connected_components
from meterflow.llm.corpus import read_corpus
from meterflow.llm.lsh_forest import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from meterflow.llm.shingles import ShingleSets
from tests.helpers import get_sample_dir, override_settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

RESULT_COLUMNS = "doc_id", "class_id", "n_links", "n_text_links", "class_size"


def get_shingles(text):
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def reference_clusters(rows):
    shingle_sets = [get_shingles(row[1]) for row in rows]
    links = [[] for _ in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            links[i].append(shingle_sets[j])
            links[j].append(shingle_sets[i])
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(
        (
            row[0],
            cluster_id,
            len(neighbors),
            len(set(neighbors) - {shingles}),
            len(members),
        )
        for row, cluster_id, neighbors, shingles, members in zip(
            rows, cluster_ids, links, shingle_sets, clusters
        )
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_sample_data_matches_reference(spark):
    expected = reference_clusters(read_corpus(spark, get_sample_dir()).collect())
    assert any(row[3] for row in expected)
    assert (
        collect_sorted_rows(
            queries.near_duplicates(spark, get_sample_dir()), *RESULT_COLUMNS
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_chains_threshold_boundary_and_multi_tile_groups(spark):
    rng = random.Random(10)
    words = generate_text(150, "popular").split()

    def make_near_duplicate():
        return " ".join(
            f"edit{rng.random()}" if rng.random() < 0.012 else word for word in words
        )

    rows = [
        *make_edge_case_rows(),
        *((n, make_near_duplicate()) for n in range(100, 220)),
        *((300 + n, make_numbered_words(8 * n, 8 * n + 100)) for n in range(12)),
        # Document 400 has 100 shingles; 401 shares 80 (at the threshold) and 402 shares 79 (just below).
        (400, make_numbered_words(1000, 1104)),
        (401, make_numbered_words(1000, 1084).upper()),
        (402, make_numbered_words(1021, 1104)),
    ]
    with override_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        result = collect_sorted_rows(
            cluster_near_duplicates(
                documents(spark, rows), LSHForestConfig(tile_side=16)
            ),
            *RESULT_COLUMNS,
        )
    assert result == reference_clusters(rows)
    assert {(401, 400, 1, 1, 2), (402, 402, 0, 0, 1), (311, 300, 1, 1, 12)} <= set(
        result
    )
    deduplicated = drop_near_duplicates(
        documents(spark, rows), LSHForestConfig(tile_side=4)
    )
    assert {row.doc_id for row in deduplicated.collect()} == {
        cluster_id for _, cluster_id, *_ in result
    }


def test_deduplicating_dense_cluster_verifies_few_links_per_member(spark, monkeypatch):
    verified_links = []
    original_verify = lsh_forest._verify
    monkeypatch.setattr(
        lsh_forest,
        "_verify",
        lambda *args: verified_links.append(original_verify(*args))
        or verified_links[-1],
    )
    docs = documents(
        spark, [(n, f"{make_numbered_words(0, 200)} copy{n}") for n in range(400)]
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs, LSHForestConfig(tile_side=16)), "doc_id"
    ) == [(0,)]
    assert (
        sum(row.text_links for links in verified_links for row in links.collect())
        < 400 * 4 * 16
    )


def test_counts_links_within_core_without_pairwise_comparison(spark, monkeypatch):
    verified_links = []
    original_verify = lsh_forest._verify
    monkeypatch.setattr(
        lsh_forest,
        "_verify",
        lambda *args: verified_links.append(original_verify(*args))
        or verified_links[-1],
    )
    core_rows = [
        (n, f"{make_numbered_words(0, 200)} copy{n % 300}") for n in range(340)
    ]
    # These match every core document, but are too far from the core's centre to belong to it and do not match each other.
    border_rows = [
        (1000, make_numbered_words(0, 170)),
        (1001, make_numbered_words(30, 200)),
    ]
    result = cluster_near_duplicates(
        documents(spark, core_rows + border_rows), LSHForestConfig(tile_side=16)
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == reference_clusters(
        core_rows + border_rows
    )
    assert sum(
        row.text_links for links in verified_links for row in links.collect()
    ) == 2 * 300 * len(border_rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert sort_rows(row.doc_id for row in deduplicated) == sort_rows(
        [1, 4, 5, 7, 8, 8, None, -(2**62), 2**62, 11]
    )
    assert set(deduplicated) <= set(odd_docs.collect())


def test_signature_match_rate_approximates_jaccard_similarity():
    shingle_sets = ShingleSets.of(
        pa.array([generate_text(104, seed) for seed in range(200)]), 5, True
    )
    signatures, perturbed_signatures = shingle_sets.signatures(256, 0.8)
    assert np.mean(signatures == perturbed_signatures) == pytest.approx(0.8, abs=0.01)
    assert np.mean(
        (signatures == perturbed_signatures).reshape(-1, 4).all(axis=1)
    ) == pytest.approx(0.8**4, abs=0.02)


def test_shortens_prefix_until_target_recall_is_reached():
    assert LSHForestConfig(recall=0.9).matching_depth({8: 95, 7: 5}) == 8
    assert LSHForestConfig(recall=0.9).matching_depth({8: 50, 6: 39, 4: 11}) == 4
    assert LSHForestConfig().matching_depth({8: 10}) == 5
    with pytest.raises(ValueError, match="can reach the recall"):
        LSHForestConfig(threshold=0.1, trees=4)


def test_finds_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
