"""Tests for source mixing against reference target allocation and sort-based selection."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from meterflow.llm import queries
from meterflow.llm.corpus import read_corpus
from meterflow.llm.mixing import round_robin_weights, weights_by_name, plan_mixture
from tests.helpers import get_sample_dir
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_source_targets(sizes, weights, budget, max_epochs):
    targets, remaining, pending = {}, budget * sum(sizes.values()), set(sizes)
    while pending:
        shares = {
            name: remaining * weights[name] / sum(weights[other] for other in pending)
            for name in pending
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in pending
            if shares[name] > max_epochs * sizes[name]
        }
        targets |= capped or shares
        remaining, pending = remaining - sum(capped.values()), pending - set(
            capped or shares
        )
    return targets


def assert_valid_mix(report, rows, budget, max_epochs):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_source_targets(
        sizes,
        {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)},
        budget,
        max_epochs,
    )
    assert sort_rows((row.doc_id, row.size) for row in report) == sort_rows(
        (row[0], count_words(row[1])) for row in rows
    )
    for name, target in targets.items():
        source_rows = [row for row in report if row.source == name]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[name]
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= max_epochs
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )


def test_sample_mixture_meets_source_targets(spark):
    rows = read_corpus(spark, get_sample_dir()).drop("n_chars").collect()
    assert_valid_mix(
        queries.source_mixture(spark, get_sample_dir()).collect(), rows, 1.5, 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_mixes_edge_case_rows_and_preserves_columns(odd_docs):
    mixture = plan_mixture(
        odd_docs, round_robin_weights([5, 2, 1]), [1.5], max_epochs=2
    )
    report = mixture.report().collect()
    sampled_df = mixture.take(odd_docs, 1.5)
    assert_valid_mix(report, make_edge_case_rows(), 1.5, 2)
    assert sampled_df.columns == odd_docs.columns and set(sampled_df.collect()) <= set(
        odd_docs.collect()
    )
    assert collect_sorted_rows(sampled_df, "doc_id") == sort_rows(
        (row.doc_id,) for row in report for _ in range(row.copies)
    )


def test_refined_thresholds_select_optimal_rank_prefixes_nested_across_budgets(spark):
    sources = ["hot"] * 8 + ["small", "unwanted"]
    docs = documents(
        spark, [(n, "w " * (1 + n % 7), "en", sources[n % 10]) for n in range(2000)]
    )
    budgets = [0, 0.1, 0.11, 0.6, 5]
    mixture = plan_mixture(
        docs, weights_by_name({"hot": 3, "small": 1}), budgets, bucket_bits=4
    )
    ranks = dict(mixture.sizes.select("doc_id", "rank").collect())
    report = (
        mixture.report()
        .toPandas()
        .assign(rank=lambda pdf: pdf.doc_id.map(ranks))
        .sort_values("rank")
    )
    for _, group in report.groupby(["source", "budget"]):
        errors = [
            abs(word_count - group.target.iloc[0])
            for word_count in [0, *group["size"].cumsum()]
        ]
        assert (
            group.copies.is_monotonic_decreasing
            and errors[group.copies.sum()] <= min(errors) + 1
        )
    assert (
        report.pivot(index="doc_id", columns="budget", values="copies")
        .diff(axis=1)
        .fillna(0)
        >= 0
    ).all(axis=None)
    assert dict(report[report.budget == 5].groupby("source").copies.mean()) == {
        "hot": 1,
        "small": 1,
        "unwanted": 0,
    }


def test_handles_empty_input_and_rejects_unplanned_budget(no_docs):
    mixture = plan_mixture(no_docs, round_robin_weights([1]))
    assert mixture.report().isEmpty() and mixture.take(no_docs, 1).isEmpty()
    with pytest.raises(ValueError, match="not among the planned"):
        mixture.take(no_docs, 2)
