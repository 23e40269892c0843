"""Test tree-merge exact deduplication against a reference that groups by the full text."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import lit

from meterflow.llm import queries
from meterflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from meterflow.llm.queries_sql import EXACT_COPIES_SQL
from tests.helpers import assert_same_rows, get_sample_dir, override_settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def reference_exact_dedup(rows, choose=min):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    groups = [
        (ids, choose(set(ids) - {None}, default=None)) for ids in ids_by_text.values()
    ]
    return sort_rows(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids, keep_id in groups
        for doc_id in ids
    )


def test_sample_data_matches_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{get_sample_dir()}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            queries.exact_duplicates(spark, get_sample_dir()),
            connection.sql(EXACT_COPIES_SQL).df(),
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("choose", [min, max])
def test_edge_cases_match_reference(odd_docs, choose):
    assert collect_sorted_rows(
        find_exact_duplicates(odd_docs, keep_largest=choose is max), *RESULT_COLUMNS
    ) == reference_exact_dedup(make_edge_case_rows(), choose)


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs).collect()
    assert sorted(row.text or "" for row in deduplicated) == sorted(
        {row[1] or "" for row in make_edge_case_rows()}
    )
    assert set(deduplicated) <= set(odd_docs.collect())


@pytest.mark.parametrize("fan_in", [2, 3])
def test_handles_hot_key_in_deep_unbalanced_merge_tree(spark, fan_in):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 701}") for n in range(3000)]
    with override_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": 11,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
        },
    ):
        result = find_exact_duplicates(
            documents(spark, rows, partitions=11), fan_in=fan_in, run_entries=150
        )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == reference_exact_dedup(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, f"text {n % 5}") for n in range(20)]
    result = find_exact_duplicates(
        documents(spark, rows), digest=lambda text: lit("00" * 32)
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == reference_exact_dedup(rows)


def test_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).isEmpty()
