"""Tests for the output tables of each corpus pipeline stage."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from meterflow.llm import queries
from meterflow.llm.corpus import read_corpus
from tests.helpers import get_sample_dir
from tests.llm.test_lsh_forest import reference_clusters
from tests.llm.test_mixing import count_words
from tests.llm.test_packing import assert_valid_packing


def test_stages_consume_upstream_output_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    pieces = corpus_pipeline.run(spark, get_sample_dir(), str(tmp_path)).collect()
    raw, labels = (
        read_corpus(spark, get_sample_dir(), name).collect()
        for name in ("documents", "labels")
    )
    filtered, exact_deduped, fuzzy_deduped, mixed = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(fuzzy_deduped) > set(mixed)
    )

    clean_ids = {row.doc_id for row in labels if row.quality == 1}
    assert len(clean_ids & {row.doc_id for row in filtered}) >= 0.95 * len(clean_ids)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    assert {row.doc_id for row in fuzzy_deduped} == {
        cluster_id for _, cluster_id, *_ in reference_clusters(exact_deduped)
    }
    sampled_fraction = sum(count_words(row.text) for row in mixed) / sum(
        count_words(row.text) for row in fuzzy_deduped
    )
    assert sampled_fraction == pytest.approx(
        corpus_pipeline.TOKEN_BUDGET_FRACTION, abs=0.05
    )
    assert_valid_packing(pieces, mixed, 2048)

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, get_sample_dir(), str(tmp_path)).count() == len(
        pieces
    )


@pytest.mark.parametrize("query", [queries.source_mixture, queries.chat_perspectives])
def test_mixing_and_chat_queries_run_entirely_in_jvm(spark, recorded_plans, query):
    query(spark, get_sample_dir()).write.format("noop").mode("append").save()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", recorded_plans()
    )
