"""Tests for sharded Kneser-Ney scoring against a recursive reference, and for filter accuracy on held-out data."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, when

from meterflow.llm.corpus import read_corpus
from meterflow.llm.kneser_ney import TrigramModels
from meterflow.llm.quality import (
    QualityRule,
    drop_low_quality,
    score_quality,
    get_trusted_ids,
)
from meterflow.llm.vocabulary import NUM_RESERVED_IDS, Vocabulary
from tests.helpers import get_sample_dir, override_settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

TEXTS_SCHEMA = "doc_id long, model int, text string"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, trigrams, outcomes):
        self.outcomes = outcomes
        counts = {3: Counter(trigrams)}
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[order] = Counter(ngram_counts.values()), [0, 0.5, 1, 1.5]
            if all(n[count] for count in range(1, 5)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[order] = [0, *estimates]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / len(self.outcomes)
        )
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        count, backoff_mass = counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())


def tokenize(text):
    return re.findall(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+", text.encode())


def get_token_shape(token):
    class_flags = (
        [char.islower(), char.isupper(), char.isdigit(), not char.isascii(), True]
        for char in (token[:1], token[-1:])
    )
    return *(flags.index(True) for flags in class_flags), min(
        len(token).bit_length() - 1, 4
    )


def get_trigrams(text, vocabulary):
    tokens = [
        "start",
        "start",
        *(
            token if token in vocabulary else get_token_shape(token)
            for token in tokenize(text)
        ),
        "end",
    ]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def assert_scores_match_reference(scores, train_rows, eval_rows):
    assert len(scores) == len(eval_rows)
    for model_id in {model for _, model, _ in eval_rows}:
        texts = [text for _, model, text in train_rows if model == model_id]
        vocabulary = {
            token
            for token, count in Counter(tokenize(" ".join(texts))).items()
            if count >= 3
        }
        trigrams = [
            trigram for text in texts for trigram in get_trigrams(text, vocabulary)
        ]
        reference = ReferenceKneserNeyModel(
            trigrams, {*vocabulary, *product(range(5), repeat=3), "end"}
        )
        if len(vocabulary) < 1000:
            context = get_trigrams("Ka lo mi", vocabulary)[2][:2]
            assert sum(
                reference.probability((*context, token)) for token in reference.outcomes
            ) == pytest.approx(1)
        for doc_id, _, text in (row for row in eval_rows if row[1] == model_id):
            log_probs = [
                math.log(reference.probability(trigram))
                for trigram in get_trigrams(text, vocabulary)
            ]
            assert scores[doc_id].n_tokens == len(log_probs) - 1
            assert scores[doc_id].perplexity == pytest.approx(
                math.exp(-sum(log_probs) / len(log_probs)), rel=2e-4
            )


@pytest.mark.parametrize("id_step", [1, 1 << 36])
def test_scores_match_reference_with_skewed_context_and_large_ids(
    spark, monkeypatch, id_step
):
    def fit_with_sparse_ids(*args, fit=Vocabulary.fit):
        vocabulary = fit(*args)
        step = when(col("id") < 3 * NUM_RESERVED_IDS, 1).otherwise(id_step)
        return replace(
            vocabulary, words=vocabulary.words.withColumn("id", col("id") * step)
        )

    monkeypatch.setattr(Vocabulary, "fit", fit_with_sparse_ids)
    train_rows = [(n, n % 2, generate_text(150, n)) for n in range(30)] + [
        (30, 0, "ka " * 3000),
        (31, 1, ""),
    ]
    unseen_rows = [(n, n % 3, generate_text(40, n)) for n in range(100, 109)] + [
        (109, 0, ""),
        (110, 1, "NEVER $$ seen 42"),
    ]
    with override_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        models = TrigramModels.train(
            spark.createDataFrame(train_rows, TEXTS_SCHEMA), 3, shard_bytes=3000
        )
        eval_rows = [*unseen_rows, *train_rows[-4:]]
        scores = {
            row.doc_id: row
            for row in models.perplexities(
                spark.createDataFrame(eval_rows, TEXTS_SCHEMA)
            ).collect()
        }
    assert models.shards > 8 and max(models.lanes.values()) > 1
    assert_scores_match_reference(scores, train_rows, eval_rows)
    assert scores[110].n_tokens == 4


def test_all_frequent_words_get_ids_and_oov_words_do_not_count_as_repeats(spark):
    # The word lists are synthetic test data.
    train_rows = [
        (0, 0, "".join(f"w{n} " for n in range(70_000)) * 4),
        (1, 1, "ka lo mi " * 3 + "tu tu"),
    ]
    eval_rows = [
        (2, 0, "w60001 w60002"),
        (3, 0, "w60002 w60001"),
        (4, 1, " ".join(f"x{n}" for n in range(100, 300))),
    ]
    models = TrigramModels.train(spark.createDataFrame(train_rows, TEXTS_SCHEMA), 2)
    scores = {
        row.doc_id: row
        for row in models.perplexities(
            spark.createDataFrame(eval_rows, TEXTS_SCHEMA)
        ).collect()
    }
    assert scores[4].repeated_share == 0
    assert dict(models.vocabulary.words.groupBy("model").count().collect()) == {
        0: NUM_RESERVED_IDS + 70_000,
        1: NUM_RESERVED_IDS + 3,
    }
    assert_scores_match_reference(scores, train_rows, eval_rows)


def test_filter_classifies_held_out_documents_accurately(spark):
    docs, labels = (
        read_corpus(spark, get_sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scores_df = score_quality(docs, get_trusted_ids(labels).filter(~is_held_out))
    assert scores_df.count() == docs.count()
    eval_df = scores_df.join(labels, "doc_id").filter(
        is_held_out | (col("quality") == 0)
    )
    keep_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15


@pytest.mark.usefixtures("as_if_large")
def test_scores_edge_case_rows_and_languages_without_trusted_text(spark):
    # The garbled text is synthetic test data.
    garbled_row = (
        200,
        generate_text(80, "junk").upper().replace(" ", "!! "),
        "en",
        "web",
    )
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(200, n), "en", "web") for n in range(100, 140)),
        garbled_row,
    ]
    rows += [(201, garbled_row[1], "xx", "web"), (202, garbled_row[1], None, "web")]
    docs = with_clashing_columns(documents(spark, rows))
    trusted_ids = spark.range(100, 140).toDF("doc_id")
    scores = score_quality(docs, trusted_ids).collect()
    assert sort_rows(row.doc_id for row in scores) == sort_rows(row[0] for row in rows)
    assert all(row.perplexity and row.max_perplexity for row in scores)
    rejected_ids = {row.doc_id for row in scores if not row.keep}
    assert {200, 201, 202, -(2**62)} <= rejected_ids and not rejected_ids & {
        5,
        6,
        7,
        8,
        None,
        2**62,
        *range(100, 140),
    }
    filtered_df = drop_low_quality(docs, trusted_ids)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == sort_rows(
        (row.doc_id,) for row in scores if row.keep
    )


def test_rejects_repetitive_text_with_normal_perplexity(spark):
    # The repetitive texts are synthetic test data.
    phrase = generate_text(45, "phrase") + " "
    rows = [
        *((n, generate_text(200, n)) for n in range(40)),
        (100, phrase * 40),
        (101, "ka " * 300),
        (102, phrase * 3),
    ]
    scores_df = score_quality(documents(spark, rows), spark.range(40).toDF("doc_id"))
    repeated_phrase, repeated_word, few_repeats = (
        scores_df.filter("doc_id >= 100").orderBy("doc_id").collect()
    )
    assert (
        repeated_phrase.min_perplexity
        < repeated_phrase.perplexity
        < repeated_phrase.max_perplexity
    )
    assert repeated_word.repeated_share == pytest.approx(1 - 5 / 302)
    assert (repeated_phrase.keep, repeated_word.keep, few_repeats.keep) == (
        False,
        False,
        True,
    )


def test_short_texts_get_wider_bounds_and_low_quantile_rejects_memorised_text(spark):
    template = generate_text(200, "template")
    rows = [
        *((n, generate_text(200, n)) for n in range(60)),
        *((n, f"{template} {n}") for n in range(60, 72)),
        (99, "Ka lo."),
    ]
    rule = QualityRule(low_quantile=0.25, slack=1.5)
    scores = (
        score_quality(documents(spark, rows), spark.range(72).toDF("doc_id"), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in scores if not row.keep] == list(range(60, 72))
    long_doc, short_doc = scores[0], scores[-1]
    assert short_doc.max_perplexity / long_doc.max_perplexity == pytest.approx(
        math.exp(rule.noise / 2) / rule.slack
    )


def test_trains_separate_models_for_many_languages(spark):
    rows = [(n, generate_text(30, n), f"lang{n // 2}", "web") for n in range(1040)]
    scores_df = score_quality(
        documents(spark, rows),
        spark.range(1040).toDF("doc_id"),
        QualityRule(min_trusted=2),
    )
    num_scored, num_distinct_bounds = scores_df.agg(
        F.count("perplexity"), count_distinct("max_perplexity")
    ).first()
    assert num_scored == 1040 and num_distinct_bounds > 100


def test_rejects_repetitive_text_without_trusted_documents(spark, no_docs):
    # The repetitive text is synthetic test data.
    scores_df = score_quality(
        documents(spark, [(1, generate_text(100, 1)), (2, "ka " * 300)]), no_docs
    )
    assert collect_sorted_rows(scores_df, "doc_id", "keep") == [(1, True), (2, False)]


def test_handles_empty_input(no_docs):
    assert score_quality(no_docs, no_docs).isEmpty()


def test_quality_rule_requires_ordered_quantiles():
    with pytest.raises(ValueError, match="ordered quantiles"):
        QualityRule(low_quantile=0.9, high_quantile=0.1)


def test_ngram_count_checkpoints_are_deleted_after_scoring(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    docs = read_corpus(spark, get_sample_dir())
    scores_df = score_quality(
        docs, get_trusted_ids(read_corpus(spark, get_sample_dir(), "labels"))
    )
    assert {
        path.name.split("-")[1]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    } == {"languages", "scores", "quantiles"}
    assert len(scores_df.collect()) == docs.count()


def test_training_does_not_chain_python_workers(spark, recorded_plans):
    TrigramModels.train(
        spark.createDataFrame([(1, 0, generate_text(200, "workers"))], TEXTS_SCHEMA), 1
    )
    plans = recorded_plans()
    assert "MapInArrow" in plans and not re.search(
        r"MapInArrow \(\d+\)\n[ :+-]*MapInArrow", plans
    )
