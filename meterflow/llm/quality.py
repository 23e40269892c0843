"""Perplexity-based quality filtering with Kneser-Ney models trained on trusted text.

Each language has two models, one per fold of its trusted documents. A text is assigned to a fold by its hash and scored
by the other fold's model, so no text is scored by a model trained on it or an exact duplicate. The trusted documents'
out-of-fold perplexities therefore represent good unseen text, and their quantiles set each language's bounds.
Garbled text scores far above these bounds. The perplexity of a text that keeps repeating a word or phrase reflects only
those few trigrams and is uninformative, so repetitive text is rejected regardless of its score.

Languages with too little trusted text share a pooled pair of models, trained on the trusted documents of all languages.
The pooled bounds are the widest per-language bounds under those models, treating the pooled languages as one language.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    sqrt,
    when,
)

from meterflow.llm.corpus import (
    filter_by_ids,
    filter_by_row_keys,
    stage,
    null_safe_key,
    text_or_empty,
)
from meterflow.llm.kneser_ney import TrigramModels
from meterflow.operators.joins import join_dimension

# Quantiles come from a full histogram with this many bins per unit of log perplexity, so they are accurate to 0.1%.
_NUM_BINS = 1024
_POOLED_MODEL_ID = 0


@dataclass(frozen=True)
class QualityRule:
    """Keep documents whose perplexity lies between two per-language quantiles, widened by a factor of ``slack``.

    There is no low quantile by default, since the most predictable texts are near duplicates of trusted ones.
    Perplexity is an average over n tokens and is noisy for short texts, so the factor is ``exp(noise / sqrt(n))`` when
    that is larger. A text is rejected as repetitive if over ``max_repeated_share`` of its trigrams repeat earlier ones.

    Languages with at least ``min_trusted`` trusted documents get their own models; the rest use the pooled models.
    """

    low_quantile: float | None = None
    high_quantile: float = 0.99
    slack: float = 1.25
    noise: float = 4.0
    max_repeated_share: float = 0.7
    min_trusted: int = 20

    def __post_init__(self) -> None:
        if (
            not 0 <= (self.low_quantile or 0) <= self.high_quantile <= 1
            or self.slack < 1
        ):
            raise ValueError(
                "Need ordered quantiles between 0 and 1, and a slack of at least 1."
            )


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as good quality and not labelled as toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Train on all documents whose ``doc_id`` is in ``trusted_ids``, and score every document.

    Returns ``doc_id``, ``keep``, ``perplexity``, its bounds ``min_perplexity`` and ``max_perplexity``,
    ``repeated_share``, ``n_tokens`` and ``text_hash``. An empty text is scored by the probability of an immediate end
    of text. Bounds are null only if there are no trusted documents, in which case only the repetition check applies.
    A null ``lang`` is treated as a separate language, and a null id is never trusted.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        null_safe_key("lang").alias("name"),
        text_or_empty().alias("text"),
    )
    trusted_counts = (
        filter_by_ids(keyed_docs, trusted_ids)
        .groupBy("name")
        .count()
        .filter(col("count") >= rule.min_trusted)
    )
    languages = stage(
        trusted_counts.select(
            "name", row_number().over(Window.orderBy("name")).alias("language")
        ),
        "languages",
    )
    texts = (
        join_dimension(keyed_docs, languages, ["name"], "doc_id", "left")
        .fillna(_POOLED_MODEL_ID, "language")
        .drop("name")
    )
    model_inputs, bucket = texts.withColumn("model", col("language")), pmod(
        F.hash("text"), lit(4)
    )
    if not texts.filter(col("language") == _POOLED_MODEL_ID).isEmpty():
        extra_pooled_docs = filter_by_ids(
            texts.filter(col("language") != _POOLED_MODEL_ID), trusted_ids
        )
        model_inputs = model_inputs.unionByName(
            extra_pooled_docs.withColumn("model", lit(_POOLED_MODEL_ID))
        )

    def score_fold(fold: int) -> DataFrame:
        training_docs = filter_by_ids(
            model_inputs.filter(bucket % 2 != fold), trusted_ids
        )
        first_bucket, second_bucket = (
            model_inputs.filter(bucket == bucket_id) for bucket_id in (fold, fold + 2)
        )
        with ExitStack() as cleanup_stack:
            models = TrigramModels.train(
                training_docs, languages.count() + 1, until=cleanup_stack
            )
            return stage(models.perplexities(first_bucket), "scores").union(
                stage(models.perplexities(second_bucket), "scores")
            )

    # Score the buckets sequentially so that only a quarter of the requests and half the counts are on disk at a time.
    scores = score_fold(0).union(score_fold(1))
    quantiles = stage(
        _compute_perplexity_quantiles(filter_by_ids(scores, trusted_ids), rule),
        "quantiles",
    )
    slack = greatest(lit(rule.slack), exp(rule.noise / sqrt(col("n_tokens") + 1)))
    bounds = {
        "min_perplexity": col("low") / slack,
        "max_perplexity": col("high") * slack,
    }
    primary_scores = scores.filter(col("model") == col("language"))
    with_bounds = join_dimension(
        primary_scores, quantiles, ["model"], "doc_id", "left"
    ).withColumns(bounds)
    is_within_bounds = col("high").isNull() | col("perplexity").between(
        col("min_perplexity"), col("max_perplexity")
    )
    keep = (
        is_within_bounds & (col("repeated_share") <= rule.max_repeated_share)
    ).alias("keep")
    metric_cols = (
        "perplexity",
        "min_perplexity",
        "max_perplexity",
        "repeated_share",
        "n_tokens",
    )
    return with_bounds.select("doc_id", keep, *metric_cols, "text_hash")


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`score_quality`, preserving all columns."""
    return filter_by_row_keys(
        docs, score_quality(docs, trusted_ids, rule).filter("keep")
    )


def _compute_perplexity_quantiles(scores: DataFrame, rule: QualityRule) -> DataFrame:
    """Return each model's ``low`` and ``high`` perplexity: the outermost edges of its per-language quantile bins."""
    histogram = scores.groupBy(
        "model", "language", floor(log("perplexity") * _NUM_BINS).alias("bin")
    ).count()
    language_window = Window.partitionBy("model", "language")
    cdf = F.sum("count").over(language_window.orderBy("bin")) / F.sum("count").over(
        language_window
    )

    def find_quantile_bin(quantile: float) -> Column:
        return F.min(when(col("share") >= quantile, col("bin")))

    low = (
        lit(0.0)
        if rule.low_quantile is None
        else exp(find_quantile_bin(rule.low_quantile) / _NUM_BINS)
    )
    high = exp((find_quantile_bin(rule.high_quantile) + 1) / _NUM_BINS)
    language_bounds = (
        histogram.withColumn("share", cdf)
        .groupBy("model", "language")
        .agg(low.alias("low"), high.alias("high"))
    )
    return language_bounds.groupBy("model").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
