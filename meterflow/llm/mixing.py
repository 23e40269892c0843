"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each document has a deterministic pseudo-random rank, the hash of its id. A source is repeated for a number of full
epochs, and documents ranked below a threshold are sampled once more. The threshold is found from histograms of word
counts by source and rank bucket, refining only the bucket that contains it. Documents are never sorted or shuffled.
Because ranks are deterministic, the sample for a smaller budget is a subset of the sample for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from meterflow.llm.corpus import stage, null_safe_key, text_or_empty, wrap_in_struct
from meterflow.operators.joins import join_dimension

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANK_BITS = 60
_QUOTA_KEYS = ["source_key", "budget"]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[index % len(weights)]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for mixing sources.

    ``quotas`` has one row per source and budget with ``source_size`` and ``target`` in words, the number of full
    ``epochs``, and the ``threshold`` rank below which a document is sampled once more.
    """

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self) -> DataFrame:
        """Return one row per document and budget, with its number of ``copies`` and sampled words (``taken``)."""
        rows = join_dimension(
            self.sizes, self.quotas, ["source_key"], "rank"
        ).withColumn("copies", _num_copies())
        sampled_words = (col("copies") * col("size")).alias("taken")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
            "budget",
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Sample documents for a planned budget, returning one row per copy and preserving all columns."""
        if budget not in self.budgets:
            raise ValueError(
                f"Budget {budget} is not among the planned {self.budgets}."
            )
        rows = wrap_in_struct(
            docs, null_safe_key("source").alias("source_key"), _sampling_rank(self.seed)
        )
        rows = join_dimension(
            rows, self.quotas.filter(col("budget") == budget), ["source_key"], "rank"
        )
        return rows.select(inline(array_repeat("document", _num_copies().cast("int"))))


def plan_mixture(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 1.0,
    seed: int = 0,
    bucket_bits: int = 12,
) -> Mixture:
    """Plan a mixture for each budget, expressed as a multiple of the total word count of ``docs``.

    ``weight`` is an expression over the sources table, which has ``source`` and ``source_size``. Each budget is
    allocated by weight, with every source capped at ``max_epochs`` times its size. The excess is redistributed by
    weight, or left unused once all sources are capped. Sampled word counts are within half a document of their targets.

    Words are split on ASCII whitespace. Sources with no words or without a positive weight contribute nothing. Rows
    with the same source and id have the same rank, so they are sampled together and count as one document in the error
    bound above.
    """
    if not budgets or min(budgets) < 0 or max_epochs <= 0 or _RANK_BITS % bucket_bits:
        raise ValueError(
            f"Need budgets of 0 or more, positive max_epochs, and bucket_bits that divide {_RANK_BITS}."
        )
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    word_count = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = stage(
        docs.select(
            "doc_id",
            "source",
            null_safe_key("source").alias("source_key"),
            word_count,
            _sampling_rank(seed),
        ),
        "sizes",
    )
    sources = sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    targets = stage(_allocate_targets(sources, weight, budgets, max_epochs), "targets")
    sizes = sizes.drop("source")
    quotas = targets.join(
        _find_thresholds(sizes, targets, bucket_bits), _QUOTA_KEYS, "left"
    ).fillna(0, ["threshold"])
    return Mixture(sizes, stage(quotas.drop("missing"), "quotas"), budgets, seed)


def _sampling_rank(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long")), 64 - _RANK_BITS
    ).alias("rank")


def _num_copies() -> Column:
    return col("epochs") + (col("rank") < col("threshold")).cast("long")


def _allocate_targets(
    sources: DataFrame, weight: Column, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget to sources, splitting every target into full ``epochs`` and remaining words (``missing``).

    Uses water-filling, with sources ordered by how soon they reach their cap. Capping a prefix of them and allocating
    the rest by weight gives a level in words per unit of weight. Redistribution converges at the highest such level.
    """
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    budget_window = Window.partitionBy("budget")
    ordered_window = budget_window.orderBy(try_divide(cap, col("weight")), "source_key")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = col("budget") * F.sum("source_size").over(
        budget_window
    ) - zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum("weight").over(budget_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    return (
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("budget", explode(lit(list(budgets))))
        .withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target",
            least(cap, zeroifnull(F.max("level").over(budget_window)) * col("weight")),
        )
        .withColumn(
            "epochs", expr("cast(round(target) AS long) div greatest(source_size, 1)")
        )
        .withColumn(
            "missing",
            F.round("target").cast("long") - col("epochs") * col("source_size"),
        )
        .drop("level")
    )


def _find_thresholds(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Refine each quota's boundary bucket to one document, including it if that gets closer to the target."""
    unresolved = targets.filter(col("missing") > 0).select(
        *_QUOTA_KEYS, "missing", lit(0).alias("bucket")
    )
    preceding_window = (
        Window.partitionBy(*_QUOTA_KEYS)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_resolved = col("lowest") == col("highest")
    threshold = col("lowest") + (2 * col("missing") >= col("words")).cast("long")
    threshold_dfs = []
    for shift in range(_RANK_BITS - bucket_bits, -1, -bucket_bits):
        histogram = (
            join_dimension(
                sizes.filter(col("size") > 0), unresolved, ["source_key"], "rank"
            )
            .filter(shiftright("rank", shift + bucket_bits) == col("bucket"))
            .groupBy(*_QUOTA_KEYS, "missing", shiftright("rank", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("rank").alias("lowest"),
                F.max("rank").alias("highest"),
            )
            .withColumn(
                "missing",
                col("missing") - zeroifnull(F.sum("words").over(preceding_window)),
            )
        )
        boundaries = stage(
            histogram.filter(col("missing").between(0, col("words") - 1)), "boundaries"
        )
        threshold_dfs.append(
            boundaries.filter(is_resolved).select(
                *_QUOTA_KEYS, threshold.alias("threshold")
            )
        )
        unresolved = boundaries.filter(~is_resolved).select(
            *_QUOTA_KEYS, "missing", "bucket"
        )
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.unionByName, threshold_dfs)
