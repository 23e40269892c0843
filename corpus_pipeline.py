"""From raw documents to packed training windows, in five stages.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last return documents.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.corpus import read_corpus
from meterflow.llm.exact_dedup import drop_exact_duplicates
from meterflow.llm.lsh_forest import drop_near_duplicates
from meterflow.llm.mixing import round_robin_weights, plan_mixture
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import drop_low_quality, get_trusted_ids
from meterflow.llm.queries import SOURCE_WEIGHTS, load_packing_encoder, with_checksum
from meterflow.runtime import build_session
from meterflow.sources.outputs import JobRun

# Fraction of all words to sample into the mixture. Documents are never upsampled, as that would undo deduplication.
TOKEN_BUDGET_FRACTION = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is an outlier relative to trusted documents in the same language."""
    return drop_low_quality(docs, get_trusted_ids(read_corpus(spark, sf_dir, "labels")))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, keep_largest=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their weighted share of the token budget."""
    return plan_mixture(
        docs, round_robin_weights(SOURCE_WEIGHTS), [TOKEN_BUDGET_FRACTION]
    ).take(docs, TOKEN_BUDGET_FRACTION)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, with their ids, and pack them into 2048-token windows in the mixture proportions."""
    return with_checksum(pack_documents(docs, load_packing_encoder()))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written to a Parquet table named after the stage and read back as the next stage's input.
    Restarting an interrupted run with the same ``output_dir`` skips the completed stages.
    """
    job = JobRun.start(
        spark,
        "corpus-pipeline",
        sf_dir,
        ("documents", "labels"),
        output_dir,
        budget=TOKEN_BUDGET_FRACTION,
    )
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = job.table(stage_name, partial(stage_fn, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the tables of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
