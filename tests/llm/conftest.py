"""Shared corpus fixtures for the operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return edge-case documents with extra columns that collide with the operators' internal column names."""
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    """Return an empty corpus."""
    return documents(spark, [])
