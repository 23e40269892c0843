"""Tests for sorting, counting and looking up trigrams within a task."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import arrays
from meterflow.llm.kneser_ney import _NGramTable

# Cover both small IDs, where a trigram packs into one 64-bit integer, and large IDs, where it does not.
TRIGRAM_STRATEGY = st.one_of(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, max_id])] * 3), min_size=1, max_size=60
    )
    for max_id in (3, 2**20, 2**21, 2**40)
)


def columns(rows):
    return list(np.array(rows).T)


@settings(deadline=None)
@given(TRIGRAM_STRATEGY)
def test_sorts_and_counts_rows_regardless_of_id_size(rows):
    stable_order = sorted(range(len(rows)), key=rows.__getitem__)
    assert (
        list(arrays.argsort_rows(*columns(rows)))
        == list(arrays.argsort_sorted_runs(*columns(rows)))
        == stable_order
    )
    assert list(zip(*arrays.count_distinct_rows(*columns(rows)))) == [
        (*row, count) for row, count in sorted(Counter(rows).items())
    ]


@settings(deadline=None)
@given(TRIGRAM_STRATEGY, TRIGRAM_STRATEGY)
def test_lookup_matches_only_known_trigrams(known_trigrams, other_trigrams):
    values = {row: i for i, row in enumerate(known_trigrams)}
    lookup_keys = known_trigrams + other_trigrams
    table = _NGramTable(columns(list(values)), np.array(list(values.values())))
    assert list(table.get(columns(lookup_keys), -1)) == [
        values.get(row, -1) for row in lookup_keys
    ]


def test_uses_one_index_lookup_per_trigram(monkeypatch):
    trigrams = columns([(n, n + 1, 900 * n) for n in range(1000)])
    lookup_keys = []
    get_indexer = pd.Index.get_indexer
    monkeypatch.setattr(
        pd.Index,
        "get_indexer",
        lambda index, keys: lookup_keys.extend(keys) or get_indexer(index, keys),
    )
    assert list(_NGramTable(trigrams, np.arange(1000)).get(trigrams, -1)) == list(
        range(1000)
    )
    assert len(lookup_keys) == 1000
