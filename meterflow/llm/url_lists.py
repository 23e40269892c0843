"""Filter captures against a point-in-time view of a URL blocklist and allowlist.

The list is a change log with ``pattern``, ``action`` and ``listed_at`` columns. A pattern is a domain with an optional
path, such as ``example.com`` or ``example.com/ads``, and also matches subdomains and subpaths. A ``block`` or ``allow``
entry is valid from its timestamp until the next entry for the same pattern; ``remove`` only closes the previous
interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    quarter,
    regexp_count,
    regexp_extract,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    year,
    zeroifnull,
)

from meterflow.llm.corpus import stage, wrap_in_struct
from meterflow.operators.joins import join_dimension

# In ascending order of precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Skips scheme and user, and captures host and path without port, query and fragment.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_MAX_HOST_LENGTH = 253
_RULE_KEYS = ["domain", "path"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log to rows of ``domain``, ``path``, ``action``, ``valid_from`` and ``valid_to`` (exclusive).

    ``valid_to`` is null for rules that are still active. Entries without a domain, a timestamp or a known action are
    ignored, and consecutive entries with the same action are merged into one interval.
    """
    action_priority = array_position(lit(list(ACTIONS)), lower(trim("action")))
    pattern = col("pattern")
    listed_at = col("listed_at").cast("timestamp_ntz")
    rule_window = Window.partitionBy(*_RULE_KEYS).orderBy("valid_from")
    return (
        entries.select(
            _extract_host(pattern),
            _path(_extract_path_segments(pattern)),
            listed_at,
            action_priority,
        )
        .toDF(*_RULE_KEYS, "valid_from", "action")
        .filter(
            (col("domain") != "") & col("valid_from").isNotNull() & (col("action") > 0)
        )
        .groupBy(*_RULE_KEYS, "valid_from")
        .agg(
            element_at(lit(list(ACTIONS)), F.max("action").cast("int")).alias("action")
        )
        .withColumn(
            "restated", lag("action").over(rule_window).eqNullSafe(col("action"))
        )
        .filter(~col("restated"))
        .select(
            *_RULE_KEYS,
            "action",
            "valid_from",
            lead("valid_from").over(rule_window).alias("valid_to"),
        )
        .filter(col("action") != "remove")
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture's ``url`` against the rules that were valid at its ``fetched_at``.

    Returns one row per capture: all its columns in the struct ``capture``, then ``keep``, and the ``pattern``,
    ``action``, ``valid_from`` and ``valid_to`` of the best matching rule, if any. The longest domain takes precedence,
    then the longest path. Hosts match case-insensitively; paths match case-sensitively on whole segments. A capture
    without a host or a timestamp matches nothing and is kept. Duplicate captures are preserved.
    """
    return _join_decisions(captures, entries).withColumnRenamed("document", "capture")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that :func:`evaluate_captures` marks as ``keep``, with their original columns."""
    return _join_decisions(captures, entries).filter("keep").select("document.*")


def _join_decisions(captures: DataFrame, entries: DataFrame) -> DataFrame:
    fetch_key = struct(
        "url", col("fetched_at").cast("timestamp_ntz").alias("at")
    ).alias("fetch")
    decisions = _match_rules_as_of(
        captures.select(fetch_key),
        stage(build_validity_intervals(entries), "intervals"),
    )
    is_allowed = (~col("entry.action").eqNullSafe("block")).alias("keep")
    return (
        wrap_in_struct(captures, fetch_key)
        .join(decisions, "fetch", "left")
        .select("document", is_allowed, "entry.*")
    )


def _match_rules_as_of(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join fetches to rules, returning the best matching ``entry`` for each distinct ``fetch`` with a match.

    Uses an equi-join on domain, path and calendar quarter, so each fetch is compared with only a few intervals however
    long the rule history is. Fetches after the list's last change are clamped to the quarter of that change.
    """
    last_change_quarter = _quarter_index(F.max(coalesce("valid_to", "valid_from")))
    max_depth_expr = F.max(regexp_count("path", lit("/")))
    last_quarter, max_depth = intervals.agg(
        zeroifnull(last_change_quarter), zeroifnull(max_depth_expr)
    ).first()
    quarters = sequence(
        _quarter_index(col("valid_from")),
        coalesce(_quarter_index(col("valid_to")), lit(last_quarter)),
    )
    fetched_at = col("fetch.at")
    labels = col("labels")
    segments = col("segments")
    domain_suffixes = transform(
        labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
    )
    path_prefixes = transform(
        sequence(lit(0), size(segments)),
        lambda depth: _path(F.slice(segments, 1, depth)),
    )
    host = _extract_host(col("fetch.url"))
    candidates = (
        fetches.filter(fetched_at.isNotNull() & (host != ""))
        # Rule domains never exceed this length, so truncating the host on the left cannot affect matching.
        .withColumn("labels", split(right(host, lit(_MAX_HOST_LENGTH + 1)), r"\."))
        .withColumn(
            "segments", F.slice(_extract_path_segments(col("fetch.url")), 1, max_depth)
        )
        .withColumn("domain", explode(domain_suffixes))
        .withColumn("path", explode(path_prefixes))
        .select(
            "fetch",
            *_RULE_KEYS,
            least(_quarter_index(fetched_at), lit(last_quarter)).alias("quarter"),
        )
    )
    rules_by_quarter = intervals.filter(
        length("domain") <= _MAX_HOST_LENGTH
    ).withColumn("quarter", explode(quarters))
    entry = struct(
        concat(*_RULE_KEYS).alias("pattern"), "action", "valid_from", "valid_to"
    )
    return (
        join_dimension(
            candidates,
            stage(rules_by_quarter, "quarters"),
            [*_RULE_KEYS, "quarter"],
            "fetch",
        )
        .filter(
            (col("valid_from") <= fetched_at)
            & (col("valid_to").isNull() | (fetched_at < col("valid_to")))
        )
        .groupBy("fetch")
        .agg(max_by(entry, struct(length("domain"), length("path"))).alias("entry"))
    )


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*."))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _path(segments: Column) -> Column:
    return array_join(array_prepend(segments, lit("")), "/")


def _quarter_index(timestamp: Column) -> Column:
    return 4 * year(timestamp) + quarter(timestamp)
