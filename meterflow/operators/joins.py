"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from meterflow.functions.numeric import mark_non_nullable

_SALT_COLUMN = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    num_salts: int = 16,
) -> DataFrame:
    """Join a large fact table to a dimension with few rows per key; ``how`` is ``inner`` or ``left``.

    A dimension within the broadcast threshold is broadcast. Otherwise the join is salted: the dimension is replicated
    ``num_salts`` times, and each fact row is assigned a salt by hashing ``salt_by``. Since no downstream step
    can reuse that partitioning, adaptive query execution is free to split a hot key further.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(join_keys), how)
    salted_facts = facts.withColumn(
        _SALT_COLUMN, mark_non_nullable(pmod(F.hash(salt_by), lit(num_salts)))
    )
    salted_dimension = dimension.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_facts.join(
        salted_dimension.hint("merge"), [*join_keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def join_weather(
    load: DataFrame, homes: DataFrame, weather: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Left join each home's load to its station's weather, which is null if the station or period has no match.

    Both sides must already have one row per period. The join key includes both station and period, so a station
    that serves most homes does not cause skew.
    """
    load_with_station = join_dimension(
        load, homes.select("home_id", "station_id"), ["home_id"], time_col, "left"
    )
    return load_with_station.join(weather, ["station_id", time_col], "left").drop(
        "station_id"
    )
