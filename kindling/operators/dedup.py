"""Latest row per key.

``row_number() = 1`` over a key window is planned by Spark as a window group limit that runs on both sides of
the shuffle: each map task keeps at most one row per key before exchanging, so a key that holds a third of
all rows still sends one row per task, not all of its rows, to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank_in_key"


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keeps one whole row per ``partition_by`` value: the first by ``order_by``.

    Unlike ``dropDuplicates`` the kept row is chosen by an explicit order; give a complete order (add
    tie-breaking keys) when the choice must be repeatable.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_by_stamp(df: DataFrame, key: str, stamp: str, *tie_breakers: Column) -> DataFrame:
    """One row per ``key``: greatest ``stamp`` first, a NULL stamp ranking above every value."""
    return deduplicate(df, [key], [F.col(stamp).desc_nulls_first(), *tie_breakers])


def last_in_order(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the last one in the ascending order of ``order_cols`` (a later offer wins)."""
    return deduplicate(df, [key], [F.col(c).desc_nulls_last() for c in order_cols])
