"""Joins with configuration tables, and redistribution of unpacked rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_configured(big: DataFrame, feeds: DataFrame, on: str | list[str] | Column,
                    how: str = "left_semi") -> DataFrame:
    """Semi or anti join of ``big`` with the list of configured feeds.

    The list is configuration, one short row per feed whatever the amount of
    data, so it is broadcast.  That keeps a skewed key of ``big`` (one feed may
    carry a third of all files) from landing in a single shuffle partition.
    """
    return big.join(F.broadcast(feeds), on, how)


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Round-robin ``df`` over the cluster, for rows that one task produced
    from few large inputs, such as the members of an archive."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism * factor)
