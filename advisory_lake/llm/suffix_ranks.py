"""Suffix ranks of many sequences at once, by distributed prefix doubling.

A suffix array orders all suffixes of a text.  Prefix doubling builds it in
rounds: once suffixes are ranked by their first k symbols, the pair of a
suffix's own rank and the rank k places further on orders them by their first
2k symbols.  Suffixes with equal rank form an interval of the suffix array
whose longest common prefix is at least the length reached.

Suffixes that share their prefix with no other are dropped as soon as that is
known, so later rounds only carry repeated text.  Sequences end at their last
item: no prefix reaches beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisory_lake.llm.tables import saved


def _ranked(suffixes: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """(seq, pos, rank, carry...) of the suffixes whose keys occur twice or more.

    Ranks follow the order of the keys.  They are given to distinct keys sorted
    over range partitions, so a key with very many suffixes is one row there.
    """
    repeated = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*keys)
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = saved(saved(repeated).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                  .withColumn("rank", F.monotonically_increasing_id()))
    return saved(suffixes.join(ranks, keys).select("seq", "pos", "rank", *carry))


def first_ranks(items: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Ranks of suffixes by their first symbol, from rows (seq, pos, symbol)."""
    return _ranked(items, ["symbol"], carry or [])


def doubled(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks by the first ``2 * length`` symbols from those by ``length``."""
    ahead = ranks.select("seq", (F.col("pos") - length).alias("pos"), F.col("rank").alias("next"))
    return _ranked(ranks.select("seq", "pos", "rank").withColumnRenamed("rank", "own").join(ahead, ["seq", "pos"]),
                   ["own", "next"], [])
