"""Taking back what a feed published from some day on.

The landed documents stay where they are.  A small table of retractions says which
days of which feed no longer count; tables built from the zones leave them out, now
and whenever a day is built again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.operators import flatten, history, validate
from advisory_lake.plans import daily
from advisory_lake.plans.current import CurrentState
from advisory_lake.plans.storage import materialize


def rollback_feed(spark: SparkSession, lake: daily.Lake, state: CurrentState, source: str, first_day: date,
                  advisories: DataFrame | None = None) -> DataFrame:
    """Take the documents of ``source`` from ``first_day`` on out of the stored tables
    and give each advisory the state it has without them.

    Days that the feed lands later count again.  One row per advisory whose current
    state was taken back: vulnerability_id, bad_batch_date, bad_modified,
    restored_source, restored_batch_date and restored_modified (NULL if no other
    document is left).  A second call changes nothing.

    ``advisories`` has id, source, batch_date, modified and summary of all valid
    documents in the lake, for callers that have read them already.
    """
    landed = daily.read_zones(spark, lake).filter(F.col("status") == "valid")
    taken = (F.col("source") == source) & (F.col("batch_date") >= F.lit(first_day))
    days = sorted(r.batch_date for r in landed.filter(taken).select("batch_date").distinct().collect())
    if days:
        spark.createDataFrame([(source, first_day, days[-1])], daily.RETRACTIONS).write.mode("append").parquet(lake.retractions)
        daily.build_days(spark, lake, days)
    bad = materialize(state.read(spark).filter(taken), lake.scratch)
    if advisories is None:
        # Written before anything filters or joins on it: each document is parsed once.
        advisories = materialize(flatten.read_advisory(
            validate.with_json(landed.select("source", "batch_date", "body")), ("id", "modified", "summary")).drop("body"), lake.scratch)
    rows = history.latest_key(advisories.filter(~daily.retracted(spark, lake)))
    restored = materialize(history.newest_per_id(rows.join(bad, "vulnerability_id", "left_semi")), lake.scratch)
    state.replace(spark, bad, restored)
    return bad.select("vulnerability_id", F.col("batch_date").alias("bad_batch_date"), F.col("modified").alias("bad_modified")).join(
        restored.select("vulnerability_id", *[F.col(c).alias(f"restored_{c}") for c in ("source", "batch_date", "modified")]),
        "vulnerability_id", "left")
