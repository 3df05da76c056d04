"""Tables with one state per advisory, maintained by upserts.

Rows lie in buckets by a hash of their id.  A merge rewrites only the buckets that
its changes touch, as a new numbered version (``v=000001/bucket=3``, ...), and
readers take the newest complete version of each bucket.  A merge that fails
half-way therefore leaves the previous state readable.

Merging is associative and idempotent: any number of days can be merged at once,
replaying changes alters nothing, and changes may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisory_lake.operators.history import newest_per_id, state_changes
from advisory_lake.plans.storage import materialize

STATE_SCHEMA = T.StructType([
    T.StructField("vulnerability_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("modified", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("instant", T.TimestampType()),
])

COMPLETE_MARKER = "_SUCCESS"
BUCKETS = 16


class StateTable:
    """A table under ``root`` whose rows per id are what ``combine`` keeps of all
    rows ever merged.  The number of buckets must stay the same for a table."""

    def __init__(self, root: str, combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.root = root.rstrip("/")
        self.combine = combine
        self.buckets = buckets

    def _folders(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """The newest complete version, and the newest folder of each bucket."""
        path = spark._jvm.org.apache.hadoop.fs.Path
        root = path(self.root)
        fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        newest, found = 0, {}
        versions = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
        for version in sorted((v for v in versions if v.getName().startswith("v=")), key=lambda v: int(v.getName()[2:])):
            if fs.exists(path(version, COMPLETE_MARKER)):
                newest = int(version.getName()[2:])
                for bucket in fs.listStatus(version):
                    if bucket.getPath().getName().startswith("bucket="):
                        found[int(bucket.getPath().getName()[7:])] = bucket.getPath().toString()
        return newest, found

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, list(self._folders(spark)[1].values())).filter(F.col("instant").isNotNull())

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(STATE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], STATE_SCHEMA)

    def merge(self, spark: SparkSession, changes: DataFrame) -> int:
        """Merge rows of ``history.latest_key``; returns the newest version number."""
        changes = materialize(changes.select(*STATE_SCHEMA.fieldNames()), self.root)
        return self._rewrite(spark, changes, lambda before: self.combine(before.unionByName(changes)))

    def replace(self, spark: SparkSession, ids: DataFrame, rows: DataFrame) -> int:
        """Put ``rows`` in the place of all rows of ``ids`` (vulnerability_id), older
        ones included.  An id without a new row keeps an empty one, which readers skip,
        so that its bucket is written even if nothing else is in it."""
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA.fields[1:]]
        rows = rows.select(*STATE_SCHEMA.fieldNames())
        gone = ids.select("vulnerability_id").distinct().join(rows, "vulnerability_id", "left_anti").select("vulnerability_id", *empty)
        changes = materialize(rows.unionByName(gone), self.root)
        return self._rewrite(spark, changes, lambda before: before.join(changes, "vulnerability_id", "left_anti").unionByName(changes))

    def _rewrite(self, spark: SparkSession, changes: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
        """Write the buckets of the ids in ``changes`` anew, with what ``change`` makes
        of their rows."""
        columns = STATE_SCHEMA.fieldNames()
        bucket = F.pmod(F.xxhash64("vulnerability_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        touched = {r.bucket for r in changes.select(bucket).distinct().collect()}
        newest, folders = self._folders(spark)
        if not touched:
            return newest
        before = self._read(spark, [f for b, f in folders.items() if b in touched])
        merged = change(before).select(*columns, bucket)
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").mode("overwrite").parquet(f"{self.root}/v={newest + 1:06d}")
        return newest + 1


class CurrentState(StateTable):
    """The current state of every advisory."""

    def __init__(self, root: str, buckets: int = BUCKETS):
        super().__init__(root, newest_per_id, buckets)


class StateHistory(StateTable):
    """Every state that an advisory has had, with the batch date it began on."""

    def __init__(self, root: str, buckets: int = BUCKETS):
        super().__init__(root, state_changes, buckets)

    def validity(self, spark: SparkSession) -> DataFrame:
        """vulnerability_id, valid_from, valid_to, source, modified and summary.  A
        state holds from valid_from on and before valid_to (NULL: still)."""
        following = F.lead("batch_date").over(Window.partitionBy("vulnerability_id").orderBy("batch_date"))
        return self.read(spark).select(
            "vulnerability_id", F.col("batch_date").alias("valid_from"), following.alias("valid_to"), "source", "modified", "summary")
