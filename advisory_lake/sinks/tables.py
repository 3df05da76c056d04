"""Date-partitioned tables (Parquet by default) with replace-a-day semantics.

Tables are folders of files partitioned ``year=YYYY/month=MM/day=DD``
(or ``batch_date=...`` for the zones and reports).  Writes replace the days
they carry by default (dynamic partition overwrite, set per write so the
session is left alone); ``mode="append"`` adds rows instead.  A rebuilt day
that now has no rows is replaced by an empty one, which dynamic overwrite
alone would not do.  Reads give an explicit schema so partition values stay
text (``"02"``, not 2).

There is no transaction log: a single writer per table is assumed, and a
reader may see a day while it is being replaced.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisory_lake.schema import DATE_PARTITIONS

REPLACE = "replace"
APPEND = "append"


def day_folder(path: str, day: date, by: Sequence[str] = DATE_PARTITIONS) -> str:
    if tuple(by) == DATE_PARTITIONS:
        return f"{path.rstrip('/')}/year={day:%Y}/month={day:%m}/day={day:%d}"
    if tuple(by) == ("batch_date",):
        return f"{path.rstrip('/')}/batch_date={day:%Y-%m-%d}"
    raise ValueError(f"unsupported day partitioning: {by}")


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = DATE_PARTITIONS,
                      mode: str = REPLACE, max_records_per_file: int | None = None,
                      spread_keys: Sequence[str] | None = None, table_format: str = "parquet") -> None:
    """Write ``df`` partitioned by ``by``, in any file format that Spark can write.

    ``replace`` overwrites only the partitions present in ``df``; ``append``
    adds files.  Rows are rebalanced on ``spread_keys`` (default ``by``)
    before the write: adaptive execution splits a large day over several
    tasks instead of sending it all to one, and ``max_records_per_file``
    bounds file size.  Schema changes (new columns) are allowed; readers merge
    them.
    """
    if mode not in (REPLACE, APPEND):
        raise ValueError(f"mode must be {REPLACE!r} or {APPEND!r}")
    keys = list(spread_keys or by)
    writer = df.hint("rebalance", *keys).write.format(table_format).partitionBy(*by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if mode == APPEND:
        writer.mode("append").save(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def clear_days(spark: SparkSession, path: str, days: Iterable[date], schema: T.StructType,
               by: Sequence[str] = DATE_PARTITIONS) -> None:
    """Replace each listed day of the table at ``path`` with no rows."""
    data_schema = T.StructType([f for f in schema.fields if f.name not in by])
    empty = spark.createDataFrame([], data_schema)
    for d in days:
        empty.write.mode("overwrite").parquet(day_folder(path, d, by))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     by: Sequence[str] = DATE_PARTITIONS, table_format: str = "parquet") -> DataFrame:
    """Read a partitioned table with partition values as text.

    Without ``schema`` the schema is first merged over all files (later
    batches may have added columns); the partition columns are then read as
    strings (``batch_date`` as a date).  Rows of files lacking a column read it
    as NULL.
    """
    if schema is None:
        merged = spark.read.format(table_format).option("mergeSchema", True).load(path).schema
        data = [f for f in merged.fields if f.name not in by]
        parts = [T.StructField(c, T.DateType() if c == "batch_date" else T.StringType()) for c in by]
        schema = T.StructType(data + parts)
    return spark.read.format(table_format).schema(schema).option("basePath", path).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def leaf_folders(spark: SparkSession, day_path: str) -> list[tuple[str, str]]:
    """(source, status) of the ``source=*/status=*`` folders under a day folder."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(day_path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for s in fs.listStatus(root):
        if s.isDirectory() and s.getPath().getName().startswith("source="):
            for t in fs.listStatus(s.getPath()):
                if t.isDirectory() and t.getPath().getName().startswith("status="):
                    found.append((_unescape(s.getPath().getName()[len("source="):]),
                                  _unescape(t.getPath().getName()[len("status="):])))
    return found


def _unescape(value: str) -> str:
    """Partition folder names escape special characters as %XX."""
    from urllib.parse import unquote
    return unquote(value)


def compact_day(spark: SparkSession, path: str, day: date, schema: T.StructType,
                scratch: str, target_rows_per_file: int = 1_000_000,
                by: Sequence[str] = DATE_PARTITIONS) -> int:
    """Rewrite one day of a table into fewer, larger files; returns the
    number of files written.

    The day is copied into a staging folder owned by this call and then
    written back over the day's folder, so the rows are unchanged as a bag
    and other days are not touched.  The day never ends with more files
    than it had.
    """
    folder = day_folder(path, day, by)
    data_schema = T.StructType([f for f in schema.fields if f.name not in by])
    current = spark.read.schema(data_schema).parquet(folder)
    files_before = len(current.inputFiles())
    rows = current.count()
    n = max(1, min(files_before, math.ceil(rows / target_rows_per_file)))
    staging = f"{scratch.rstrip('/')}/compact-{uuid.uuid4().hex}"
    current.repartition(n).write.parquet(staging)
    spark.read.schema(data_schema).parquet(staging).coalesce(n).write.mode("overwrite").parquet(folder)
    return n


def days_of(df: DataFrame, by: Sequence[str] = DATE_PARTITIONS) -> list[date]:
    """Distinct days present in a table (one small row per day)."""
    if tuple(by) == DATE_PARTITIONS:
        rows = df.select(*by).distinct().collect()
        return sorted(date(int(r.year), int(r.month), int(r.day)) for r in rows)
    return sorted(r.batch_date for r in df.select("batch_date").distinct().collect())
