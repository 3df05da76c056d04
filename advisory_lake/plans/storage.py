"""Where jobs keep what they write, and how iterative jobs cut lineage.

Tables written by a job go under a storage root on shared storage:

* the session setting ``spark.advisory_lake.store`` when present, else
* ``<spark.sql.warehouse.dir>/advisory_lake``.

Iterative jobs cut their lineage by writing each step as a Parquet table in
the cluster's ``spark.checkpoint.dir``; when the session has none, under the
job's own folder on the storage root instead.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "spark.advisory_lake.store"


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/advisory_lake"
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share a folder."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame, scratch: str) -> DataFrame:
    """``df`` computed once, written as a Parquet table and read back, with
    its lineage cut.

    The table goes to the cluster's checkpoint folder when the session names
    one, else under ``scratch`` (a folder owned by the calling job).  Unlike
    an eager ``checkpoint()``, which runs the plan once to count and again to
    save, the write computes the rows once.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark) or scratch
    path = f"{base.rstrip('/')}/advisory-lake-step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


class Steps:
    """Tables an iterative job writes to cut its lineage, by name.

    Saving under a name again removes the table saved before under that name,
    so a long iteration holds one copy of its state.  Only folders made by the
    same object are removed, and only after the newer table is complete.
    """

    def __init__(self, spark: SparkSession, scratch: str):
        self._spark = spark
        self._base = (checkpoint_dir(spark) or scratch).rstrip("/")
        self._paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._base}/advisory-lake-step-{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.drop(name)
        self._paths[name] = path
        return self._spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self._spark._jvm, self._spark._jsc.hadoopConfiguration()
        for name in names:
            if old := self._paths.pop(name, None):
                path = jvm.org.apache.hadoop.fs.Path(old)
                path.getFileSystem(conf).delete(path, True)
