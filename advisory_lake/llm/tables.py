"""Reading the corpus tables, and cutting lineage between heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from advisory_lake.plans.storage import materialize, new_job_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the cluster's checkpoint folder
    (from the job store where the session names no checkpoint folder), so that
    a lost executor costs a task and not the steps before."""
    return materialize(df, new_job_folder(df.sparkSession, "corpus"))
