import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

DATA = Path(os.environ["TEST_DATA_DIR"])
SMALL = str(DATA / "sf0.001")
MEDIUM = str(DATA / "sf0.01")
ODD = str(DATA / "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("advisory-lake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(base / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base / "warehouse"))
        .config("spark.advisory_lake.store", str(base / "store"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def bag(df, cols=None):
    """Rows of a DataFrame as a multiset of tuples (arrays as tuples)."""
    from collections import Counter

    cols = cols or df.columns

    def norm(v):
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def docs_frame(spark, rows):
    """A landed-files frame from (source, batch_date, file_name, body) tuples."""
    from datetime import date

    data = [(s, date.fromisoformat(d) if isinstance(d, str) else d, f, b, None) for s, d, f, b in rows]
    return spark.createDataFrame(data, "source string, batch_date date, file_name string, body string, arrived_at timestamp")
