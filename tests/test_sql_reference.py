"""Jobs that plain SQL can state, compared with that SQL run by DuckDB."""

import duckdb
import pytest
from conftest import MEDIUM, ODD, SMALL, bag

from advisory_lake.plans import jobs
from advisory_lake.sources import archives

CASES = {
    "archive_scan": archives.ENABLED_ARCHIVES_SQL,
    "missing_sources": archives.MISSING_FEEDS_SQL,
}


def _duckdb(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("feed_archives", "feed_sources", "advisory_files", "lookup_terms"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("tables_dir", [SMALL, MEDIUM, ODD], ids=["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, tables_dir, name):
    from collections import Counter
    expected = Counter(tuple(r) for r in _duckdb(tables_dir, CASES[name]))
    got = bag(getattr(jobs, name)(spark, tables_dir))
    assert got == expected
