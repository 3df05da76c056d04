"""Spark jobs for security-advisory feeds in the open vulnerability JSON format.

The package reads landed advisory documents (loose files or zipped feed
snapshots), gives every document an auditable verdict for its batch date,
flattens valid advisories into the date-partitioned ``vulnerabilities`` and
``fixed_versions`` tables, and answers look-ups and profiling questions over
them.  Every operator is a plain function from DataFrame to DataFrame so that
Catalyst sees one declarative plan per job.

Layout:

* ``sources``    readers for the landed tables, file trees, archives and stored tables
* ``functions``  column expressions (strict JSON, dates, CVSS, text)
* ``operators``  DataFrame-to-DataFrame transforms (verdicts, flattening, profiles, look-ups)
* ``sinks``      writers with replace-a-day semantics, layout and compaction
* ``plans``      daily ingestion and table build, backfills, and one job per query
* ``streaming``  restartable Structured Streaming versions of the daily jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
