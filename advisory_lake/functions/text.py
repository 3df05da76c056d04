"""Text expressions: URL hosts and word shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to the first ``/``, ``:``,
    ``?`` or ``#``; NULL when there is no ``://`` or the host is empty."""
    after = F.substring(url, F.instr(url, "://") + 3, F.lit(1 << 30))
    host = F.lower(F.regexp_extract(after, r"^([^/:?#]*)", 1))
    return F.when((F.instr(url, "://") > 0) & (F.length(host) > 0), host)


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` split on (Unicode) white space."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: F.length(w) > 0)


def word_shingles(words_col: Column, size: int = 5) -> Column:
    """Distinct runs of ``size`` consecutive words; a shorter list is one shingle.

    ``words_col`` should be a column reference (see ``words``): the runs are
    built by zipping the list with copies of itself shifted by 1..size-1, which
    is linear in the number of words.
    """
    n = F.size(words_col)
    shifted = [F.slice(words_col, k + 1, F.greatest(n, F.lit(1))).alias(f"w{k}") for k in range(size)]
    runs = F.filter(F.arrays_zip(*shifted), lambda z: z[f"w{size - 1}"].isNotNull())
    joined = F.transform(runs, lambda z: F.concat_ws(" ", *[z[f"w{k}"] for k in range(size)]))
    return (F.when(n >= size, F.array_distinct(joined))
            .when(n > 0, F.array(F.array_join(words_col, " "))))
