"""CVSS v3 base score of a vector text, as a Spark column expression.

The arithmetic follows the CVSS v3.1 specification (section 7 and the
``Roundup`` function of appendix A).  Being built from column expressions
only, ``base_score`` also works inside higher-order functions such as
``transform`` over an advisory's severity list.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIXES = ("CVSS:3.0/", "CVSS:3.1/")

# Metric weights from the CVSS v3.1 specification, section 7.4.
ATTACK_VECTOR = {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}
ATTACK_COMPLEXITY = {"L": 0.77, "H": 0.44}
PRIVILEGES_REQUIRED_UNCHANGED = {"N": 0.85, "L": 0.62, "H": 0.27}
PRIVILEGES_REQUIRED_CHANGED = {"N": 0.85, "L": 0.68, "H": 0.5}
USER_INTERACTION = {"N": 0.85, "R": 0.62}
SCOPE = ("U", "C")
IMPACT = {"H": 0.56, "L": 0.22, "N": 0.0}

# Base metrics in vector order with their legal values.
BASE_METRICS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("AV", tuple(ATTACK_VECTOR)),
    ("AC", tuple(ATTACK_COMPLEXITY)),
    ("PR", tuple(PRIVILEGES_REQUIRED_UNCHANGED)),
    ("UI", tuple(USER_INTERACTION)),
    ("S", SCOPE),
    ("C", tuple(IMPACT)),
    ("I", tuple(IMPACT)),
    ("A", tuple(IMPACT)),
)

# Qualitative bands of the specification, section 5: upper bounds inclusive.
RATINGS = (("None", 0.0), ("Low", 3.9), ("Medium", 6.9), ("High", 8.9), ("Critical", 10.0))


def roundup(x: float) -> float:
    """Specification appendix A: smallest one-decimal number >= x, computed on
    integers to avoid floating-point artefacts."""
    scaled = int(math.floor(x * 100000 + 0.5))
    if scaled % 10000 == 0:
        return scaled / 100000.0
    return (scaled // 10000 + 1) / 10.0


def score_of(av: str, ac: str, pr: str, ui: str, s: str, c: str, i: str, a: str) -> float:
    """Base score of one combination of base metric values (section 7.1)."""
    changed = s == "C"
    pr_w = (PRIVILEGES_REQUIRED_CHANGED if changed else PRIVILEGES_REQUIRED_UNCHANGED)[pr]
    iss = 1 - (1 - IMPACT[c]) * (1 - IMPACT[i]) * (1 - IMPACT[a])
    impact = 7.52 * (iss - 0.029) - 3.25 * (iss - 0.02) ** 15 if changed else 6.42 * iss
    exploitability = 8.22 * ATTACK_VECTOR[av] * ATTACK_COMPLEXITY[ac] * pr_w * USER_INTERACTION[ui]
    if impact <= 0:
        return 0.0
    if changed:
        return roundup(min(1.08 * (impact + exploitability), 10))
    return roundup(min(impact + exploitability, 10))


def score_table() -> list[float]:
    """Scores of all 2,592 combinations, indexed in mixed radix over
    BASE_METRICS (the first metric most significant)."""
    return [score_of(*combo) for combo in itertools.product(*[values for _, values in BASE_METRICS])]


# The score table as one SQL array literal: a single expression to build,
# instead of thousands of separate literal columns.
_TABLE_SQL = "array(" + ", ".join(f"{x!r}D" for x in score_table()) + ")"


def base_score(vector: Column) -> Column:
    """Base score of a well-formed CVSS v3.0/v3.1 vector, NULL otherwise.

    Well formed: the version prefix, then each base metric exactly once with
    a legal value, in any order; other metrics are ignored.  The metric values
    are turned into a position in the precomputed score table, which keeps the
    expression small enough to evaluate inside array lambdas as well.
    """
    parts = F.concat(F.lit("/"), F.substring(vector, len(PREFIXES[0]) + 1, 1 << 20))
    ok = F.substring(vector, 1, len(PREFIXES[0])).isin(*PREFIXES)
    index: Column = F.lit(0)
    for metric, legal in BASE_METRICS:
        pattern = "/" + metric + ":([^/]*)"
        value = F.regexp_extract(parts, pattern, 1)
        ok = ok & (F.regexp_count(parts, F.lit(pattern)) == 1)
        ordinal = None
        for n, v in enumerate(legal):
            ordinal = F.when(value == v, F.lit(n)) if ordinal is None else ordinal.when(value == v, F.lit(n))
        index = index * len(legal) + ordinal
    table = F.expr(_TABLE_SQL)
    return F.when(F.coalesce(ok, F.lit(False)), F.try_element_at(table, index + 1))


def rating(score: Column) -> Column:
    """Qualitative rating of a base score; NULL for a NULL score."""
    expr = None
    for name, upper in RATINGS:
        cond = score <= F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(score.isNotNull(), expr)
