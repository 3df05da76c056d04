"""Near-duplicate advisory texts by MinHash and banded locality-sensitive hashing.

1. Each valid document's ``details`` becomes a set of hashed 5-word shingles.
2. Identical shingle sets are collapsed to one *text* (keyed by a hash of the
   sorted set), so repeated copies of an advisory cost nothing further.
3. Every text gets ``bands * rows`` MinHash values (a vectorised numpy UDF);
   texts sharing all values of one band become candidate pairs through an
   equi-join on the band.
4. Candidates are verified with the exact Jaccard index of their shingle
   sets, then mapped back to advisory ids; an id pair keeps the highest
   index over its texts.

With 16 bands of 6 rows a pair at Jaccard 0.9 is a candidate with
probability 1 - 6e-6, while only about 22% of pairs at Jaccard 0.5 (and 1% at
0.3) are, which keeps the candidate pairs of feeds with shared boilerplate
down; verification is exact, so no pair below the report threshold is
returned.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisory_lake.functions.text import word_shingles, words
from advisory_lake.plans.storage import materialize, new_job_folder

BANDS = 16
ROWS = 6


def minhash_signatures(k: int):
    """A vectorised UDF giving ``k`` MinHash values per set of 64-bit shingle
    hashes: the minimum over the set of a splitmix64 mix of each hash with
    each of ``k`` fixed seeds, computed by numpy for all seeds at once.

    Everything the UDF needs is defined inside it, so it ships to the Python
    workers by value.
    """

    @F.pandas_udf("array<bigint>")
    def signature(sets: pd.Series) -> pd.Series:
        import numpy

        seeds = numpy.arange(1, k + 1, dtype=numpy.uint64) * numpy.uint64(0x9E3779B97F4A7C15)

        def one(values):
            h = numpy.asarray(values, dtype=numpy.int64).view(numpy.uint64)[:, None] ^ seeds[None, :]
            with numpy.errstate(over="ignore"):
                h = (h ^ (h >> numpy.uint64(30))) * numpy.uint64(0xBF58476D1CE4E5B9)
                h = (h ^ (h >> numpy.uint64(27))) * numpy.uint64(0x94D049BB133111EB)
                h = h ^ (h >> numpy.uint64(31))
            return h.min(axis=0).view(numpy.int64)

        return pd.Series([one(v) for v in sets])

    return signature


def text_signatures(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> tuple[DataFrame, DataFrame]:
    """Distinct (vulnerability_id, text_key) pairs and, per text, its sorted
    shingle-hash set and ``bands * rows`` MinHash values (``signature``).

    Hundreds of minima per text are too wide for generated code, so they are
    computed by a vectorised UDF: numpy mixes each text's hash array with
    all seeds at once, in Arrow batches, on the partitions Spark assigns.
    Documents are parsed once; their distinct texts are stored for both results.
    """
    split = docs.select(F.col("id").alias("vulnerability_id"), words(F.col("details")).alias("words"))
    hashed = split.select(
        "vulnerability_id",
        F.array_sort(F.array_distinct(F.transform(word_shingles(F.col("words")), lambda s: F.xxhash64(s))))
        .alias("shingles"),
    ).filter(F.col("vulnerability_id").isNotNull() & (F.size("shingles") > 0))
    keyed = materialize(hashed.groupBy("vulnerability_id", F.xxhash64("shingles").alias("text_key")).agg(F.any_value("shingles").alias("shingles")),
                        new_job_folder(docs.sparkSession, "text_signatures"))
    pairs = keyed.select("vulnerability_id", "text_key")
    texts = keyed.groupBy("text_key").agg(F.any_value("shingles").alias("shingles"))
    return pairs, texts.withColumn("signature", minhash_signatures(bands * rows)(F.col("shingles")))


def near_duplicate_advisories(docs: DataFrame, threshold: float = 0.8,
                              bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs of distinct ids (id_a < id_b) whose details are near copies:
    id_a, id_b and jaccard, the highest Jaccard index over their texts.

    Signatures are stored first, as they are read several times."""
    pairs, texts = text_signatures(docs, bands, rows)
    texts = materialize(texts, new_job_folder(docs.sparkSession, "near_duplicate_advisories"))
    buckets = F.array(*[F.xxhash64(F.slice(F.col("signature"), b * rows + 1, rows)) for b in range(bands)])
    band_keys = texts.select("text_key", F.posexplode(buckets).alias("band", "bucket"))
    a = band_keys.select(F.col("text_key").alias("ta"), "band", "bucket")
    b = band_keys.select(F.col("text_key").alias("tb"), "band", "bucket")
    candidates = a.join(b, ["band", "bucket"]).filter(F.col("ta") < F.col("tb")).select("ta", "tb").distinct()
    sa = texts.select(F.col("text_key").alias("ta"), F.col("shingles").alias("sa"))
    sb = texts.select(F.col("text_key").alias("tb"), F.col("shingles").alias("sb"))
    jaccard = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    similar = (candidates.join(sa, "ta").join(sb, "tb")
               .select("ta", "tb", jaccard.alias("jaccard"))
               .filter(F.col("jaccard") >= threshold))
    same_text = pairs.select(F.col("text_key").alias("ta"), F.col("text_key").alias("tb"), F.lit(1.0).alias("jaccard")).distinct()
    text_pairs = similar.unionByName(same_text)
    ia = pairs.select(F.col("text_key").alias("ta"), F.col("vulnerability_id").alias("x"))
    ib = pairs.select(F.col("text_key").alias("tb"), F.col("vulnerability_id").alias("y"))
    id_pairs = (text_pairs.join(ia, "ta").join(ib, "tb")
                .filter(F.col("x") != F.col("y"))
                .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"))
    return id_pairs.groupBy("id_a", "id_b").agg(F.max("jaccard").cast("double").alias("jaccard"))
