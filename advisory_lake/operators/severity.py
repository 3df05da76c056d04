"""Severity: CVSS v3 scores from vectors, ratings per document, and a text
model that rates advisories carrying no vector."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisory_lake.functions.cvss import base_score, rating

CVSS_V3 = "CVSS_V3"
UNSCORED = "Unscored"
RATING_NAMES = ("None", "Low", "Medium", "High", "Critical")


def cvss_base_scores(vectors: DataFrame) -> DataFrame:
    """Numeric base score and rating of each ``CVSS_V3`` severity entry."""
    v3 = vectors.filter(F.col("severity_type") == CVSS_V3)
    scored = v3.withColumn("base_score", base_score(F.col("score")))
    return scored.select("vulnerability_id", "batch_date", F.col("score").alias("vector"),
                         "base_score", rating(F.col("base_score")).alias("rating"))


def highest_score(severity) -> F.Column:
    """Highest base score among an advisory's ``CVSS_V3`` entries, computed
    on the document's own severity list (no explode and regroup)."""
    v3 = F.filter(severity, lambda s: s["type"] == F.lit(CVSS_V3))
    return F.array_max(F.transform(v3, lambda s: base_score(s["score"])))


def document_rating(advisories: DataFrame) -> DataFrame:
    """Adds ``rating``: the rating of the document's highest CVSS v3 score,
    or ``Unscored``."""
    top = highest_score(F.col("severity"))
    return advisories.withColumn("rating", F.coalesce(rating(top), F.lit(UNSCORED)))


def severity_ratings(advisories: DataFrame) -> DataFrame:
    """Valid documents per source and highest rating."""
    return document_rating(advisories).groupBy("source", "rating").agg(F.count(F.lit(1)).alias("documents"))


def held_out(vulnerability_id) -> F.Column:
    """Deterministic evaluation split: CRC-32 of the id's UTF-8 bytes divisible by 5."""
    return F.coalesce(F.crc32(F.encode(vulnerability_id, "UTF-8")) % 5 == 0, F.lit(False))


def severity_from_text(advisories: DataFrame, num_features: int = 1 << 16, max_iter: int = 30,
                       reg_param: float = 0.1) -> DataFrame:
    """Predict each valid document's CVSS v3 rating from its summary and details.

    A Spark ML pipeline (tokenizer, hashed term frequencies, IDF, multinomial
    logistic regression) is trained on labelled documents outside the
    held-out split and applied to every document.  Training and scoring are
    distributed; the fitted model holds only the IDF weights and the
    coefficient matrix, whose size is fixed by ``num_features``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexerModel

    rated = document_rating(advisories).select(
        F.col("id").alias("vulnerability_id"), "source", "batch_date",
        F.concat_ws(" ", F.coalesce("summary", F.lit("")), F.coalesce("details", F.lit(""))).alias("text"),
        F.when(F.col("rating") != UNSCORED, F.col("rating")).alias("label_name"),
        held_out(F.col("id")).alias("held_out"),
    )
    labels = StringIndexerModel.from_labels(list(RATING_NAMES), inputCol="label_name",
                                            outputCol="label", handleInvalid="skip")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0)
    features = Pipeline(stages=[tokens, tf]).fit(rated)
    vectors = features.transform(rated).drop("text", "tokens").persist(StorageLevel.MEMORY_AND_DISK)
    training = labels.transform(vectors.filter(F.col("label_name").isNotNull() & ~F.col("held_out")))
    idf_model = idf.fit(training)
    model = lr.fit(idf_model.transform(training))
    scored = model.transform(idf_model.transform(vectors))
    names = F.array(*[F.lit(n) for n in RATING_NAMES])
    return scored.select(
        "vulnerability_id", "source", "batch_date", "held_out",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_rating"),
    )
