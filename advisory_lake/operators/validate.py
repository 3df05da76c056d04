"""Verdicts for landed documents.

Every document gets exactly one status, tested in this order:

1. ``corrupt``         the body is not exactly one strict JSON value;
2. ``error``           the value is not an object, or ``modified`` holds a
                       non-string (``null`` included);
3. ``other_day``       ``modified`` is absent, or its text before the first
                       ``T`` is not the batch date (a textual test: offsets are
                       ignored and a bare date matches);
4. ``missing_fields``  a required key is absent (``null`` and ``[]`` count as
                       present);
5. ``valid``           otherwise.

The JSON is parsed once per document into a VARIANT (``_doc``), and every
later test reads that value.  No document is dropped: bad ones carry their
verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisory_lake.functions.dates import iso_text
from advisory_lake.functions.json import (
    as_string,
    is_object_text,
    json_type,
    member,
    strict_json_value,
)
from advisory_lake.schema import REQUIRED_KEYS

DOC = "_doc"


def with_json(docs: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``_doc``: the body's single strict JSON value, or NULL."""
    return docs.withColumn(DOC, strict_json_value(F.col(body)))


def parses(doc: Column | None = None) -> Column:
    """True when the body is exactly one strict JSON value."""
    return (F.col(DOC) if doc is None else doc).isNotNull()


def missing_keys(doc: Column, required: Sequence[str] = REQUIRED_KEYS) -> Column:
    """Required keys absent from the top level of ``doc``, in the order given."""
    absent = [F.when(member(doc, k).isNull(), F.lit(k)) for k in required]
    return F.filter(F.array(*absent), lambda k: k.isNotNull())


def modified_text(doc: Column) -> Column:
    """Text of ``modified`` when it holds a JSON string."""
    return as_string(member(doc, "modified"))


def status_expr(doc: Column, body: Column, batch_date: Column,
                required: Sequence[str] = REQUIRED_KEYS,
                readable: Column | None = None) -> Column:
    """The status of one document.  ``readable`` (optional) is false for bytes
    that are not UTF-8, which are judged ``error`` before anything else."""
    modified = member(doc, "modified")
    modified_is_text = json_type(modified) == "STRING"
    day_text = F.substring_index(F.variant_get(modified, "$", "string"), "T", 1)
    status = F.when(doc.isNull(), F.lit("corrupt"))
    if readable is not None:
        status = F.when(~readable, F.lit("error")).when(doc.isNull(), F.lit("corrupt"))
    return (
        status
        .when(~is_object_text(body) | (modified.isNotNull() & ~modified_is_text), F.lit("error"))
        .when(modified.isNull() | (day_text != iso_text(batch_date)), F.lit("other_day"))
        .when(F.size(missing_keys(doc, required)) > 0, F.lit("missing_fields"))
        .otherwise(F.lit("valid"))
    )


def judge(docs: DataFrame, required: Sequence[str] = REQUIRED_KEYS,
          readable: str | None = None) -> DataFrame:
    """Adds ``_doc``, ``status`` and ``missing_fields`` to documents with
    ``body`` and ``batch_date``.

    ``missing_fields`` lists the absent required keys for ``missing_fields``,
    is empty for ``valid`` and NULL for the other statuses.
    """
    parsed = with_json(docs)
    doc = F.col(DOC)
    readable_col = F.col(readable) if readable else None
    status = status_expr(doc, F.col("body"), F.col("batch_date"), required, readable_col)
    judged = parsed.withColumn("status", status)
    return judged.withColumn(
        "missing_fields",
        F.when(F.col("status") == "missing_fields", missing_keys(doc, required))
        .when(F.col("status") == "valid", F.array().cast("array<string>")),
    )


def keep_status(judged: DataFrame, status: str = "valid") -> DataFrame:
    """Rows of ``judged`` with the given status, without its verdict columns.

    The selection is written as a generator rather than a filter: Catalyst
    pushes a filter below the projection that parses the body and would then
    parse every document once more inside the filter condition, while a
    generator keeps the parse in one place.
    """
    keep = [c for c in judged.columns if c not in (DOC, "status", "missing_fields")]
    chosen = F.when(F.col("status") == status, F.array(F.col(DOC)))
    return judged.select(*keep, F.explode(chosen).alias(DOC))


def valid_documents(docs: DataFrame, required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Documents with status ``valid``; ``_doc`` holds the parsed value."""
    return keep_status(judge(docs, required), "valid")


def reject_corrupt(docs: DataFrame) -> DataFrame:
    """source, batch_date, file_name and ``parses``: whether the body is one
    strict JSON value.  Top-level arrays and scalars parse (they are judged
    ``error`` later)."""
    return with_json(docs).select("source", "batch_date", "file_name", parses().alias("parses"))


def require_fields(docs: DataFrame, required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """For documents that are one strict JSON object: the required keys they
    lack, in the order listed (empty when none)."""
    parsed = with_json(docs)
    obj = parsed.filter(parses() & is_object_text(F.col("body")))
    return obj.select("source", "batch_date", "file_name",
                      missing_keys(F.col(DOC), required).alias("missing_fields"))


def modified_on_day(docs: DataFrame) -> DataFrame:
    """Documents whose ``modified`` string, up to the first ``T``, is their
    batch date; returns source, batch_date, file_name, modified."""
    parsed = with_json(docs).filter(parses() & is_object_text(F.col("body")))
    with_text = parsed.withColumn("modified", modified_text(F.col(DOC)))
    return with_text.filter(
        F.substring_index(F.col("modified"), "T", 1) == iso_text(F.col("batch_date"))
    ).select("source", "batch_date", "file_name", "modified")


def route_documents(docs: DataFrame) -> DataFrame:
    """One status per document: source, batch_date, file_name, status."""
    return judge(docs).select("source", "batch_date", "file_name", "status")


def validation_report(docs: DataFrame, required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Auditable verdicts: source, batch_date, file_name, status, missing_fields."""
    return judge(docs, required).select("source", "batch_date", "file_name", "status", "missing_fields")


def status_counts(judged: DataFrame) -> DataFrame:
    """Documents per source, batch date and status."""
    return judged.groupBy("source", "batch_date", "status").agg(F.count(F.lit(1)).alias("documents"))
