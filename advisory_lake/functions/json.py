"""Column expressions over JSON documents held as text.

Spark's JSON functions are each lenient in their own way: ``from_json``
accepts single quotes and turns numbers into text, and ``try_parse_json``
ignores text after the first value.  ``strict_json_value`` combines them so
that only a body holding exactly one RFC 8259 value passes, and the typed
getters here return NULL for a value of the wrong JSON type.

Everything is a built-in expression, so the checks run inside whole-stage
codegen on the executors.  Duplicate keys are rejected as long as the session
keeps ``spark.sql.variant.allowDuplicateKeys`` at its default (false).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def key_path(key: str) -> str:
    """Variant path selecting top-level ``key`` of an object."""
    if _IDENT.fullmatch(key):
        return "$." + key
    if '"' in key or "\\" in key:
        raise ValueError(f"unsupported key name: {key!r}")
    return '$["' + key + '"]'


def strict_json_value(body: Column) -> Column:
    """The single JSON value in ``body`` as a VARIANT; NULL unless ``body`` is
    exactly one strict JSON value surrounded by optional white space.

    ``try_parse_json`` rejects single quotes, NaN, a byte-order mark and
    repeated keys, but stops reading after the first value.  Wrapping the body
    as ``[body]`` makes trailing text a syntax error, except for text that
    closes the array early (``{...}]x``); the second wrapping ``[body,0]`` then
    holds one element instead of two, which catches that case.  Empty text
    gives an empty array and so no value.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    first = F.variant_get(wrapped, "$[0]", "variant")
    second = F.variant_get(wrapped, "$[1]", "variant")
    closes_at_end = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.when(first.isNotNull() & second.isNull() & closes_at_end, first)


def is_object_text(body: Column) -> Column:
    """True when the first non-blank character of a valid JSON text opens an object."""
    return body.rlike(r"^[ \t\n\r]*\{")


def member(value: Column, key: str) -> Column:
    """Member ``key`` of a VARIANT object: SQL NULL when absent, a variant
    null when present as JSON ``null``."""
    return F.variant_get(value, key_path(key), "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, DOUBLE, DECIMAL, BOOLEAN,
    VOID (null), ARRAY<...> or OBJECT<...>."""
    return F.schema_of_variant(value)


def as_string(value: Column) -> Column:
    """The text of a VARIANT holding a JSON string; NULL for any other type."""
    return F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))


def string_member(doc: Column, key: str) -> Column:
    """Member ``key`` of ``doc`` when it is a JSON string, else NULL."""
    return as_string(member(doc, key))


def typed_member(doc: Column, key: str, type_ddl: str) -> Column:
    """Member ``key`` read as ``type_ddl``; NULL when absent or not castable.

    Nested members of the wrong type become NULL individually: a text is only
    read from a JSON string, never from a number or a truth value.  Values of
    FREE_FORM objects are the exception and keep their JSON text.
    """
    kind = T.DataType.fromDDL(type_ddl)
    return _only_strings(F.try_variant_get(doc, key_path(key), _with_variants(kind).simpleString()), kind)


#: Objects whose values may have any type.
FREE_FORM = ("database_specific",)


def _with_variants(kind: T.DataType) -> T.DataType:
    """``kind`` with texts as VARIANT, which keeps their JSON type."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_variants(kind.elementType))
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, _with_variants(kind.valueType))
    if isinstance(kind, T.StructType):
        return T.StructType([f if f.name in FREE_FORM else T.StructField(f.name, _with_variants(f.dataType)) for f in kind])
    return kind


def _only_strings(value: Column, kind: T.DataType) -> Column:
    """Back to ``kind``: JSON strings as text, other values in their place NULL."""
    if isinstance(kind, T.StringType):
        return as_string(value)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _only_strings(x, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, x: _only_strings(x, kind.valueType))
    if isinstance(kind, T.StructType):
        fields = [(value[f.name] if f.name in FREE_FORM else _only_strings(value[f.name], f.dataType)).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def object_keys(value: Column) -> Column:
    """Keys of a VARIANT object (NULL for other types)."""
    return F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
