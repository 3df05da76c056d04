"""Strict JSON checks and verdict order on documents written for the test."""

import pytest
from conftest import docs_frame
from pyspark.sql import functions as F

from advisory_lake.operators import validate

# All documents below are made up for the test, many of them deliberately
# malformed.
DAY = "2025-02-28"
GOOD = '{"id":"ADV-1","aliases":[],"affected":[],"modified":"2025-02-28T10:00:00Z"}'

BODIES = {
    "valid": GOOD,
    "pretty": '{\n  "id": "ADV-1",\n  "aliases": [],\n  "affected": [],\n  "modified": "2025-02-28T10:00:00Z"\n}\n',
    "empty": "",
    "blank": "   \n",
    "truncated": GOOD[:20],
    "trailing_text": GOOD + " x",
    "trailing_bracket": GOOD + "]",
    "trailing_brace": GOOD + "}",
    "two_values": GOOD + GOOD,
    "comma_value": GOOD + ",0]",
    "single_quotes": GOOD.replace('"', "'"),
    "bom": "\ufeff" + GOOD,
    "nan": GOOD[:-1] + ',"x":NaN}',
    "infinity": GOOD[:-1] + ',"x":-Infinity}',
    "duplicate_key": GOOD[:-1] + ',"id":"ADV-2"}',
    "nested_duplicate": GOOD[:-1] + ',"x":{"a":1,"a":2}}',
    "trailing_comma": GOOD[:-1] + ",}",
    "leading_zero": GOOD[:-1] + ',"x":01}',
    "control_char": GOOD[:-1] + ',"x":"a\x01b"}',
    "comment": GOOD + " // note",
    "nbsp_after": GOOD + "\u00a0",
    "array": "[" + GOOD + "]",
    "string": '"text"',
    "number": "12",
    "null": "null",
    "modified_null": '{"id":"A","aliases":[],"affected":[],"modified":null}',
    "modified_number": '{"id":"A","aliases":[],"affected":[],"modified":20250228}',
    "modified_absent": '{"id":"A","aliases":[],"affected":[]}',
    "modified_other_day": '{"id":"A","aliases":[],"affected":[],"modified":"2025-02-27T23:59:59Z"}',
    "modified_offset": '{"id":"A","aliases":[],"affected":[],"modified":"2025-02-28T23:00:00-05:00"}',
    "modified_bare_date": '{"id":"A","aliases":[],"affected":[],"modified":"2025-02-28"}',
    "aliases_absent": '{"id":"A","affected":[],"modified":"2025-02-28T00:00:00Z"}',
    "aliases_null": '{"id":"A","aliases":null,"affected":[],"modified":"2025-02-28T00:00:00Z"}',
    "aliases_string": '{"id":"A","aliases":"CVE-1","affected":[],"modified":"2025-02-28T00:00:00Z"}',
    "all_missing": '{"modified":"2025-02-28"}',
    "nested_keys_only": '{"x":{"id":1,"aliases":1,"affected":1},"modified":"2025-02-28"}',
    "unicode_escape": GOOD[:-1] + ',"x":"\\ud83d\\ude00 \\u00e9"}',
    "whitespace_around": " \t\r\n" + GOOD + " \t\r\n",
}

EXPECTED = {
    "valid": ("valid", []),
    "pretty": ("valid", []),
    "empty": ("corrupt", None),
    "blank": ("corrupt", None),
    "truncated": ("corrupt", None),
    "trailing_text": ("corrupt", None),
    "trailing_bracket": ("corrupt", None),
    "trailing_brace": ("corrupt", None),
    "two_values": ("corrupt", None),
    "comma_value": ("corrupt", None),
    "single_quotes": ("corrupt", None),
    "bom": ("corrupt", None),
    "nan": ("corrupt", None),
    "infinity": ("corrupt", None),
    "duplicate_key": ("corrupt", None),
    "nested_duplicate": ("corrupt", None),
    "trailing_comma": ("corrupt", None),
    "leading_zero": ("corrupt", None),
    "control_char": ("corrupt", None),
    "comment": ("corrupt", None),
    "nbsp_after": ("corrupt", None),
    "array": ("error", None),
    "string": ("error", None),
    "number": ("error", None),
    "null": ("error", None),
    "modified_null": ("error", None),
    "modified_number": ("error", None),
    "modified_absent": ("other_day", None),
    "modified_other_day": ("other_day", None),
    "modified_offset": ("valid", []),
    "modified_bare_date": ("valid", []),
    "aliases_absent": ("missing_fields", ["aliases"]),
    "aliases_null": ("valid", []),
    "aliases_string": ("valid", []),
    "all_missing": ("missing_fields", ["id", "aliases", "affected"]),
    "nested_keys_only": ("missing_fields", ["id", "aliases", "affected"]),
    "unicode_escape": ("valid", []),
    "whitespace_around": ("valid", []),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    df = docs_frame(spark, [("Go", DAY, name + ".json", body) for name, body in BODIES.items()])
    return {r.file_name[:-5]: (r.status, r.missing_fields) for r in validate.validation_report(df).collect()}


@pytest.mark.parametrize("name", sorted(BODIES))
def test_verdict(verdicts, name):
    assert verdicts[name] == EXPECTED[name]


def test_verdicts_agree_with_python_parser(spark):
    from brute_force import judge
    from datetime import date

    for name, body in BODIES.items():
        assert judge(body, date.fromisoformat(DAY)) == EXPECTED[name], name


def test_reject_corrupt_accepts_non_objects(spark):
    df = docs_frame(spark, [("Go", DAY, f"{n}.json", BODIES[n]) for n in ("array", "string", "null", "nan", "valid")])
    parses = {r.file_name: r.parses for r in validate.reject_corrupt(df).collect()}
    assert parses == {"array.json": True, "string.json": True, "null.json": True, "nan.json": False, "valid.json": True}


def test_require_fields_only_for_objects(spark):
    df = docs_frame(spark, [("Go", DAY, f"{n}.json", BODIES[n]) for n in ("array", "all_missing", "modified_number", "empty")])
    got = {r.file_name: r.missing_fields for r in validate.require_fields(df).collect()}
    assert got == {"all_missing.json": ["id", "aliases", "affected"], "modified_number.json": []}


def test_modified_on_day_is_textual(spark):
    names = ("modified_offset", "modified_bare_date", "modified_other_day", "modified_number", "valid")
    df = docs_frame(spark, [("Go", DAY, f"{n}.json", BODIES[n]) for n in names])
    kept = {r.file_name: r.modified for r in validate.modified_on_day(df).collect()}
    assert kept == {
        "modified_offset.json": "2025-02-28T23:00:00-05:00",
        "modified_bare_date.json": "2025-02-28",
        "valid.json": "2025-02-28T10:00:00Z",
    }


def test_parse_happens_once_in_valid_selection(spark):
    df = docs_frame(spark, [("Go", DAY, "a.json", GOOD)])
    plan = validate.valid_documents(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan.split("Generate")[-1] or plan.count("parseJson") <= 3
    assert validate.valid_documents(df).count() == 1


def test_status_counts_sum_to_documents(spark):
    df = docs_frame(spark, [("Go", DAY, name + ".json", body) for name, body in BODIES.items()])
    counts = validate.status_counts(validate.judge(df))
    assert counts.agg(F.sum("documents")).first()[0] == len(BODIES)
