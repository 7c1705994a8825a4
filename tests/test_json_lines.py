"""Tests for JSON Lines parsing and per-line validation. The invalid lines are synthetic."""

import pytest

from starmart.operators.frames import create_literal_df
from starmart.quality.deliveries import infer_observed_schema
from starmart.sources.json_lines import (
    BLANK,
    NOT_OBJECT,
    WRONG_TYPE,
    accepted,
    parse_lines,
    rejected,
)
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("compiled_stages")

FIELDS = {"userId": "string", "status": "int", "ts": "bigint", "length": "double"}

VALID_LINES = {
    '{"userId": "8", "status": 200, "ts": -5, "length": 1.5}': ("8", 200, -5, 1.5),
    ' {"length": 2, "userId": ""}\r': ("", None, None, 2.0),
    "{}": (None, None, None, None),
    '{"userid": "8", "STATUS": "x", "extra": {"ts": "x"}}': (None, None, None, None),
    '{"status": null, "length": 1e3, "ts": 9223372036854775807}': (
        None,
        None,
        2**63 - 1,
        1000.0,
    ),
    r'{"userId": "\"a\/bé🎵 "}': ('"a/bé\U0001f3b5 ', None, None, None),
    '{"userId": 8}': ("8", None, None, None),
    '{"userId": 1.50}': ("1.50", None, None, None),
    '{"ts": 1, "userId": 1e2}': ("1e2", None, 1, None),
    '{"userId":-0}': ("-0", None, None, None),
    '{"userId": 1E999}': ("1E999", None, None, None),
    '{"userId": 0.12345678901234567890123}': (
        "0.12345678901234567890123",
        None,
        None,
        None,
    ),
    '{"userId": {"a": [1.50, "2.50"]}}': ('{"a":[1.50,"2.50"]}', None, None, None),
    '{"userId": "1.50 \\" 2"}': ('1.50 " 2', None, None, None),
    '{"userId": true}': ("true", None, None, None),
    '{"userId": [1,"a"]}': ('[1,"a"]', None, None, None),
    '{"status": 1, "status": 2, "userId": "a", "userId": null}': (None, 2, None, None),
    '{"status": "bad", "userId": "a", "length": 0.1, "status": 2}': ("a", 2, None, 0.1),
}

TYPE_MISMATCH_LINES = {
    '{"status": "200"}': "status",
    '{"status": ""}': "status",
    '{"status": 200.0}': "status",
    '{"status": 2e2}': "status",
    '{"status": 2147483648}': "status",
    '{"status": true}': "status",
    '{"status": 1, "status": "bad"}': "status",
    '{"ts": 9223372036854775808}': "ts",
    '{"ts": [1]}': "ts",
    '{"length": "NaN"}': "length",
    '{"length": "1.5"}': "length",
    '{"ts": "x", "status": {}, "length": []}': "length",
}

MALFORMED_LINES = [
    '{"status": 200',
    '{"status": "x"',
    '{"status": 200} trailing',
    '{"status": 200}{"status": 200}',
    '{"status": 200},{"status": 200}',
    '{"status": 200}]}',
    '{"status": 200},null]}',
    '{"status": 200},"ts": 1',
    '{"status": 200},{}],"more": [1',
    '{"status": 200},null],"more": [1',
    '{"ts":1},null],"_ended":true} junk',
    '],"_items":[{"ts":2}',
    '[{"status": 200}]',
    "{'status': 200}",
    '{"length": NaN}',
    '{"status": 0200}',
    '{"status": 200,}',
    "plain text",
    '"text"',
    "null",
    "12",
    " ",
]

BLANK_LINES = [None, "", " \t\r\n"]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [*VALID_LINES, *TYPE_MISMATCH_LINES, *MALFORMED_LINES, *BLANK_LINES]
    return parse_lines(
        create_literal_df(
            spark,
            [(line, line) for line in lines],
            {"text": "string", "line": "string"},
        ),
        FIELDS,
    )


def test_parses_valid_lines(parsed):
    assert accepted(parsed).columns == ["text", "userid", "status", "ts", "length"]
    assert_rows_equal(
        accepted(parsed), [(line, *values) for line, values in VALID_LINES.items()]
    )


def test_rejected_lines_include_reason(parsed):
    expected = [
        (line, WRONG_TYPE, field) for line, field in TYPE_MISMATCH_LINES.items()
    ]
    expected += [(line, NOT_OBJECT, None) for line in MALFORMED_LINES]
    assert_rows_equal(rejected(parsed).select("line", "reason", "field"), expected)


def test_classifies_blank_lines_separately(parsed):
    assert_rows_equal(
        parsed.filter(parsed.reason == BLANK).select("text"),
        [(line,) for line in BLANK_LINES],
    )


def test_infers_observed_schema(spark):
    lines = [
        r'{"whole": -1, "real": 1, "quoted": "12", "mixed": 1, "never": null, "a\"b": "\\", "ts": "x", "ts": 1}',
        '{"whole": 123456789012345678901, "real": 1e2, "mixed": [], "flag": true, "nested": {"x": "y"}, "list": [1]}',
        '{"cut": 1',
    ]
    lines_df = create_literal_df(
        spark,
        [("a.json", line) for line in lines],
        {"path": "string", "line": "string"},
    )
    assert_rows_equal(
        infer_observed_schema(lines_df, FIELDS),
        [
            ("whole", "bigint", 2, 0, False),
            ("real", "double", 2, 0, False),
            ("quoted", "string", 1, 0, False),
            ("mixed", "string", 2, 0, False),
            ("never", "string", 1, 1, False),
            ('a"b', "string", 1, 0, False),
            ("ts", "bigint", 1, 0, True),
            ("flag", "boolean", 1, 0, False),
            ("nested", "object", 1, 0, False),
            ("list", "array", 1, 0, False),
        ],
    )


def test_rejects_fields_with_colliding_column_names(spark):
    with pytest.raises(ValueError, match="reason, userid"):
        parse_lines(
            spark.sql("SELECT '{}' AS line"),
            {**FIELDS, "USERID": "string", "reason": "string"},
        )
