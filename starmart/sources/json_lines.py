"""Strict parsing of JSON lines against a declared schema.

Spark's JSON reader is lenient: it ignores text after the first value, unwraps arrays, reformats numbers in string
fields, and cannot report which field was invalid. The functions here use the same parser but validate every
line. Typical lines are parsed once; only those that fail or may contain reformatted numbers are reparsed.
"""

import secrets
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline_outer,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    when,
)

from starmart.operators.frames import quoted
from starmart.schemas import to_ddl

BLANK = "blank"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"

# Internal field names and type markers are randomized so input data cannot collide with or spoof them.
_RANDOM_TOKEN = secrets.token_hex(6)
_ITEMS, _END, _UNPARSED, STRING_MARK, NUMBER_MARK = (
    f"{prefix}{_RANDOM_TOKEN}" for prefix in "ieusn"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _UNPARSED,
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}")*+)(-?(?>0|[1-9]\d*)(?>\.\d+)?+(?>[eE][+-]?\d+)?+)(?!\s*:)'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return transform(array(value), func)[0]


def parse_json_object(
    json_col: Column, fields: Mapping[str, str] | None = None
) -> Column:
    """Parse JSON into a struct of `fields`, or a string map by default; null unless it is exactly one valid object.

    To detect trailing content, the input is parsed as the first element of an array, directly followed by a sentinel.
    """
    item_type = (
        "map<string, string>"
        if fields is None
        else f"struct<{to_ddl({**fields, _END: 'string'})}>"
    )
    wrapped = concat(lit(f'{{"{_ITEMS}":['), json_col, lit(f',{{"{_END}":""}}]}}'))

    def unwrap(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        return when(
            parsed[_UNPARSED].isNull() & get(items, 1)[_END].isNotNull(), get(items, 0)
        )

    return _evaluate_once(
        from_json(
            wrapped,
            f"{_ITEMS} array<{item_type}>, {_UNPARSED} string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def add_type_markers(json_col: Column | str) -> Column:
    """Prefix JSON strings and keys with `STRING_MARK`, and convert numbers to strings wrapped in `NUMBER_MARK`.

    This preserves each value's JSON type and each number's original formatting when values are parsed as strings.
    """
    with_string_markers = regexp_replace(
        json_col, f'"({_STRING_CONTENT})"', f'"{STRING_MARK}$1"'
    )
    return regexp_replace(
        with_string_markers, _NEXT_NUMBER, f'$1"{NUMBER_MARK}$2{NUMBER_MARK}"'
    )


def _marked_json_schema(field_names: Iterable[str]) -> dict[str, str]:
    """Build a schema that reads the given fields of `add_type_markers` output as strings."""
    return {f"{STRING_MARK}{name}": "string" for name in field_names}


def strip_type_markers(value: Column) -> Column:
    """Remove type markers from a value, returning the content of a string or the JSON text of any other type."""
    return regexp_replace(
        value, f'"?{NUMBER_MARK}(.+?){NUMBER_MARK}"?|{STRING_MARK}', "$1"
    )


def _is_type_mismatch(value: Column, sql_type: str) -> Column:
    actual_type = schema_of_variant(value)
    is_number = substring_index(actual_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")
    is_valid = (
        is_number
        if sql_type == "double"
        else (actual_type == "BIGINT") & value.try_cast(sql_type).isNotNull()
    )
    return value.isNotNull() & ~is_variant_null(value) & ~is_valid


def _may_have_reformatted_number(value: Column) -> Column:
    """Cheaply check whether the parser may have reformatted a number in a string field. Allows false positives."""
    is_decimal = value.contains(".") & (value > "-") & (value < ":")
    return (
        (value == "0")
        | is_decimal
        | value.endswith('Infinity"')
        | value.startswith("[")
        | value.startswith("{")
    )


def _parse_result_struct(
    record: Column | None = None, reason: str | None = None, field: Column | None = None
) -> Column:
    result_fields = {
        "_record": record,
        "reason": reason,
        "field": field,
        "line": col("line") if reason else None,
    }
    return struct(*(lit(value).alias(name) for name, value in result_fields.items()))


def _diagnose_invalid_line(fields: Mapping[str, str]) -> Column:
    """Reparse and validate a line. One that failed to parse is accepted if a duplicate key overrides the bad value."""
    numeric_fields = {
        name: sql_type
        for name, sql_type in sorted(fields.items())
        if sql_type != "string"
    }
    is_blank = ~coalesce(col("line").rlike(r"[^ \t\r\n]"), lit(False))
    columns = {**fields, _END: "string"}

    def build_record(marked: Column) -> Column:
        values = (
            strip_type_markers(marked[STRING_MARK + name])
            .try_cast(sql_type)
            .alias(name)
            for name, sql_type in columns.items()
        )
        return struct(*values)

    def validate_record(record: Column) -> Column:
        mismatches = [
            when(_is_type_mismatch(record[name], sql_type), name)
            for name, sql_type in numeric_fields.items()
        ]

        def build_result(invalid_field: Column) -> Column:
            return (
                when(is_blank, _parse_result_struct(reason=BLANK))
                .when(record.isNull(), _parse_result_struct(reason=NOT_OBJECT))
                .when(
                    invalid_field.isNotNull(),
                    _parse_result_struct(reason=WRONG_TYPE, field=invalid_field),
                )
                .otherwise(
                    _parse_result_struct(
                        _evaluate_once(
                            from_json(
                                add_type_markers("line"),
                                to_ddl(_marked_json_schema(columns)),
                            ),
                            build_record,
                        )
                    )
                )
            )

        return _evaluate_once(
            coalesce(*mismatches, lit(None).cast("string")), build_result
        )

    return _evaluate_once(
        parse_json_object(col("line"), dict.fromkeys(numeric_fields, "variant")),
        validate_record,
    )


@lru_cache(maxsize=16)
def _line_parse_expression(declared: tuple[tuple[str, str], ...]) -> Column:
    """Build the expression that parses `line`. Cached across loads and batches, as it takes thousands of JVM calls."""
    fields = dict(declared)

    def build_result(record: Column) -> Column:
        string_values = array(
            lit(""),
            *(record[name] for name, sql_type in declared if sql_type == "string"),
        )
        needs_reparse = record.isNull() | exists(
            string_values, _may_have_reformatted_number
        )
        return when(needs_reparse, _diagnose_invalid_line(fields)).otherwise(
            _parse_result_struct(record)
        )

    return _evaluate_once(parse_json_object(col("line"), fields), build_result)


def parse_lines(lines_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse the `line` column, keeping one row per line and all other columns.

    `fields` maps case-sensitive JSON names to `string`, `int`, `bigint` or `double`; each becomes a column of its
    lower-cased name. Absent fields are null, unknown ones are ignored, and of a repeated name the last counts. A
    text field that holds another kind of value takes its compact JSON text, with numbers as they were written.

    `reason` is null if the line fits, else `blank`, `not_object` or `wrong_type`. For the last, `field` names the
    numeric field at fault, the first by code point. `line` is kept only where there is a reason.
    """
    passthrough_columns = [column for column in lines_df.columns if column != "line"]
    output_columns = [
        *passthrough_columns,
        "reason",
        "field",
        "line",
        *map(str.lower, fields),
    ]
    if duplicates := sorted(
        {name for name in output_columns if output_columns.count(name) > 1}
    ):
        raise ValueError(
            f"these fields would not get a column of their own: {', '.join(duplicates)}"
        )

    # The generator blocks predicate pushdown, so each line is validated once however often the result is referenced.
    parsed_df = lines_df.select(
        *passthrough_columns,
        inline_outer(array(_line_parse_expression(tuple(fields.items())))),
    )
    field_exprs = (
        f"_record.{quoted(name)} AS {quoted(name.lower())}" for name in fields
    )
    return parsed_df.selectExpr(
        *map(quoted, passthrough_columns), "reason", "field", "line", *field_exprs
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed schema validation."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "field", "line")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, excluding blank lines."""
    return parsed_df.filter(col("reason") != BLANK)
