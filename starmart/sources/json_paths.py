"""Extract columns from JSON lines using JSONPath expressions such as `$['device'].tags[0]`."""

import json
import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline,
    lit,
    map_filter,
    map_values,
    regexp_extract,
    struct,
    try_element_at,
    when,
)

from starmart.functions.times import instant
from starmart.operators.frames import quoted
from starmart.sources import storage
from starmart.sources.json_lines import (
    NUMBER_MARK,
    STRING_MARK,
    parse_json_object,
    add_type_markers,
    strip_type_markers,
)

_PATH_SEGMENT = re.compile(r"""\.(\w+)|\['([^']+)'\]|\["([^"]+)"\]|\[(\d+)\]""")

# Maps each column type to the numeric type its JSON value is parsed as. Timestamps are epoch milliseconds.
_NUMBER_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "timestamp_ntz": "bigint",
}


def read_json_paths(
    spark: SparkSession, path: str, columns: Collection[str]
) -> dict[str, str]:
    """Read a file of the form `{"jsonpaths": ["$['artist']", ...]}` and map columns to its expressions by position."""
    expressions = json.loads(storage.read_text(spark, path))["jsonpaths"]
    if len(expressions) != len(columns):
        raise ValueError(
            f"{path} has {len(expressions)} paths for {len(columns)} columns"
        )
    return dict(zip(columns, expressions, strict=True))


def _get_member(members: Column, name: str) -> Column:
    """Return the last value for a key in a parsed object, which may contain duplicate keys."""
    return try_element_at(
        map_values(map_filter(members, lambda key, _: key == STRING_MARK + name)),
        lit(-1),
    )


def _extract_path_value(members: Column, expression: str) -> Column:
    """Extract the type-marked value at a JSONPath. A type mismatch along the path yields null."""
    if not re.fullmatch(rf"\$(?:{_PATH_SEGMENT.pattern})+", expression):
        raise ValueError(f"{expression!r} is not a path of names and indexes")
    value = lit(None).cast("string")
    for *key_groups, index in _PATH_SEGMENT.findall(expression):
        items = from_json(value, "array<string>")
        value = (
            get(items, int(index))
            if index
            else _get_member(members, "".join(key_groups))
        )
        members = from_json(value, "map<string, string>")
    return value


def _parse_number(value: Column, sql_type: str) -> Column:
    """Parse a type-marked number; null if non-numeric, out of range, or not an integer literal for an integer type."""
    number_pattern = r".+" if sql_type == "double" else r"-?\d+"
    return regexp_extract(
        value, rf"\A{NUMBER_MARK}({number_pattern}){NUMBER_MARK}\z", 1
    ).try_cast(sql_type)


def map_lines(
    lines_df: DataFrame, columns: Mapping[str, str], paths: Mapping[str, str]
) -> DataFrame:
    """Replace `line` with the columns in `paths`, keeping only lines that are one JSON object with matching types.

    Keys are case-sensitive, and duplicate keys use the last value. A path yields null if it is missing or traverses
    a value of the wrong type. Numeric and timestamp columns accept only JSON numbers that fit their type, and string
    columns store non-string values as JSON text. Fields not referenced by any path are ignored.
    """
    if unsupported := [
        name for name in paths if columns[name] not in (*_NUMBER_TYPES, "string")
    ]:
        raise ValueError(
            f"JSON paths cannot fill columns of the types of: {', '.join(unsupported)}"
        )
    passthrough_columns = [
        quoted(column) for column in lines_df.columns if column != "line"
    ]
    parsed_df = lines_df.withColumn(
        "_object", parse_json_object(add_type_markers("line"))
    )
    extracted = struct(
        *(
            _extract_path_value(col("_object"), expression).alias(name)
            for name, expression in paths.items()
        )
    )
    # The generator blocks predicate pushdown, so each line is parsed once.
    df = parsed_df.select(
        *passthrough_columns, inline(when(col("_object").isNotNull(), array(extracted)))
    )
    typed_columns = {}
    for name in paths:
        value = col(quoted(name))
        if columns[name] == "string":
            typed_columns[name] = strip_type_markers(value)
            continue
        number = _parse_number(value, _NUMBER_TYPES[columns[name]])
        df = df.filter(value.isNull() | number.isNotNull())
        typed_columns[name] = (
            instant(number) if columns[name] == "timestamp_ntz" else number
        )
    return df.withColumns(typed_columns)
