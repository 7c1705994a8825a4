"""Validated loads that commit only if every incoming row satisfies the target table's constraints."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from starmart.operators.frames import all_not_null
from starmart.operators.joins import lookup_join
from starmart.quality.constraints import QualityError
from starmart.schemas import Table, cast_expressions
from starmart.session import run_concurrently
from starmart.sources.database import Database
from starmart.sources.scratch import materialize

NOT_NULL = "not_null"
UNIQUE = "unique"
HAS_PARENT = "has_parent"


@dataclass(frozen=True)
class ValidationResult:
    """Counts of invalid incoming rows by constraint type and by constraint, plus the valid rows (`sound_rows`)."""

    offered: int
    null_rows: int
    key_rows: int
    orphan_rows: int
    broken: dict[str, int]
    sound_rows: DataFrame


class ConstraintViolationError(QualityError):
    """Raised when a load is rejected because rows violate a constraint. The table is left unchanged."""

    def __init__(self, table: Table, result: ValidationResult):
        details = ", ".join(
            f"{constraint} in {count} rows"
            for constraint, count in result.broken.items()
        )
        super().__init__(f"the load of {table.name} is refused: it breaks {details}")
        self.inspection = result


def _find_duplicate_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    keys = (
        incoming_df.select(key, lit(True).alias("is_new"))
        .union(existing_df.select(key, lit(False)))
        .filter(all_not_null(key))
    )
    return (
        keys.groupBy(key)
        .agg((bool_or("is_new") & (F.count("*") > 1)).alias("bad"))
        .filter("bad")
        .select(key)
    )


def _find_orphan_values(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    return (
        df.select(column)
        .filter(all_not_null(column))
        .distinct()
        .join(parent_df.select(column), column, "left_anti")
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def validate_rows(
    database: Database, table: Table, df: DataFrame, append: bool = True
) -> ValidationResult:
    """Validate rows against a table's NOT NULL columns, primary key and any foreign keys whose parent table exists.

    Existing rows are not validated, but their keys count for uniqueness on append. The input is materialized first,
    so the validated rows are exactly those to be loaded. It is joined only to the violating values, usually few.
    """
    existing_df = database.read(table)
    incoming_df = materialize(
        df.selectExpr(*cast_expressions(dict(existing_df.dtypes))), "offered"
    )
    key_checks = {
        (HAS_PARENT, column): _find_orphan_values(
            incoming_df, database.read(parent), column
        )
        for column, parent in table.parents.items()
        if parent in database.table_names()
    }
    if table.key:
        key_checks[UNIQUE, table.key] = _find_duplicate_keys(
            incoming_df, existing_df if append else existing_df.limit(0), table.key
        )
    invalid_keys = run_concurrently(
        database.spark,
        *(partial(materialize, keys, "offenders") for keys in key_checks.values()),
    )

    flagged_df = incoming_df
    violations = {(NOT_NULL, column): col(column).isNull() for column in table.required}
    for (check, column), keys in zip(key_checks, invalid_keys, strict=True):
        flag = f"_{check}_{column}"
        flagged_df = lookup_join(
            flagged_df, keys.withColumn(flag, lit(True)), [column], profile=incoming_df
        )
        violations[check, column] = col(flag).isNotNull()
    by_type = {
        name: _any_of(
            condition
            for (check, _), condition in violations.items()
            if check == check_type
        )
        for name, check_type in (
            ("null_rows", NOT_NULL),
            ("key_rows", UNIQUE),
            ("orphan_rows", HAS_PARENT),
        )
    }
    by_constraint = {
        f"{check}({column})": condition
        for (check, column), condition in violations.items()
    }
    metrics = (
        count_if(condition).alias(name)
        for name, condition in (by_type | by_constraint).items()
    )
    counts = flagged_df.agg(F.count("*").alias("offered"), *metrics).first()
    violation_counts = {name: counts[name] for name in by_constraint if counts[name]}
    valid_df = (
        flagged_df.filter(~_any_of(violations.values())).select(*incoming_df.columns)
        if violation_counts
        else incoming_df
    )
    return ValidationResult(
        counts.offered, *(counts[name] for name in by_type), violation_counts, valid_df
    )


def validate_and_load(
    database: Database, table: Table, df: DataFrame, append: bool = True
) -> ValidationResult:
    """Append to or overwrite a table; if any row is invalid, raise `ConstraintViolationError` and load nothing."""
    database.open_tables(table)
    result = validate_rows(database, table, df, append)
    if result.broken:
        raise ConstraintViolationError(table, result)
    (database.append if append else database.replace)(table, result.sound_rows)
    return result


def append_valid_rows(
    database: Database,
    table: Table,
    df: DataFrame,
    on_attempt: Callable[[int, ValidationResult], None],
) -> None:
    """Append the rows, retrying with only the valid ones if rejected. Call `on_attempt` after each attempt."""
    try:
        on_attempt(1, validate_and_load(database, table, df))
    except ConstraintViolationError as error:
        on_attempt(1, error.inspection)
        on_attempt(2, validate_and_load(database, table, error.inspection.sound_rows))
