"""CLI commands that inspect data: quality checks, reports, ad hoc SQL and built-in queries."""

import inspect
from argparse import Action, Namespace

from pyspark.sql import SparkSession

from starmart.cli.options import (
    add_command,
    database_arguments,
    write_or_show,
    landing_argument,
    load_database,
    output_arguments,
    star_arguments,
    stored_tables,
    load_tables_by_name,
)
from starmart.layout.slices import compute_disk_usage
from starmart.matching import coverage
from starmart.quality import constraints, deliveries
from starmart.queries import all_queries
from starmart.reports import charts, listeners
from starmart.schemas import STAR_TABLES
from starmart.sources.landing import read_numbered_lines
from starmart.sources.scratch import materialize
from starmart.sources.staging import SourceConfig

STAR_REPORTS = {
    "top-songs": lambda tables: charts.rank_most_played(
        tables["songplays"], tables["songs"], tables["artists"]
    ),
    "users-by-level": lambda tables: listeners.count_users_by_level(tables["users"]),
    "matched-plays": lambda tables: coverage.matched(tables["songplays"]),
    "match-rate": lambda tables: coverage.match_rate(tables["songplays"]).orderBy(
        "play_date"
    ),
    "preview": constraints.preview,
}


def _validate_landing(spark: SparkSession, options: Namespace) -> None:
    """Quarantine lines in the landing directory that fail schema validation."""
    source_config = SourceConfig.below(options.landing_dir)
    lines = {
        "log": read_numbered_lines(spark, source_config.log_dir),
        "song": read_numbered_lines(spark, source_config.song_dir),
    }
    invalid_df = deliveries.quarantine(lines, options.quarantine_dir, options.strict)
    invalid_df.groupBy("source", "reason", "field").count().orderBy(
        "source", "reason", "field"
    ).show(truncate=False)


def _check_constraints(spark: SparkSession, options: Namespace) -> None:
    """Check the star schema's constraints; fail if any table is missing or empty."""
    required_names = {table.name for table in STAR_TABLES}
    tables = {
        table: df
        for table, df in stored_tables(spark, options).items()
        if table.name in required_names
    }
    if missing := sorted(required_names - {table.name for table in tables}):
        raise constraints.QualityError(f"tables are missing: {', '.join(missing)}")
    report_df = materialize(constraints.build_constraint_report(tables), "constraints")
    write_or_show(report_df.orderBy("table_name", "check", "column_name"), options)
    constraints.enforce(
        report_df
        if options.strict
        else report_df.filter(report_df["check"] == "not_empty")
    )


def _show_report(spark: SparkSession, options: Namespace) -> None:
    """Show a standard report on the star schema."""
    write_or_show(
        STAR_REPORTS[options.report](load_tables_by_name(spark, options)), options
    )


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query against the star schema tables."""
    for name, df in load_tables_by_name(spark, options).items():
        df.createOrReplaceTempView(name)
    write_or_show(spark.sql(options.statement), options)


def _show_disk_usage(spark: SparkSession, options: Namespace) -> None:
    """Show the file count, size in bytes and row count for each table and slice of a database."""
    db = load_database(spark, options)
    write_or_show(
        compute_disk_usage(db, db.stored_tables()).orderBy("table_name", "slice"),
        options,
    )


def _retired(spark: SparkSession, options: Namespace) -> None:
    """List the directories and files that a database no longer references."""
    for path in load_database(spark, options).versions.retired_paths():
        print(path)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query against a data directory."""
    query = all_queries().get(options.name)
    if query is None:
        raise ValueError(
            f"there is no query {options.name!r}; `starmart list` shows them all"
        )
    write_or_show(query(spark, options.data_dir), options)


def _list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def add_commands(subparsers: Action) -> None:
    """Register the validation, reporting and query commands."""
    parser = add_command(subparsers, "validate", _validate_landing, landing_argument)
    parser.add_argument(
        "quarantine_dir", help="the folder to write the bad lines below"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail if there is a bad line"
    )

    parser = add_command(
        subparsers, "check", _check_constraints, star_arguments, output_arguments
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="also fail on missing values, repeated keys and orphans",
    )

    parser = add_command(
        subparsers, "report", _show_report, star_arguments, output_arguments
    )
    parser.add_argument("report", choices=STAR_REPORTS)

    parser = add_command(subparsers, "sql", _run_sql, star_arguments, output_arguments)
    parser.add_argument(
        "statement", help="a query in which each table goes by its plain name"
    )

    add_command(
        subparsers, "usage", _show_disk_usage, database_arguments, output_arguments
    )
    add_command(subparsers, "retired", _retired, database_arguments)

    parser = add_command(subparsers, "query", _run_query, output_arguments)
    parser.add_argument("name", help="one of those that `list` shows")
    parser.add_argument("data_dir", help="a data folder, as `snapshot` writes it")

    add_command(subparsers, "list", _list_queries, needs_spark=False)
