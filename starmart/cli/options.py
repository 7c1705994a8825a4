"""Shared CLI arguments and helpers that resolve them to sources, databases and tables."""

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.lake import read_lake
from starmart.schemas import STAGING_EVENTS, Table
from starmart.sources.database import Database
from starmart.sources.json_paths import read_json_paths
from starmart.sources.staging import SourceConfig


def add_command(
    subparsers: Action,
    name: str,
    handler: Callable,
    *arg_groups: Callable[[ArgumentParser], None],
    needs_spark: bool = True
) -> ArgumentParser:
    """Register a subcommand with shared argument groups, using the docstring of `handler` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler, needs_spark=needs_spark)
    for add_arguments in arg_groups:
        add_arguments(parser)
    return parser


def landing_argument(parser: ArgumentParser) -> None:
    """Add the landing directory argument."""
    parser.add_argument(
        "landing_dir", help="the folder that holds log_data and song_data"
    )


def source_arguments(parser: ArgumentParser) -> None:
    """Add arguments for the landing directory, source path overrides and field mapping; see `sources`."""
    landing_argument(parser)
    parser.add_argument(
        "--log-data",
        metavar="LOCATION",
        help="another folder or glob for the log files",
    )
    parser.add_argument(
        "--song-data",
        metavar="LOCATION",
        help="another folder or glob for the song files",
    )
    parser.add_argument(
        "--json-paths",
        metavar="FILE",
        help="a JSONPaths file that maps log fields to staging columns",
    )


def _add_parent_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--parent",
        metavar="DIR",
        help="where the database's folder lies (default: Spark's warehouse)",
    )


def database_arguments(parser: ArgumentParser) -> None:
    """Add arguments that select the target database; see `database`."""
    parser.add_argument(
        "--database", required=True, metavar="NAME", help="the name of the database"
    )
    _add_parent_argument(parser)


def star_arguments(parser: ArgumentParser) -> None:
    """Add arguments that select the data lake or database to read; see `stored_tables`."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--lake", metavar="DIR", help="a lake's folder")
    source_group.add_argument("--database", metavar="NAME", help="a database")
    _add_parent_argument(parser)


def output_arguments(parser: ArgumentParser) -> None:
    """Add arguments that control result output; see `write_or_show`."""
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=40,
        help="how many rows to print otherwise (default: %(default)s)",
    )


def sources(spark: SparkSession, options: Namespace) -> SourceConfig:
    """Build the source configuration from the CLI options."""
    defaults = SourceConfig.below(options.landing_dir)
    mapping = defaults.event_mapping
    if options.json_paths:
        mapping = read_json_paths(spark, options.json_paths, STAGING_EVENTS.columns)
    return SourceConfig(
        options.log_data or defaults.log_dir,
        options.song_data or defaults.song_dir,
        mapping,
    )


def database(spark: SparkSession, options: Namespace) -> Database:
    """Return the database specified by the CLI options."""
    return Database(spark, options.database, options.parent)


def load_database(spark: SparkSession, options: Namespace) -> Database:
    """Open the specified database, which must exist, with all its tables registered in the catalog."""
    return Database.existing(spark, options.database, options.parent)


def stored_tables(spark: SparkSession, options: Namespace) -> dict[Table, DataFrame]:
    """Read all tables from the data lake or database specified by the CLI options."""
    if options.lake:
        return read_lake(spark, options.lake)
    db = load_database(spark, options)
    return {table: db.read(table) for table in db.stored_tables()}


def load_tables_by_name(
    spark: SparkSession, options: Namespace
) -> dict[str, DataFrame]:
    """Return the DataFrames from `stored_tables`, keyed by table name."""
    return {table.name: df for table, df in stored_tables(spark, options).items()}


def write_or_show(df: DataFrame, options: Namespace) -> None:
    """Write the full DataFrame as Parquet if `--output` is set; otherwise show its first rows."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
