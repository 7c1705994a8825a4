"""Table row and column counts, and how they change across a job such as a reset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starmart.operators.frames import create_literal_df, labelled, union_by_name
from starmart.sources.database import Database
from starmart.sources.scratch import materialize

INVENTORY_COLUMNS = {
    "table_name": "string",
    "row_count": "bigint",
    "column_count": "int",
}


def inventory(database: Database) -> DataFrame:
    """Return each table's row and column counts, computed eagerly."""

    def summarise_table(name: str) -> DataFrame:
        df = database.read(name)
        return labelled(
            df.agg(count("*").alias("row_count")),
            table_name=name,
            column_count=len(df.columns),
        )

    empty_df = create_literal_df(database.spark, [], INVENTORY_COLUMNS)
    return materialize(
        union_by_name([empty_df, *map(summarise_table, database.table_names())]),
        "inventory",
    )


def compare_inventories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each table's row counts before and after, and its column count after; null where the table is absent."""
    counts_before = before.select("table_name", col("row_count").alias("rows_before"))
    return counts_before.join(
        after.withColumnRenamed("row_count", "rows_after"), "table_name", "full"
    )
