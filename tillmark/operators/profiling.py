"""Column-level profiling of full tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.numbers import null_to_zero
from tillmark.sources.literals import literal_table


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, exact distinct values and (for strings) code points per table and column.

    All tables are unpivoted into a single count by column and value, so each is scanned once.
    Columns are identified by index rather than name to reduce shuffle size.
    """
    column_metadata, unpivoted_tables = [], []
    for name, table in tables.items():
        values = F.array(*(table[column].cast("string") for column in table.columns))
        unpivoted = table.select(F.posexplode(values).alias("number", "value"))
        unpivoted_tables.append(
            unpivoted.withColumn("number", F.col("number") + len(column_metadata))
        )
        column_metadata += [
            (name, column, dtype == "string") for column, dtype in table.dtypes
        ]

    value_count = F.col("count")
    column_stats = (
        reduce(DataFrame.unionByName, unpivoted_tables)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), value_count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.length("value") * value_count).alias("text_chars"),
        )
    )
    column_catalog = literal_table(
        column_stats.sparkSession,
        [(index, *metadata) for index, metadata in enumerate(column_metadata)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    return column_catalog.join(column_stats, "number", "left").select(
        "table_name",
        "column_name",
        *(
            null_to_zero(metric).alias(metric)
            for metric in ("row_count", "null_count", "distinct_count")
        ),
        F.when(F.col("is_text"), null_to_zero("text_chars")).alias("text_chars"),
    )
