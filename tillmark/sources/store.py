"""Table storage. A write overwrites only the named table, leaving the rest of the location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import files
from tillmark.sources.csv import write_csv
from tillmark.sources.files import table_path


def is_published(
    spark: SparkSession, location: str, name: str, format: str = "parquet"
) -> bool:
    """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
    return files.exists(
        spark, files.join_path(table_path(location, name, format), "_SUCCESS")
    )


def read_mart(
    spark: SparkSession, location: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a stored table, optionally selecting columns. Raise if it is missing or incomplete."""
    if not is_published(spark, location, name):
        raise FileNotFoundError(
            f"{name} is not stored in {location}; build the warehouse first"
        )
    df = spark.read.parquet(table_path(location, name))
    return df.select(*columns) if columns else df


def publish_mart(
    df: DataFrame,
    location: str,
    name: str,
    format: str = "parquet",
    staging_dir: str | None = None,
) -> DataFrame:
    """Overwrite a stored table in any file format that Spark supports, then read it back.

    ``staging_dir`` is a scratch folder holding exactly this data in this format; the caller must
    not reuse it. If the table does not exist and a move is possible, the folder is renamed into
    place, which saves a write.
    """
    if format == "csv":
        return write_csv(df, location, name)
    path = table_path(location, name, format)
    if not (staging_dir and files.try_rename(df.sparkSession, staging_dir, path)):
        df.write.format(format).mode("overwrite").save(path)
    return df.sparkSession.read.format(format).schema(df.schema).load(path)


def materialize(
    df: DataFrame, name: str, kind: str = "view", location: str | None = None
) -> DataFrame:
    """Make a model queryable in SQL by name.

    A ``view`` is recomputed on every read. A ``table`` is computed immediately and written to
    ``location``, or to the session catalog if no location is given.
    """
    if kind not in ("view", "table"):
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    spark = df.sparkSession
    if kind == "table" and location is None:
        df.write.mode("overwrite").saveAsTable(name)
        # A temp view with the same name would shadow the table.
        spark.catalog.dropTempView(name)
        return spark.table(name)
    if kind == "table":
        df = publish_mart(df, location, name)
    df.createOrReplaceTempView(name)
    return df
