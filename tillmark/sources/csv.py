"""RFC 4180 CSV support, with strict reads and writes that preserve text exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillmark.sources.files import table_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Detect quoted line breaks with a text scan, which is splittable, unlike multiline CSV."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


def read_seed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file or folder with an explicit schema. Empty fields are read as null.

    The read fails if the header does not match the schema (ignoring case) or a value has the wrong
    type. Files are split across tasks unless their string fields contain line breaks. If
    ``line_breaks`` is None, a quick scan detects them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    if has_strings and line_breaks is None:
        line_breaks = _has_quoted_line_break(spark, str(path))
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(
            str(path),
            multiLine=has_strings and line_breaks,
            enforceSchema=False,
            mode="FAILFAST",
        )
    )


def write_csv(df: DataFrame, location: str, name: str) -> DataFrame:
    """Overwrite the folder ``<name>.csv``, with a header in each file, then read it back."""
    path = table_path(location, name, "csv")
    df.write.mode("overwrite").options(**_CSV_OPTIONS).options(
        emptyValue="", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)
    return read_seed_csv(df.sparkSession, path, df.schema, line_breaks=True)
