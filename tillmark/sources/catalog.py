"""Read and write tables and their comments in any catalog registered with the session."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Description:
    """Table and column descriptions, exposed to SQL users as comments."""

    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Namespace:
    """A namespace such as ``sales`` or ``lake.sales``, with its write format and options."""

    spark: SparkSession
    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, location: str | None = None) -> "Namespace":
        """Create the namespace if it does not exist, at ``location`` or the default location."""
        location_clause = (
            f" LOCATION {_sql_string_literal(location)}" if location else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER({_sql_string_literal(self.name)}){location_clause}"
        )
        return self

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self._qualified(table))

    def describe(self, table: str) -> Description:
        """Return the table and column comments, or an empty description for a missing table."""
        if not self.spark.catalog.tableExists(self._qualified(table)):
            return Description()
        schema = self.read(table).schema
        comments = {column.name: column.metadata.get("comment") for column in schema}
        return Description(
            self.spark.catalog.getTable(self._qualified(table)).description,
            {name: text for name, text in comments.items() if text is not None},
        )

    def publish(
        self, df: DataFrame, table: str, description: Description = Description()
    ) -> DataFrame:
        """Overwrite a table's data and schema, then read it back from the catalog.

        Existing table and column comments are preserved unless ``description`` overrides them.
        """
        if unknown_columns := set(description.columns) - set(df.columns):
            raise ValueError(
                f"{table} has no columns {', '.join(sorted(unknown_columns))}"
            )
        existing = self.describe(table)
        for column, text in {**existing.columns, **description.columns}.items():
            if column in df.columns:
                df = df.withMetadata(column, {"comment": text})
        name = self._qualified(table)
        df.write.format(self.format).options(**self.options).mode(
            "overwrite"
        ).saveAsTable(name)
        if comment := description.table or existing.table:
            self.spark.sql(
                f"COMMENT ON TABLE IDENTIFIER({_sql_string_literal(name)}) IS {_sql_string_literal(comment)}"
            )
        return self.read(table)

    def _qualified(self, table: str) -> str:
        return f"{self.name}.{table}"


def _sql_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
