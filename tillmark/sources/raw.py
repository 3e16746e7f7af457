"""Schemas and batch and streaming readers for the raw exports. Schemas are never inferred."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import files
from tillmark.sources.files import table_path
from tillmark.sources.literals import literal_table
from tillmark.vocabulary import SEGMENT_NAMES

RAW_SCHEMAS = {
    "raw_orders": (
        "orderid bigint, customerid bigint, locationid bigint, promoid bigint, orderdate string,"
        " ordertime string, paymenttype string, totalamount decimal(10,2)"
    ),
    "raw_order_items": (
        "orderid bigint, orderitemid bigint, menuitemid bigint, quantity decimal(5,2),"
        " priceeach decimal(5,2), linetotal decimal(10,2)"
    ),
    "raw_payments": (
        "orderid bigint, txnref string, method string, amount decimal(10,2), status string"
    ),
    "raw_customers": (
        "customerid bigint, segmentid bigint, name string, email string, joindate date,"
        " loyaltypoints int"
    ),
    "raw_exposures": (
        "exposureid bigint, customerid bigint, campaignid bigint, channel string,"
        " exposureat timestamp_ntz"
    ),
    "raw_assignments": (
        "customerid bigint, campaignid bigint, variant string, assignedat timestamp_ntz"
    ),
    "raw_external_factors": (
        "factdate date, locationid bigint, weather string, hitemp int, lotemp int,"
        " localevent string"
    ),
    "raw_inventory": "locationid bigint, menuitemid bigint, snapshotdate date, onhandqty int",
    "raw_locations": "locationid bigint, address string, city string, managername string",
    "raw_menu_items": (
        "menuitemid bigint, category string, itemname string, price decimal(9,2),"
        " cost decimal(9,2), available int"
    ),
    "raw_promotions": (
        "promoid bigint, description string, discountrate double, startdate date, enddate date"
    ),
    "raw_campaigns": (
        "campaignid bigint, name string, targetsegment string, channel string,"
        " discountrate decimal(4,2), startdate date, enddate date, menuitemid bigint"
    ),
    "raw_customer_segments": "segmentid bigint, segmentname string",
    "raw_order_promotions": "orderid bigint, promoid bigint",
}


def _default_segments(spark: SparkSession, location: str) -> DataFrame:
    return literal_table(
        spark, SEGMENT_NAMES.items(), RAW_SCHEMAS["raw_customer_segments"]
    )


def _derive_order_promotions(spark: SparkSession, location: str) -> DataFrame:
    return (
        read_raw(spark, location, "raw_orders")
        .select("orderid", "promoid")
        .dropna()
        .distinct()
    )


# Fallbacks for the two optional tables, used when an export omits them.
_FALLBACK_BUILDERS = {
    "raw_customer_segments": _default_segments,
    "raw_order_promotions": _derive_order_promotions,
}
OPTIONAL_TABLES = tuple(_FALLBACK_BUILDERS)
REQUIRED_TABLES = tuple(name for name in RAW_SCHEMAS if name not in _FALLBACK_BUILDERS)

_LOAD_MARKERS = "_loads"
# By default, Spark skips files last modified over a week before the newest one it has seen.
_MAX_FILE_AGE = "365000d"


@contextmanager
def replacing_tables(spark: SparkSession, location: str) -> Iterator[None]:
    """Mark a load as in progress, so reads of the raw tables fail until the block succeeds."""
    marker_dir = files.join_path(location, _LOAD_MARKERS)
    load_id = len(files.list_entries(spark, marker_dir))
    files.touch(spark, files.join_path(marker_dir, f"{load_id:09d}-begun"))
    yield
    files.touch(spark, files.join_path(marker_dir, f"{load_id:09d}-finished"))


def _require_finished_load(spark: SparkSession, location: str) -> None:
    markers = files.list_entries(spark, files.join_path(location, _LOAD_MARKERS))
    if markers and not markers[-1].endswith("finished"):
        raise RuntimeError(
            f"the last load into {location} has not finished; load it again"
        )


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<location>/<name>.parquet`` with its declared schema."""
    _require_finished_load(spark, location)
    path = table_path(location, name)
    if name in _FALLBACK_BUILDERS and not files.exists(spark, path):
        return _FALLBACK_BUILDERS[name](spark, location)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def read_raw_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table's Parquet files recursively from a folder, regardless of file age."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def require_tables(spark: SparkSession, location: str, names: Iterable[str]) -> None:
    """Raise if any of the named raw tables is missing, so that a job fails before it writes."""
    _require_finished_load(spark, location)
    files.require_paths(spark, [table_path(location, name) for name in names])
