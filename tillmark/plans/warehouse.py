"""Registry of the warehouse's raw, staged, cleaned and mart models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import cleaning, marts, staging
from tillmark.sources import files
from tillmark.sources.files import table_path
from tillmark.sources.raw import RAW_SCHEMAS, read_raw
from tillmark.sources.scratch import checkpoint
from tillmark.sources.store import is_published, read_mart
from tillmark.vocabulary import SEASONAL_ITEMS

# Model name -> (operator, *upstream models), listed in dependency order.
MODELS = {
    "stg_orders": (staging.stg_orders, "raw_orders"),
    "stg_order_items": (staging.stg_order_items, "raw_order_items"),
    "stg_customers": (staging.stg_customers, "raw_customers"),
    "stg_customer_segments": (staging.stg_customer_segments, "raw_customer_segments"),
    "stg_menu_items": (staging.stg_menu_items, "raw_menu_items"),
    "stg_store_locations": (staging.stg_store_locations, "raw_locations"),
    "stg_promotions": (staging.stg_promotions, "raw_promotions"),
    "stg_order_promotions": (staging.stg_order_promotions, "raw_order_promotions"),
    "stg_offercampaign": (staging.stg_offercampaign, "raw_campaigns"),
    "stg_offer_exposures": (staging.stg_offer_exposures, "raw_exposures"),
    "stg_experiment_assignments": (
        staging.stg_experiment_assignments,
        "raw_assignments",
    ),
    "stg_external_factors": (staging.stg_external_factors, "raw_external_factors"),
    "stg_payments": (staging.stg_payments, "raw_payments"),
    "stg_inventory": (staging.stg_inventory, "raw_inventory"),
    "clean_orders": (cleaning.drop_duplicated_keys, "stg_orders"),
    "clean_order_items": (
        cleaning.drop_orphan_items,
        "stg_order_items",
        "stg_menu_items",
    ),
    "clean_customers": (cleaning.clean_customer_emails, "stg_customers"),
    "clean_exposures": (cleaning.clean_offer_exposures, "stg_offer_exposures"),
    "fct_orders": (marts.fct_orders, "clean_orders", "clean_order_items"),
    "fct_order_items": (marts.fct_order_items, "clean_order_items"),
    "fct_campaign_exposures": (marts.fct_campaign_exposures, "clean_exposures"),
    "fct_experiment_assignments": (
        marts.fct_experiment_assignments,
        "stg_experiment_assignments",
    ),
    "fct_daily_weather": (marts.fct_daily_weather, "stg_external_factors"),
    "dim_customers": (marts.dim_customers, "stg_customers", "clean_orders"),
    "dim_menu_items": (marts.dim_menu_items, "stg_menu_items"),
    "dim_campaigns": (marts.dim_campaigns, "stg_offercampaign"),
    "dim_promotions": (marts.dim_promotions, "stg_promotions"),
    "dim_locations": (marts.dim_locations, "stg_store_locations"),
}
MARTS = tuple(name for name in MODELS if name.startswith(("fct_", "dim_")))

# Models that can be derived from a materialized mart: model name -> (mart, *columns to drop).
_CONTAINED_IN_MARTS = {
    "clean_orders": ("fct_orders", "total_items_in_basket"),
    "stg_customers": (
        "dim_customers",
        "first_order",
        "last_order",
        "total_orders",
        "total_spend",
    ),
}


class Warehouse:
    """Lazy models over a directory of raw tables: ``warehouse.fct_orders`` or ``warehouse[name]``.

    Assigning to a name overrides that model for all downstream models not yet resolved.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seasonal_names: Sequence[str] = SEASONAL_ITEMS,
    ):
        self.spark = spark
        self.location = location
        self._options = {"dim_menu_items": {"seasonal_names": seasonal_names}}
        self._models: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            self._models[name] = self._define(name)
        return self._models[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._models[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name not in MODELS and name not in RAW_SCHEMAS:
            raise AttributeError(f"the warehouse has no model {name!r}")
        return self[name]

    def compute_once(self, name: str, *columns: str) -> None:
        """Checkpoint a model that will be read repeatedly, keeping only ``columns`` if given."""
        self[name] = checkpoint(self[name].select(*columns or "*"))

    def _define(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.location, name)
        operator, *inputs = MODELS[name]
        return operator(
            *(self[model] for model in inputs), **self._options.get(name, {})
        )


class StoredWarehouse(Warehouse):
    """A warehouse backed by materialized marts, which avoids repeated parsing and deduplication."""

    def compute_once(self, name: str, *columns: str) -> None:
        """Do nothing, since a materialized mart is as cheap to reread as a checkpoint."""

    def _define(self, name: str) -> DataFrame:
        if name in MARTS:
            return read_mart(self.spark, self.location, name)
        if name in _CONTAINED_IN_MARTS:
            mart, *added_columns = _CONTAINED_IN_MARTS[name]
            return self[mart].drop(*added_columns)
        return super()._define(name)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open a directory of raw tables, or the output of a build."""
    is_built = is_published(spark, location, "fct_orders") and not files.exists(
        spark, table_path(location, "raw_orders")
    )
    return StoredWarehouse(spark, location) if is_built else Warehouse(spark, location)
