"""Synthetic raw tables for tests. All names, addresses and amounts are fictitious."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillmark.sources.literals import literal_table
from tillmark.sources.raw import RAW_SCHEMAS, REQUIRED_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (4, 5, 9, 10)
    },
}

# Synthetic strings that exercise encoding, whitespace, escaping and null handling.
EDGE_CASE_STRINGS = (
    "Zoë 🫘",
    " padded  ",
    "   ",
    "",
    "nan",
    "None",
    'says "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#hash",
    "tab\t",
    None,
)


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from literal rows; pass dates, timestamps and decimals as strings."""
    return literal_table(spark, rows, schema)


def write_table(path: Path, name: str, rows: Sequence[Sequence]) -> None:
    """Write rows of the named raw table to one Parquet file."""
    fields = [field.split() for field in RAW_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all required raw tables to a directory; omitted tables are written empty."""
    for name in REQUIRED_TABLES:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


class _RandomValueGenerator(random.Random):
    """Generate low-cardinality random values with occasional nulls."""

    def of(self, *values, nulls: float = 0.06):
        return None if self.random() < nulls else self.choice(values)

    def id(self, max_id: int):
        return self.of(*range(1, max_id + 1))

    def customer(self):
        return 1 if self.random() < 0.33 else self.id(70)

    def money(self):
        return self.of(
            *map(Decimal, ("-4.50", "0.00", "0.10", "3.25", "3.25", "12.80", "99.99"))
        )

    def day(self):
        offsets = (0, 1, 7, 8, 14, 15, 29, 30, 31, 45, 59, 60, 61, 70, 150, 181)
        return self.of(*(date(2023, 12, 31) + timedelta(days) for days in offsets))

    def moment(self):
        day = self.day()
        time_of_day = self.choice(
            [time(0), time(0, 0, 0, 1), time(2, 30), time(23, 59)]
        )
        return day and datetime.combine(day, time_of_day)

    def date_text(self):
        day = self.day()
        if day is None:
            return self.of(
                "", "n/a", "02/30/2024", "20240105", "2024-01", "2024-01-05T", "1/5/24"
            )
        unpadded = f"{day.year}-{day.month}-{day.day}"
        return self.choice([f"{day}", f" {day} ", f"{day:%m/%d/%Y}", unpadded])

    def time_text(self):
        closely_spaced_times = ("9:00:00", "09:00:05", " 09:00:09", "09:00:15")
        return self.of(*closely_spaced_times, "00:00:01", "23:59:58", "24:00:00")

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 12)
        self.shuffle(rows)
        return rows


def _make_edge_case_orders(rng: _RandomValueGenerator) -> list[tuple]:
    orders = []
    for order_id in range(1, 501):
        customer_id = rng.customer()
        store_id = rng.id(3)
        promo_id = rng.of(1, 1, 2, 77, nulls=0.5)
        order_date, total = rng.date_text(), rng.money()
        if orders and rng.random() < 0.25:
            _, customer_id, store_id, promo_id, order_date, _, _, total = rng.choice(
                orders
            )
        assigned_id = rng.id(500) if rng.random() < 0.08 else order_id
        payment_type = rng.of("Card", "CARD", "tap-to-pay", "CHÈQUE", "gift card ")
        orders.append(
            (
                assigned_id,
                customer_id,
                store_id,
                promo_id,
                order_date,
                rng.time_text(),
                payment_type,
                total,
            )
        )
    # Add customers and promotions with very few orders, or with only null values.
    for order_id in range(501, 531):
        promo_id = rng.id(14)
        total = rng.of(rng.money(), nulls=0.3)
        order_date = rng.of(rng.date_text(), nulls=0.3)
        order_time = rng.time_text()
        orders.append(
            (order_id, order_id - 440, 1, promo_id, order_date, order_time, None, total)
        )
    return orders


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all raw tables with nulls, duplicates, orphaned keys and one hot customer key."""
    rng = _RandomValueGenerator(seed)

    def pick_text():
        return rng.choice(EDGE_CASE_STRINGS)

    def pick_email():
        return rng.of(
            "a@example.test", " b@example.test  ", "c@example.test\t", pick_text()
        )

    def pick_channel():
        return rng.of("App", "APP", "email ", "In-Store Screen", "Pigeon")

    def pick_weather():
        return rng.of("Fog", "Snow")

    def pick_status():
        return rng.of("Settled", "Settled", "Refunded", "Pending", "settled")

    item_names = (
        "Lantern Cocoa",
        "lantern cocoa",
        "Plain Tea",
        "Plain Tea",
        None,
        "Bun",
        "Mug",
        "Pie",
    )
    categories = ("Chocolate", "Seasonal", "Tea", "Tea", None, "Bakery", "tea ", "Food")
    dimension_tables = {
        "raw_customers": [
            (n, rng.id(5), pick_text(), pick_email(), rng.day(), 7)
            for n in range(1, 96)
            if n % 9
        ],
        "raw_locations": [
            (n, pick_text(), pick_text(), pick_text()) for n in range(1, 4)
        ],
        "raw_menu_items": [
            (n, category, name, rng.money(), rng.money(), rng.of(0, 1))
            for n, (category, name) in enumerate(zip(categories, item_names), 1)
        ],
        "raw_promotions": [
            (n, pick_text(), rng.of(0.1, 1e-7), rng.day(), rng.day()) for n in (1, 2)
        ],
        "raw_campaigns": [
            (
                n,
                pick_text(),
                "Loyal",
                pick_channel(),
                Decimal("0.25"),
                rng.day(),
                rng.day(),
                item_id,
            )
            for n, item_id in enumerate((1, 1, 3, None, 9, 5, 2), 1)
        ],
    }
    fact_tables = {
        "raw_orders": _make_edge_case_orders(rng),
        "raw_order_items": [
            (rng.randint(1, 540), n, rng.id(9), rng.money(), rng.money(), rng.money())
            for n in range(1300)
        ],
        "raw_payments": [
            (rng.id(540), rng.of("r1", "r2"), pick_text(), rng.money(), pick_status())
            for _ in range(700)
        ],
        "raw_exposures": [
            (n, rng.customer(), rng.id(8), pick_channel(), rng.moment())
            for n in range(400)
        ],
        "raw_assignments": [
            (rng.customer(), rng.id(8), rng.of("A", "B", "A", "B", "b"), rng.moment())
            for _ in range(300)
        ],
        "raw_external_factors": [
            (
                rng.day() or date(2020, 1, 1),
                rng.randint(1, 3),
                pick_weather(),
                50,
                40,
                pick_text(),
            )
            for _ in range(60)
        ],
        "raw_inventory": [
            (1, n, date(2024, 1, 1), rng.of(-1, 0, 5)) for n in range(24)
        ],
    }
    return dimension_tables | {
        name: rng.with_copies(rows) for name, rows in fact_tables.items()
    }


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Generate edge-case tables, skewing orders to one customer/store/day and items to one order."""
    tables = make_edge_case_tables(seed=1)
    day = date(2023, 12, 1)
    tables["raw_customers"].append((0, 3, "Walk-in", None, day + timedelta(1), 0))
    tables["raw_exposures"].append((-1, 0, 1, "App", datetime(2023, 11, 1)))
    tables["raw_external_factors"] += [
        (day, 1, weather, 50, 40, None) for weather in ("Fog", "Fog", None)
    ]
    tables["raw_orders"] += [
        (-n, 0, 1, None, f"{day}", "08:00:00", "App", 2) for n in range(3000)
    ]
    tables["raw_order_items"] += [(-2999, 1, 1 + n % 2, 1, 2, 2) for n in range(3000)]
    return tables
