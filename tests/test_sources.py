"""Tests for CSV I/O, table storage and checkpoints."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import made_up
from tests.comparing import assert_rows_equal
from tillmark.plans import loading
from tillmark.plans.loading import load_source_csvs
from tillmark.plans.star_schema import build_star_schema
from tillmark.plans.warehouse import Warehouse
from tillmark.sources import files, scratch
from tillmark.sources.csv import read_seed_csv, write_csv
from tillmark.sources.raw import RAW_SCHEMAS, REQUIRED_TABLES, read_raw
from tillmark.sources.store import materialize, publish_mart, read_mart


def read_text(spark, tmp_path: Path, text: str, schema: str) -> list:
    (tmp_path / "seed.csv").write_bytes(text.encode())
    return read_seed_csv(spark, str(tmp_path / "seed.csv"), schema).collect()


def test_csv_round_trip_preserves_text_except_empty_strings(spark, tmp_path):
    texts = made_up.EDGE_CASE_STRINGS
    df = made_up.table(spark, "a string, b string", *zip(texts, texts))
    expected = [(text or None,) * 2 for text in texts]
    assert_rows_equal(write_csv(df, str(tmp_path), "text"), expected)


@pytest.mark.parametrize("kind, value", [("string", "5"), ("int", 5)])
def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path, kind, value):
    text = "\N{ZERO WIDTH NO-BREAK SPACE}SeenAt,Value\r\n2024-03-10 02:30:00,5\r\n,\r\n"
    rows = read_text(spark, tmp_path, text, f"seenat timestamp_ntz, value {kind}")
    assert_rows_equal(rows, [(datetime(2024, 3, 10, 2, 30), value), (None, None)])


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("name,id\na,1\n", "header"),
        ("id\n1\n", "header"),
        ("id,name\none,a\n", "MALFORMED"),
        ("id,name\n1,a,b\n", "MALFORMED"),
    ],
)
def test_invalid_header_or_malformed_record_raises(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_text(spark, tmp_path, text, "id int, name string")


def test_load_overwrites_and_profiles_tables(spark, awkward, tmp_path):
    export_dir = str(tmp_path / "exports")
    raw_dir = str(tmp_path / "loaded")
    for name in REQUIRED_TABLES:
        publish_mart(read_raw(spark, awkward, name), export_dir, name, "csv")
    Path(export_dir, "raw_order_promotions.csv").write_text("OrderID,PromoID\n4,2\n")
    publish_mart(spark.range(3).toDF("orderid"), raw_dir, "raw_orders")

    profile = {
        row[:2]: row[2:]
        for row in load_source_csvs(spark, export_dir, raw_dir).collect()
    }

    assert_rows_equal(Warehouse(spark, raw_dir).stg_order_promotions, [(4, 2)])
    for name in REQUIRED_TABLES:
        original = read_raw(spark, awkward, name)
        rows = [
            [None if value == "" else value for value in row]
            for row in original.collect()
        ]
        assert_rows_equal(read_raw(spark, raw_dir, name), rows)
        for (column, dtype), values in zip(original.dtypes, zip(*rows)):
            non_null_values = [value for value in values if value is not None]
            char_count = sum(map(len, non_null_values)) if dtype == "string" else None
            expected = (
                len(values),
                values.count(None),
                len(set(non_null_values)),
                char_count,
            )
            assert profile[name, column] == expected


def write_csv_exports(export_dir: Path, **csv_bodies: str) -> str:
    """Write a CSV file for each required raw table, with a header and any supplied rows."""
    export_dir.mkdir(exist_ok=True)
    for name in REQUIRED_TABLES:
        header = ",".join(field.split()[0] for field in RAW_SCHEMAS[name].split(", "))
        (export_dir / f"{name}.csv").write_text(f"{header}\n{csv_bodies.get(name, '')}")
    return str(export_dir)


def test_new_table_is_scanned_only_for_parsing_and_profiling(
    spark, tmp_path, rows_read
):
    count = 1000
    export_dir = write_csv_exports(
        tmp_path / "exports", raw_inventory="1,1,2024-01-01,5\n" * count
    )
    read_count = rows_read(
        lambda: load_source_csvs(spark, export_dir, str(tmp_path / "loaded")).collect()
    )
    assert 2 * count <= read_count < 3 * count


def test_load_and_reload_preserve_nulls_duplicates_and_empty_tables(spark, tmp_path):
    raw_dir = str(tmp_path / "raw tables")
    for order_id in (1, 2):
        orders = f"{order_id},,,,,,Card,\n" * 2 + ",,,,,,,\n"
        load_source_csvs(
            spark, write_csv_exports(tmp_path / "exports", raw_orders=orders), raw_dir
        )
        stored_df = read_mart(spark, raw_dir, "raw_orders", ["orderid", "paymenttype"])
        assert_rows_equal(
            stored_df, [(order_id, "Card"), (order_id, "Card"), (None, None)]
        )
        assert read_mart(spark, raw_dir, "raw_payments").isEmpty()


def test_publish_rewrites_staged_table_on_different_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.elsewhere.link./tables"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    df = scratch.checkpoint(spark.range(5))
    staging_dir = scratch.checkpoint_folder(df)
    assert_rows_equal(
        publish_mart(df, "viewfs://elsewhere/tables", "mart", "parquet", staging_dir),
        df,
    )


def test_failed_reload_preserves_existing_tables(spark, tmp_path):
    export_dir = tmp_path / "exports"
    raw_dir = str(tmp_path / "loaded")
    write_csv_exports(
        export_dir, raw_orders="1,,,,,,,2.50\n", raw_inventory="1,1,2024-01-01,5\n"
    )
    load_source_csvs(spark, str(export_dir), raw_dir)
    with pytest.raises(Exception, match="MALFORMED"):
        load_source_csvs(
            spark, write_csv_exports(export_dir, raw_orders="2,,,,,,,dear\n"), raw_dir
        )
    assert_rows_equal(read_raw(spark, raw_dir, "raw_orders").select("orderid"), [[1]])
    assert read_raw(spark, raw_dir, "raw_inventory").count() == 1


def test_build_rejects_incomplete_load(spark, tmp_path, monkeypatch):
    export_dir = write_csv_exports(tmp_path / "exports")
    raw_dir = str(tmp_path / "loaded")

    def fail_publish(*args):
        raise OSError("planned failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(loading, "publish_mart", fail_publish)
        load_source_csvs(spark, export_dir, raw_dir)
    with pytest.raises(RuntimeError, match="has not finished"):
        build_star_schema(spark, raw_dir, str(tmp_path / "marts"))
    load_source_csvs(spark, export_dir, raw_dir)
    assert read_raw(spark, raw_dir, "raw_orders").isEmpty()


def test_load_splits_large_csv_and_preserves_multiline_csv(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    orders = "".join(
        f'{n},1,1,,2024-01-05,09:00:00,"Card, ""gift""",2.50\n' for n in range(4000)
    )
    export_dir = write_csv_exports(
        tmp_path, raw_orders=orders, raw_customers='1,1,"two\nlines",,,\n'
    )
    raw_dir = str(tmp_path / "loaded")
    load_source_csvs(spark, export_dir, raw_dir)
    stored_df = read_raw(spark, raw_dir, "raw_orders")
    assert len(stored_df.inputFiles()) > 3
    assert_rows_equal(
        stored_df.groupBy("paymenttype").count(), [('Card, "gift"', 4000)]
    )
    assert_rows_equal(
        read_raw(spark, raw_dir, "raw_customers").select("name"), [["two\nlines"]]
    )


def test_load_fails_before_writing_when_export_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders.csv"):
        load_source_csvs(spark, str(tmp_path), str(tmp_path / "loaded"))
    assert not (tmp_path / "loaded").exists()


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_publish_overwrites_table_in_each_format(spark, small, tmp_path, format):
    campaigns = Warehouse(spark, small).dim_campaigns
    publish_mart(spark.range(9), str(tmp_path), "mart", format)
    assert_rows_equal(publish_mart(campaigns, str(tmp_path), "mart", format), campaigns)


def test_missing_or_partially_written_mart_raises(spark, tmp_path):
    made_up.write_table(tmp_path / "half.parquet" / "part-0.parquet", "raw_orders", [])
    for name in ("missing", "half"):
        with pytest.raises(FileNotFoundError, match=name):
            read_mart(spark, str(tmp_path), name)


def test_read_mart_selects_requested_columns(spark, built):
    assert read_mart(spark, built, "fct_orders", ["promo_id"]).columns == ["promo_id"]


def test_materializes_model_as_view_stored_table_or_catalog_table(spark, tmp_path):
    for size, (kind, location) in enumerate(
        [("view", None), ("table", tmp_path), ("table", None)]
    ):
        materialize(spark.range(size + 1), "model", kind, location)
        assert spark.sql("SELECT count(*) FROM model").first()[0] == size + 1
        assert bool(spark.table("model").inputFiles()) == (kind == "table")
    with pytest.raises(ValueError, match="kind"):
        materialize(spark.range(1), "model", "snapshot")


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_space_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(cluster_session) == "hdfs:///shared"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session("yarn", {}))


def test_checkpoint_is_read_from_shared_directory(spark):
    checkpoint_df = scratch.checkpoint(spark.range(5))
    assert checkpoint_df.count() == 5
    assert all(
        scratch.shared_folder(spark).removeprefix("file:") in f
        for f in checkpoint_df.inputFiles()
    )


def test_temporary_checkpoint_deletes_only_its_own_files_on_failure(spark):
    persistent_df = scratch.checkpoint(spark.range(2))
    entries_before = files.list_entries(spark, scratch.shared_folder(spark))
    with pytest.raises(OSError, match="planned failure"):
        with scratch.temporary_checkpoint(spark.range(5)) as temporary_df:
            assert temporary_df.count() == 5
            raise OSError("planned failure")
    assert files.list_entries(spark, scratch.shared_folder(spark)) == entries_before
    assert persistent_df.count() == 2
