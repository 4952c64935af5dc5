"""Tests that stored tables survive failed or interrupted rewrites without data loss and never modify unrelated data."""

import os
import shutil
from itertools import count

import pytest
from pyspark.sql.functions import col, lit, raise_error

from quayside.operators.publish import clinic_table, upsert
from quayside.operators.versions import newest_row
from quayside.session import get_shared_folder
from quayside.sources.formats import LANDING_CSV
from quayside.sources.scratch import written
from quayside.sources.storage import Location
from quayside.sources.stored import StoredTable, store
from quayside.sources.warehouse import Warehouse, export_table
from tests.helpers import Stop, get_data_file_mtimes, put_files, to_sorted_rows, stop


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), partition_by=("part",))
    table.append(spark.range(6).withColumn("part", col("id") % 3))
    return table


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    table, tmp_path
):
    mtimes_before = get_data_file_mtimes(tmp_path / "table" / "part=2")
    table.replace(table.read().filter("id = 3"), ["0", "1"])
    assert to_sorted_rows(table.read()) == [(2, 2), (3, 0), (5, 2)]
    assert get_data_file_mtimes(tmp_path / "table" / "part=2") == mtimes_before


@pytest.mark.parametrize("steps", range(8))
def test_interrupted_rewrite_keeps_table_readable_and_recovery_is_idempotent(
    spark, table, monkeypatch, steps
):
    # File systems do not guarantee directory listing order.
    original_names = Location.names
    step_counter = count()
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: iter(sorted(original_names(folder), reverse=steps % 2)),
    )

    def inject_failure(action):
        return lambda *args: stop() if next(step_counter) >= steps else action(*args)

    # Rewrite steps: write a marker file, move three folders out, write a marker, move two folders in, write a marker.
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(Location, "move_to", inject_failure(Location.move_to))
        patched.setattr(Location, "write_note", inject_failure(Location.write_note))
        table.replace(table.read().filter("id IN (3, 4)"))

    old_rows = [(row_id,) for row_id in range(6)]
    new_rows = [(3,), (4,)]
    assert to_sorted_rows(table.read().select("id")) == (
        old_rows if steps < 5 else new_rows
    )
    assert to_sorted_rows(table.read(["1"]).select("id")) == (
        [(1,), (4,)] if steps < 5 else [(4,)]
    )
    table.append(spark.range(6, 7).withColumn("part", col("id") % 3))
    table.recover()
    assert to_sorted_rows(table.read().select("id")) == [
        *(new_rows if steps else old_rows),
        (6,),
    ]
    table.replace(table.read().filter("id = 4"))
    table.recover()
    assert to_sorted_rows(table.read()) == [(4, 1)]


def test_temporary_files_from_killed_write_are_never_committed(spark, table, tmp_path):
    shutil.copytree(
        tmp_path / "table/part=0",
        tmp_path / "table/_temporary/0/task_202501010000_0001_m_000000/part=0",
    )
    table.append(spark.range(6, 7).withColumn("part", col("id") % 3))
    assert table.read().count() == 7


def test_small_upsert_rewrites_only_affected_file(spark, tmp_path):
    bills_table = clinic_table(spark, str(tmp_path / "bills"))
    bills_df = spark.range(20_000).selectExpr(
        "id % 40 AS clinic_id", "id AS bill", "0 AS version"
    )
    bills_table.replace(bills_df, arrange=lambda df: df.repartition(10, "clinic_id"))
    mtimes_before = get_data_file_mtimes(tmp_path / "bills")
    batch_df = bills_df.filter("clinic_id = 7 AND bill < 1000").withColumn(
        "version", lit(1)
    )
    key_columns = ["clinic_id", "bill"]
    upsert(
        bills_table,
        batch_df,
        key_columns,
        lambda versions_df: newest_row(versions_df, key_columns, ["version"]),
    )
    assert (
        len(mtimes_before.items() - get_data_file_mtimes(tmp_path / "bills").items())
        == 1
        < len(mtimes_before)
    )
    assert to_sorted_rows(bills_table.read().groupBy("version").count()) == [
        (0, 19_975),
        (1, 25),
    ]


def test_bucketed_result_avoids_shuffle_and_leaves_no_catalog_entry(spark, capsys):
    tables_before = spark.catalog.listTables()
    with written(spark.range(100), bucket_by="id") as df:
        df.groupBy("id").count().explain()
        assert "Exchange" not in capsys.readouterr().out and df.count() == 100
        assert spark.catalog.listTables() == tables_before


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    store(spark.range(2), str(tmp_path), "table")
    with pytest.raises(Exception, match="broken"):
        store(
            spark.range(2).select(raise_error("broken").cast("bigint").alias("id")),
            str(tmp_path),
            "table",
        )
    assert to_sorted_rows(StoredTable(spark, str(tmp_path / "table")).read()) == [
        (0,),
        (1,),
    ]


def test_store_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    put_files(tmp_path, {"table/notes.txt": "mine"})
    with pytest.raises(FileExistsError):
        store(spark.range(1), str(tmp_path), "table")
    assert (tmp_path / "table" / "notes.txt").read_text() == "mine"


def test_empty_csv_table_preserves_schema(spark, tmp_path):
    assert store(spark.range(0), str(tmp_path), "table", LANDING_CSV).dtypes == [
        ("id", "bigint")
    ]


def test_intermediate_result_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with written(spark.range(3)) as df:
        paths = [path.removeprefix("file://") for path in df.inputFiles()]
        assert df.count() == 3
    assert all(
        path.startswith(get_shared_folder(spark)) and not os.path.exists(path)
        for path in paths
    )


def test_warehouse_does_not_overwrite_table_owned_by_another_warehouse(spark, tmp_path):
    first_warehouse = Warehouse(spark, str(tmp_path / "first"))
    table_name = first_warehouse.save("model", spark.range(1))
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path / "second"), first_warehouse.database).save(
            "model", spark.range(2)
        )
    assert spark.table(table_name).count() == 1


def test_export_table_resolves_qualified_name_and_overwrites_previous_export(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    export_dir = str(tmp_path / "exports")
    export_table(spark, warehouse.save("model", spark.range(5)), export_dir)
    table_name = warehouse.save("model", spark.range(1).withColumn("added", lit("x")))
    assert to_sorted_rows(
        export_table(spark, f"spark_catalog.{table_name}", export_dir)
    ) == [(0, "x")]

    with pytest.raises(LookupError):
        export_table(spark, "model", export_dir)
    assert to_sorted_rows(spark.read.parquet(f"{export_dir}/model")) == [(0, "x")]
