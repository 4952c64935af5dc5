"""Scalability tests for query plans on large and skewed tables."""

import random
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from quayside.operators.components import connected_components
from quayside.operators.frames import with_group_min
from quayside.operators.publish import day_table
from quayside.operators.versions import keep_latest_version
from quayside.plans.days.audits import sales_export_changes, sales_stale_days
from quayside.plans.exports.inspection import file_header_drift, file_strict_validation
from quayside.plans.models import clients
from quayside.plans.models.finance import clinic_cash_flow
from quayside.plans.models.sales import (
    client_reach,
    sales_by_weather,
    sales_typed_model,
)
from quayside.plans.quality import testing
from quayside.plans.weather.backfill import weather_missing_windows
from quayside.session import default_settings, get_shared_folder
from quayside.sources.scratch import Scratch
from tests.helpers import get_data_file_mtimes, to_sorted_rows, write_tables


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that small test data gets the same plans as terabyte-scale data."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, thresholds):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half the rows share one key."""
    return spark.range(60_000, numPartitions=12).select(
        "id",
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 64).alias("key"),
        xxhash64("id").alias("value"),
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df):
    row_counts = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(row_counts.to_pylist()) / sum(row_counts.to_pylist())


@pytest.mark.parametrize(
    "job",
    [
        client_reach,
        file_header_drift,
        file_strict_validation,
        sales_by_weather,
        sales_export_changes,
        sales_stale_days,
        weather_missing_windows,
    ],
)
def test_report_plans_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, samples, as_if_large, capsys, job
):
    plan = get_query_plan(job(spark, f"{samples}/sf0.001"), capsys)
    assert not re.search(
        "Python|InArrow|InPandas|Broadcast|Cartesian|SinglePartition", plan
    )


def test_model_scans_each_table_once_with_column_pruning(spark, samples, capsys):
    scans = re.findall(
        "ReadSchema: struct<(.*)>",
        get_query_plan(clinic_cash_flow(spark, f"{samples}/sf0.001"), capsys),
    )
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [
        ["clinic_id", "exported_at", "dataehora", "amount", "status"],
        ["clinic_id", "exported_at", "data", "amount"],
    ]


def test_keep_latest_version_spreads_hot_key_across_tasks(lopsided, as_if_large):
    df = lopsided.withColumn("version", col("key") + 1)
    assert largest_task_share(keep_latest_version(df, ["key"], ["version"])) < 1 / 3


@pytest.mark.parametrize(
    ("module", "job", "hot_joins"),
    [
        (testing, "duplicate_key_failures", 1),
        (testing, "relationship_tests", 2),
        (clients, "client_history", 1),
        (clients, "client_snapshot_changes", 1),
    ],
)
def test_jobs_use_skew_joins_for_skewed_export(
    spark, lopsided, as_if_large, tmp_path, monkeypatch, capsys, module, job, hot_joins
):
    string_columns = "sale_code line_code client_code pet_code client_name phone email amount status".split()
    df = lopsided.selectExpr(
        "id AS row_id",
        "key AS clinic_id",
        "timestamp_ntz'2025-06-01' AS exported_at",
        "'1/3/2025 9:00' AS dataehora",
        *(f"string(value) AS {name}" for name in string_columns),
    )
    for name in ("sale_rows", "client_rows"):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(module, "store", lambda result_df, *_: result_df)
    result_df = getattr(module, job)(spark, str(tmp_path))
    result_df.collect()
    assert (
        len(
            re.findall(
                r"^\(\d+\) \w+Join\(skew=true\)",
                get_query_plan(result_df, capsys),
                re.MULTILINE,
            )
        )
        >= hot_joins
    )


@pytest.mark.parametrize(
    ("clinic", "join"),
    [("key", "ShuffledHashJoin(skew=true)"), ("id", "SortMergeJoin")],
    ids=["few days", "many days"],
)
def test_typed_model_uses_sort_merge_join_only_when_too_many_days_for_hash_join(
    spark, lopsided, as_if_large, tmp_path, monkeypatch, capsys, clinic, join
):
    lopsided.selectExpr(
        "id AS row_id",
        f"{clinic} AS clinic_id",
        "timestamp_ntz'2025-06-01' AS exported_at",
        "'1/3/2025 9:00' AS dataehora",
        *(
            f"string(value) AS {name}"
            for name in "sale_code client_code product quantity amount status".split()
        ),
    ).write.parquet(f"{tmp_path}/sale_rows.parquet")
    plans = {}

    def capture_final_plan(df, _, name):
        assert len(df.collect()) == 60_000
        plans[name] = get_query_plan(df, capsys).partition("Initial Plan")[0]
        return df

    monkeypatch.setattr("quayside.plans.models.sales.store", capture_final_plan)
    sales_typed_model(spark, str(tmp_path))
    assert join in plans["sales_text"]


def test_large_typed_model_keeps_duplicates_and_invalid_values_but_drops_null_keys(
    spark, as_if_large, tmp_path
):
    base_row = {
        "row_id": 1,
        "clinic_id": 1,
        "exported_at": datetime(2025, 6, 2),
        "dataehora": "1/3/2025 9:00",
    }
    retained_cases = [
        {"amount": amount} for amount in ("1.234,50", "1.234,50", "80.00", "NA", None)
    ]
    dropped_cases = [
        {"clinic_id": None},
        {"exported_at": None},
        {"dataehora": None},
        {"exported_at": datetime(2025, 6, 1)},
    ]
    typed_df = sales_typed_model(
        spark,
        write_tables(
            tmp_path,
            sale_rows=[
                {**base_row, **overrides}
                for overrides in retained_cases + dropped_cases
            ],
        ),
    )
    expected = [
        (None, False),
        (None, False),
        (None, True),
        (Decimal("1234.50"), False),
        (Decimal("1234.50"), False),
    ]
    assert to_sorted_rows(typed_df.select("amount", "amount_unreadable")) == expected


def test_with_group_min_spreads_hot_key_across_tasks(lopsided, as_if_large):
    result_df = with_group_min(lopsided, ["key"], "id")
    assert largest_task_share(result_df) < 1 / 3
    assert to_sorted_rows(
        result_df.where("key = 0").select("least", "group_size").distinct()
    ) == [(0, 30_000)]


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, lopsided, as_if_large, tmp_path
):
    date_col = when(col("id") < 10, "2025-03-01").otherwise("2025-03-02").cast("date")
    day_table(spark, str(tmp_path / "table")).append(
        lopsided.withColumn("date", date_col)
    )
    assert len(get_data_file_mtimes(tmp_path / "table" / "date=2025-03-01")) == 1
    assert len(get_data_file_mtimes(tmp_path / "table" / "date=2025-03-02")) > 3


def test_connected_components_converges_in_few_iterations_on_chain_and_star_graphs(
    spark, monkeypatch
):
    iterations = []
    original_table = Scratch.table
    existing_folders = set(Path(get_shared_folder(spark)).glob("quayside-*"))
    monkeypatch.setattr(
        Scratch,
        "table",
        lambda scratch, edges_df: iterations.append(edges_df)
        or original_table(scratch, edges_df),
    )
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "node int, other int"))
    assert to_sorted_rows(roots_df) == [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 2001)),
    ]
    assert 1 < len(iterations) <= 10
    assert (
        len(set(Path(get_shared_folder(spark)).glob("quayside-*")) - existing_folders)
        == 1
    )
