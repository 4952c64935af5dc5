"""Freshness and data tests on the landed clinic tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, count, explode, when

from quayside.datasets import CLIENTS, DATASETS, DEBTS, SALES
from quayside.functions.arrays import string_array_literal
from quayside.operators.checks import (
    accepted_values,
    not_null,
    find_orphan_keys,
    run_checks,
    unique,
    with_freshness,
)
from quayside.operators.current import EXPORT_KEY, SALE_LINE_KEY, load_current
from quayside.operators.frames import union_with_label
from quayside.plans.defaults import ERROR_AFTER, RUN_DATE, WARN_AFTER
from quayside.sources.stored import store
from quayside.sources.tables import load_table

CHECKS = {
    SALES: (
        not_null("sale_code"),
        not_null("line_code"),
        not_null("amount"),
        accepted_values("status", ["Pago", "Em aberto", "Cancelado"]),
    ),
    DEBTS: (
        not_null("bill_code"),
        unique("bill_code", within=["clinic_id"]),
    ),
    CLIENTS: (
        not_null("client_code"),
        unique("pet_code", within=["clinic_id"]),
        accepted_values(
            "species", ["Canina", "Felina", "Equina", "Ave", "Roedor", "Réptil"]
        ),
    ),
}


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the latest export's age and freshness status per listed clinic and dataset at `as_of` (date or datetime)."""
    exports = {
        dataset.name: load_table(spark, data_dir, dataset.row_table).select(*EXPORT_KEY)
        for dataset in DATASETS
    }
    source_key = ["clinic_id", "dataset"]
    latest = (
        union_with_label("dataset", exports)
        .groupBy(source_key)
        .agg(F.max("exported_at").alias("max_loaded_at"))
    )
    clinics = load_table(spark, data_dir, "clinics")
    expected = clinics.select(
        "clinic_id", explode(string_array_literal(exports)).alias("dataset")
    )
    return with_freshness(
        expected.join(latest, source_key, "left"),
        "max_loaded_at",
        as_of,
        warn_after,
        error_after,
    )


def column_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the declared `CHECKS` on each table's current rows, and store the results."""
    results = {
        dataset.row_table: run_checks(load_current(spark, data_dir, dataset), checks)
        for dataset, checks in CHECKS.items()
    }
    return store(union_with_label("table_name", results), output, "column_tests")


def relationship_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store orphan keys: client and pet codes in current sales but not in the clinic's current client snapshot."""

    def unpivot_codes(df: DataFrame, *id_cols: str) -> DataFrame:
        return df.unpivot(
            ["clinic_id", *id_cols], ["client_code", "pet_code"], "test", "code"
        )

    orphan_keys = find_orphan_keys(
        unpivot_codes(load_current(spark, data_dir, SALES), "date"),
        unpivot_codes(load_current(spark, data_dir, CLIENTS)),
        key=["test", "clinic_id", "code"],
        first_date=F.min("date"),
        last_date=F.max("date"),
    )
    return store(orphan_keys, output, "orphan_codes")


def duplicate_key_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store duplicate published sale lines, labeled `repeat` (one version) or `conflict` (differing versions)."""
    # In current rows, the timestamp determines the date and the date determines the export, so both are redundant keys.
    # Grouping by them would reuse the preceding join's partitioning and prevent a skewed date from being split.
    versions = (
        load_current(spark, data_dir, SALES)
        .dropna(subset=SALE_LINE_KEY)
        .groupBy(*SALE_LINE_KEY, "dataehora", "amount", "status")
        .agg(
            count("*").alias("count"),
            F.max("date").alias("date"),
            F.max("exported_at").alias("exported_at"),
        )
    )
    # Both sets are bounded by the date range, and collect_set avoids the row expansion of two distinct counts.
    failures = (
        versions.groupBy(*SALE_LINE_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            array_size(collect_set("date")).cast("bigint").alias("day_count"),
            array_size(collect_set("exported_at")).cast("bigint").alias("export_count"),
        )
        .filter(col("row_count") > 1)
        .withColumn(
            "kind", when(col("version_count") == 1, "repeat").otherwise("conflict")
        )
    )
    return store(failures, output, "duplicate_sale_lines")
