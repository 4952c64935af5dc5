"""Jobs that publish one dataset from an inbox of export files.

These jobs first unpack the `export_files` table into an inbox. To process an inbox that clinics deliver
to directly, call `land_inbox` with that folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from quayside.datasets import CLIENTS, DEBTS, SALES, Dataset
from quayside.functions.text import column_named
from quayside.operators.landing import LandingZone, strays
from quayside.session import run_concurrently, resolve_run_folder
from quayside.sources.inbox import deliver, list_inbox_files
from quayside.sources.scratch import written
from quayside.sources.stored import report
from quayside.sources.tables import load_table


def land_inbox(
    spark: SparkSession, inbox: str, dataset: Dataset, output: str, run: str = "manual"
) -> DataFrame:
    """Ingest a dataset's new files from an inbox, and return its full published table.

    Rejected files and the count of dropped records are reported in the table `<output>/ledger/<dataset>`.
    Files that cannot be matched to a dataset or clinic are reported in `<output>/strays`.
    """
    zone = LandingZone(spark, output, inbox)
    with written(list_inbox_files(spark, inbox)) as files:
        run_concurrently(
            spark,
            partial(zone.land, files, dataset, run),
            partial(report, strays(files), output, "strays"),
        )
    return zone.table(dataset).read()


def sales_export_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish sales by date. A clinic's newer file overwrites the dates it contains."""
    return _select_renamed(
        _publish_dataset(spark, data_dir, SALES, output),
        sale_date="date",
        file_id="file_id",
        dataehora="Dataehora",
        cod_venda="Cod_Venda",
        cliente="Cliente",
        produto_servico="Produto_Servico",
        preco_total="Preco_Total",
        observacao="Observacao",
    )


def debts_export_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish accounts payable by due date. A clinic's newer file overwrites the dates it contains."""
    return _select_renamed(
        _publish_dataset(spark, data_dir, DEBTS, output),
        due_date="date",
        file_id="file_id",
        data="Data",
        nodoc="NoDoc",
        fornecedor="Fornecedor",
        valor="Valor(R$)",
        data_pagamento="Data_Pagamento",
        descricao="Descricao",
    )


def clients_snapshot_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each clinic's latest valid snapshot of clients and animals, replacing all earlier snapshots."""
    return _select_renamed(
        _publish_dataset(spark, data_dir, CLIENTS, output),
        file_id="file_id",
        cod_cliente="Cod.Cliente",
        nome="Nome",
        telefone="Telefone",
        e_mail="E_mail",
        cod_animal="Cod_Animal",
        nomedoanimal="Nomedoanimal",
        especie="Especie",
    )


def clinic_run_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore an interrupted sales run from its `load_log`, then resume it with the unfinished files.

    Returns, for each sales file, the phase that loaded it and its final published day and record counts.
    """
    output = resolve_run_folder(spark, output)
    inbox = _unpack_to_inbox(spark, data_dir, SALES, output)
    completed_ids = (
        load_table(spark, data_dir, "load_log")
        .filter(col("state") == "done")
        .select("file_id")
        .distinct()
    )

    zone = LandingZone(spark, output, inbox)
    with written(list_inbox_files(spark, inbox)) as files:
        zone.land(files.join(completed_ids, "file_id", "left_semi"), SALES, "earlier")
        zone.land(files, SALES, "resumed")

    published_counts = (
        zone.table(SALES)
        .read()
        .groupBy("file_id")
        .agg(
            count_distinct("date").alias("published_days"),
            count("*").alias("published_records"),
        )
    )
    processed_files = zone.consumed(SALES).select(
        "file_id", "clinic_id", col("run").alias("phase"), "sound"
    )
    return processed_files.join(published_counts, "file_id", "left").fillna(
        0, ["published_days", "published_records"]
    )


def _unpack_to_inbox(
    spark: SparkSession, data_dir: str, dataset: Dataset, output: str
) -> str:
    inbox = f"{output}/inbox"
    deliver(
        load_table(spark, data_dir, "export_files").filter(
            col("file_name") == dataset.file_name
        ),
        inbox,
    )
    return inbox


def _publish_dataset(
    spark: SparkSession, data_dir: str, dataset: Dataset, output: str | None
) -> DataFrame:
    output = resolve_run_folder(spark, output)
    return land_inbox(
        spark, _unpack_to_inbox(spark, data_dir, dataset, output), dataset, output
    )


def _select_renamed(published: DataFrame, **columns: str) -> DataFrame:
    return published.select(
        "clinic_id",
        *[column_named(source).alias(alias) for alias, source in columns.items()],
    )
