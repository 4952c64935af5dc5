"""Test incremental ingestion from an inbox into the landing zone. All input files are synthetic."""

import json
import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.datasets import CLIENTS, DEBTS, SALES
from quayside.operators.landing import LandingZone
from quayside.plans.exports.downloads import run_download_folders
from quayside.plans.exports.flow import rebuild_daily_sales, run_clinic_flow
from quayside.sources.inbox import scan_inbox
from quayside.sources.storage import Location
from quayside.sources.stored import StoredTable
from quayside.streaming.clinic import watch_inbox
from tests.helpers import Stop, get_data_file_mtimes, put_files, to_sorted_rows, stop


class Site:
    """A test landing zone whose inbox and output paths contain a space and a percent sign."""

    def __init__(self, spark, folder):
        self.inbox = folder / "in box%20"
        self.output = folder / "out put%20"
        self.zone = LandingZone(
            spark, str(self.output), str(self.inbox), part_bytes=256
        )

    def deliver(self, dataset, file_id, content, clinic=7):
        """Write an export file to the inbox, using `file_id` as its export day in June."""
        put_files(
            self.inbox,
            {
                f"{clinic}/2025-06-{file_id:02}T08-00-00_{file_id}_{dataset.file_name}": content
            },
        )

    def land(self, dataset):
        self.zone.land(scan_inbox(self.zone.spark, str(self.inbox)), dataset, "test")

    def published(self, dataset, *columns):
        return to_sorted_rows(self.zone.table(dataset).read().select(*columns))


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def test_incremental_runs_overwrite_dates_backfill_and_evolve_schema(site):
    site.deliver(SALES, 5, "Data e hora;Cód/Venda\n1/3/2025 9:00;a\n2/3/2025 9:00;b\n")
    site.deliver(SALES, 1, "Data e hora;Cód/Venda\n2/3/2025 9:00;c\n", clinic=8)
    site.land(SALES)
    first_day_mtimes = get_data_file_mtimes(site.output / "sales" / "date=2025-03-01")

    site.deliver(
        SALES, 6, "Loja;Cód/Venda;Data e hora\nSul;d;2/3/2025 9:00\n".encode("cp1252")
    )
    site.deliver(
        SALES,
        4,
        "Data e hora;Cód/Venda\n1/3/2025 9:00;late\n3/3/2025 9:00;e\n".encode("utf-16"),
    )
    site.land(SALES)
    assert site.published(SALES, "Cod_Venda", "Loja") == [
        ("a", None),
        ("c", None),
        ("d", "Sul"),
        ("e", None),
    ]
    assert (
        get_data_file_mtimes(site.output / "sales" / "date=2025-03-01")
        == first_day_mtimes
    )

    mtimes_before = get_data_file_mtimes(site.output)
    site.land(SALES)
    assert get_data_file_mtimes(site.output) == mtimes_before


def test_date_partitions_are_written_in_landing_format(site):
    site.deliver(
        DEBTS, 1, 'Data,Descrição,Categoria\n1/3/2025," a,""b"" ",NA\n,undated,\n'
    )
    site.land(DEBTS)
    (path,) = (site.output / "debts" / "date=2025-03-01").glob("*.csv")
    header, record = path.read_text(encoding="utf-8").splitlines()
    assert header.endswith(
        '|"Data"|"NoDoc"|"Fornecedor"|"Categoria"|"Valor(R$)"|"Data_Pagamento"|"Descricao"'
    )
    assert record.endswith('|"1/3/2025"|""|""|""|""|""|" a,""b"" "')
    assert to_sorted_rows(
        site.zone.consumed(DEBTS).select("record_count", "undated_count")
    ) == [(2, 1)]


def test_invalid_record_in_last_part_rejects_entire_file(site):
    records = '1/3/2025,"two\nlines"\n' * 100
    site.deliver(DEBTS, 1, "Data,Descrição\n" + records)
    site.deliver(DEBTS, 2, "Data,Descrição\n" + records + "31/2/2025,\n")
    site.deliver(DEBTS, 3, "")
    site.land(DEBTS)
    assert site.published(DEBTS, "file_id", "record_no") == [
        (1, record_no) for record_no in range(1, 101)
    ]
    rejected_df = site.zone.rejected(DEBTS).select(
        "file_id", "verdict", "first_bad_record"
    )
    assert to_sorted_rows(rejected_df) == [(2, "bad_date", 101), (3, "empty", None)]


def test_retry_after_failed_ledger_write_does_not_duplicate_rows(site, monkeypatch):
    site.deliver(DEBTS, 1, "Data\n1/3/2025\n1/3/2025\n")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(StoredTable, "append", stop)
        site.land(DEBTS)
    site.land(DEBTS)
    assert site.published(DEBTS, "record_no") == [(1,), (2,)]
    assert site.zone.consumed(DEBTS).count() == 1


def test_files_are_deduplicated_per_clinic(site):
    site.deliver(DEBTS, 1, "Data\n1/3/2025\n")
    site.deliver(DEBTS, 1, "Data\n1/3/2025\n", clinic="7/copies")
    site.land(DEBTS)
    site.deliver(DEBTS, 1, "Data\n1/3/2025\n", clinic=8)
    site.land(DEBTS)
    assert site.published(DEBTS, "clinic_id") == [(7,), (8,)]


def test_snapshot_survives_failed_run_and_is_cleared_by_newer_empty_export(
    site, monkeypatch
):
    site.deliver(CLIENTS, 1, "Nome\nAna\n")
    site.land(CLIENTS)
    site.deliver(CLIENTS, 3, "Nome\n")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(StoredTable, "_write", stop)
        site.land(CLIENTS)
    assert site.published(CLIENTS, "Nome") == [("Ana",)]

    site.land(CLIENTS)
    site.deliver(CLIENTS, 2, "Nome\nLate\n")
    site.land(CLIENTS)
    assert site.published(CLIENTS, "Nome") == []


def test_snapshot_stays_consistent_after_interrupted_swap(site, monkeypatch):
    site.deliver(CLIENTS, 1, "Nome\nAna\n")
    site.deliver(CLIENTS, 1, "Nome\nBia\n", clinic=8)
    site.land(CLIENTS)
    site.deliver(CLIENTS, 2, "Nome\nEva\n")
    move_to = Location.move_to
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            Location, "move_to", lambda source, target: stop(move_to(source, target))
        )
        site.land(CLIENTS)
    assert site.published(CLIENTS, "Nome") == [("Ana",), ("Bia",)]
    site.land(CLIENTS)
    assert site.published(CLIENTS, "Nome") == [("Bia",), ("Eva",)]


def test_file_parsed_as_header_only_does_not_add_columns_or_block_other_clinics(site):
    site.deliver(
        CLIENTS,
        1,
        "Nome;Telefone\r" + "".join(f"name {i};{i}\r" for i in range(25_000)),
    )
    site.deliver(CLIENTS, 1, "Nome\nBia\n", clinic=8)
    site.land(CLIENTS)
    assert site.published(CLIENTS, "clinic_id", "Nome") == [(8, "Bia")]
    assert site.zone.table(CLIENTS).schema().names[4:] == list(CLIENTS.fields)


def test_oversized_file_is_rejected_without_blocking_other_files(site):
    site.zone = replace(site.zone, max_part_bytes=1024)
    site.deliver(CLIENTS, 1, "Nome\nAna\n")
    site.deliver(CLIENTS, 2, "Nome\r" + "Eva\r" * 1000)
    site.deliver(CLIENTS, 1, "Nome\nBia\n", clinic=8)
    site.land(CLIENTS)
    assert site.published(CLIENTS, "clinic_id", "Nome") == [(7, "Ana"), (8, "Bia")]
    assert to_sorted_rows(
        site.zone.rejected(CLIENTS).select("clinic_id", "file_id", "verdict")
    ) == [(7, 2, "oversized")]


def test_wide_export_preserves_extra_fields_in_one_json_column(site):
    extra_fields = [{"name": f"c{i}", "value": f"{i};"} for i in range(25_000)]
    header, record = (
        ";".join(f'"{field[key]}"' for field in extra_fields)
        for key in ("name", "value")
    )
    site.deliver(CLIENTS, 1, f"{header};Nome\n{record};Ana\n")
    site.deliver(CLIENTS, 1, "Nome\nBia\n", clinic=8)
    site.land(CLIENTS)
    (client_name, extra_json), second_row = site.published(
        CLIENTS, "Nome", "other_fields"
    )
    assert (client_name, json.loads(extra_json), second_row) == (
        "Ana",
        extra_fields,
        ("Bia", None),
    )
    assert site.zone.table(CLIENTS).schema().names[4:] == [
        *CLIENTS.fields,
        "other_fields",
    ]


def test_watch_inbox_reingests_overwritten_export(site):
    for code in ("first", "second"):
        put_files(
            site.inbox,
            {
                "7/contas-a-pagar.csv": f"Data,NoDoc\n1/3/2025,{code}\n",
                "7/Vendas.csv": "",
            },
        )
        watch_inbox(site.zone).awaitTermination()
        assert site.published(DEBTS, "NoDoc") == [(code,)]
    assert to_sorted_rows(site.zone.rejected(SALES).select("verdict").distinct()) == [
        ("empty",)
    ]


def test_files_without_matching_clinic_or_dataset_are_reported(spark, site):
    reasons = {
        "Vendas.csv": "no_clinic",
        "norte/Vendas.csv": "no_clinic",
        "7/_old/Vendas.csv": "hidden",
    }
    reasons["7/notes.txt"] = "unknown_name"
    put_files(site.inbox, dict.fromkeys(reasons, "Data e hora\n1/3/2025 9:00\n"))
    site.zone.land_all(scan_inbox(spark, str(site.inbox)), "test")
    assert (
        dict(
            spark.read.parquet(str(site.output / "strays"))
            .select("path", "reason")
            .collect()
        )
        == reasons
    )
    assert site.published(SALES, "clinic_id") == []


@pytest.mark.parametrize("code_pages", [["cp850"], ["cp860", "cp850", "iso-8859-15"]])
def test_flat_inbox_with_legacy_encoding_is_ingested_for_given_clinic(
    spark, site, code_pages
):
    texts = {
        SALES: "Data e hora\n1/3/2025 9:00\n",
        DEBTS: "Data\n1/3/2025\n",
        CLIENTS: "Espécie\nCão pêlo-duro\n",
    }
    put_files(
        site.inbox,
        {dataset.file_name: text.encode("cp850") for dataset, text in texts.items()},
    )
    clinics_df = run_clinic_flow(
        spark, str(site.inbox), str(site.output), date(2025, 3, 2), None, 42, code_pages
    )
    assert [row[:4] for row in to_sorted_rows(clinics_df)] == [(42, 1, 1, 1)]
    assert site.published(CLIENTS, "Especie") == [("Cão pêlo-duro",)]


def test_downloads_are_published_as_named_files_and_rerun_is_noop(spark, site):
    folders_df = spark.createDataFrame(
        [("north", 7)], "folder string, clinic_id bigint"
    )

    def run_downloads(run_id):
        return to_sorted_rows(
            run_download_folders(
                folders_df, str(site.inbox), str(site.output), run_id
            ).select("target", "run")
        )

    first_path, second_path = (
        f"debts/date=2025-03-0{day}/debts_2025-03-0{day}.csv" for day in (1, 2)
    )
    put_files(
        site.inbox,
        {
            "north/contas-a-pagar.csv": "Nº Doc,Data\nb,1/3/2025\nc,2/3/2025\na,1/3/2025\nd,\n"
        },
    )
    assert run_downloads("one") == [(first_path, "one"), (second_path, "one")]
    put_files(site.inbox, {"north/contas-a-pagar.csv": "Data\n2/3/2025\n"})
    put_files(site.inbox, {"north/Vendas.csv": "x\n", "north/a.txt": ""})
    assert run_downloads("two") == [(first_path, "one"), (second_path, "two")]
    assert (
        site.output / "published/7" / first_path
    ).read_text() == '"NoDoc"|"Data"\n"b"|"1/3/2025"\n"a"|"1/3/2025"\n'
    rejected_df = spark.read.parquet(str(site.output / "unsound_downloads"))
    assert to_sorted_rows(rejected_df.select("verdict")) == [("no_date_column",)]

    mtimes_before = get_data_file_mtimes(site.output)
    run_downloads("three")
    assert (
        get_data_file_mtimes(site.output) == mtimes_before
        and len(get_data_file_mtimes(site.inbox)) == 3
    )


def test_batch_scan_skips_files_already_consumed_by_stream(site):
    put_files(site.inbox, {"7/June 2/contas-a-pagar.csv": "Data\n1/3/2025\n"})
    os.utime(site.inbox / "7/June 2/contas-a-pagar.csv", ns=(0, 86_400_123_456_789))
    watch_inbox(site.zone).awaitTermination()
    site.land(DEBTS)
    consumed_df = site.zone.consumed(DEBTS).select("clinic_id", "exported_at", "run")
    assert to_sorted_rows(consumed_df) == [
        (7, datetime(1970, 1, 2, 0, 0, 0, 123_000), "batch 0")
    ]


def test_flow_builds_only_clinics_passing_freshness_and_quality_checks(spark, site):
    header = "Data e hora;Cód/Venda;Preço-Total\n"
    site.deliver(
        SALES, 1, header + "2/7/2025 9:00;a;1.000,50\n2/7/2025 9:00;b;junk\n", clinic=1
    )
    site.deliver(SALES, 2, header + "2/7/2025 9:00;NA;1,00\n", clinic=2)
    site.deliver(SALES, 3, header + "1/7/2025 23:59;a;1,00\n", clinic=3)
    expected = [
        (1, 0, 2, 0, date(2025, 7, 2), "built", 1, Decimal("1000.50")),
        (2, 0, 1, 0, date(2025, 7, 2), "failed", None, None),
        (3, 0, 1, 0, date(2025, 7, 1), "stale", None, None),
    ]
    for _ in range(2):
        assert (
            to_sorted_rows(
                run_clinic_flow(
                    spark, str(site.inbox), str(site.output), date(2025, 8, 1)
                )
            )
            == expected
        )
    steps = ["freshness", "test_results", "catalog", "warehouse/daily_sales"]
    completion_times = [
        max(get_data_file_mtimes(site.output / step).values()) for step in steps
    ]
    assert completion_times == sorted(completion_times)

    assert to_sorted_rows(
        rebuild_daily_sales(spark, str(site.output)).select("clinic_id")
    ) == [(1,), (2,), (3,)]
