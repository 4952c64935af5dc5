"""Brute-force reference implementations of the export-file and staged-file jobs."""

import hashlib
import re
from datetime import date

from tests.brute_force.values import (
    ParsedCsv,
    parse_amount,
    clean,
    decode,
    group_by,
    parse_iso_date,
    midnight_of,
    present,
    time_of,
    sum_amounts,
)

DATASET_BY_FILE_NAME = {
    "Vendas.csv": "sales",
    "contas-a-pagar.csv": "debts",
    "Animais_e_Clientes.csv": "clients",
}
DATE_FIELDS = {"sales": ("Dataehora", time_of), "debts": ("Data", midnight_of)}


class Export(ParsedCsv):
    def __init__(self, row):
        self.id = row["file_id"]
        self.clinic = row["clinic_id"]
        self.dataset = DATASET_BY_FILE_NAME[row["file_name"]]
        self.exported_at = row["exported_at"]
        super().__init__(
            decode(row["content"])[1], "," if self.dataset == "debts" else ";", clean
        )
        self.verdict, self.first_bad = self._judge()
        self.sound = self.verdict in ("ok", "no_dates")

    def _judge(self):
        if not self.header:
            return "empty", None
        if self.long_records:
            return "long_record", self.long_records[0]
        if self.dataset == "clients":
            return "ok", None
        date_column, parse_date = DATE_FIELDS[self.dataset]
        if date_column not in self.names:
            return "no_date_column", None
        for record_number, text in enumerate(self.column(date_column), 1):
            if text is not None and not parse_date(text):
                return "bad_date", record_number
        return (
            "no_dates" if self.records and not any(self.column(date_column)) else "ok"
        ), None

    def by_day(self):
        date_column, parse_date = DATE_FIELDS[self.dataset]
        dated_records = [
            record for record in self.records if self.value(record, date_column)
        ]
        return group_by(
            dated_records,
            lambda record: parse_date(self.value(record, date_column)).date(),
        )


def _load_exports(tables, dataset=None):
    """Parse the recognized export files, oldest first, optionally filtering to one dataset."""
    rows = sorted(
        tables["export_files"], key=lambda row: (row["exported_at"], row["file_id"])
    )
    return [
        Export(row)
        for row in rows
        if row["file_name"] in DATASET_BY_FILE_NAME
        and dataset in (None, DATASET_BY_FILE_NAME[row["file_name"]])
    ]


def _get_published_days(tables, dataset):
    partitions = {}
    for file in _load_exports(tables, dataset):
        if file.sound:
            partitions.update(
                {
                    (file.clinic, day): (file, day, records)
                    for day, records in file.by_day().items()
                }
            )
    return list(partitions.values())


def _get_latest_snapshots(tables):
    return {
        file.clinic: file for file in _load_exports(tables, "clients") if file.sound
    }


def file_encoding_detect(tables):
    for row in tables["export_files"]:
        encoding, text = decode(row["content"])
        yield row["file_id"], encoding, len(row["content"]), len(text), hashlib.md5(
            text.encode()
        ).hexdigest()


def column_names(header):
    names = []
    for position, field in enumerate(header):
        duplicate_index = header[:position].count(field)
        base_name = (
            clean(
                f"Unnamed: {position}"
                if not field
                else f"{field}.{duplicate_index}" if duplicate_index else field
            )
            or f"col_{position}"
        )
        name, suffix = base_name, 2
        while name.lower() in map(str.lower, names):
            name, suffix = f"{base_name}_{suffix}", suffix + 1
        names.append(name)
    return names


def file_header_normalize(tables):
    for file in _load_exports(tables):
        for position, name in enumerate(column_names(file.header)):
            yield file.id, position, file.header[position], name


def file_header_drift(tables):
    files_with_header = [file for file in _load_exports(tables) if file.header]
    for files in group_by(
        files_with_header, lambda file: (file.clinic, file.dataset)
    ).values():
        for previous, current in zip(files, files[1:]):
            for name in {*previous.names, *current.names} - {""}:
                old_index, new_index = (
                    file.names.index(name) if name in file.names else None
                    for file in (previous, current)
                )
                if old_index != new_index:
                    change = (
                        "added"
                        if old_index is None
                        else "removed" if new_index is None else "moved"
                    )
                    yield current.id, name, previous.id, change, old_index, new_index


def file_strict_validation(tables):
    for file in _load_exports(tables):
        yield file.id, file.dataset, len(file.records), file.verdict, file.first_bad


def file_ragged_records(tables):
    for file in _load_exports(tables):
        for record_number, record in enumerate(file.records, 1):
            if len(record) != len(file.header):
                kind = "long" if len(record) > len(file.header) else "short"
                yield file.id, record_number, kind, len(record), len(
                    file.header
                ), present(record[0])


def file_input_status(tables):
    for run_key, files in group_by(
        _load_exports(tables), lambda file: (file.clinic, file.exported_at.date())
    ).items():
        for dataset in DATASET_BY_FILE_NAME.values():
            dataset_files = [file for file in files if file.dataset == dataset]
            if dataset_files:
                count = len(dataset_files[-1].records)
                yield *run_key, dataset, len(dataset_files), dataset_files[
                    -1
                ].id, count, ("present" if count else "empty")
            else:
                yield *run_key, dataset, 0, None, 0, "missing"


def _join_quoted(texts):
    return "|".join('"' + text.replace('"', '""') + '"' for text in texts)


def _format_landing_line(file, record):
    return _join_quoted(
        present(text) or "" for text in record + [""] * (len(file.header) - len(record))
    )


def file_landing_rewrite(tables):
    for file in _load_exports(tables):
        for record_number, record in enumerate(
            file.records if file.is_table else [], 1
        ):
            yield file.id, record_number, _format_landing_line(file, record)


def day_file_contents(tables):
    for dataset in DATE_FIELDS:
        for file, day, records in _get_published_days(tables, dataset):
            lines = [
                _join_quoted(column_names(file.header)),
                *(_format_landing_line(file, record) for record in records),
            ]
            yield file, f"{dataset}_{day}.csv", len(records), "".join(
                line + "\n" for line in lines
            ).encode()


def export_day_files(tables):
    for file, name, record_count, content in day_file_contents(tables):
        yield file.clinic, name, file.id, record_count, f"{file.clinic}/{name}", len(
            content
        )


def sales_files_lenient_load(tables):
    for file in _load_exports(tables, "sales"):
        for record_number, record in enumerate(file.records, 1):
            raw_timestamp, sale_code, amount = file.values(
                record, "Dataehora Cod_Venda Preco_Total"
            )
            if len(record) > len(file.header):
                yield file.id, record_number, "long", None, None, None
            elif not time_of(raw_timestamp):
                yield file.id, record_number, (
                    "bad_time" if raw_timestamp else "undated"
                ), None, None, None
            else:
                yield file.id, record_number, "loaded", time_of(
                    raw_timestamp
                ), sale_code, parse_amount(amount)


def export_files_union_by_name(tables):
    columns = {}
    for file in _load_exports(tables):
        file.names = [name.lower() for name in file.names]
        for name in set(file.names) - {""} if file.is_table else []:
            columns.setdefault((file.dataset, name), []).append(file.column(name))
    for key, file_columns in columns.items():
        values = [value for column in file_columns for value in column if value]
        yield *key, len(file_columns), len(values), sum(map(len, values))


def _get_published_records(tables, dataset, names):
    for file, day, records in _get_published_days(tables, dataset):
        for record in records:
            yield file.clinic, day, file.id, *file.values(record, names)


def sales_export_publish(tables):
    return _get_published_records(
        tables,
        "sales",
        "Dataehora Cod_Venda Cliente Produto_Servico Preco_Total Observacao",
    )


def debts_export_publish(tables):
    return _get_published_records(
        tables, "debts", "Data NoDoc Fornecedor Valor(R$) Data_Pagamento Descricao"
    )


def clients_snapshot_publish(tables):
    names = "Cod.Cliente Nome Telefone E_mail Cod_Animal Nomedoanimal Especie"
    for clinic_id, file in _get_latest_snapshots(tables).items():
        for record in file.records:
            yield clinic_id, file.id, *file.values(record, names)


def clinic_run_resume(tables):
    loaded_ids = {
        entry["file_id"] for entry in tables["load_log"] if entry["state"] == "done"
    }
    partitions_by_file = group_by(
        _get_published_days(tables, "sales"), lambda partition: partition[0].id
    )
    for file in _load_exports(tables, "sales"):
        row_counts = [
            len(records) for _, _, records in partitions_by_file.get(file.id, [])
        ]
        yield file.id, file.clinic, (
            "earlier" if file.id in loaded_ids else "resumed"
        ), file.sound, len(row_counts), sum(row_counts)


def clinic_elt_run(tables):
    snapshots = _get_latest_snapshots(tables)
    sales, debts = (
        group_by(
            _get_published_days(tables, dataset), lambda partition: partition[0].clinic
        )
        for dataset in ("sales", "debts")
    )
    for clinic_id in {row["clinic_id"] for row in tables["export_files"]}:
        partitions = sales.get(clinic_id, [])
        sale_lines = [
            file.values(record, "Cod_Venda Preco_Total")
            for file, _, records in partitions
            for record in records
        ]
        last_day = max((day for _, day, _ in partitions), default=None)
        if last_day is None or last_day < date(2025, 7, 2):
            model_result = "stale", None, None
        elif any(sale_code is None for sale_code, _ in sale_lines):
            model_result = "failed", None, None
        else:
            model_result = (
                "built",
                len(partitions),
                sum_amounts(amount for _, amount in sale_lines),
            )
        client_row_count = (
            len(snapshots[clinic_id].records) if clinic_id in snapshots else 0
        )
        yield clinic_id, client_row_count, len(sale_lines), sum(
            len(records) for *_, records in debts.get(clinic_id, [])
        ), last_day, *model_result


def stream_export_files_publish(tables):
    for dataset, amount_column in (("sales", "Preco_Total"), ("debts", "Valor(R$)")):
        for file, day, records in _get_published_days(tables, dataset):
            amount = sum_amounts(
                file.value(record, amount_column) for record in records
            )
            yield dataset, file.clinic, day, file.id, len(records), amount


def staged_files_select(tables):
    for row in tables["staged_files"]:
        name = row["file_name"]
        matches = {
            "suffix": name.endswith("clients_animals_full.csv"),
            "prefix": name.startswith("sales_"),
            "both": name.endswith(".tmp"),
            "other": name.startswith("stock_"),
        }
        for selection in filter(matches.get, matches):
            yield selection, row["file_id"], name, len(
                ParsedCsv(row["content"], "|").records
            )


def staged_day_check(tables):
    for row in tables["staged_files"]:
        name_match = re.fullmatch(r"(sales|debts)_(.*)\.csv", row["file_name"])
        if name_match and (day := parse_iso_date(name_match[2])):
            date_column, parse_date = DATE_FIELDS[name_match[1]]
            timestamps = [
                parse_date(text)
                for text in ParsedCsv(row["content"], "|").column(date_column)
            ]
            mismatch_count = sum(
                timestamp.date() != day for timestamp in timestamps if timestamp
            )
            yield row["file_id"], name_match[1], day, len(timestamps), timestamps.count(
                None
            ), mismatch_count
