"""The three exports that each clinic's practice software produces."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from quayside.functions.dates import DAY_FORMAT, TIME_FORMAT, DateFormat


@dataclass(frozen=True)
class Dataset:
    """A full-snapshot export: a clinic's latest export replaces all earlier ones.

    Attributes:
        name: the dataset name used in reports.
        file_name: the exact name of its export files.
        separator: the field delimiter.
        fields: the expected normalized column names. Every published table has at least these.
        folder: the folder of the published table.
        row_table: the input table of exports that are already parsed into rows.
    """

    name: str
    file_name: str
    separator: str
    fields: tuple[str, ...]
    folder: str
    row_table: str


@dataclass(frozen=True)
class DailyDataset(Dataset):
    """A date-range export: a newer export overwrites only the days it contains.

    Attributes:
        date_format: the format of its dates.
        date_field: the normalized name of the date field in an export file.
        date_column: the name of the date column in the row table.
        amount_field: the normalized name of the monetary amount field in an export file.
    """

    date_format: DateFormat
    date_field: str
    date_column: str
    amount_field: str


SALES = DailyDataset(
    name="sales",
    file_name="Vendas.csv",
    separator=";",
    fields=(
        "Dataehora",
        "Cod_Venda",
        "No",
        "Cliente",
        "Animal",
        "Produto_Servico",
        "Qtd.",
        "Preco_Total",
        "Situacao",
        "Observacao",
    ),
    folder="sales",
    row_table="sale_rows",
    date_format=TIME_FORMAT,
    date_field="Dataehora",
    date_column="dataehora",
    amount_field="Preco_Total",
)
DEBTS = DailyDataset(
    name="debts",
    file_name="contas-a-pagar.csv",
    separator=",",
    fields=(
        "Data",
        "NoDoc",
        "Fornecedor",
        "Categoria",
        "Valor(R$)",
        "Data_Pagamento",
        "Descricao",
    ),
    folder="debts",
    row_table="debt_rows",
    date_format=DAY_FORMAT,
    date_field="Data",
    date_column="data",
    amount_field="Valor(R$)",
)
CLIENTS = Dataset(
    name="clients",
    file_name="Animais_e_Clientes.csv",
    separator=";",
    fields=(
        "Cod.Cliente",
        "Nome",
        "Telefone",
        "E_mail",
        "Cod_Animal",
        "Nomedoanimal",
        "Especie",
        "Nascimento",
    ),
    folder="clients_animals",
    row_table="client_rows",
)

DAILY_DATASETS = (SALES, DEBTS)
DATASETS = (SALES, DEBTS, CLIENTS)


def dataset_name_for_file(file_name: Column) -> Column:
    """Return a file's dataset name, or null for copies, partial downloads and other unrecognized files."""
    return coalesce(
        *[when(file_name == dataset.file_name, dataset.name) for dataset in DATASETS]
    )


def lookup_by_dataset(
    get_value: Callable[..., Column | str], datasets: Sequence[Dataset] = DATASETS
) -> Column:
    """Apply `get_value` to the dataset named in the row's `dataset` column, so one scan covers all datasets."""
    return coalesce(
        *[
            when(col("dataset") == dataset.name, get_value(dataset))
            for dataset in datasets
        ]
    )
