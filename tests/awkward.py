"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including names and contact details, and malformed values are intentional. Values are
sampled from short lists, so duplicate keys, version ties and overlapping exports are common.
"""

import codecs
import random
from datetime import date, datetime, timedelta

MISSING = [None, "", "NA", "null", "#N/A N/A"]
TEXTS = [
    "plain",
    "007",
    " NA",
    "na",
    "-",
    " padded ",
    "ação – “x” €",
    "a;b,c|d",
    'say "hi"',
    '5" disk',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "tab\t",
    "#hash",
    "nul\0",
    "e\N{COMBINING ACUTE ACCENT} ß Ø ﬁ\xa0½",
    "日付 🐕",
]
DAYS = [
    "01/03/2025",
    "1/3/2025",
    "02/03/2025",
    "15/04/2025",
    "16/04/2025",
    "02/07/2025",
    "30/07/2025",
    "31/12/2049",
]
BAD_DAYS = [
    "31/02/2025",
    "01/25/2025",
    "01/03/0000",
    "01/03/2100",
    "01/03/25",
    " 01/03/2025",
    "2025-03-01",
    "١/٣/٢٠٢٥",
]
TIMES = [" 10:30", " 9:05", " 00:00", " 23:59"]
BAD_TIMES = [" 24:00", " 10:60", " 10:30:15", "  10:30", " 10:30\n", ""]
AMOUNTS = [
    "80,00",
    "1.234,50",
    "-5,25",
    "999999999999,99",
    "0,10",
    "R$ 80,00",
    "80.00",
    "1.23,00",
    "80,00\n",
]
CODES = ["000001", "000001", "1", "2", " 2", "3"]
EXPORT_TIMES = [
    datetime(2025, 1, 10),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 500),
    datetime(2025, 4, 20, 8),
    datetime(2025, 6, 1),
    datetime(2025, 7, 25),
    datetime(2025, 8, 3, 0, 0, 0, 1),
]
CITIES = ["Lima", "lima", "São Paulo", "NA", "001", "a/b=c%41", "[x]*", ""]
CLINIC_CITIES = {1: "Lima", 2: None, 3: "NA", 9: ""}
LOAD_STATES = ["done", "Done", "failed"]
MONDAYS = [
    date(2024, 12, 30),
    date(2025, 1, 6),
    date(2025, 4, 14),
    date(2025, 4, 21),
    date(2025, 7, 28),
]
ICONS = ["rain", "rain", "fog", "RAIN", "hail"]
NUMBERS = ["1", "-3", "12.5", "20.25", "007", "1e3", " 4", "warm", "9" * 19]
ENCODINGS = [
    ("utf-8", b""),
    ("utf-8", codecs.BOM_UTF8),
    ("cp1252", b""),
    ("utf-16-le", codecs.BOM_UTF16_LE),
    ("utf-16-be", codecs.BOM_UTF16_BE),
]
EDGE_CASE_HEADERS = [
    "",
    "",
    "Obs",
    "obs",
    "Obs",
    "日付",
    "a.b`c",
    "x／y\xa0z",
    'say "x"',
    "two\nlines",
    "it's\\${env:HOME}",
    "date",
    "file_id",
    "record",
    "city",
]


class RandomDataGenerator(random.Random):
    def value(self, common_values, edge_cases=MISSING, odd_share=0.2):
        return self.choice(edge_cases if self.random() < odd_share else common_values)

    def day(self, invalid_rate=0.1):
        return self.value([self.value(DAYS, BAD_DAYS, invalid_rate)], odd_share=0.1)

    def time(self, invalid_rate=0.1):
        return self.value(
            [
                self.value(DAYS, BAD_DAYS, invalid_rate)
                + self.value(TIMES, BAD_TIMES, invalid_rate)
            ]
        )

    def clinic(self):
        return self.choice([1, 1, 1, 2, 3, 4, -5])

    def csv(self, columns, separator):
        """Generate CSV text from a random subset of `columns`, a mapping of header names to value generators."""
        header = [name for name in columns if self.random() < 0.96] + self.sample(
            EDGE_CASE_HEADERS, self.randrange(3)
        )
        self.shuffle(header)
        records = [
            [columns.get(name, lambda: self.value(TEXTS))() for name in header]
            for _ in range(self.randrange(6))
        ]
        ragged_records = [
            self.value([record], [record[:1], record[:-1], record + [""]], 0.08)
            for record in records
        ]

        def format_field(text):
            needs_quotes = text.startswith('"') or any(
                char in text for char in separator + "\n"
            )
            return (
                '"' + text.replace('"', '""') + '"'
                if needs_quotes or self.random() < 0.2
                else text
            )

        lines = [
            separator.join(format_field(text or "") for text in record)
            for record in [header, *ragged_records]
        ]
        text = "".join(
            self.value([""], ["\n", "\r\n"], 0.1) + line + self.choice(["\n", "\r\n"])
            for line in lines
        )
        return self.value([text, text.rstrip("\r\n")], ["", "\n"], 0.05)


def _generate_export_files(rng):
    def random_text():
        return rng.value(TEXTS)

    def random_amount():
        return rng.value(AMOUNTS)

    sales_columns = {
        "Data e hora": lambda: rng.time(0.02),
        "Cód/Venda": lambda: rng.value(CODES, odd_share=0.05),
    }
    file_specs = {
        "Vendas.csv": (
            {**sales_columns, "Preço-Total": random_amount, "Observação": random_text},
            ";",
        ),
        "contas-a-pagar.csv": (
            {
                "Data": lambda: rng.day(0.03),
                "Valor (R$)": random_amount,
                "Descrição": random_text,
            },
            ",",
        ),
        "Animais_e_Clientes.csv": (
            {"Cód. Cliente": random_text, "Nome": random_text, "E-mail": random_text},
            ";",
        ),
    }
    for file_id in range(90):
        name = rng.choice(list(file_specs))
        encoding, bom = rng.choice(ENCODINGS)
        yield {
            "file_id": file_id - 3,
            "clinic_id": rng.clinic(),
            "file_name": rng.value(
                [name], ["vendas.csv", "Vendas (1).csv", "../a/b", ""], 0.1
            ),
            "exported_at": rng.choice(EXPORT_TIMES),
            "content": rng.value(
                [bom + rng.csv(*file_specs[name]).encode(encoding, "replace")],
                [b"", b"a\n\x81"],
                0.08,
            ),
        }


def _generate_staged_files(rng):
    valid_names = [
        "sales_2025-03-01.csv",
        "sales_2025-03-02.csv",
        "debts_2025-03-01.csv",
        "clients_animals_full.csv",
    ]
    edge_case_names = [
        "sales.csv",
        "sales_2025-02-31.csv",
        "sales_sales_2025-03-01.csv",
        "Sales_2025-03-01.csv",
        "sales_2025-03-01.csv.tmp",
        "old_clients_animals_full.csv",
        "sales_clients_animals_full.csv",
        "salesX.tmp",
    ]
    for file_id in range(50):
        yield {
            "file_id": file_id,
            "clinic_id": rng.clinic(),
            "file_name": rng.value(valid_names, edge_case_names, 0.4),
            "modified_at": rng.choice(EXPORT_TIMES[:2]),
            "content": rng.csv({"Dataehora": rng.time, "Data": rng.day}, "|"),
        }


def _generate_exported_rows(rng, count, **columns):
    for row_id in range(count):
        values = {
            name: source() if callable(source) else rng.value(source)
            for name, source in columns.items()
        }
        yield {
            "row_id": row_id,
            "clinic_id": rng.clinic(),
            "exported_at": rng.choice(EXPORT_TIMES),
            **values,
        }


def _generate_fetch(rng):
    monday = rng.choice(MONDAYS)
    fetched_at = datetime.fromordinal(monday.toordinal()) + timedelta(
        days=rng.choice([0, 6.9, 7, 17])
    )
    return {"city": rng.choice(CITIES), "semana": monday, "fetched_at": fetched_at}


def _generate_weather_files(rng):
    days = [f"2025-01-{day:02}" for day in range(1, 32)]
    columns = {
        **dict.fromkeys(
            ["tempmin", "temp", "tempmax", "uvindex"], lambda: rng.value(NUMBERS)
        ),
        "datetime": lambda: rng.value(days, ["2025-02-30", "2025-1-6", "NA"], 0.05),
        "description": lambda: rng.value(TEXTS),
        "icon": lambda: rng.value(ICONS),
    }
    for fetch_id in range(80):
        yield {
            "fetch_id": fetch_id,
            **_generate_fetch(rng),
            "body": rng.value([rng.csv(columns, ",")], [None, "Bad"], 0.1),
        }


def _generate_weather_days(rng):
    for _ in range(400):
        fetch = _generate_fetch(rng)
        metrics = ("tempmin", "temp", "tempmax", "humidity", "precip")
        row = {
            **fetch,
            **{
                name: rng.value([-3.5, 0.0, 12.25, 20.1, 1e-7], [None, float("nan")])
                for name in metrics
            },
            "datetime": rng.value(
                [fetch["semana"] + timedelta(days=rng.randrange(-1, 8))], [None], 0.1
            ),
            "description": rng.value(TEXTS),
            "icon": rng.value(ICONS),
        }
        yield from [row] * rng.choice([1, 1, 2])


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = RandomDataGenerator(seed)
    code_columns = dict.fromkeys(
        ["sale_code", "line_code", "client_code", "pet_code"], CODES
    )
    tables = {
        "clinics": [
            {"clinic_id": clinic_id, "city": city}
            for clinic_id, city in CLINIC_CITIES.items()
        ],
        "export_files": _generate_export_files(rng),
        "load_log": [
            {
                "file_id": rng.randrange(99),
                "logged_at": EXPORT_TIMES[0],
                "state": rng.choice(LOAD_STATES),
            }
            for _ in range(120)
        ],
        "staged_files": _generate_staged_files(rng),
        "sale_rows": _generate_exported_rows(
            rng,
            500,
            dataehora=rng.time,
            **code_columns,
            product=TEXTS,
            quantity=NUMBERS,
            amount=AMOUNTS,
            status=["Pago", "Cancelado", "pago"],
            note=[*TEXTS, "long " * 9000],
        ),
        "debt_rows": _generate_exported_rows(
            rng, 120, data=rng.day, bill_code=CODES, amount=AMOUNTS, paid_on=rng.day
        ),
        "client_rows": _generate_exported_rows(
            rng,
            200,
            client_code=CODES,
            client_name=["Zé", "Zé"],
            pet_code=CODES,
            pet_name=TEXTS,
            phone=[
                "(00) 0000-0000",
                "555-0100",
                "(11) 5555-0101",
                "1155550101",
                None,
                None,
                None,
            ],
            email=[
                " Ana@example.org",
                "ana@example.org",
                "É@example.org",
                "é@example.org",
                "none",
                None,
                None,
            ],
            species=["Canina", "canina", "Réptil"],
        ),
        "weather_cities": [{"city": city} for city in [*CITIES[1:], "Unfetched"]],
        "weather_files": _generate_weather_files(rng),
        "weather_days": _generate_weather_days(rng),
        "lineitem": [
            {
                "l_orderkey": 1,
                "l_linenumber": 1,
                "l_tax": 0.1,
                "l_returnflag": flag,
                "l_shipdate": ship_date,
            }
            for flag in ("", None, " NA ")
            for ship_date in (*EXPORT_TIMES, datetime(1500, 1, 1), None)
        ],
    }
    return {name: list(rows) for name, rows in tables.items()}
