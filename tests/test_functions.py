"""Test the column functions against the standard library. Invalid bytes and malformed quoting are intentional."""

import sys
from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, lit, split, struct, transform

from quayside.functions.dates import (
    DAY_FORMAT,
    TIME_FORMAT,
    mondays_between,
    parse_iso_day,
    previous_month_start,
)
from quayside.functions.delimited import (
    first_record,
    is_long,
    landing_line,
    split_fields,
    split_records,
    unquote,
)
from quayside.functions.encoding import decode_code_page, decode_text, detect_encoding
from quayside.functions.headers import unique_names
from quayside.functions.missing import MISSING_MARKERS, null_if_missing, normalize_nulls
from quayside.functions.numbers import parse_amount
from quayside.functions.text import ascii_fold
from tests.brute_force.exports import column_names
from tests.brute_force.values import ParsedCsv, decode, fold, present

# Each example runs a Spark job, so use a few examples with many values each.
few_large_examples = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def many(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=60)


def evaluate(spark, column_func, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_func(col("value"))).collect()]


def parse_csv(text, separator):
    records = split_records(text, lit(separator))
    return transform(
        records, lambda record: transform(split_fields(record, lit(separator)), unquote)
    )


def test_records_split_only_on_unquoted_newlines(spark):
    texts = ['a;"x;\r\n""y""";\r\n\r\n\n5" disk;b\rc;\\\n""', "", "\n\r\n", ";"]
    assert evaluate(spark, lambda text: parse_csv(text, ";"), texts) == [
        [["a", 'x;\r\n"y"', ""], ['5" disk', "b\rc", "\\"], [""]],
        [],
        [],
        [["", ""]],
    ]
    assert evaluate(
        spark, lambda text: first_record(text, lit(";")), ["\r\n\na;b\nc", "\n"]
    ) == ["a;b", None]


def test_unclosed_quote_does_not_merge_records(spark):
    assert evaluate(spark, lambda text: parse_csv(text, ";"), ['"a;b\nc;d']) == [
        [['"a', "b"], ["c", "d"]]
    ]


def test_parses_very_long_field(spark):
    field = 'x"\n;' * 200_000
    text = '"' + field.replace('"', '""') + '";last'
    assert evaluate(spark, lambda text: parse_csv(text, ";"), [text]) == [
        [[field, "last"]]
    ]


def test_is_long_ignores_quoted_separators(spark):
    records = ["a;b", "a;b;", '"a;;;";b', 'a";";b']
    assert evaluate(
        spark, lambda record: is_long(record, lit(";"), lit(2)), records
    ) == [False, True, False, True]


@few_large_examples
@given(many(st.lists(st.text('a"|;\\ \r\né🐕', max_size=5), min_size=1, max_size=3)))
def test_landing_line_round_trips(spark, records):
    results = evaluate(
        spark,
        lambda values: struct(
            landing_line(values), parse_csv(landing_line(values), "|")
        ),
        records,
        "array<string>",
    )
    for record, (line, parsed) in zip(records, results):
        assert parsed == [record] == [ParsedCsv(line, "|").header]


@few_large_examples
@given(
    many(
        st.tuples(
            st.sampled_from([b"", b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff"]),
            st.binary(max_size=6),
        )
    )
)
def test_decodes_arbitrary_bytes(spark, bom_payload_pairs):
    contents = [bom + payload for bom, payload in bom_payload_pairs]
    results = evaluate(
        spark,
        lambda raw: struct(detect_encoding(raw), decode_text(raw)),
        contents,
        "binary",
    )
    for content, (encoding, text) in zip(contents, results):
        expected_encoding, expected_text = decode(content)
        assert encoding == expected_encoding
        if "\N{REPLACEMENT CHARACTER}" in expected_text:
            assert "\N{REPLACEMENT CHARACTER}" in text
        else:
            assert text == expected_text


def test_invalid_last_byte_rules_out_utf8(spark):
    content = "é".encode() * 50_000 + b"\x80"
    assert evaluate(spark, decode_text, [content], "binary") == ["Ã©" * 50_000 + "€"]


def test_decodes_explicit_code_page(spark):
    content = "привет".encode("koi8-r")
    assert evaluate(
        spark, lambda raw: decode_code_page(raw, "koi8-r"), [content], "binary"
    ) == ["привет"]


def test_headers_are_normalized_to_unique_ascii_names(spark):
    cases = {
        "Data e hora;Cód/Venda;Preço-Total;Nº;Valor (R$)": "Dataehora;Cod_Venda;Preco_Total;No;Valor(R$)",
        "a;a;;b": "a;a.1;Unnamed:2;b",
        "A\xa0B;x／y;日付": "A B;x/y;col_2",
        "a;A;á;a_2": "a;A_2;a_3;a_2_2",
    }
    names = evaluate(
        spark, lambda header: array_join(unique_names(split(header, ";")), ";"), cases
    )
    assert names == list(cases.values())


@few_large_examples
@given(many(st.lists(st.text("aAá._12 日", max_size=3), min_size=1, max_size=5)))
def test_unique_names_matches_reference_implementation(spark, headers):
    assert evaluate(spark, unique_names, headers, "array<string>") == list(
        map(column_names, headers)
    )


def test_ascii_fold_matches_nfkd_for_all_unicode(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    relevant_chars = [char for char in characters if char.isprintable() or fold(char)]
    texts = [
        "".join(relevant_chars[start : start + 5000])
        for start in range(0, len(relevant_chars), 5000)
    ]
    assert evaluate(spark, ascii_fold, texts) == list(map(fold, texts))


def test_only_exact_missing_markers_become_null(spark):
    texts = [*MISSING_MARKERS, None, "", " ", "na", "Null", "NA ", "-", "it's"]
    expected = list(map(present, texts))
    assert evaluate(spark, null_if_missing, texts) == expected
    df = spark.createDataFrame(
        [(text, float("nan"), text) for text in texts],
        "`a.b` string, x double, kept string",
    )
    assert normalize_nulls(df, "a.b", "x").collect() == [
        (value, None, text) for value, text in zip(expected, texts)
    ]


def test_datetime_parsing_is_day_first_and_strict(spark):
    valid_cases = {
        "01/02/2025 10:30": datetime(2025, 2, 1, 10, 30),
        "9/3/2025 2:30": datetime(2025, 3, 9, 2, 30),
    }
    assert evaluate(spark, TIME_FORMAT.time, valid_cases) == list(valid_cases.values())
    expected_errors = {
        "29/02/2024 0:00": None,
        "NA": "missing",
        **dict.fromkeys(
            ["29/02/2025 10:00", "1/2/2025 24:00", "1/2/2025 1:60", "1/2/1899 1:00"],
            "impossible",
        ),
        **dict.fromkeys(
            [
                "1/2/2025",
                "1/2/25 1:00",
                "1/2/2025 1:00:00",
                "1/2/2025 1:00\n",
                "2025-02-01",
            ],
            "bad_format",
        ),
    }
    assert evaluate(spark, TIME_FORMAT.fault, expected_errors) == list(
        expected_errors.values()
    )
    assert evaluate(spark, DAY_FORMAT.day, ["1/2/2025", "1/2/2025 1:00"]) == [
        date(2025, 2, 1),
        None,
    ]
    assert evaluate(spark, parse_iso_day, ["2025-02-01", "2025-2-1", "2025-02-30"]) == [
        date(2025, 2, 1),
        None,
        None,
    ]


def test_calendar_arithmetic(spark):
    assert evaluate(spark, previous_month_start, [date(2025, 1, 31)], "date") == [
        date(2024, 12, 1)
    ]
    assert mondays_between(date(2025, 1, 1), date(2025, 1, 13)) == [
        date(2025, 1, 6),
        date(2025, 1, 13),
    ]
    assert mondays_between(date(2025, 1, 7), date(2025, 1, 12)) == []


def test_parse_amount_is_exact_and_returns_null_for_malformed_input(spark):
    cases = {
        "1.234,50": Decimal("1234.50"),
        "-999.999.999.999,99": Decimal("-999999999999.99"),
        **dict.fromkeys(
            ["R$ 80,00", "80.00", "80,0", "1.23,00", "1234567890123,00", " 80,00"]
        ),
    }
    assert evaluate(spark, parse_amount, cases) == list(cases.values())
