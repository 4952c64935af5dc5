"""Tests for normalizing, splitting, converting and copying files through the Python API and the CLI."""

from datetime import date, datetime

import pyarrow.orc
import pytest

from quayside.cli import main
from quayside.functions.headers import strictly_clean_name
from quayside.operators.convert import convert
from quayside.operators.text_files import TextFiles
from quayside.operators.transfer import NameFilter, Route
from quayside.plans.conversions.formats import convert_csv_parquet
from quayside.plans.exports.staging import export_day_files, transfer_staging
from quayside.session import full_parallelism
from quayside.sources.files import writing_lines
from tests.brute_force.exports import day_file_contents
from tests.helpers import (
    Tables,
    get_data_file_mtimes,
    put_files,
    to_sorted_rows,
    write_tables,
)


def test_read_filters_files_and_unions_columns_by_name_across_encodings(
    spark, tmp_path
):
    contents = {
        "x_1.csv": "Preço;b\n1;NA\n".encode("cp1252"),
        "x_2.csv": "b;Preço;c\n2;3\n".encode("utf-16"),
    }
    source = put_files(tmp_path, {**contents, "other.csv": "z\n9\n", "_SUCCESS": ""})
    df = TextFiles(spark, source, chosen=NameFilter(prefix="x_"), markers=()).read()
    assert df.columns == ["Preco", "b", "c"]
    assert to_sorted_rows(df) == [("1", "NA", None), ("3", "2", None)]


def test_normalize_single_file_preserves_column_and_record_order(spark, tmp_path):
    put_files(
        tmp_path,
        {"in.csv": 'z\tCód/Venda\tz\t\n2\t"a\tb"\tnull\n1\n', "other.csv": "y\n"},
    )
    main(
        [
            "normalize",
            str(tmp_path / "in.csv"),
            str(tmp_path / "out"),
            "--separator",
            "\t",
        ]
    )
    (output_text,) = [
        text
        for path in (tmp_path / "out").glob("*.csv")
        if (text := path.read_text()).count("\n") > 1
    ]
    assert (
        output_text
        == '"z"|"Cod_Venda"|"z.1"|"Unnamed:3"\n"2"|"a\tb"|""|""\n"1"|""|""|""\n'
    )


def test_record_order_is_preserved_with_small_part_size(spark, tmp_path):
    records = [
        (str(record_no), f"2025-03-0{record_no % 2 + 1}") for record_no in range(3000)
    ]
    source = put_files(
        tmp_path / "in",
        {
            "a.csv": "record_no;day\n"
            + "".join(f"{record_no};{day}\n" for record_no, day in records)
        },
    )
    files = TextFiles(spark, source, part_bytes=1024)

    def read_data_lines(folder):
        lines_per_file = [
            path.read_text().splitlines()
            for path in sorted((tmp_path / folder).glob("*.csv"))
        ]
        assert {lines[0] for lines in lines_per_file} == {'"record_no"|"day"'}
        return [line for lines in lines_per_file for line in lines[1:]]

    expected = [f'"{record_no}"|"{day}"' for record_no, day in records]
    files.normalize(str(tmp_path / "parts"))
    files.normalize_to_file(str(tmp_path / "named" / "all.csv"))
    files.split(str(tmp_path / "days"), "day", "yyyy-MM-dd")
    assert read_data_lines("parts") == read_data_lines("named") == expected
    assert read_data_lines("days/date=2025-03-02") == expected[1::2]


def test_large_file_lines_are_range_partitioned_and_written_in_order(spark, tmp_path):
    line_count = 60_000
    lines_df = spark.range(line_count).selectExpr(f"id * 7919 % {line_count} AS n")
    lines_df = lines_df.selectExpr(
        "if(n % 1000 = 0, 'small', 'large') AS path", "n", "lpad(n, 200, '0') AS line"
    )
    with full_parallelism(spark):
        result_df = writing_lines(lines_df, str(tmp_path), "n")
        file_sizes = dict(result_df.collect())
    assert (
        "rangepartitioning(path"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
    for name in ("small", "large"):
        expected = [
            f"{n:0200d}"
            for n in range(line_count)
            if (n % 1000 == 0) == (name == "small")
        ]
        assert (tmp_path / name).read_text().splitlines() == expected
        assert file_sizes[name] == 201 * len(expected)


def test_hidden_files_are_skipped_and_reported_unless_read_by_explicit_path(
    spark, tmp_path, caplog
):
    source = put_files(tmp_path, {"_x.csv": "a\n1\n", "y.csv": "a\n2\n"})
    assert to_sorted_rows(TextFiles(spark, f"{source}/_x.csv").read()) == [("1",)]
    assert (
        to_sorted_rows(TextFiles(spark, source).read()) == [("2",)]
        and "_x.csv" in caplog.text
    )
    assert to_sorted_rows(TextFiles(spark, source).skipped()) == [("_x.csv", 4)]


def test_partition_folders_become_columns(spark, tmp_path):
    source = put_files(
        tmp_path,
        {
            "city=A%2FB+C/semana=2025-01-06/raw.csv": "temp\n1\n",
            "loose.csv": "temp\n2\n",
        },
    )
    df = TextFiles(spark, source).read()
    assert df.columns == ["temp", "city", "semana"]
    assert to_sorted_rows(df) == [("1", "A/B+C", "2025-01-06"), ("2", None, None)]


def test_split_with_stem_can_be_transferred_by_day(spark, tmp_path):
    put_files(tmp_path, {"in.csv": "Data;Espécie\n1/3/2025;Cão\n".encode("cp850")})
    source, staging, target = (
        str(tmp_path / name) for name in ("in.csv", "staging", "out")
    )
    main(
        [
            "split",
            source,
            staging,
            "Data",
            "d/M/yyyy",
            "--stem",
            "sales",
            "--code-pages",
            "cp850",
        ]
    )
    main(["transfer", staging, target, "sales", "--prefix", "sales_", "--by-day"])
    published_file = tmp_path / "out/sales/date=2025-03-01/sales_2025-03-01.csv"
    assert (
        published_file.read_text(encoding="utf-8")
        == '"Data"|"Especie"\n"1/3/2025"|"Cão"\n'
    )


def test_transfer_staging_publishes_files_per_clinic_at_reported_targets(
    spark, tmp_path
):
    names = [
        f"{prefix}clients_animals_full.csv"
        for prefix in ("copy [1] ", "it's 100%25 ", "a=b#")
    ]
    files = [(clinic_id, name) for clinic_id in (7, 8) for name in names]
    put_files(
        tmp_path / "in",
        {
            f"{clinic_id}/2025-06-01T08-00-00_1_{name}": "x" * clinic_id
            for clinic_id, name in files
        },
    )
    outcomes = transfer_staging(spark, str(tmp_path / "in"), str(tmp_path)).collect()
    expected_targets = sorted(
        (clinic_id, f"clients_animals/{name}") for clinic_id, name in files
    )
    assert sorted((row.clinic_id, row.target) for row in outcomes) == expected_targets
    for row in outcomes:
        assert (row.outcome, row.published_bytes) == ("published", row.clinic_id)
        assert (
            tmp_path / f"published/{row.clinic_id}" / row.target
        ).read_text() == "x" * row.clinic_id


def test_weather_text_columns_stay_strings_when_values_look_numeric(spark, tmp_path):
    body = "datetime,tempmin,temp,tempmax,description,icon\n20250106,1,2,3,007,\n2025-01-07,1,warm,3,Rain,\n"
    input_dir = write_tables(
        tmp_path / "in", weather_files=[{"fetch_id": 1, "body": body}]
    )
    result_df = convert_csv_parquet(spark, input_dir, str(tmp_path)).select(
        "datetime", "temp", "description", "icon"
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "double",
        "string",
        "string",
    ]
    assert to_sorted_rows(result_df) == [
        ("2025-01-07", None, "Rain", None),
        ("20250106", 2.0, "007", None),
    ]


def test_strict_header_cleaning_normalizes_unicode_and_removes_non_breaking_spaces(
    spark, tmp_path
):
    source = put_files(tmp_path, {"in.csv": "A\xa0B;x／y\n"})
    assert TextFiles(spark, source, clean=strictly_clean_name).read().columns == [
        "AB",
        "x_y",
    ]


def test_missing_input_is_treated_as_empty_and_writes_nothing(spark, tmp_path):
    missing_input = TextFiles(spark, str(tmp_path / "absent.csv"))
    assert missing_input.read(required=["Data"]).dtypes == [("Data", "string")]
    assert missing_input.normalize(str(tmp_path / "out")) is None
    assert missing_input.split(str(tmp_path / "out"), "Data", "d/M/yyyy") == {
        "rows_in": 0,
        "rows_dropped": 0,
    }
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("Data\n1/3/2025;extra\n", "long_record"),
        ("Dia\n1/3/2025\n", "no column Data"),
        ("Data\n1/3/2025\n31/2/2025\n", "'31/2/2025' in Data is no date"),
        ("Data;b\n;1\nNA;2\n", "None of the 2 records"),
    ],
)
def test_strict_split_rejects_invalid_input_before_writing(
    spark, tmp_path, text, complaint
):
    source = put_files(tmp_path / "in", {"a.csv": text})
    with pytest.raises(ValueError, match=complaint):
        TextFiles(spark, source).split(str(tmp_path / "out"), "Data", "d/M/yyyy")
    assert not (tmp_path / "out").exists()


def test_second_split_overwrites_only_its_date_partitions_despite_schema_change(
    spark, tmp_path
):
    put_files(
        tmp_path,
        {
            "1.csv": "date;a\n2025.3.1;x\n2025.3.2;y\n",
            "2.csv": "b;date\nz;2025.3.2\nw;junk\n",
        },
    )
    target = str(tmp_path / "out")
    main(["split", str(tmp_path / "1.csv"), target, "date", "yyyy.M.d"])
    counts = TextFiles(spark, str(tmp_path / "2.csv")).split(
        target, "date", "yyyy.M.d", strict=False
    )
    assert counts == {"rows_in": 2, "rows_dropped": 1}
    partition_contents = {
        path.parent.name: path.read_text() for path in (tmp_path / "out").rglob("*.csv")
    }
    assert partition_contents == {
        "date=2025-03-01": '"date_2"|"a"\n"2025.3.1"|"x"\n',
        "date=2025-03-02": '"date_2"|"a"|"b"\n"2025.3.2"|""|"z"\n',
    }


def test_convert_csv_infers_types_for_parquet_and_keeps_strings_for_orc(
    spark, tmp_path
):
    put_files(
        tmp_path,
        {
            "raw.csv": 'day,whole,gap,mixed\n2025-01-06,007,1,1\n2025-01-07,2,NA,"a,\n""b"""\n'
        },
    )
    source = str(tmp_path / "raw.csv")
    typed_df = convert(spark, source, "csv", "parquet")
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
    ]
    assert to_sorted_rows(typed_df) == [
        ("2025-01-06", 7, 1.0, "1"),
        ("2025-01-07", 2, None, 'a,\n"b"'),
    ]
    for _ in range(2):
        main(["convert", source, "csv", "orc"])
    (orc_file,) = (tmp_path / "raw.orc").glob("*.orc")
    assert to_sorted_rows(pyarrow.orc.read_table(orc_file))[0] == (
        "2025-01-06",
        "007",
        "1",
        "1",
    )


def test_convert_preserves_headers_and_rejects_extra_fields_or_missing_input(
    spark, tmp_path
):
    put_files(tmp_path, {"a.csv": "Preço (R$),a,a,\n1,2,3\n", "long.csv": "a\n1,2\n"})
    assert convert(spark, str(tmp_path / "a.csv"), "csv", "orc").columns == [
        "Preço (R$)",
        "a",
        "a.1",
        "Unnamed: 3",
    ]
    with pytest.raises(ValueError, match="long_record"):
        convert(spark, str(tmp_path / "long.csv"), "csv", "orc")
    with pytest.raises(FileNotFoundError):
        convert(spark, str(tmp_path / "absent.csv"), "csv", "orc")


def test_parquet_to_csv_uses_minimal_quoting(spark, tmp_path):
    df = spark.createDataFrame(
        [(date(2025, 1, 6), float("nan"), "", " N/A", 'a,"b"')], list("abcde")
    )
    df.coalesce(1).write.parquet(str(tmp_path / "t.parquet"))
    convert(spark, str(tmp_path / "t.parquet"), "parquet", "csv")
    (csv_file,) = (tmp_path / "t.csv").glob("*.csv")
    assert csv_file.read_text() == 'a,b,c,d,e\n2025-01-06,,, N/A,"a,""b"""\n'


@pytest.mark.parametrize(
    "call",
    [
        lambda spark: convert(spark, "a.orc", "orc", "csv"),
        lambda spark: convert(spark, "a", "csv", "orc", "a/b"),
        lambda spark: TextFiles(spark, "a.csv", separator="||"),
        lambda _: NameFilter(),
        lambda _: Route(NameFilter(suffix=".csv"), "sales", by_day=True),
    ],
)
def test_invalid_arguments_raise_value_error(spark, call):
    with pytest.raises(ValueError):
        call(spark)


def test_transfer_copies_matching_files_and_preserves_sources(spark, tmp_path):
    contents = {
        "sales_2025-03-01.csv": b"\xff\0",
        "sales_sales_2025-03-01.csv": b"",
        "debts_2025-03-01.csv": b"",
    }
    source = put_files(tmp_path / "in", contents)
    main(
        [
            "transfer",
            source,
            str(tmp_path / "out"),
            "sales",
            "--prefix",
            "sales_",
            "--by-day",
        ]
    )
    main(["transfer", source, str(tmp_path / "out"), "stock", "--prefix", "stock_"])
    assert list(get_data_file_mtimes(tmp_path / "out")) == [
        "sales/date=2025-03-01/sales_2025-03-01.csv"
    ]
    assert (
        tmp_path / "out/sales/date=2025-03-01/sales_2025-03-01.csv"
    ).read_bytes() == b"\xff\0"
    assert get_data_file_mtimes(tmp_path / "in").keys() == contents.keys()


def test_day_files_are_staged_from_export_and_published_idempotently(spark, tmp_path):
    content = 'Obs;Data e hora\n"b\nc";1/3/2025 9:00\nNA;2/3/2025 9:00\na;1/3/2025 8:00\n'.encode(
        "utf-16"
    )
    export = {
        "file_id": 1,
        "clinic_id": 7,
        "file_name": "Vendas.csv",
        "exported_at": datetime(2025, 6, 1),
    }
    input_dir = write_tables(
        tmp_path / "in", export_files=[{**export, "content": content}]
    )
    export_day_files(spark, input_dir, str(tmp_path))
    transfer_staging(spark, str(tmp_path / "staging"), str(tmp_path))
    published_contents = {
        path.name: path.read_bytes()
        for path in (tmp_path / "published/7/sales").glob("date=*/*.csv")
    }
    assert published_contents == {
        name: content for _, name, _, content in day_file_contents(Tables(input_dir))
    }

    mtimes_before = get_data_file_mtimes(tmp_path / "published")
    outcomes_df = transfer_staging(
        spark, str(tmp_path / "staging"), str(tmp_path)
    ).select("outcome")
    assert to_sorted_rows(outcomes_df) == [("published",), ("published",)]
    assert get_data_file_mtimes(tmp_path / "published") == mtimes_before


def test_cli_runs_job_by_name(spark, samples, capsys):
    main(["job", "weather_backfill_windows", f"{samples}/sf0.001"])
    assert "request_path" in capsys.readouterr().out
