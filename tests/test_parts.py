"""Reading a file in parts yields exactly the same records as reading it unsplit."""

import codecs

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id

from quayside.operators.parts import read_parts
from quayside.operators.records import explode_records, parse_text_parts
from quayside.operators.text_files import TextFiles
from quayside.sources.files import list_files
from quayside.sources.scratch import materialize
from tests.awkward import ENCODINGS, TEXTS, RandomDataGenerator
from tests.brute_force.values import ParsedCsv, decode, group_by
from tests.helpers import put_files, to_sorted_rows


def _generate_edge_case_files():
    """Generate CSV files in every encoding, with multiline quoted fields that look like records."""
    rng = RandomDataGenerator(2)
    values = [*TEXTS, 'a;b\n"c";d\n' * 5, '\n"\n"\n', "\n" * 30, "ਊ∢㬻", "x" * 70]
    columns = dict.fromkeys("ab", lambda: rng.choice(values))
    files = {}
    for i in range(60):
        encoding, bom = rng.choice(ENCODINGS)
        text = "\n".join(rng.csv(columns, ";") for _ in range(4))
        files[f"{i}.csv"] = bom + text.encode(encoding, "replace")
    return {
        **files,
        "empty.csv": b"",
        "quoted_after_mark.csv": codecs.BOM_UTF8 + b'"a\nb";c\n' + b"1;2\n" * 30,
        "legacy_at_the_end.csv": "a\n".encode() + "é\n".encode() * 50 + b"\x80\n",
    }


@pytest.mark.parametrize("part_bytes", [10, 64])
def test_parts_contain_same_records_as_unsplit_file(spark, tmp_path, part_bytes):
    files = _generate_edge_case_files()
    root = put_files(tmp_path, files)
    parts = read_parts(list_files(spark, root), root, ";", part_bytes).collect()

    assert len(parts) > 2 * len(files)
    parts_by_path = group_by(parts, lambda part: part.path)
    for name, content in files.items():
        expected_csv = ParsedCsv(decode(content)[1], ";")
        indexed_records = []
        for part in parts_by_path[name]:
            part_csv = ParsedCsv(part.text, ";")
            assert part_csv.header == expected_csv.header
            indexed_records += enumerate(part_csv.records, part.records_before)
        assert sorted(indexed_records) == list(enumerate(expected_csv.records))


def test_large_file_is_distributed_across_partitions(spark, tmp_path):
    root = put_files(tmp_path, {"large.csv": "a;b\n" + '1;"two\nlines"\n' * 20_000})
    parts_df = read_parts(list_files(spark, root), root, ";", part_bytes=4096)
    part_stats = parts_df.select(
        spark_partition_id().alias("task"), length("text").alias("length")
    ).collect()
    assert max(part.length for part in part_stats) < 4096 + 50
    assert (
        len({part.task for part in part_stats}) == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "start",
    ['a;b\n1;"x\ny"\n2;"never closed\n', '"a;b\n', "a;b\n" + "0;0\n" * 500 + '"\n'],
)
def test_unclosed_quote_does_not_prevent_splitting(spark, tmp_path, start):
    root = put_files(
        tmp_path, {"large.csv": start + "".join(f'{i};""\n' for i in range(2000))}
    )

    def collect_records(df):
        return to_sorted_rows(
            explode_records(parse_text_parts(df, lit(";")), "header").select(
                "record_no", "header", "record"
            )
        )

    parts_df, unsplit_df = (
        read_parts(list_files(spark, root), root, ";", size) for size in (512, 1 << 20)
    )
    assert parts_df.agg(F.max(length("text"))).first()[0] < 512 + 50
    assert collect_records(parts_df) == collect_records(unsplit_df)


def test_unsplittable_file_is_flagged_oversized_and_not_read(spark, tmp_path):
    unsplittable_files = {
        "returns.csv": "a;b\r" * 2000,
        "wide_returns.csv": ("a;b\r" * 2000).encode("utf-16"),
        "late_line.csv": "a;b\n" * 500 + "x" * 5000 + "\n1;2\n",
        "quoted_lines.csv": 'a;b\n1;"' + "x\n" * 3000 + '"\n2;3\n',
        "quoted_header.csv": '"' + "x\n" * 400 + '"\n' + "1\n" * 3000,
    }
    root = put_files(
        tmp_path,
        {
            **unsplittable_files,
            "long_line.csv": "a\n" + "x" * 3000 + "\n" + "1\n" * 3000,
        },
    )
    parts = read_parts(
        list_files(spark, root), root, ";", part_bytes=512, max_part_bytes=4096
    ).collect()
    parts_by_path = group_by(parts, lambda part: part.path)
    for name in unsplittable_files:
        assert [(part.text, part.oversized) for part in parts_by_path[name]] == [
            ("", True)
        ]
    assert (
        sum(
            len(ParsedCsv(part.text, ";").records)
            for part in parts_by_path["long_line.csv"]
            if not part.oversized
        )
        == 3001
    )
    with pytest.raises(ValueError, match="returns.csv: oversized"):
        TextFiles(
            spark, f"{root}/returns.csv", part_bytes=512, max_part_bytes=4096
        ).read()


def test_read_fails_if_file_changed_after_listing(spark, tmp_path):
    root = put_files(tmp_path, {"growing.csv": "a\n1"})
    files_df = materialize(list_files(spark, root))
    put_files(tmp_path, {"growing.csv": "a\n123\n"})
    with pytest.raises(PythonException, match="has changed since it was listed"):
        read_parts(files_df, root, ";").collect()
