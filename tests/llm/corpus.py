"""Helpers for building small test tables. All of their text is synthetic."""

import random
import string
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key doc variant score spans count start length target labels host path state node place".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünïcödé 日本語 😀\u00a0É",
    "nul\0byte",
    "a" * 5000,
    "ab " * 3000,
    "?!… — ,,,",
]


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of nonsense words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_generate_word(rng.randrange(vocab_size)) for _ in range(num_words))


def _generate_word(word_id: int) -> str:
    rng = random.Random(word_id)
    return "".join(rng.choices("bcdfglmnprstvaeiouéñ", k=rng.randint(2, 11)))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the `documents` table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
