"""Table file formats, defined as options for Spark's built-in readers and writers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed to round-trip data."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader configured for this format."""
        return spark.read.format(self.source).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` configured for this format."""
        return df.write.format(self.source).options(**self.write_options)


def _make_csv_format(separator: str, **write_options: str) -> FileFormat:
    # By default, Spark escapes quotes with a backslash, trims values on write, and normalizes embedded line breaks.
    dialect = {
        "sep": separator,
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    write_defaults = {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        # Multiline CSV files cannot be split across read tasks, so cap their size.
        "maxRecordsPerFile": "2000000",
    }
    return FileFormat(
        "csv",
        {**dialect, "multiLine": "true"},
        {**dialect, **write_defaults, **write_options},
    )


PARQUET = FileFormat("parquet")
ORC = FileFormat("orc")

# Landing format: UTF-8, pipe-delimited, all fields quoted, and missing values written as "".
LANDING_CSV = _make_csv_format("|", quoteAll="true")

# Comma-delimited, quoted only where needed, and missing values written as empty fields.
PLAIN_CSV = _make_csv_format(",", emptyValue="")
