"""A tree of raw weather files, `CITY/semana=2025-01-06/raw.csv`, read as if the service had just sent them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when, xxhash64

from quayside.functions.dates import parse_iso_day
from quayside.functions.encoding import decode_text
from quayside.functions.text import extract_partition_value
from quayside.sources.files import list_files, read_files

_RAW_PATH_PATTERN = r"\A([^/]+)/semana=([^/]*)/([^/]+)\z"


def list_raw_folder(spark: SparkSession, folder: str, raw_file_name: str) -> DataFrame:
    """List every file under `folder`, adding `city`, `semana` and an `is_raw` flag.

    A city folder is named either `<name>` or `city=<name>`, the latter using Spark's partition path escaping.
    """
    city_folder, week, file_name = (
        regexp_extract("path", _RAW_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    city = when(
        city_folder.startswith("city="), extract_partition_value(col("path"), "city")
    ).otherwise(city_folder)
    return list_files(spark, folder).withColumns(
        {
            "city": coalesce(city, lit("")),
            "semana": parse_iso_day(week),
            "is_raw": (file_name == raw_file_name) & parse_iso_day(week).isNotNull(),
        }
    )


def read_raw_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the raw files in a listing as responses, using each file's modification time as `fetched_at`."""
    return read_files(listing_df.filter("is_raw"), folder).select(
        xxhash64("path").alias("fetch_id"),
        "city",
        "semana",
        col("modified_at").alias("fetched_at"),
        decode_text(col("content")).alias("body"),
    )
