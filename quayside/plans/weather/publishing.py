"""Publish weather service responses, partitioned by city and week."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    transform,
)
from pyspark.sql.types import StructType

from quayside.functions.arrays import index_of, string_array_literal
from quayside.functions.delimited import build_file_text, to_csv_line
from quayside.functions.text import partition_folder
from quayside.operators.layout import (
    resolve_layout,
    layout_fields,
    layout_positions,
    build_text_table,
)
from quayside.operators.parts import as_single_parts
from quayside.operators.records import parse_text_parts, record_values
from quayside.operators.weather import (
    CITY_WEEK_KEY,
    CONDITION_FIELDS,
    FETCH_VERSION,
    RESPONSE_FIELDS,
    TEMPERATURE_FIELDS,
    parse_responses,
    standing_responses,
    version_table,
    week_table,
    with_temperatures,
)
from quayside.session import run_concurrently, resolve_run_folder
from quayside.sources.files import (
    read_files,
    read_orc_files,
    write_files,
    write_orc_files,
)
from quayside.sources.formats import ORC
from quayside.sources.stored import StoredTable
from quayside.sources.tables import load_table

RAW_FILE = "raw.csv"
ORC_FILE = "raw.orc"
EXTRACTS = {"temperatures.csv": TEMPERATURE_FIELDS, "conditions.csv": CONDITION_FIELDS}


def raw_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of published records: all-string ORC in `city=/semana=` partitions."""
    return StoredTable(spark, f"{output}/weather", ORC, CITY_WEEK_KEY)


def publish_raw(standing: DataFrame, output: str) -> None:
    """Write each response from `get_latest_valid_responses` as `raw.orc` in its city-week partition.

    Other partitions are left unchanged. There are many tiny partitions, which Spark's writer would commit
    sequentially from a single node, so each task commits its own files instead.
    """
    table = raw_table(standing.sparkSession, output)
    layout = resolve_layout(standing, CITY_WEEK_KEY, RESPONSE_FIELDS, table.schema())
    table.declare(
        StructType(
            layout_fields(layout) + [standing.schema[name] for name in CITY_WEEK_KEY]
        )
    )
    files = standing.select(
        _city_week_path(ORC_FILE),
        record_values(layout_positions(layout)).alias("content"),
    )
    write_orc_files(files, table.path, list(layout.values()))


def read_raw(
    city_weeks: DataFrame, output: str, names: Sequence[str] = RESPONSE_FIELDS
) -> DataFrame:
    """Read the named columns of the records published for `city_weeks`. Tasks open files by path, without listing."""
    files = city_weeks.select(*CITY_WEEK_KEY, _city_week_path(ORC_FILE))
    return read_orc_files(
        files, raw_table(city_weeks.sparkSession, output).path, names
    ).drop("path")


def _city_week_path(file_name: str) -> Column:
    return concat(partition_folder(*CITY_WEEK_KEY), lit(f"/{file_name}")).alias("path")


def report_unusable(opened: DataFrame, output: str) -> None:
    """Record the rejected responses and their `problem` in `unusable_responses`."""
    invalid_responses = opened.filter(col("problem").isNotNull()).select(
        *CITY_WEEK_KEY, *FETCH_VERSION, "problem"
    )
    week_table(opened.sparkSession, f"{output}/unusable_responses").write_partitions(
        invalid_responses
    )


def write_csv_files(
    standing: DataFrame, output: str, names: Sequence[str] = (RAW_FILE, *EXTRACTS)
) -> None:
    """Write the named CSV files (raw body or extracts) for each response under `csv/city=/semana=`."""
    contents = [
        col("body") if name == RAW_FILE else _build_extract_csv(EXTRACTS[name])
        for name in names
    ]
    files = standing.select(
        partition_folder(*CITY_WEEK_KEY).alias("folder"),
        explode(map_from_arrays(string_array_literal(names), array(*contents))).alias(
            "name", "content"
        ),
    )
    write_files(
        files.withColumn("path", concat_ws("/", "folder", "name")), f"{output}/csv"
    )


def _build_extract_csv(fields: Sequence[str]) -> Column:
    """Build CSV text from the given response fields, with an unnamed zero-based index as the first column."""
    records = record_values(
        transform(
            string_array_literal(fields), lambda field: index_of(col("names"), field)
        )
    )
    lines = transform(
        records,
        lambda values, index: to_csv_line(array_prepend(values, index.cast("string"))),
    )
    return build_file_text(lit(",".join(["", *fields])), lines)


def _write_and_read_extract(
    spark: SparkSession, data_dir: str, file_name: str, output: str | None
) -> DataFrame:
    output = resolve_run_folder(spark, output)
    with standing_responses(
        parse_responses(load_table(spark, data_dir, "weather_files")), output
    ) as latest_responses:
        write_csv_files(latest_responses, output, [file_name])
    files = read_files(
        version_table(spark, output)
        .read()
        .select(*CITY_WEEK_KEY, _city_week_path(file_name)),
        f"{output}/csv",
    )
    parsed = parse_text_parts(
        as_single_parts(files, col("content").cast("string")), lit(",")
    )
    columns = ["row_index", *EXTRACTS[file_name]]
    extract = build_text_table(
        parsed.withColumn("names", string_array_literal(columns)),
        dict(zip(columns, columns)),
        *CITY_WEEK_KEY,
    )
    return extract.select(
        *CITY_WEEK_KEY, col("row_index").cast("bigint"), *EXTRACTS[file_name]
    )


def weather_temperatures_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each city and week's `temperatures.csv`, and read them back with temperatures as numbers."""
    return with_temperatures(
        _write_and_read_extract(spark, data_dir, "temperatures.csv", output)
    )


def weather_conditions_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each city and week's `conditions.csv`, and read them back."""
    return _write_and_read_extract(spark, data_dir, "conditions.csv", output)


def weather_raw_orc_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest valid response for each city-week as all-string ORC, and read it back."""
    output = resolve_run_folder(spark, output)
    parsed = parse_responses(load_table(spark, data_dir, "weather_files"))
    with standing_responses(parsed.drop("body"), output) as latest_responses:
        run_concurrently(
            spark,
            partial(report_unusable, parsed, output),
            partial(publish_raw, latest_responses, output),
        )
    columns = [
        *TEMPERATURE_FIELDS,
        "windspeed",
        "uvindex",
        "description",
        "icon",
        "stations",
    ]
    return read_raw(version_table(spark, output).read(), output, columns)
