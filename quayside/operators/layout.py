"""Schema alignment: combine files with different layouts into one all-string table, matching columns by name."""

from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from quayside.datasets import Dataset
from quayside.functions.arrays import index_of, let, string_array_literal
from quayside.functions.delimited import quote, split_fields, unquote
from quayside.functions.headers import occurrence_indices
from quayside.functions.missing import MISSING_MARKERS, normalize_nulls
from quayside.operators.records import explode_records, record_fields

# A file with more fields than this would make a shared table too wide to plan and read for all its consumers.
MAX_HEADER_FIELDS = 1_000
OTHER_FIELDS = "other_fields"

# Separates the name from its occurrence index in the key of a duplicate or blank header field.
_DUPLICATE_MARKER = "\N{SYMBOL FOR UNIT SEPARATOR}"

Layout = dict[str, str]
"""An ordered mapping from header field keys to the column names of a text table."""


def field_keys(names: Column) -> Column:
    """Return a key per header field, unique within its file: the name, plus an occurrence index if blank or repeated."""

    def build_key(name: Column, occurrence: Column) -> Column:
        return when((name != "") & (occurrence == 0), name).otherwise(
            concat_ws(_DUPLICATE_MARKER, name, occurrence)
        )

    return zip_with(names, occurrence_indices(names), build_key)


def collapsed_field_names(usual: Sequence[str]) -> Column:
    """Return a file's header `names` as they are after `collapse_extra_fields`."""
    return when(
        array_size("names") > MAX_HEADER_FIELDS,
        string_array_literal([*usual, OTHER_FIELDS]),
    ).otherwise(col("names"))


def collapse_extra_fields(parsed_files: DataFrame, usual: Sequence[str]) -> DataFrame:
    """Collapse a very wide file's fields that are not in `usual` into one JSON array of `name`/`value` objects."""
    names = col("names")
    separator = col("separator")
    positions = col("usual_places")

    def collapse_record(fields: Column) -> Column:
        pairs = zip_with(
            names,
            fields,
            lambda name, text: struct(name.alias("name"), unquote(text).alias("value")),
        )
        extra_json = to_json(
            F.filter(pairs, lambda _, position: ~array_contains(positions, position))
        )
        expected_fields = transform(
            positions, lambda position: coalesce(get(fields, position), lit(""))
        )
        return call_function("concat_ws", separator, expected_fields, quote(extra_json))

    collapsed_records = transform(
        "records", lambda record: let(split_fields(record, separator), collapse_record)
    )
    records = when(array_size(names) > MAX_HEADER_FIELDS, collapsed_records).otherwise(
        col("records")
    )
    return (
        parsed_files.withColumn(
            "usual_places",
            transform(string_array_literal(usual), lambda name: index_of(names, name)),
        )
        .withColumns({"records": records, "names": collapsed_field_names(usual)})
        .drop("usual_places")
    )


def resolve_layout(
    parsed_files: DataFrame,
    reserved: Sequence[str],
    usual: Sequence[str] = (),
    existing_schema: StructType | None = None,
    keep_repeats: bool = True,
) -> Layout:
    """Build a layout with a column for every field in the files' `names` and in `usual`.

    Columns in `existing_schema` keep their names and order, and new ones are appended. A name that is
    `reserved` or already in use (case-insensitively) gets the first available suffix of `_2`, `_3`, ... Without
    `keep_repeats`, blank fields and later occurrences of a name are omitted.
    """
    fields = parsed_files.select(
        posexplode(field_keys(col("names"))).alias("place", "key")
    )
    key_positions = fields.groupBy("key").agg(F.min("place").alias("place"))
    header_keys = [
        row.key
        for row in sorted(key_positions.collect(), key=lambda row: (row.place, row.key))
    ]
    existing_layout = {
        field.metadata["key"]: field.name
        for field in existing_schema or ()
        if "key" in field.metadata
    }
    return _extend_layout(
        existing_layout,
        chain(
            usual,
            (
                key
                for key in header_keys
                if keep_repeats or _DUPLICATE_MARKER not in key
            ),
        ),
        reserved,
    )


def _extend_layout(
    existing_layout: Layout, keys: Iterable[str], reserved: Sequence[str]
) -> Layout:
    layout = dict(existing_layout)
    used_names = {name.lower() for name in chain(reserved, existing_layout.values())}
    for key in keys:
        if key not in layout:
            base_name = key.partition(_DUPLICATE_MARKER)[0] or "Unnamed"
            candidates = chain(
                [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
            )
            layout[key] = next(
                name for name in candidates if name.lower() not in used_names
            )
            used_names.add(layout[key].lower())
    return layout


def layout_fields(layout: Layout) -> list[StructField]:
    """Return the layout's schema fields, with each key in metadata so `resolve_layout` can recover it from a stored table."""
    return [
        StructField(name, StringType(), metadata={"key": key})
        for key, name in layout.items()
    ]


def layout_positions(layout: Layout) -> Column:
    """Return each layout column's position in the file's header, or -1 if it is absent."""
    layout_keys = lit(list(layout)).cast("array<string>")
    return let(
        field_keys(col("names")),
        lambda keys: transform(layout_keys, lambda key: index_of(keys, key)),
    )


def apply_layout(
    records: DataFrame,
    layout: Layout,
    *passthrough: str,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Select the `passthrough` and layout columns from `explode_records` rows that have `layout_positions` as `places`."""
    fields = col("fields")
    split_df = records.withColumn("fields", record_fields()).withColumn(
        "fields",
        when(col("record").contains('"'), transform(fields, unquote)).otherwise(fields),
    )
    value_exprs = {
        f"value_{position}": f"get(fields, places[{position}])"
        for position in range(len(layout))
    }
    df = split_df.selectExpr(
        *passthrough, *[f"{expr} AS {name}" for name, expr in value_exprs.items()]
    )
    if value_exprs:
        df = normalize_nulls(df, *value_exprs, markers=markers)
    schema = StructType(df.schema.fields[: len(passthrough)] + layout_fields(layout))
    return df.toDF(*schema.names).to(schema)


def build_text_table(
    parsed_files: DataFrame,
    layout: Layout,
    *passthrough: str,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return one row per record, with its file's `passthrough` columns, `record_no`, and the layout columns."""
    records = explode_records(
        parsed_files, *passthrough, layout_positions(layout).alias("places")
    )
    return apply_layout(records, layout, *passthrough, "record_no", markers=markers)


def build_dataset_table(parsed_files: DataFrame, dataset: Dataset) -> DataFrame:
    """Run `build_text_table` with a dataset's expected columns. The result is empty if no file belongs to the dataset."""
    files = parsed_files.filter(col("file_name") == dataset.file_name)
    return build_text_table(
        files, {field: field for field in dataset.fields}, "file_id"
    )
