"""Normalize and partition arbitrary delimited files that have no declared dataset."""

import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    substring_index,
    try_to_date,
    when,
)

from quayside.functions.arrays import string_array_literal
from quayside.functions.delimited import landing_line
from quayside.functions.headers import clean_name, unique_names
from quayside.functions.missing import MISSING_MARKERS
from quayside.functions.text import column_named, extract_partition_value
from quayside.operators.frames import with_columns_no_pushdown
from quayside.operators.layout import resolve_layout, apply_layout, layout_positions
from quayside.operators.parts import MAX_PART_BYTES, PART_BYTES, read_parts
from quayside.operators.publish import day_table
from quayside.operators.records import (
    explode_records,
    parse_text_parts,
    with_structure_error,
)
from quayside.operators.transfer import NameFilter
from quayside.sources.files import (
    small_arrow_batches,
    is_hidden,
    list_files,
    writing_lines,
)
from quayside.sources.formats import LANDING_CSV
from quayside.sources.scratch import Scratch, materialize
from quayside.sources.storage import Location
from quayside.sources.stored import StoredTable

_log = logging.getLogger(__name__)

# Each record's source path and record number. The UUID suffix avoids collisions with header names.
_SORT_COLUMNS = [f"{name}_{uuid.uuid4().hex}" for name in ("path", "record_no")]


@dataclass(frozen=True)
class TextFiles:
    """A delimited file, or all such files under a folder, each with its own encoding and header.

    Partition folders (`name=value`) in a file's path become string columns. Hidden files in a folder are `skipped`.

    Attributes:
        chosen: filter that selects which files in a folder to read. Defaults to all files.
        markers: strings treated as null, in addition to the empty string.
        clean: function that converts a header field to a column name.
        part_bytes: files larger than this are split across several tasks.
        code_pages: the legacy code page for all files, or several candidates. If empty, the default rule applies.
        max_part_bytes: maximum part size. A file that cannot be split within this limit raises an error.
    """

    spark: SparkSession
    path: str
    separator: str = ";"
    chosen: NameFilter | None = None
    markers: Sequence[str] = MISSING_MARKERS
    clean: Callable[[Column], Column] = clean_name
    part_bytes: int = PART_BYTES
    code_pages: Sequence[str] = ()
    max_part_bytes: int = MAX_PART_BYTES

    def __post_init__(self) -> None:
        separator = self.separator
        if (
            len(separator) != 1
            or not separator.isascii()
            or separator.isalnum()
            or separator in '"\r\n'
        ):
            raise ValueError(f"{separator!r} cannot separate fields.")

    def read(self, required: Sequence[str] = ()) -> DataFrame:
        """Read all records in source order as string columns, matched across files by normalized, unique name.

        If there are no files, returns an empty DataFrame with the `required` columns. Raises ValueError if a file
        is empty, has a record with too many fields or lacks a required column.
        """
        with Scratch(self.spark) as scratch:
            return _sort_by_source_order(
                self._table(materialize(self._opened(scratch)), required)
            )

    def skipped(self) -> DataFrame:
        """Return the `path` and `size` of files that are skipped because their path has a hidden component."""
        return self._listing()[1].filter("is_skipped").select("path", "size")

    def normalize(self, target: str) -> DataFrame | None:
        """Overwrite the table at `target` with the result of `read` in the landing format, and read it back.

        If there are no input files, leaves the target unchanged and returns None.
        """
        table = StoredTable(self.spark, self._apart(target), LANDING_CSV)
        with Scratch(self.spark) as scratch:
            parsed = scratch.table(self._opened(scratch))
            if parsed.isEmpty():
                _log.warning("There is no file at %s.", self.path)
                return None
            table.replace(_sort_by_source_order(self._table(parsed)))
        return table.read()

    def normalize_to_file(self, target: str) -> DataFrame:
        """Normalize to the single file `target`. Return its name as `path` and its `size`, or no rows without input."""
        folder, name = posixpath.split(self._apart(target))
        with Scratch(self.spark) as scratch:
            parsed = scratch.table(self._opened(scratch))
            names = parsed.limit(1).select(lit(name))
            return _write_named_files(
                self._table(parsed), lit(name), names, folder or "."
            )

    def split(
        self,
        target: str,
        column: str,
        pattern: str,
        strict: bool = True,
        full_refresh: bool = False,
        stem: str | None = None,
    ) -> dict[str, int]:
        """Partition the records into `target/date=YYYY-MM-DD`, parsing `column` with the Spark datetime `pattern`.

        Partitions absent from the input are kept unless `full_refresh` is set. With a `stem`, each date is written to
        `target/<stem>_YYYY-MM-DD.csv` instead, ready for a `by_day` transfer. Record order is preserved within a date.

        If `strict`, raises ValueError before writing anything when a date cannot be parsed, or when there are records
        but none has a date. Returns `rows_in` and `rows_dropped`, the number of records dropped for having no date.
        """
        if stem and full_refresh:
            raise ValueError(
                "Named day files are never removed, so they cannot be refreshed in full."
            )
        table = day_table(self.spark, self._apart(target), LANDING_CSV)
        with Scratch(self.spark) as scratch:
            parsed = scratch.table(self._opened(scratch))
            df = self._table(
                parsed, required=[column], reserved=[] if stem else ["date"]
            )
            date_text = column_named(
                next(
                    field.name
                    for field in df.schema
                    if field.metadata.get("key") == column
                )
            )
            day = try_to_date(date_text, pattern)
            stats = df.agg(count("*"), count(day), F.min(when(day.isNull(), date_text)))
            rows_in, rows_dated, invalid_date = stats.first()
            if strict and invalid_date is not None:
                raise ValueError(
                    f"{invalid_date!r} in {column} is no date of the form {pattern}."
                )
            if strict and rows_in and not rows_dated:
                raise ValueError(
                    f"None of the {rows_in} records has a date in {column}."
                )
            if rows_dated and stem:
                dated_df, file_name = df.filter(day.isNotNull()), concat(
                    lit(f"{stem}_"), day, lit(".csv")
                )
                _write_named_files(
                    dated_df, file_name, dated_df.select(file_name).distinct(), target
                )
            elif rows_dated:
                dated_df = _align_to_table_schema(
                    with_columns_no_pushdown(df, date=day).filter(
                        col("date").isNotNull()
                    ),
                    table,
                )
                write = table.replace if full_refresh else table.write_partitions
                write(
                    _sort_by_source_order(dated_df, "date"),
                    arrange=lambda sorted_df: sorted_df,
                )
        return {"rows_in": rows_in, "rows_dropped": rows_in - rows_dated}

    def _opened(self, scratch: Scratch) -> DataFrame:
        root, listing = self._listing()
        listing = scratch.table(listing)
        skipped_count, example_path = (
            listing.filter("is_skipped").agg(count("*"), F.min("path")).first()
        )
        if skipped_count:
            _log.warning(
                "Hidden files in %s are not read: %d, such as %s.",
                root,
                skipped_count,
                example_path,
            )
        input_files = listing.filter("NOT is_skipped")
        parts = read_parts(
            input_files,
            root,
            self.separator,
            self.part_bytes,
            self.code_pages,
            self.max_part_bytes,
        )
        names = unique_names(col("header"), self.clean)
        return with_structure_error(
            parse_text_parts(parts, lit(self.separator))
        ).withColumn("names", names)

    def _table(
        self,
        parsed: DataFrame,
        required: Sequence[str] = (),
        reserved: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per record with its `_SORT_COLUMNS`, its fields and the partition values from its path."""
        missing_columns = array_except(
            lit(list(required)).cast("array<string>"), "names"
        )
        error = coalesce(
            "fault", concat(lit("no column "), get(missing_columns, 0))
        ).alias("fault")
        if (
            invalid_file := parsed.select("path", error)
            .dropna()
            .orderBy("path", "fault")
            .first()
        ):
            raise ValueError(f"Cannot read {invalid_file.path}: {invalid_file.fault}.")
        levels = parsed.select(
            posexplode(regexp_extract_all("path", lit("([^/=]+)=[^/]*/")))
        ).distinct()
        partition_columns = list(
            dict.fromkeys(
                name for _, name in sorted(levels.collect()) if name not in reserved
            )
        )
        layout = resolve_layout(
            parsed,
            [*reserved, *partition_columns],
            usual=required if parsed.isEmpty() else (),
        )
        records = explode_records(
            parsed, "path", layout_positions(layout).alias("places")
        )
        records = records.withColumnsRenamed(
            dict(zip(("path", "record_no"), _SORT_COLUMNS))
        )
        df = apply_layout(records, layout, *_SORT_COLUMNS, markers=self.markers)
        return df.withColumns(
            {
                name: extract_partition_value(col(_SORT_COLUMNS[0]), name)
                for name in partition_columns
            }
        )

    def _listing(self) -> tuple[str, DataFrame]:
        """Return the root folder and its listing. An explicit file path bypasses the name and hidden-file filters."""
        if Location(self.spark, self.path).is_file():
            folder, name = posixpath.split(self.path)
            listing = list_files(self.spark, folder or ".", recursive=False).filter(
                col("path") == name
            )
            return folder or ".", listing.withColumn("is_skipped", lit(False))
        listing = list_files(self.spark, self.path)
        if self.chosen:
            listing = listing.filter(
                self.chosen.chooses(substring_index("path", "/", -1))
            )
        return self.path, listing.withColumn("is_skipped", is_hidden(col("path")))

    def _apart(self, target: str) -> str:
        if Location(self.spark, self.path).overlaps(Location(self.spark, target)):
            raise ValueError(f"The target {target} overlaps the source {self.path}.")
        return target


def _align_to_table_schema(df: DataFrame, table: StoredTable) -> DataFrame:
    """Put all of the table's existing columns first, because its older files are read by position."""
    return (
        table.read([]).unionByName(df, allowMissingColumns=True)
        if table.exists()
        else df
    )


def _sort_by_source_order(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Sort globally so that the part files, read in name order, preserve the source record order."""
    return (
        df.repartitionByRange(*leading_columns, *_SORT_COLUMNS)
        .sortWithinPartitions(*leading_columns, *_SORT_COLUMNS)
        .drop(*_SORT_COLUMNS)
    )


def _write_named_files(
    df: DataFrame, file_name: Column, names: DataFrame, folder: str
) -> DataFrame:
    """Write each record to its `file_name`. Every file in `names` gets a header, even if it has no records."""
    columns = df.drop(*_SORT_COLUMNS).columns
    header = string_array_literal(columns or [""])
    values = array(*map(column_named, columns)).cast("array<string>")
    lines = df.select(
        file_name.alias("path"), *_SORT_COLUMNS, landing_line(values).alias("line")
    )
    headers = names.select("*", lit(None), lit(None), landing_line(header))
    with small_arrow_batches(df.sparkSession):
        return materialize(writing_lines(lines.union(headers), folder, *_SORT_COLUMNS))
