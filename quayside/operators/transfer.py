"""Select staged files by name and copy them, byte for byte, to their published paths."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    split,
    struct,
    when,
)

from quayside.functions.dates import parse_iso_day
from quayside.operators.versions import newest_row, newest_versions
from quayside.sources.files import (
    copying_files,
    small_arrow_batches,
    list_files,
    writing_files,
)
from quayside.sources.scratch import materialize
from quayside.sources.stored import StoredTable

_TARGET_KEY = ("clinic_id", "target")
_VERSION_COLUMNS = ("modified_at", "file_id")
# A `file_id` is unique only within its clinic.
_DELIVERY_KEY = [*_TARGET_KEY, *_VERSION_COLUMNS]


@dataclass(frozen=True)
class NameFilter:
    """Matches file names by a literal, case-sensitive suffix or prefix. If both are given, the prefix is ignored."""

    suffix: str | None = None
    prefix: str | None = None

    def __post_init__(self) -> None:
        if not self.suffix and not self.prefix:
            raise ValueError("Give a suffix or a prefix to choose files by.")

    def chooses(self, name: Column) -> Column:
        """Return whether the file name matches this filter."""
        return (
            name.endswith(self.suffix) if self.suffix else name.startswith(self.prefix)
        )


def parse_file_name_date(name: Column, prefix: str) -> Column:
    """Parse the date from a file name of the exact form `<prefix>YYYY-MM-DD.csv`, or return null."""
    return parse_iso_day(regexp_extract(name, rf"\A{re.escape(prefix)}(.*)\.csv\z", 1))


@dataclass(frozen=True)
class Route:
    """Routes matching files to a folder or, with `by_day`, to the `date=` partition parsed from the file name."""

    files: NameFilter
    folder: str
    by_day: bool = False

    def __post_init__(self) -> None:
        if self.by_day and not self.files.prefix:
            raise ValueError(
                "A route by day needs the prefix that stands before the day in a file's name."
            )

    def folder_for(self, name: Column) -> Column:
        """Return the target folder for a matching file, or null if `by_day` is set and the name has no valid date."""
        if not self.by_day:
            return lit(self.folder)
        return concat(
            lit(f"{self.folder}/date="),
            parse_file_name_date(name, self.files.prefix).cast("string"),
        )


def copy_folder(
    spark: SparkSession, source: str, target: str, route: Route
) -> DataFrame:
    """Copy the top-level files in `source` that match `route` to `target`, overwriting files with the same name.

    Returns the `source_path`, new `path` and `size` of each copied file. The result is empty if no files match.
    """
    name = col("source_path")
    files = list_files(spark, source, recursive=False).select(
        col("path").alias("source_path")
    )
    path = when(
        route.files.chooses(name), concat(route.folder_for(name), lit("/"), name)
    )
    repartitioned = (
        files.withColumn("path", path)
        .dropna()
        .repartition(spark.sparkContext.defaultParallelism, "path")
    )
    return materialize(copying_files(repartitioned, source, target))


def transfer_files(
    files: DataFrame, routes: Sequence[Route], output: str, staging: str | None = None
) -> DataFrame:
    """Copy each file to `<output>/published/<clinic_id>/<target>` using the first matching route.

    `files` has `file_id`, `clinic_id`, `file_name` and `modified_at`, and either includes `content` or is a
    listing of the `staging` folder. Each target holds the latest file ever routed to it. A file is recorded in
    the ledger once its target is written and is not copied again. Source files are never deleted.

    Returns each file's `target`, `published_bytes` and `outcome`: `published`, `replaced`, `refused` (it matches
    a route but has no clinic, or its name lacks a required date or contains a `..` segment) or `ignored`.
    """
    name = col("file_name")
    route_matches = [
        when(route.files.chooses(name), struct(route.folder_for(name).alias("folder")))
        for route in routes
    ]
    is_routable = col("clinic_id").isNotNull() & ~array_contains(split(name, "/"), "..")
    routed = files.withColumn("route", coalesce(*route_matches))
    routed = routed.withColumn(
        "target", when(is_routable, concat("route.folder", lit("/"), name))
    )

    ledger = StoredTable(files.sparkSession, f"{output}/ledger/transfers")
    _copy_latest_files(
        routed.filter(col("target").isNotNull()), ledger, f"{output}/published", staging
    )

    outcome = (
        when(col("route").isNull(), "ignored")
        .when(col("target").isNull(), "refused")
        .when(col("published_bytes").isNull(), "replaced")
        .otherwise("published")
    )
    return routed.join(
        read_transferred_files(files.sparkSession, output), _DELIVERY_KEY, "left"
    ).select(
        "file_id", "clinic_id", outcome.alias("outcome"), "target", "published_bytes"
    )


def read_transferred_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the current file's `modified_at`, `file_id` and `published_bytes` for each `clinic_id` and `target`."""
    return newest_row(
        StoredTable(spark, f"{output}/ledger/transfers").read(),
        _TARGET_KEY,
        _VERSION_COLUMNS,
    )


def _copy_latest_files(
    routed: DataFrame, ledger: StoredTable, root: str, staging: str | None
) -> None:
    pending = routed
    candidates = routed.select(_DELIVERY_KEY)
    if ledger.exists():
        processed = ledger.read().select(_DELIVERY_KEY)
        pending = routed.join(processed, _DELIVERY_KEY, "left_anti")
        candidates = candidates.union(processed)
    latest = pending.join(
        newest_versions(candidates, _TARGET_KEY, _VERSION_COLUMNS),
        _DELIVERY_KEY,
        "left_semi",
    )
    path = concat_ws("/", *_TARGET_KEY).alias("path")
    if staging:
        written = copying_files(
            latest.select(*_DELIVERY_KEY, col("path").alias("source_path"), path),
            staging,
            root,
        )
    else:
        written = writing_files(latest.select(*_DELIVERY_KEY, "content", path), root)
    sizes = written.select(*_DELIVERY_KEY, col("size").alias("published_bytes"))
    with small_arrow_batches(routed.sparkSession):
        ledger.append(pending.select(_DELIVERY_KEY).join(sizes, _DELIVERY_KEY, "left"))
