"""Export file ingestion: validate each file, publish the valid ones, then record them all as consumed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, when

from quayside.datasets import DATASETS, DailyDataset, Dataset, dataset_name_for_file
from quayside.operators.current import CLINIC_DAY_KEY
from quayside.operators.layout import (
    Layout,
    resolve_layout,
    apply_layout,
    layout_positions,
    collapsed_field_names,
    collapse_extra_fields,
    build_text_table,
)
from quayside.operators.parts import (
    MAX_PART_BYTES,
    PART_BYTES,
    decoded_parts,
    compute_byte_ranges,
    parts_at,
)
from quayside.operators.publish import clinic_table, day_table, overwrite_scopes
from quayside.operators.records import (
    FILE_LINEAGE,
    FILE_VERSION,
    explode_dated_records,
    validate_files,
    parse_exports,
)
from quayside.operators.versions import newest_row, newest_versions
from quayside.session import run_concurrently
from quayside.sources.files import is_hidden
from quayside.sources.formats import LANDING_CSV
from quayside.sources.scratch import Scratch, written
from quayside.sources.stored import StoredTable, report

_log = logging.getLogger(__name__)

_METADATA_COLUMNS = (*FILE_LINEAGE, "record_no", "date", "stored_file")

ExportReader = Callable[[DataFrame | None], DataFrame]
"""Runs `parse_exports` on all pending files, or only on those listed in a DataFrame, keeping its columns."""


@dataclass(frozen=True)
class LandingZone:
    """The published text tables of an output folder, and the ledger of their source files.

    Every column of every accepted file is published in the landing format under its cleaned name, along with
    the lineage columns `clinic_id`, `exported_at`, `file_id` and `record_no`. Very wide files go through
    `collapse_extra_fields` first, so they lose no data and do not block other clinics.

    The ledger also lists the dates in each file, so the latest file for a clinic and date is resolved from
    one row per file. Only the selected files are read a second time; raw inbox content
    is never copied or shuffled before it is split into records.

    Attributes:
        inbox: the folder that the files are read from. If unset, the file rows must include their `content`.
        part_bytes: inbox files larger than this are split across several tasks.
        code_pages: the legacy code page of all files, or several candidates. If empty, default detection applies.
        max_part_bytes: inbox files that cannot be split into parts of this size are rejected as `oversized`.
    """

    spark: SparkSession
    output: str
    inbox: str | None = None
    part_bytes: int = PART_BYTES
    code_pages: Sequence[str] = ()
    max_part_bytes: int = MAX_PART_BYTES

    def table(self, dataset: Dataset) -> StoredTable:
        """Return the published table: sales and debts partitioned by date, clients as one snapshot per clinic."""
        table_factory = day_table if isinstance(dataset, DailyDataset) else clinic_table
        return table_factory(self.spark, f"{self.output}/{dataset.folder}", LANDING_CSV)

    def consumed(self, dataset: Dataset) -> DataFrame:
        """Return the `validate_files` result for each consumed file, with the `run` that processed it.

        `undated_count` is the number of records dropped because they had no date.
        """
        return self._ledger(dataset).read()

    def rejected(self, dataset: Dataset) -> DataFrame:
        """Return the consumed files that failed validation and were not published, with the reason in `verdict`."""
        return (
            self.consumed(dataset)
            .filter("NOT sound")
            .select(*FILE_LINEAGE, "run", "verdict", "first_bad_record")
        )

    def land_all(self, files: DataFrame, run_id: str) -> None:
        """Run `land` for every dataset in an inbox listing, and report the unmatched files in the `strays` table."""
        landing_tasks = [
            partial(self.land, files, dataset, run_id) for dataset in DATASETS
        ]
        run_concurrently(
            self.spark,
            partial(report, strays(files), self.output, "strays"),
            *landing_tasks,
        )

    def land(self, files: DataFrame, dataset: Dataset, run_id: str) -> None:
        """Ingest the dataset's files that have not been consumed yet, if any.

        Consumed files are not read again, and source files are never deleted. The ledger is updated last,
        so an interrupted run leaves its files pending and the next run republishes the same rows.
        """
        ledger = self._ledger(dataset)
        pending_files = files.filter(
            (col("file_name") == dataset.file_name) & col("clinic_id").isNotNull()
        )
        consumed_files = ledger.read() if ledger.exists() else None
        if consumed_files is not None:
            pending_files = pending_files.join(
                consumed_files, list(FILE_LINEAGE), "left_anti"
            )
            if pending_files.isEmpty():
                return
        with Scratch(self.spark) as scratch:
            read_exports = self._opener(pending_files, dataset, scratch)
            validated_with_headers = scratch.table(
                validate_files(read_exports(None), with_names=True)
            )
            validated_files = validated_with_headers.drop("names")
            candidates = validated_files.withColumn("is_new", lit(True))
            if consumed_files is not None:
                clinic_history = consumed_files.join(
                    validated_files.select("clinic_id").distinct(),
                    "clinic_id",
                    "left_semi",
                )
                candidates = candidates.unionByName(
                    clinic_history.drop("run").withColumn("is_new", lit(False))
                )
            publish = (
                self._publish_days
                if isinstance(dataset, DailyDataset)
                else self._publish_snapshots
            )
            # Files without records must not add columns: a file with CR-only line endings parses as one long header.
            publish(
                read_exports,
                validated_with_headers.filter("record_count > 0"),
                candidates.filter("sound"),
                dataset,
            )
            ledger.append(validated_files.withColumn("run", lit(run_id)))
            if _log.isEnabledFor(logging.INFO):
                verdict_counts = dict(
                    validated_files.groupBy("verdict").count().collect()
                )
                _log.info("New %s files by verdict: %s", dataset.name, verdict_counts)

    def _ledger(self, dataset: Dataset) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/ledger/{dataset.name}")

    def _opener(
        self, pending_files: DataFrame, dataset: Dataset, scratch: Scratch
    ) -> ExportReader:
        sources, read = pending_files, partial(
            decoded_parts, code_pages=self.code_pages
        )
        if self.inbox:
            # Deduplicate files that were copied to more than one path in the inbox.
            unique_files = newest_row(pending_files, FILE_LINEAGE, ["path"])
            ranges, total_bytes = compute_byte_ranges(
                unique_files,
                self.inbox,
                dataset.separator,
                self.part_bytes,
                self.code_pages,
                self.max_part_bytes,
            )
            sources = scratch.table(ranges)
            read = partial(
                parts_at,
                root=self.inbox,
                all_bytes=total_bytes,
                code_pages=self.code_pages,
            )
        return lambda selected: parse_exports(
            read(
                sources
                if selected is None
                else sources.join(selected, list(FILE_LINEAGE))
            )
        )

    def _winning_files(
        self,
        read_exports: ExportReader,
        nonempty_files: DataFrame,
        latest_files: DataFrame,
        dataset: Dataset,
    ) -> tuple[DataFrame, Layout]:
        headers = nonempty_files.join(
            latest_files, list(FILE_LINEAGE), "left_semi"
        ).withColumn("names", collapsed_field_names(dataset.fields))
        layout = resolve_layout(
            headers, _METADATA_COLUMNS, dataset.fields, self.table(dataset).schema()
        )
        return (
            collapse_extra_fields(
                read_exports(
                    latest_files.join(nonempty_files, list(FILE_LINEAGE), "left_semi")
                ),
                dataset.fields,
            ),
            layout,
        )

    def _publish_days(
        self,
        read_exports: ExportReader,
        nonempty_files: DataFrame,
        candidates: DataFrame,
        dataset: Dataset,
    ) -> None:
        updated_days = _get_updated_scopes(
            candidates.withColumn("date", explode("days")), CLINIC_DAY_KEY
        )
        with written(
            updated_days.groupBy(*FILE_LINEAGE).agg(collect_set("date").alias("days"))
        ) as latest_files:
            files, layout = self._winning_files(
                read_exports, nonempty_files, latest_files, dataset
            )
            records = explode_dated_records(
                files, *FILE_LINEAGE, "days", layout_positions(layout).alias("places")
            )
            df = apply_layout(
                records.filter("array_contains(days, date)"),
                layout,
                *FILE_LINEAGE,
                "record_no",
                "date",
            )
            overwrite_scopes(
                self.table(dataset),
                df,
                latest_files.select("clinic_id", explode("days").alias("date")),
            )

    def _publish_snapshots(
        self,
        read_exports: ExportReader,
        nonempty_files: DataFrame,
        candidates: DataFrame,
        dataset: Dataset,
    ) -> None:
        with written(_get_updated_scopes(candidates, ("clinic_id",))) as latest_files:
            df = build_text_table(
                *self._winning_files(
                    read_exports, nonempty_files, latest_files, dataset
                ),
                *FILE_LINEAGE,
            )
            overwrite_scopes(self.table(dataset), df, latest_files.select("clinic_id"))


def strays(files: DataFrame) -> DataFrame:
    """Return the listed files that are not ingested, with the `reason`: `hidden`, `no_clinic` or `unknown_name`."""
    reason = (
        when(is_hidden(col("path")), "hidden")
        .when(col("clinic_id").isNull(), "no_clinic")
        .when(dataset_name_for_file(col("file_name")).isNull(), "unknown_name")
    )
    return files.select("path", "clinic_id", "size", reason.alias("reason")).dropna(
        subset="reason"
    )


def _get_updated_scopes(candidates: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Return each scope whose latest file is new in this run, along with that file."""
    return newest_versions(candidates, scope, [*FILE_VERSION, "is_new"]).filter(
        "is_new"
    )
