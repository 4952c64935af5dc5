"""Read CSV files as size-bounded parts so that a large file can be processed by many tasks.

A part is a row whose `text` is a small, self-contained CSV: the file's header followed by complete records.
`records_before` is the number of records that precede the part in its file. A small file is a single part.

A line break inside quotes does not end a record, so a task that starts mid-file cannot identify record
boundaries on its own. Each block of lines is therefore parsed twice, once assuming it starts outside quotes
and once assuming it starts inside. A window over the results (one small row per block) then resolves the
actual quote state. As in a small file, a quote that is never closed is treated as literal text.

Records cannot be split, so a part may exceed `part_bytes`, up to `max_part_bytes`. A file that needs larger
parts, such as a very large file with CR-only line endings, is not loaded by any task. It produces one empty
part flagged `oversized`, so it can be reported without blocking other files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    get,
    is_valid_utf8,
    lag,
    lead,
    length,
    lit,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from quayside.functions.delimited import closes_quote, header_length, split_records
from quayside.functions.encoding import to_byte_string, decode_declared
from quayside.operators.code_pages import with_code_page
from quayside.operators.frames import with_columns_no_pushdown
from quayside.sources.files import read_lines, read_ranges

PART_BYTES = 8 * 1024**2
MAX_PART_BYTES = 128 * 1024**2


def as_single_parts(files: DataFrame, text: Column) -> DataFrame:
    """Treat each row as a single-part file with the given text."""
    return files.withColumns(
        {"text": text, "records_before": lit(0).cast("bigint"), "oversized": lit(False)}
    )


def decoded_parts(files: DataFrame, code_pages: Sequence[str] = ()) -> DataFrame:
    """Decode rows with a `file_id` and binary `content` into one part each. See `with_code_page` for `code_pages`."""
    files = with_code_page(files, files, "file_id", code_pages)
    return as_single_parts(files, decode_declared(col("content"), code_pages)).drop(
        "content"
    )


def read_parts(
    listing: DataFrame,
    root: str,
    separator: str,
    part_bytes: int = PART_BYTES,
    code_pages: Sequence[str] = (),
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Read the files under `root`, listed by `path` and `size`, as parts. Each part keeps its file's columns."""
    ranges, all_bytes = compute_byte_ranges(
        listing, root, separator, part_bytes, code_pages, max_part_bytes
    )
    return parts_at(ranges, root, all_bytes, code_pages)


def compute_byte_ranges(
    listing: DataFrame,
    root: str,
    separator: str,
    part_bytes: int = PART_BYTES,
    code_pages: Sequence[str] = (),
    max_part_bytes: int = MAX_PART_BYTES,
) -> tuple[DataFrame, int]:
    """Return one row per part with its byte range and file columns, plus the total size of all files in bytes."""
    if part_bytes % 2:
        raise ValueError(
            "A part must have an even number of bytes, or it would cut UTF-16 in the middle of a unit."
        )
    if part_bytes > max_part_bytes:
        raise ValueError("part_bytes must not exceed max_part_bytes.")
    is_large = col("size") > part_bytes
    all_bytes, large_bytes = listing.agg(
        zeroifnull(F.sum("size")), F.sum(when(is_large, col("size")))
    ).first()
    ranges = listing.filter(~is_large).selectExpr(
        "*",
        *(f"0L AS {name}" for name in ("head", "start", "records_before")),
        *(f"false AS {name}" for name in ("is_legacy", "oversized")),
        "size AS `end`",
    )
    if large_bytes:
        start = explode(sequence(lit(0), col("size") - 1, lit(part_bytes)))
        blocks = (
            listing.filter(is_large)
            .withColumn("start", start)
            .withColumn("end", col("start") + part_bytes)
        )
        block_stats = _scan_blocks(
            read_lines(blocks, root, large_bytes, max_part_bytes), lit(separator)
        )
        split_ranges = _flag_oversized_files(
            _split_at_record_boundaries(_with_quote_state(block_stats)), max_part_bytes
        )
        ranges = ranges.unionByName(split_ranges.select(ranges.columns))
    contents = read_ranges(ranges, root, all_bytes)
    return (
        with_code_page(ranges, contents, "path", code_pages, col("is_legacy")),
        all_bytes,
    )


def parts_at(
    ranges: DataFrame, root: str, all_bytes: int, code_pages: Sequence[str] = ()
) -> DataFrame:
    """Read and decode some or all of the ranges returned by `compute_byte_ranges`."""
    text = decode_declared(col("content"), code_pages, col("is_legacy"))
    parts = read_ranges(ranges, root, all_bytes).withColumn("text", text)
    return parts.drop("content", "head", "start", "end", "is_legacy")


def _scan_blocks(blocks: DataFrame, separator: Column) -> DataFrame:
    """Replace each block's content with statistics for both initial quote states, `if_outside` and `if_inside`."""
    text = col("text")

    def summarize_records(records: Column) -> Column:
        # A block ends with a line feed, which is part of the last record only if its quote is still open.
        ends_inside = coalesce(
            try_element_at(records, lit(-1)).endswith("\n"), lit(False)
        )
        extra_count = when(
            ends_inside,
            array_size(split_records(element_at(records, -1), separator)) - 1,
        )
        return struct(
            array_size(records).alias("records"),
            zeroifnull(extra_count).alias("more_if_unclosed"),
            length(get(records, 0)).alias("first_length"),
            ends_inside.alias("ends_inside"),
        )

    def count_header_bytes(open_ended: bool) -> Column:
        return when(
            col("start") == 0,
            header_length(text, separator, open_ended) * col("unit_bytes"),
        )

    records_by_state = {
        "if_outside": split_records(text, separator, open_ended=True),
        "if_inside": split_records(concat(lit('"'), text), separator, open_ended=True),
    }
    return (
        with_columns_no_pushdown(
            blocks.filter("length(content) > 0 OR oversized"),
            text=to_byte_string(col("content")),
        )
        .withColumns(records_by_state)
        .withColumns({name: summarize_records(col(name)) for name in records_by_state})
        .withColumns(
            {
                "head": count_header_bytes(open_ended=True),
                "head_if_unclosed": count_header_bytes(open_ended=False),
            }
        )
        .withColumn("closes_quote", closes_quote(text))
        .withColumn("is_legacy", ~is_valid_utf8(col("content").cast("string")))
        .drop("content", "text")
    )


def _with_quote_state(blocks: DataFrame) -> DataFrame:
    """Flag whether each block `starts_inside` quotes and whether a quote open at its end remains `unclosed`.

    A block either resets the quote state (its final state is the same for both initial states) or propagates
    it, possibly toggled. The state after a block is therefore the parity of the toggles since the last reset.
    """
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    since_reset_window = Window.partitionBy("path", "settled").orderBy("start")
    toggles_state = col("if_outside.ends_inside")
    return (
        blocks.withColumn(
            "settled",
            count_if(toggles_state == col("if_inside.ends_inside")).over(
                ordered_window
            ),
        )
        .withColumn(
            "ends_inside", count_if(toggles_state).over(since_reset_window) % 2 == 1
        )
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(ordered_window)
        )
        .withColumn(
            "last_closing",
            F.max(when(col("closes_quote"), col("start")).otherwise(-1)).over(
                file_window
            ),
        )
        .withColumn(
            "starts_inside",
            col("starts_inside") & (col("start") <= col("last_closing")),
        )
        .withColumn("unclosed", col("start") >= col("last_closing"))
    )


def _split_at_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Convert blocks in which a record starts to record-aligned ranges, with `head` header bytes to prepend."""
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    is_first = col("start") == 0
    starts_inside = col("starts_inside")
    records_started = col("begun")
    carried_over_bytes = when(
        starts_inside, (col("if_inside.first_length") - 1) * col("unit_bytes")
    ).otherwise(0)
    stats = when(starts_inside, col("if_inside")).otherwise(col("if_outside"))
    unclosed = col("unclosed")
    blocks_with_counts = blocks.withColumns(
        {
            "begun": stats["records"]
            - starts_inside.cast("int")
            + stats["more_if_unclosed"] * unclosed.cast("int"),
            "head": when(unclosed, col("head_if_unclosed")).otherwise(col("head")),
        }
    )
    range_columns = {
        "head": when(is_first, 0)
        .otherwise(F.max("head").over(file_window))
        .cast("bigint"),
        "start": col("start") + carried_over_bytes,
        "records_before": when(is_first, 0).otherwise(
            F.sum(records_started).over(ordered_window) - records_started - 1
        ),
        "is_legacy": bool_or("is_legacy").over(file_window),
        "oversized": bool_or("oversized").over(file_window),
    }
    # If the header does not end within the first block, `head` is null and the file is not split.
    return (
        blocks_with_counts.withColumns(range_columns)
        .filter(is_first | ((records_started > 0) & col("head").isNotNull()))
        .withColumn("end", coalesce(lead("start").over(ordered_window), "size"))
    )


def _flag_oversized_files(ranges: DataFrame, max_part_bytes: int) -> DataFrame:
    """Collapse each file with a line or range larger than `max_part_bytes` to one empty range flagged `oversized`."""
    is_oversized = col("oversized") | (col("end") - col("start") > max_part_bytes)
    return (
        ranges.withColumn(
            "oversized", bool_or(is_oversized).over(Window.partitionBy("path"))
        )
        .filter("start = 0 OR NOT oversized")
        .withColumn("end", when(col("oversized"), 0).otherwise(col("end")))
    )
