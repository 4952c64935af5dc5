"""Task memory stays bounded regardless of the number or size of the files read and written."""

import random
import subprocess
import sys
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import crc32, lit, rpad

from quayside.operators.text_files import TextFiles
from quayside.operators.transfer import NameFilter, Route, transfer_files
from quayside.plans.exports.downloads import run_download_folders
from quayside.sources.blobs import BlobFolder
from quayside.sources.files import (
    read_files,
    read_lines,
    read_ranges,
    write_files,
    writing_files,
    writing_lines,
)
from tests.helpers import put_files

FILE_COUNT = 256
FILE_BYTES = 256 * 1024
ALL_BYTES = FILE_COUNT * FILE_BYTES
MB = 1024**2
LARGE_BYTES = 16 * MB

READERS = {
    "files": read_files,
    "ranges": lambda df, root: read_ranges(df, root, ALL_BYTES),
    "lines": lambda df, root: read_lines(df, root, ALL_BYTES, FILE_BYTES),
}


@pytest.fixture(scope="module")
def contents():
    return {f"{i}.csv": b"%07d\n" % i * (FILE_BYTES // 8) for i in range(FILE_COUNT)}


@pytest.fixture(scope="module")
def root(tmp_path_factory, contents):
    return put_files(tmp_path_factory.mktemp("files"), contents)


@pytest.fixture
def listed(spark):
    size_exprs = [
        f"{FILE_BYTES}L AS size",
        "0L AS head",
        "0L AS start",
        f"{FILE_BYTES}L AS `end`",
    ]
    return spark.range(FILE_COUNT).selectExpr("concat(id, '.csv') AS path", *size_exprs)


@pytest.fixture
def largest_batch(listed, monkeypatch, tmp_path_factory):
    """Return a callable that reports the size in bytes of the largest batch any task has received so far."""
    marker_dir = tmp_path_factory.mktemp("batches")
    map_in_arrow = type(listed).mapInArrow

    def track_batch_size(batch):
        (marker_dir / str(batch.nbytes)).touch()
        return batch

    def tracked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(listed), "mapInArrow", tracked_map_in_arrow)
    return lambda: max(int(marker.name) for marker in marker_dir.iterdir())


def get_task_function(transform, df, root):
    """Return the function a transform passes to mapInArrow, so it can run in-process with memory tracing."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
        return transform(df, root)


def sum_and_peak_bytes(sizes):
    tracemalloc.start()
    try:
        return sum(sizes), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("reader", READERS)
def test_read_task_memory_is_bounded(listed, root, reader):
    batches = get_task_function(READERS[reader], listed, root)(
        listed.toArrow().combine_chunks().to_batches()
    )
    bytes_read, peak_bytes = sum_and_peak_bytes(
        batch["content"].total_values_length for batch in batches
    )
    assert bytes_read == ALL_BYTES
    assert peak_bytes < ALL_BYTES / 4


@pytest.mark.parametrize("reader", READERS)
def test_reader_returns_matching_content_for_each_path(listed, root, contents, reader):
    checksums = READERS[reader](listed, root).select("path", crc32("content")).collect()
    assert sorted(checksums) == sorted(
        (path, zlib.crc32(content)) for path, content in contents.items()
    )


def test_write_task_does_not_copy_contents_in_memory(listed, contents, tmp_path):
    task = get_task_function(
        writing_files, listed.select("path", lit("").alias("content")), str(tmp_path)
    )
    batches = task(
        [pa.record_batch({"path": list(contents), "content": list(contents.values())})]
    )
    bytes_written, peak_bytes = sum_and_peak_bytes(
        size for batch in batches for size in batch["size"].to_pylist()
    )
    assert bytes_written == ALL_BYTES
    assert peak_bytes < ALL_BYTES / 4
    assert all(
        (tmp_path / path).read_bytes() == content for path, content in contents.items()
    )


def test_write_lines_does_not_copy_lines_in_memory(contents, tmp_path):
    batch = pa.record_batch(
        {"path": ["all.csv"] * FILE_COUNT, "line": list(contents.values())}
    )
    bytes_written, peak_bytes = sum_and_peak_bytes(
        file["size"] for file in BlobFolder(tmp_path.as_uri()).write_lines([batch])
    )
    assert bytes_written == ALL_BYTES
    assert peak_bytes < ALL_BYTES / 4
    assert zlib.crc32((tmp_path / "all.csv").read_bytes()) == zlib.crc32(
        b"".join(contents.values())
    )


def test_write_files_uses_small_arrow_batches(listed, tmp_path):
    def replace_content_with_batch_size(batches):
        for batch in batches:
            yield pa.record_batch(
                {"path": batch["path"], "content": [str(batch.nbytes)] * len(batch)}
            )

    files_df = listed.coalesce(1).select(
        "path", rpad("path", FILE_BYTES, "x").alias("content")
    )
    write_files(
        files_df.mapInArrow(replace_content_with_batch_size, files_df.schema),
        str(tmp_path),
    )
    batch_sizes = [int(file.read_text()) for file in tmp_path.iterdir()]
    assert len(batch_sizes) == FILE_COUNT
    assert max(batch_sizes) < ALL_BYTES / 4


@pytest.mark.parametrize("reader", READERS)
def test_large_files_are_not_prefetched(listed, tmp_path, reader):
    content = b"".join(b"%01023d\n" % i for i in range(LARGE_BYTES // 1024))
    root = put_files(tmp_path, {"large.csv": content})
    files_df = (
        listed.limit(12)
        .withColumn("path", lit("large.csv"))
        .replace(FILE_BYTES, LARGE_BYTES)
    )
    readers = READERS | {
        "lines": lambda df, root: read_lines(df, root, ALL_BYTES, LARGE_BYTES)
    }
    batches = get_task_function(readers[reader], files_df, root)(
        files_df.toArrow().combine_chunks().to_batches()
    )
    buffers = (scalar.as_buffer() for batch in batches for scalar in batch["content"])
    match_count, peak_bytes = sum_and_peak_bytes(
        buffer.equals(pa.py_buffer(content)) for buffer in buffers
    )
    assert match_count == 12
    assert peak_bytes < 4 * LARGE_BYTES


def test_large_file_is_copied_in_chunks(tmp_path):
    content = random.Random(1).randbytes(LARGE_BYTES)
    folder = BlobFolder(put_files(tmp_path, {"large": content}))
    bytes_copied, peak_bytes = sum_and_peak_bytes(
        folder.copy(path, "large", folder)["size"] for path in ["copy"]
    )
    assert bytes_copied == LARGE_BYTES
    assert peak_bytes < LARGE_BYTES / 4
    assert zlib.crc32((tmp_path / "copy").read_bytes()) == zlib.crc32(content)


def test_write_task_receives_large_content_in_chunks(spark, tmp_path, largest_batch):
    files_df = spark.range(1).selectExpr(
        "'large.csv' AS path", f"rpad(id, {LARGE_BYTES}, 'x') AS content"
    )
    write_files(files_df, str(tmp_path))
    staged_df = files_df.selectExpr(
        "1L AS file_id",
        "7L AS clinic_id",
        "path AS file_name",
        "0 AS modified_at",
        "content",
    )
    transfer_files(staged_df, [Route(NameFilter(".csv"), "all")], str(tmp_path))
    for path in ("large.csv", "published/7/all/large.csv"):
        assert (tmp_path / path).stat().st_size == LARGE_BYTES
    assert largest_batch() < LARGE_BYTES / 4


def test_large_export_is_normalized_in_small_batches(spark, tmp_path, largest_batch):
    names = [f"{i:01000d}" for i in range(LARGE_BYTES // 1000)]
    inbox = put_files(
        tmp_path / "inbox",
        {"north/Animais_e_Clientes.csv": "\n".join(["Nome", *names])},
    )
    folders_df = spark.createDataFrame(
        [("north", 7)], "folder string, clinic_id bigint"
    )
    (published,) = run_download_folders(
        folders_df, inbox, str(tmp_path), "one"
    ).collect()
    TextFiles(spark, f"{inbox}/north").normalize_to_file(
        str(tmp_path / "named/all.csv")
    )
    for path in (f"published/7/{published.target}", "named/all.csv"):
        assert (tmp_path / path).read_text().splitlines() == [
            f'"{name}"' for name in ["Nome", *names]
        ]
    assert largest_batch() < LARGE_BYTES / 4


def test_files_of_mixed_sizes_round_trip(spark, tmp_path):
    sizes = [MB, 0, 1, 5 * MB + 7, MB - 1, 2 * MB, 2 * MB, MB + 1, 1, 3 * MB]
    rows = [
        (number, f"{size}.bin", random.Random(size).randbytes(size))
        for number, size in enumerate(sizes)
    ]
    files_df = spark.createDataFrame(
        rows, "number int, path string, content binary"
    ).coalesce(1)
    write_results = writing_files(files_df, str(tmp_path / "at_once")).collect()
    assert write_results == [
        (number, path, len(content)) for number, path, content in rows
    ]
    write_files(files_df, str(tmp_path / "in_batches"))
    paths_df = files_df.select("number", "path").union(
        spark.sql("SELECT -1, 'absent.bin'")
    )
    for folder in ("at_once", "in_batches"):
        checksums = (
            read_files(paths_df, str(tmp_path / folder))
            .select("number", crc32("content"))
            .collect()
        )
        assert sorted(checksums) == [
            (-1, None),
            *((number, zlib.crc32(content)) for number, _, content in rows),
        ]


def test_interrupted_chunked_write_preserves_existing_file(tmp_path):
    def yield_batch_then_fail():
        yield pa.record_batch({"path": ["a.csv"], "content": [b"1234"]})
        raise ConnectionError

    folder = BlobFolder(put_files(tmp_path, {"a.csv": "before"}))
    with pytest.raises(ConnectionError):
        list(folder.write_cut(yield_batch_then_fail(), 4, pool=None))
    assert (tmp_path / "a.csv").read_text() == "before"


def test_task_functions_unpickle_without_quayside_installed(
    listed, tmp_path, monkeypatch
):
    tasks = []
    monkeypatch.setattr(
        type(listed), "mapInArrow", lambda df, func, schema: tasks.append(func) or df
    )
    files_df = listed.withColumns({"content": lit(""), "line": lit("")})
    for transform in (writing_files, writing_lines, *READERS.values()):
        transform(files_df, str(tmp_path))
    unpickle_script = "import pickle, sys; sys.modules['quayside'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(tasks),
        check=True,
    )
