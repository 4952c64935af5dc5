"""Executor-side file I/O using Arrow file systems (local, HDFS, S3, GCS, Azure)."""

import codecs
import math
import posixpath
import re
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Executor
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, orc
from pyspark import cloudpickle

# Serialize this module with each task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Code unit dtype for each byte order mark (BOM). The empty key matches files without a BOM.
_CODE_UNITS = {
    codecs.BOM_UTF16_LE: "<u2",
    codecs.BOM_UTF16_BE: ">u2",
    codecs.BOM_UTF8: "u1",
    b"": "u1",
}

_SEARCH_BYTES = 64 * 1024
_COPY_BYTES = 1024**2


class LargeReadError(Exception):
    """Raised when a single read would exceed the size limit of its `BlobFolder`."""


class BlobFolder:
    """Reads and writes files by path relative to a root folder. Result rows are returned as dicts."""

    def __init__(self, uri: str, max_read_bytes: float = math.inf) -> None:
        self._files, self._root = fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", uri)
        )
        self._largest_read = max_read_bytes

    def entries(self, folder: str = "", recursive: bool = False) -> list[dict]:
        """List the `path`, `size` (None for folders) and `modified_at` of each entry. A missing folder is empty."""
        selector = fs.FileSelector(
            self._resolve(folder), allow_not_found=True, recursive=recursive
        )
        return [
            {
                "path": info.path.removeprefix(self._root).lstrip("/"),
                "size": info.size if info.is_file else None,
                # Microseconds, truncated to millisecond precision to match Spark's file listings.
                "modified_at": info.mtime_ns and info.mtime_ns // 1_000_000 * 1000,
            }
            for info in self._files.get_file_info(selector)
        ]

    def read(self, path: str) -> dict:
        """Read an entire small file into `content`, which is None if the file does not exist."""
        try:
            with self._files.open_input_file(self._resolve(path)) as file:
                return {"content": self._read(file, 0, file.size())}
        except FileNotFoundError:
            return {"content": None}

    def read_orc(self, path: str, names: Sequence[str]) -> pa.Table:
        """Read the named string columns of a small ORC file. Missing columns are null; a missing file has no rows."""
        content = self.read(path)["content"]
        table = (
            pa.table({})
            if content is None
            else orc.read_table(pa.BufferReader(content))
        )
        null_column = pa.nulls(len(table), pa.string())
        return pa.table(
            {
                name: table[name] if name in table.schema.names else null_column
                for name in names
            }
        )

    def read_range(
        self, path: str, expected_size: int, header_bytes: int, start: int, end: int
    ) -> dict:
        """Verify the file size, then read the first `header_bytes` and the range `start` to `end` into `content`."""
        with self._files.open_input_file(self._resolve(path)) as file:
            if file.size() != expected_size:
                raise OSError(f"{path} has changed since it was listed.")
            return {
                "content": self._read(file, 0, header_bytes)
                + self._read(file, start, end)
            }

    def read_lines(self, path: str, start: int, end: int, max_bytes: int) -> dict:
        """Read the lines that begin between `start` and `end`, returning the line-aligned `start` and `content`.

        `content` is normalized for layout detection: each code unit of `unit_bytes` becomes one byte, so UTF-16
        can be scanned like any other encoding, and the BOM is replaced with line feeds. If the lines exceed
        `max_bytes`, they are flagged as `oversized` and not read.
        """
        with self._files.open_input_file(self._resolve(path)) as file:
            bom = next(filter(file.read_at(3, 0).startswith, _CODE_UNITS))
            unit = np.dtype(_CODE_UNITS[bom])
            start = _find_line_start(file, start, end, unit)
            end = (
                _find_line_start(file, end, start + max_bytes + 1, unit)
                if start < end
                else start
            )
            oversized = end - start > max_bytes
            content = (
                b""
                if oversized
                else _one_byte_per_unit(self._read(file, start, end), unit)
            )
        bom_units = 0 if start else len(bom) // unit.itemsize
        content = b"\n" * bom_units + content[bom_units:]
        return {
            "start": start,
            "unit_bytes": unit.itemsize,
            "oversized": oversized,
            "content": content,
        }

    def write(self, path: str, content: bytes | pa.Buffer) -> dict:
        """Atomically create or overwrite a file and return its stored `size`."""
        return self._write_pieces(path, [content])

    def write_orc(
        self, path: str, content: pa.StructArray, names: Sequence[str]
    ) -> dict:
        """Atomically write records to an ORC file with the given column names."""
        buffer = pa.BufferOutputStream()
        orc.write_table(pa.table(content.flatten(), names), buffer)
        return self.write(path, buffer.getvalue())

    def write_cut(
        self, batches: Iterable[pa.RecordBatch], chunk_bytes: int, pool: Executor
    ) -> Iterator[pa.RecordBatch]:
        """Atomically write files from consecutive `content` chunks of `chunk_bytes`. A shorter chunk ends a file.

        Yields each file's last row with `content` replaced by `size`. Single-chunk files are written through `pool`.
        """
        stream = None
        with ExitStack() as stack:
            for batch in batches:
                futures = []
                for path, chunk in _iter_path_buffers([batch], "content"):
                    is_last = len(chunk) < chunk_bytes
                    if stream is None and is_last:
                        futures.append(pool.submit(self.write, path, chunk))
                        continue
                    if stream is None:
                        stream = stack.enter_context(self._replacing(path))
                    stream.write(chunk)
                    if is_last:
                        stack.close()
                        stream = None
                        futures.append(pool.submit(self._size, path))
                sizes = pa.array(
                    [future.result()["size"] for future in futures], pa.int64()
                )
                eof_mask = pc.less(pc.binary_length(batch["content"]), chunk_bytes)
                other_cols = [name for name in batch.schema.names if name != "content"]
                yield pa.record_batch(
                    [*batch.select(other_cols).filter(eof_mask).columns, sizes],
                    [*other_cols, "size"],
                )

    def write_lines(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Atomically write files from ordered `path` and `line` rows, holding at most one batch in memory."""
        for path, chunks in groupby(_iter_path_buffers(batches, "line"), itemgetter(0)):
            yield {"path": path, **self._write_pieces(path, map(itemgetter(1), chunks))}

    def copy(self, path: str, source_path: str, source: "BlobFolder") -> dict:
        """Atomically copy a file from another folder, streaming it in chunks."""
        with source._files.open_input_file(source._resolve(source_path)) as file:
            return self._write_pieces(path, iter(partial(file.read, _COPY_BYTES), b""))

    def _read(self, file: pa.NativeFile, start: int, end: int) -> bytes:
        if end - start > self._largest_read:
            raise LargeReadError
        return file.read_at(end - start, start)

    def _size(self, path: str) -> dict:
        return {"size": self._files.get_file_info(self._resolve(path)).size}

    def _write_pieces(self, path: str, chunks: Iterable[bytes | pa.Buffer]) -> dict:
        with self._replacing(path) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return self._size(path)

    @contextmanager
    def _replacing(self, path: str) -> Iterator[pa.NativeFile]:
        target_path = write_path = self._resolve(path)
        # Object store writes are already atomic. Other file systems need a temporary file and a rename.
        if self._files.type_name in ("local", "hdfs"):
            write_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.draft"
            self._files.create_dir(posixpath.dirname(target_path))
        with self._files.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if write_path != target_path:
            self._files.move(write_path, target_path)

    def _resolve(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of its folder.")
        return f"{self._root}/{path}".rstrip("/")


def prefetch_ordered(
    call_args: Iterable[tuple],
    prefetch: Callable[..., dict],
    fallback: Callable[..., dict],
    pool: Executor,
    depth: int,
) -> Iterator[dict]:
    """Yield each call's result in order, running `prefetch` at most `depth` calls ahead to apply backpressure.

    A call that raises `LargeReadError` is retried with `fallback` when its result is requested. The retry runs
    on the calling thread, because each `pool` thread would retain the memory of its largest read.
    """
    submissions = ((args, pool.submit(prefetch, *args)) for args in call_args)
    in_flight = deque(islice(submissions, depth))
    while in_flight:
        args, future = in_flight.popleft()
        in_flight.extend(islice(submissions, 1))
        yield (
            fallback(*args)
            if isinstance(future.exception(), LargeReadError)
            else future.result()
        )


def batch_by_size(
    rows: Iterable[dict], schema: pa.Schema, max_batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches with at most `max_batch_bytes` of `content`. An oversized row gets its own batch."""
    batch_rows, batch_bytes = [], 0
    for row in rows:
        size = len(row.get("content") or b"")
        if batch_rows and batch_bytes + size > max_batch_bytes:
            yield _to_record_batch(batch_rows, schema)
            batch_rows, batch_bytes = [], 0
        if size > max_batch_bytes:
            yield _to_record_batch([row], schema)
        else:
            batch_rows.append(row)
            batch_bytes += size
    if batch_rows:
        yield _to_record_batch(batch_rows, schema)


def joined_lines(
    batches: Iterable[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines with the same `path` into `line` chunks of up to roughly `part_bytes`."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["line"]).to_numpy())
        size_boundaries = np.flatnonzero(np.diff(cumulative_bytes // part_bytes)) + 1
        offsets = np.union1d(
            [0, *size_boundaries], pc.run_end_encode(batch["path"]).run_ends.to_numpy()
        )
        parts = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch["line"]), b""
        )
        yield pa.record_batch({"path": batch["path"].take(offsets[:-1]), "line": parts})


def _to_record_batch(rows: Sequence[dict], schema: pa.Schema) -> pa.RecordBatch:
    def build_column(field: pa.Field) -> pa.Array:
        values = [row[field.name] for row in rows]
        if field.type != pa.binary() or None in values:
            return pa.array(values, field.type)
        # Building from buffers avoids a copy when the batch holds a single large value.
        offsets = pa.array(np.cumsum([0, *map(len, values)]), pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            field.type, len(values), [None, offsets, pa.py_buffer(b"".join(values))]
        )

    return pa.record_batch([build_column(field) for field in schema], schema=schema)


def _iter_path_buffers(
    batches: Iterable[pa.RecordBatch], column_name: str
) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        yield from zip(
            batch["path"].to_pylist(),
            (scalar.as_buffer() for scalar in batch[column_name]),
        )


def _one_byte_per_unit(data: bytes, unit: np.dtype) -> bytes:
    if unit.itemsize == 1:
        return data
    return (
        np.frombuffer(data, unit, len(data) // unit.itemsize)
        .clip(max=0x7F)
        .astype("u1")
        .tobytes()
    )


def _find_line_start(
    file: pa.NativeFile, offset: int, limit: int, unit: np.dtype
) -> int:
    """Return the byte position of the first line starting at or after `offset`, capped at `limit` and the file size."""
    if offset == 0:
        return 0
    limit = min(limit, file.size())
    for position in range(offset - unit.itemsize, limit, _SEARCH_BYTES):
        newline_index = _one_byte_per_unit(
            file.read_at(_SEARCH_BYTES, position), unit
        ).find(b"\n")
        if newline_index >= 0:
            return min(position + (newline_index + 1) * unit.itemsize, limit)
    return limit
