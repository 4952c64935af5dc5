"""Task-side helpers for resizing Arrow batches and converting their columns to and from NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.common.arrays import lengths_to_offsets, slices_by_size, run_offsets

Batches = Iterable[pa.RecordBatch]


def split_batches(
    batches: Batches, column: str = "text", max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` in `column`. An oversized row gets its own batch.

    This keeps the arrays derived from a batch in the CPU cache and bounds task memory.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64
        for chunk in slices_by_size(sizes, max_bytes):
            yield batch[chunk]


def rebatch_by_group(
    batches: Batches, key: str, max_rows: int = 1 << 14
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` without splitting groups. Each batch has at most `max_rows` or one oversized group.

    This lets many small groups be processed at once. The caller must bound the group size.
    """
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_offsets = run_offsets(pending[key].to_numpy())
        complete_chunks = list(slices_by_size(np.diff(group_offsets[:-1]), max_rows))
        yield from (
            pending[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            for chunk in complete_chunks
        )
        pending = pending[group_offsets[-2] :] if complete_chunks else pending
    if pending:
        yield pending


def flatten_binary_column(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes viewed as `dtype`, and its row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Invert `flatten_binary_column`. Without `offsets`, each matrix row becomes one binary value."""
    values = np.ascontiguousarray(values)
    offsets = (
        np.arange(len(values) + 1) if offsets is None else np.asarray(offsets, np.int64)
    )
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets * byte_width),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened elements and row offsets. Nulls are treated as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and row offsets, inverting `flatten_list_column`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
