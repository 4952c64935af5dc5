"""Aggregations and joins over large numbers of small integer records, such as one per corpus token.

Spark's per-row overhead would exceed the size of such a record, so each Spark row stores a block of records with
every column packed as binary. Keys are deduplicated within each block before hash partitioning. A hot key is
therefore shuffled only once per block, which avoids skew between shards.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from quayside.llm.common.arrays import (
    factorize,
    mix64,
    hash_multipliers,
    ranges,
    run_offsets,
)
from quayside.llm.common.batches import Batches, to_binary_column, flatten_binary_column
from quayside.sources.scratch import Scratch, materialize

Block = dict[str, np.ndarray]
ColumnTypes = Mapping[str, np.typing.DTypeLike]
BlockTransform = Callable[[Block], Block]
KeyExtractor = Callable[[Block], Sequence[np.ndarray]]


@dataclass(frozen=True)
class TableLayout:
    """The key columns, value columns and shard count of a keyed table."""

    keys: ColumnTypes
    values: ColumnTypes
    shards: int


@dataclass(frozen=True)
class Blocks:
    """Rows with a `block` id and packed columns of the given `types`. Tasks apply the `steps` transforms on read."""

    rows: DataFrame
    types: ColumnTypes
    steps: tuple[BlockTransform, ...] = ()

    def with_columns(self, transform: BlockTransform) -> "Blocks":
        """Add the columns that `transform` computes for each block."""
        return replace(self, steps=(*self.steps, transform))

    def to_rows(self, rows_of: Callable[[Block], dict], schema: str) -> DataFrame:
        """Convert to a regular DataFrame by applying `rows_of` to each block."""
        return self.rows.mapInArrow(
            partial(_apply_transforms, self.types, self.steps, rows_of), schema
        )

    def sum_by_key(
        self,
        keys_of: KeyExtractor,
        values_of: BlockTransform,
        layout: TableLayout,
        finalize: BlockTransform = dict,
    ) -> "KeyedTable":
        """Sum values by key and materialize the result. `finalize` can post-process each shard's values."""
        schema = _build_schema("block long", {**layout.keys, **layout.values})
        partial_sums = self.to_rows(
            partial(_partial_sums, keys_of, values_of, layout), schema
        )
        sums = partial_sums.groupBy("block").applyInArrow(
            lambda shard: _total(shard, layout, finalize), schema
        )
        return KeyedTable(materialize(sums, bucket_by="block"), layout)

    def look_up(
        self, prefix: str, table: "KeyedTable", keys_of: KeyExtractor, scratch: Scratch
    ) -> "Blocks":
        """Look up each block's keys in `table` and return `<prefix>_<value>` columns to `join`. Missing keys get 0."""
        layout = table.layout
        requests = self.to_rows(
            partial(_build_lookup_requests, keys_of, layout),
            _build_schema("block long, asker long", layout.keys),
        )
        responses = (
            table.rows.groupBy("block")
            .cogroup(requests.groupBy("block"))
            .applyInArrow(
                lambda shard, shard_requests: _build_lookup_responses(
                    shard, shard_requests, layout
                ),
                _build_schema("shard long, block long", layout.values),
            )
        )
        responses_by_block = (
            responses.groupBy("block")
            .agg(
                sort_array(collect_list(struct("shard", *layout.values))).alias("parts")
            )
            .select(
                "block",
                *(
                    col("parts")[value_col].alias(f"{prefix}_{value_col}")
                    for value_col in layout.values
                ),
            )
        )
        types = {
            f"{prefix}_{value_col}": dtype for value_col, dtype in layout.values.items()
        }
        return Blocks(
            scratch.table(responses_by_block, "block"),
            types,
            (partial(_restore_key_order, keys_of, layout, list(types)),),
        )

    def join(self, *others: "Blocks") -> "Blocks":
        """Left-join `others` on the block id. Bucketed tables are joined without a shuffle."""
        joined = self
        for other in others:
            rows = joined.rows.join(other.rows.hint("shuffle_hash"), "block", "left")
            joined = Blocks(
                rows, {**joined.types, **other.types}, joined.steps + other.steps
            )
        return joined


@dataclass(frozen=True)
class KeyedTable:
    """A hash-partitioned table of unique keys and their values. Each shard is one block, sorted by key."""

    rows: DataFrame
    layout: TableLayout

    def blocks(self) -> Blocks:
        """Return the table as `Blocks`, with one block per shard."""
        return Blocks(self.rows, {**self.layout.keys, **self.layout.values})


def serialize_block(block_id: int, block: Block, types: ColumnTypes) -> dict:
    """Serialize a block into the columns of a single Spark row."""
    columns = {
        name: _pack_column(
            block[name].astype(types[name]), np.array([0, len(block[name])])
        )
        for name in types
    }
    return {"block": [block_id], **columns}


class _ShardedKeys:
    """A block's deduplicated keys, sorted by shard. `places` maps each input key to its deduplicated index."""

    def __init__(self, keys: Sequence[np.ndarray], layout: TableLayout) -> None:
        unique_indices, inverse = factorize(_encode_keys(keys))
        factors = hash_multipliers(len(keys))
        hashes = sum(
            column[unique_indices].astype(np.uint64) * factor
            for column, factor in zip(keys, factors)
        )
        shard_ids = (mix64(hashes) % layout.shards).astype(
            np.min_scalar_type(layout.shards)
        )
        sort_order = np.argsort(shard_ids, kind="stable")
        sorted_positions = np.empty_like(sort_order)
        sorted_positions[sort_order] = np.arange(len(sort_order))
        self.places = sorted_positions[inverse]
        self.keys = {
            name: column[unique_indices[sort_order]]
            for name, column in zip(layout.keys, keys)
        }
        self._offsets = run_offsets(shard_ids[sort_order])
        self.shards = shard_ids[sort_order][self._offsets[:-1]].astype(np.int64)

    def packed(self, columns: Block, types: ColumnTypes) -> dict:
        """Pack columns that have one value per distinct key into one Spark row per shard."""
        return {
            name: _pack_column(columns[name].astype(dtype), self._offsets)
            for name, dtype in types.items()
        }


def _encode_keys(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each composite key as a single integer, preserving equality and sort order."""
    codes = keys[0].astype(np.uint64)
    for column in keys[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 64:
            codes = factorize(codes)[1].view(np.uint64)
        codes = codes * radix + column.astype(np.uint64)
    return codes


def _build_schema(leading_fields: str, types: ColumnTypes) -> str:
    return ", ".join([leading_fields, *(f"{name} binary" for name in types)])


def _byte_plane_indices(
    offsets: np.ndarray, width: int
) -> Iterator[np.ndarray | slice]:
    """Return the buffer indices of each byte plane: the first byte of every value, then the second, and so on.

    Each plane is contiguous within a row. The high bytes of ids and counts rarely vary, so they compress well.
    """
    if len(offsets) == 2:
        return (
            slice(plane * offsets[1], (plane + 1) * offsets[1])
            for plane in range(width)
        )
    lengths = np.diff(offsets)
    base_indices = ranges(offsets[:-1] * width, lengths)
    strides = np.repeat(lengths, lengths)
    return (base_indices + plane * strides for plane in range(width))


def _pack_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data = np.empty(values.nbytes, np.uint8)
    width = values.itemsize
    for plane, indices in zip(
        values.view(np.uint8).reshape(-1, width).T, _byte_plane_indices(offsets, width)
    ):
        data[indices] = plane
    return to_binary_column(data, offsets * width)


def _unpack_columns(rows: pa.RecordBatch | pa.Table, types: ColumnTypes) -> Block:
    """Unpack each column into a single array, concatenated across all rows."""
    block = {}
    for name, dtype in types.items():
        column = (
            rows[name].combine_chunks() if isinstance(rows, pa.Table) else rows[name]
        )
        data, offsets = flatten_binary_column(
            column.flatten() if pa.types.is_list(column.type) else column, dtype
        )
        block[name], width = np.empty_like(data), data.itemsize
        for plane, indices in zip(
            block[name].view(np.uint8).reshape(-1, width).T,
            _byte_plane_indices(offsets, width),
        ):
            plane[:] = data.view(np.uint8)[indices]
    return block


def _apply_transforms(
    types: ColumnTypes, steps: Sequence[Callable], rows_of: Callable, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block_id in enumerate(batch["block"].to_numpy()):
            block = {
                "block": block_id,
                **_unpack_columns(batch[row_idx : row_idx + 1], types),
            }
            for transform in steps:
                block |= transform(block)
            yield pa.record_batch(rows_of(block))


def _partial_sums(
    keys_of: KeyExtractor, values_of: Callable, layout: TableLayout, block: Block
) -> dict:
    sharded = _ShardedKeys(keys_of(block), layout)
    sums = {
        name: np.bincount(sharded.places, values)
        for name, values in values_of(block).items()
    }
    return {
        "block": sharded.shards,
        **sharded.packed(sharded.keys, layout.keys),
        **sharded.packed(sums, layout.values),
    }


def _total(shard: pa.Table, layout: TableLayout, finalize: Callable) -> pa.Table:
    keys = _unpack_columns(shard, layout.keys)
    shard_id = shard["block"][0].as_py()
    unique_indices, inverse = factorize(_encode_keys(list(keys.values())))
    block = {
        "block": shard_id,
        **{name: column[unique_indices] for name, column in keys.items()},
    }
    block |= {
        name: np.bincount(inverse, values)
        for name, values in _unpack_columns(shard, layout.values).items()
    }
    return pa.table(
        serialize_block(
            shard_id, block | finalize(block), {**layout.keys, **layout.values}
        )
    )


def _build_lookup_requests(
    keys_of: KeyExtractor, layout: TableLayout, block: Block
) -> dict:
    sharded = _ShardedKeys(keys_of(block), layout)
    source_block_ids = np.full(len(sharded.shards), block["block"])
    return {
        "block": sharded.shards,
        "asker": source_block_ids,
        **sharded.packed(sharded.keys, layout.keys),
    }


def _build_lookup_responses(
    shard: pa.Table, requests: pa.Table, layout: TableLayout
) -> pa.Table:
    stored_keys = _unpack_columns(shard, layout.keys)
    requested_keys = _unpack_columns(requests, layout.keys)
    first_key, key_type = next(iter(layout.keys.items()))
    codes = _encode_keys(
        [
            np.concatenate([stored_keys[name], requested_keys[name]])
            for name in layout.keys
        ]
    )
    stored_codes, requested_codes = np.split(codes, [len(stored_keys[first_key])])
    indices = np.searchsorted(stored_codes, requested_codes)
    # Point missing keys one past the end, where the value columns are padded with a zero.
    indices[np.append(stored_codes, np.uint64(0))[indices] != requested_codes] = len(
        stored_codes
    )
    offsets = flatten_binary_column(requests[first_key].combine_chunks(), key_type)[1]
    values = {
        name: np.pad(column, (0, 1))[indices]
        for name, column in _unpack_columns(shard, layout.values).items()
    }
    packed = {name: _pack_column(column, offsets) for name, column in values.items()}
    return pa.table({"shard": requests["block"], "block": requests["asker"], **packed})


def _restore_key_order(
    keys_of: KeyExtractor, layout: TableLayout, names: list[str], block: Block
) -> Block:
    inverse = _ShardedKeys(keys_of(block), layout).places
    return {name: block[name][inverse] for name in names}
