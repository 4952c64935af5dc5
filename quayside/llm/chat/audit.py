"""Parses formatted conversations to verify that no turn was lost or altered and that the loss mask is correct."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.chat.template import INSTRUCT_TEMPLATE, ChatTemplate
from quayside.llm.common.batches import Batches, split_batches

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
        "complete": pa.bool_(),
    }
)


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute one digest row per conversation in `build_chat_examples` output, using only its text and loss spans.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and `loss_sha256` cover
    the unescaped text in the loss spans. Hashing is sequential, so a conversation's parts are streamed in order.
    """
    sorted_df = examples.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(
        partial(_digest_batches, template), from_arrow_schema(_DIGEST_SCHEMA)
    )


def _digest_batches(
    template: ChatTemplate, batches: Batches
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in split_batches(batches) for part in batch.to_pylist())
    rows = (
        _digest_conversation(template, conversation)
        for _, conversation in groupby(parts, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(rows, 4096)):
        yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)


def _digest_conversation(template: ChatTemplate, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        row |= part
        row["formatted_chars"] += len(part["text"])
        for role, text in template.read(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["stop"]])
            loss_hash.update(text.encode())
            row["loss_chars"] += len(text)
    return {
        **row,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
