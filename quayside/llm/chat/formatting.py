"""Runs a template's state machine over conversations and formats their turns as segments with loss flags.

A conversation does not need to fit in one task. Turns are globally sorted, without their text, and split into
runs. Each run is summarized as a mapping from every possible entry state to its exit state. Chaining those
summaries gives each run its actual entry state, after which all runs are processed in parallel.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    floor,
    length,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.llm.chat.template import INSTRUCT_TEMPLATE, REJECTED, ChatTemplate
from quayside.llm.common.batches import Batches
from quayside.llm.common.frames import text_or_empty, scratch_workspace
from quayside.sources.scratch import materialize


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, run_turns: int = 1024
) -> DataFrame:
    """Return the `position`, `role`, resulting `state` and `segments` of each (`conv_id`, `turn`, `role`, `text`) row.

    A segment is a `text` with a `loss` flag. From the first turn the template disallows, the state is "rejected";
    those turns are still formatted. Null text and role are treated as empty, and rows with a null `conv_id` form one
    conversation. Null `turn` values sort last, and ties are broken by role, then by the MD5 of the text. Duplicate rows
    count as separate turns. Other columns are ignored. `run_turns` only affects how the work is partitioned.
    """
    text = make_valid_utf8(text_or_empty("text"))
    sort_columns = [
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
    ]
    key = struct(
        col("conv_id").cast("long").alias("conv_id"),
        *sort_columns,
        md5(text).alias("digest"),
    )
    keyed_df = turns.select(key.alias("key"), text.alias("text"))
    with scratch_workspace(turns.sparkSession) as scratch:
        runs = scratch.table(_split_into_runs(keyed_df, template, run_turns))
        states_df = materialize(_walk(runs, template))
    return states_df.join(keyed_df.drop_duplicates(["key"]), "key").select(
        "key.conv_id",
        "position",
        "key.role",
        "state",
        _build_segments(template).alias("segments"),
    )


def build_chat_examples(
    formatted: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    max_turns: int = 1024,
) -> DataFrame:
    """Concatenate `format_turns` output into a `text` per `conv_id`, in numbered `part`s of up to `max_turns` turns.

    `loss_spans` holds the `start` and `stop` offsets, in code points, of the segments included in the loss. A part is
    `in_order` if no turn up to its end was rejected, and `complete` if it also ends in a final state.
    """

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        stop = acc["length"] + length(segment["text"])
        with_span = array_append(
            acc["spans"], struct(acc["length"].alias("start"), stop.alias("stop"))
        )
        spans = when(segment["loss"], with_span).otherwise(acc["spans"])
        return struct(stop.alias("length"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, stop: long>>>"
    )
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    return (
        formatted.groupBy("conv_id", floor(col("position") / max_turns).alias("part"))
        .agg(
            flatten(sorted_turns["segments"]).alias("segments"),
            max_by("state", "position").alias("state"),
        )
        .select(
            "conv_id",
            "part",
            array_join("segments.text", "").alias("text"),
            aggregate("segments", initial, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
            (col("state") != REJECTED).alias("in_order"),
            col("state").isin(*template.final_states).alias("complete"),
        )
    )


def _split_into_runs(
    keyed_df: DataFrame, template: ChatTemplate, run_turns: int
) -> DataFrame:
    """Group each conversation's consecutive `keys` into runs, numbered in order, with their role ids in `roles`."""
    roles = lit(list(template.roles))
    return (
        keyed_df.select("key")
        .orderBy("key.conv_id", "key")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("key.conv_id", expr(f"place div {int(run_turns)}").alias("run"))
        .agg(sort_array(collect_list("key")).alias("keys"))
        .withColumn(
            "roles",
            transform(
                "keys", lambda key: array_position(roles, key["role"]).cast("int")
            ),
        )
    )


def _walk(runs: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine and return each turn's `key`, `position` in the conversation and resulting `state`."""
    transitions = lit(template.table())
    state_names = lit(template.states())

    def step(state: Column, role: Column) -> Column:
        return transitions[state][role]

    exit_states = transform(
        state_names, lambda _, state: aggregate("roles", state, step)
    )
    entry_states_df = (
        runs.select(
            "conv_id", "run", size("roles").alias("turns"), exit_states.alias("exits")
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "run")
        .mapInArrow(
            _propagate_run_states,
            "id struct<conv_id: long, run: long>, entry int, earlier long",
        )
    )
    states = aggregate(
        "roles",
        array("entry"),
        lambda acc, role: array_append(acc, step(element_at(acc, -1), role)),
    )
    return (
        runs.select(struct("conv_id", "run").alias("id"), "keys", "roles")
        .join(entry_states_df, "id")
        .withColumn("states", F.slice(states, 2, size("roles")))
        .select(
            "earlier", posexplode(arrays_zip("keys", "states")).alias("number", "turn")
        )
        .select(
            col("turn.keys").alias("key"),
            (col("earlier") + col("number")).alias("position"),
            state_names[col("turn.states")].alias("state"),
        )
    )


def _propagate_run_states(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Stream the sorted run summaries and emit each run's entry state and turn offset."""
    conv_id, state, turn_offset = None, 0, 0
    for batch in batches:
        entry_states, turn_offsets = [], []
        for run in batch.to_pylist():
            if run["conv_id"] != conv_id:
                conv_id, state, turn_offset = run["conv_id"], 0, 0
            entry_states.append(state)
            turn_offsets.append(turn_offset)
            state = run["exits"][state]
            turn_offset = turn_offset + run["turns"]
        ids = batch.select(["conv_id", "run"]).to_struct_array()
        yield pa.record_batch(
            {
                "id": ids,
                "entry": pa.array(entry_states, pa.int32()),
                "earlier": turn_offsets,
            }
        )


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    role, text = (
        regexp_replace(name, template.escaped_characters(), r"$0\\")
        for name in ("key.role", "text")
    )
    segments = array(
        *map(
            make_segment,
            (template.named[0], role, template.named[1], text, template.named[2]),
        )
    )
    for name, spec in template.roles.items():
        role_segments = (
            make_segment(spec.opening),
            make_segment(text, spec.learn_text),
            make_segment(spec.closing, spec.learn_closing),
        )
        segments = when(col("key.role") == name, array(*role_segments)).otherwise(
            segments
        )
    begin_segment = make_segment(
        when(col("position") == 0, template.begin).otherwise("")
    )
    return F.filter(
        array_prepend(segments, begin_segment), lambda segment: segment["text"] != ""
    )
