"""Tests for the helpers shared by the LLM operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from quayside.llm.common.batches import rebatch_by_group
from quayside.llm.common.frames import per_key
from quayside.llm.common.words import PUNCTUATION_TRANSLATION, WordBatch
from quayside.session import default_settings
from tests.llm.corpus import ASCII_LOWER


@given(
    st.lists(
        st.none()
        | st.text("aAb é\0,", max_size=30)
        | st.text("aA", min_size=7, max_size=26),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall("[abé]+", (text or "").translate(ASCII_LOWER)) for text in texts
    ]
    batch = WordBatch(pa.array(texts, pa.string()), PUNCTUATION_TRANSLATION)
    assert np.diff(batch.offsets).tolist() == [len(row) for row in expected]
    words = [word for row in expected for word in row]
    hashes = batch.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatching_does_not_split_groups(keys, batch_size, max_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(filter(len, batches), "key", max_rows)
    ]
    assert [key for batch in rebatched for key in batch] == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert all(len(batch) <= max_rows or len(set(batch)) == 1 for batch in rebatched)


def test_aggregate_join_splits_skewed_key_across_tasks(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    skewed_df = spark.range(60_000, numPartitions=12).selectExpr(
        "id % 2 * (id % 64) AS key", "xxhash64(id) AS value"
    )
    with default_settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            per_key(skewed_df, "key", size=count("*")).hint("shuffle_hash"), "key"
        )
        rows_per_task = (
            joined_df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .value_counts()
            .field("counts")
        )
    assert max(rows_per_task.to_pylist()) < 20_000
