"""Tests for exact substring deduplication against a brute-force sliding window scan."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.common.arrays import lengths_to_offsets
from quayside.llm.jobs import document_repeats
from quayside.llm.repeats.anchors import find_anchor_runs
from quayside.llm.repeats.removal import RepeatConfig, find_repeats, remove_repeats
from quayside.llm.repeats.run_length_index import RunLengthIndex, suffix_array
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    read_sample_rows,
    table,
)


def brute_force(rows, length):
    """Yield (doc_id, byte count, removed spans, retained bytes) for each document in ID order."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def collect_dedup_results(docs, config):
    rows = find_repeats(docs, config).collect()
    return [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    ]


def build_index(passages):
    return RunLengthIndex(
        np.frombuffer(b"".join(passages), np.uint8),
        lengths_to_offsets([len(passage) for passage in passages]),
    )


@pytest.mark.parametrize("scale", [1, 1 << 24])
def test_suffixes_are_sorted_for_small_and_large_symbols(scale):
    symbols = [*np.random.default_rng(0).integers(1, 3, 300) * scale, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab"), max_size=60).map(bytes),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 12),
)
def test_index_flags_all_occurrences_except_the_first(passages, length):
    seen, expected = set(), []
    for passage in passages:
        for start in range(len(passage) + 1):
            window = passage[start : start + length]
            expected.append(len(window) == length and window in seen)
            seen.add(window)
    assert build_index(passages).repeated(length).tolist() == expected


def test_anchor_runs_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 12_000),
        *(prose(seed, 7 * seed) for seed in range(80)),
    ]
    batch_runs = np.stack(find_anchor_runs(pa.array(texts), 100, 33))
    for row, text in enumerate(texts):
        single_text_runs = find_anchor_runs(pa.array([text], pa.string()), 100, 33)
        assert np.array_equal(
            batch_runs[1:, batch_runs[0] == row], single_text_runs[1:]
        )
        assert single_text_runs.windows.sum() == max(len((text or "").encode()) - 99, 0)


def test_duplicate_passages_add_few_index_runs():
    passage = prose(1, 300).encode()
    single_index = build_index([passage])
    repeated_index = build_index([passage] * 50)
    assert len(repeated_index.run_lengths) < len(single_index.run_lengths) + 100
    assert repeated_index.run_lengths[
        repeated_index.run_symbols == ord(" ")
    ].sum() == 50 * passage.count(b" ")


@pytest.mark.parametrize(
    "repeats",
    [
        RepeatConfig(),
        RepeatConfig(rare_occurrences=2, index_bytes=64),
        RepeatConfig(length=7),
    ],
)
def test_edge_cases_match_brute_force_regardless_of_partitioning(spark, repeats):
    passage, article = prose(1, 60), prose(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, 20)} {passage} {prose(-seed - 99, 20)}"
            for seed in range(10, 90)
        ),
        *(replace_random_words(article, seed, 6) for seed in range(12)),
        *(
            article,
            article,
            "z" * 100,
            "y" * 101,
            "w" * 99,
            "w" * 99,
            "é" * 51,
            article[:60],
            article[60:130],
        ),
        prose(3, 20_000) + prose(4, 30) * 2 + prose(3, 9_000),
    ]
    rows = [((i * 37) % 211 - 50, text) for i, text in enumerate(texts)]
    assert_same_rows(
        collect_dedup_results(table(spark, rows), repeats),
        brute_force(rows, repeats.length),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = prose(5, 50)
    data = text.encode()
    expected = [(1, len(data), [], data)] * 2 + [
        (None, len(data), [(0, len(data))], b"")
    ]
    assert_same_rows(
        collect_dedup_results(
            table(spark, [(None, text), (1, text), (1, text)]), RepeatConfig()
        ),
        expected,
    )


def test_removal_preserves_schema_and_utf8_boundaries(spark):
    shared = prose(6, 40)
    rows = [
        (1, f"{shared}é one", 7),
        (2, f"two {shared}è two", 7),
        (3, shared, 7),
        (4, None, None),
        (5, "", 0),
    ]
    docs = table(spark, rows, "doc_id long, text string, n_chars long")
    result = remove_repeats(docs, length_column="n_chars")
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "text", "n_chars"),
        [rows[0], (2, "two  two", 8), *rows[3:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(table(spark, []), RepeatConfig()) == []


def test_sample_data_matches_brute_force(spark, samples):
    folder = f"{samples}/sf0.01"
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(
            read_sample_rows(folder, "documents", "doc_id", "text"), 100
        )
    ]
    assert_same_rows(document_repeats(spark, folder), expected)
