"""Tests that the q-gram filter has no false negatives compared with full alignment."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.decontamination.leaks import (
    ContaminationRule,
    detect_contamination,
    drop_contaminated,
)
from quayside.llm.decontamination.matching import PatternIndex
from quayside.llm.jobs import document_contamination
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_sample_rows, table

ITEMS_SCHEMA = "item_id long, text string"


def fewest_edits(pattern, text):
    """Return the minimum edit distance from `pattern` to any substring of `text`, evaluating the full DP matrix."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.concatenate(
            [
                costs[:1] + 1,
                np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != char)),
            ]
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs.min())


def add_typos(text, rng, count, alphabet):
    """Apply up to `count` random character insertions, deletions or substitutions."""
    for _ in range(count):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(("alphabet", "q"), [("ab", 8), ("abcdé日", 8), ("abcd", 3)])
def test_search_matches_full_alignment(alphabet, q):
    rng = random.Random(q)

    def generate_noise(length_limit):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))

    patterns = [
        "a" * 60,
        *("".join(rng.choices(alphabet, k=length)) for length in range(24, 101, 12)),
    ]
    texts = [
        generate_noise(30)
        + add_typos(pattern, rng, typos, alphabet)
        + generate_noise(3)
        for pattern in patterns
        for typos in range(18)
    ]
    expected = [
        (row_index, pattern_id, edits)
        for row_index, text in enumerate(texts)
        for pattern_id, pattern in enumerate(patterns)
        if (edits := fewest_edits(pattern, text))
        <= min(len(pattern) // 10, len(pattern) // q - 1)
    ]
    assert 0 < len({row_index for row_index, _, _ in expected}) < len(texts)
    assert_same_rows(
        zip(*PatternIndex(patterns, 10, q).search(pa.array(texts))), expected
    )


def test_finds_match_across_chunk_boundary():
    pattern = prose(1, 30)[:100].strip()
    index = PatternIndex([pattern], 10, 8)
    for prefix_length in range(2**16 - 120, 2**16 + 20, 10):
        assert_same_rows(
            zip(*index.search(pa.array(["x" * prefix_length + pattern]))), [(0, 0, 0)]
        )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(block_passages=4)]
)
def test_flags_and_drops_only_contaminated_documents(spark, rule):
    item = prose(1, 60)
    short_item = prose(2, 8)
    null_id_item = prose(3, 20)
    benchmark_df = table(
        spark,
        [
            (1, item),
            (1, item),
            (2, short_item),
            (None, null_id_item),
            (4, None),
            (5, ""),
            (6, "x"),
        ],
        ITEMS_SCHEMA,
    )
    contaminated = {
        100: (f"{prose(4, 30_000)} {item}", [1]),
        101: (item.upper().replace(" ", ",\n “"), [1]),
        102: (f"{item[100:260]} {short_item}.", [1, 2]),
        103: (add_typos(item, random.Random(0), 25, "xyz"), [1]),
        104: (null_id_item, []),
        None: (item, [1]),
    }
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, item[:60], item[60:120], prose(5, 500)])
    ]
    clean_rows += [(None, "no id"), (3, "x"), (100, "other")]
    docs_df = table(
        spark,
        [*clean_rows, *((doc_id, text) for doc_id, (text, _) in contaminated.items())],
    )
    expected = [(doc_id, False, []) for doc_id, _ in clean_rows] + [
        (doc_id, True, item_ids) for doc_id, (_, item_ids) in contaminated.items()
    ]
    assert_same_rows(
        detect_contamination(docs_df, benchmark_df, rule).drop("fewest_edits"), expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, rule)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize("typos", [0, 8])
def test_detects_excerpt_from_any_item_offset(spark, typos):
    rng = random.Random(typos)
    item = " ".join(re.findall(r"[^\W_]+", prose(1, 150).lower()))
    excerpts = [
        add_typos(item[start : start + 100], rng, typos, "xyz")
        for start in range(len(item) - 99)
    ]
    result_df = detect_contamination(
        table(spark, enumerate(excerpts)), table(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert result_df.filter("contaminated").count() == len(excerpts)


@pytest.mark.parametrize(("alphabet", "q"), [("ab", 8), ("abcdé日", 8), ("abcd", 3)])
def test_sliding_window_search_matches_full_alignment(alphabet, q):
    rng, window_size = random.Random(q), 40
    patterns = ["".join(rng.choices(alphabet, k=length)) for length in (30, 40, 41, 90)]
    excerpts = [
        pattern[start : start + 44]
        for pattern in patterns
        for start in range(0, len(pattern) - 28, 4)
    ]
    texts = [
        "z" * rng.randrange(9) + add_typos(excerpt, rng, typos, alphabet)
        for excerpt in excerpts
        for typos in (0, 3, 5, 7)
    ]
    expected = []
    for pattern_id, pattern in enumerate(patterns):
        windows = [
            pattern[start : start + window_size]
            for start in range(max(len(pattern) - window_size, 0) + 1)
        ]
        for row_index, text in enumerate(texts):
            edits = min(fewest_edits(window, text) for window in windows)
            if edits <= min(len(windows[0]) // 10, len(windows[0]) // q - 1):
                expected.append((row_index, pattern_id, edits))
    assert 0 < len({row_index for row_index, _, _ in expected}) < len(texts)
    assert_same_rows(
        zip(*PatternIndex(patterns, 10, q, window_size).search(pa.array(texts))),
        expected,
    )


def test_edit_before_first_shared_qgram_counts_once_on_every_diagonal():
    pattern = "".join(random.Random(0).choices("abcdefghijklmnop", k=100))
    index = PatternIndex([pattern], 10, 8)
    for prefix_length in range(32):
        text = f"{'x' * prefix_length}{pattern[:7]}y{pattern[7:]}"
        assert_same_rows(zip(*index.search(pa.array([text]))), [(0, 0, 1)])


def test_handles_empty_documents_or_benchmark_table(spark):
    assert detect_contamination(
        table(spark, []), table(spark, [(1, prose(1, 30))], ITEMS_SCHEMA)
    ).isEmpty()
    assert_same_rows(
        detect_contamination(
            table(spark, [(1, "text")]), table(spark, [], ITEMS_SCHEMA)
        ),
        [(1, False, [], None)],
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, samples):
    data_dir = f"{samples}/sf0.01"
    items_regex = re.compile(
        "|".join(
            re.escape(text)
            for (text,) in read_sample_rows(data_dir, "benchmark", "text")
        )
    )
    expected = [
        (doc_id, bool(items_regex.search(text)))
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        document_contamination(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
