"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from quayside.llm.jobs import document_near_duplicates
from quayside.llm.near_duplicates.families import assign_candidate_families
from quayside.llm.near_duplicates.groups import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quayside.llm.near_duplicates.hamming import HammingJoin, distance_threshold
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    read_sample_rows,
    table,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_hamming_join_returns_each_pair_within_distance_once(spark, chunk_errors):
    symbols = np.random.default_rng(chunk_errors).integers(0, 2, (120, 24), np.uint16)
    rows = [
        (doc_id, doc_id, doc_id % 3, row.tobytes())
        for doc_id, row in enumerate(symbols)
    ]
    members = spark.createDataFrame(
        rows, "doc_id long, label long, pack long, signature binary"
    )
    join = HammingJoin(24, 7, chunk_errors, tile_rows=5)
    matches = join.close_pairs(join.shared_buckets(members), members).collect()
    expected = [
        pair
        for pair in combinations(range(120), 2)
        if (symbols[pair[0]] != symbols[pair[1]]).sum() <= 7
    ]
    assert expected
    assert_same_rows(
        [sorted((row.doc_id, partner)) for row in matches for partner in row.partners],
        expected,
    )


def test_bucket_of_already_grouped_duplicates_returns_no_pairs(spark):
    rows = [(doc_id, 0, 0, bytes(48)) for doc_id in range(3000)]
    members = spark.createDataFrame(
        rows, "doc_id long, label long, pack long, signature binary"
    )
    join = HammingJoin(24, 7)
    assert join.close_pairs(join.shared_buckets(members), members).isEmpty()


def test_distance_threshold_bounds_tail_probability():
    assert distance_threshold(10, 0.5, 11 / 1024) == 8
    assert distance_threshold(128, 1.0, 1e-9) == 0


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_rows=16, pack_bytes=20_000),
        SimilarityConfig(crowd_rows=3),
    ],
)
def test_edge_cases_match_brute_force_regardless_of_partitioning(spark, similarity):
    words = [f"w{i}" for i in range(400)]
    article = prose(1, 200)
    passage = prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Three Small Words", "three\tsmall\nwords", "three small", "É e", "é e"),
        # A transitive chain whose endpoints share no shingles, then pairs at and just below the similarity threshold.
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 10)),
        *(prose(3, count) for count in (79, 104)),
        *(prose(4, count) for count in (78, 104)),
        *(replace_random_words(article, seed, seed % 12) for seed in range(150)),
        *(f"{passage} {prose(seed, seed % 30)}" for seed in range(100, 160)),
        *(prose(5, 30_000), replace_random_words(prose(5, 30_000), 0, 100)),
    ]
    rows = [((i * 37) % 401 - 50, text) for i, text in enumerate(texts)]
    assert_same_rows(
        find_near_duplicate_groups(table(spark, rows), similarity), brute_force(rows)
    )


def test_pair_at_threshold_sharing_only_frequent_shingles_is_in_same_family(spark):
    # Each passage has 75 shingles, so two texts containing it are similar if they add at most 25 words in total.
    cases = [(1, 0), (1, 25), (1, 26), (1, 26), (2, 12), (2, 13), (2, 14), (2, 14)]
    texts = [
        f"{prose(base_seed, 79)} {prose(seed, n_extra)}"
        for seed, (base_seed, n_extra) in enumerate(cases, 10)
    ]
    assert_same_rows(
        assign_candidate_families(table(spark, enumerate([*texts, ""])), 75, 5),
        enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8]),
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [f"{prose(0, 100)} {prose(seed, 40)}" for seed in range(1, 400)]
    rows = list(
        enumerate(texts + [replace_random_words(text, 0, 1) for text in texts[:20]])
    )
    original_close_pairs = HammingJoin.close_pairs
    candidates = []

    def spy_close_pairs(*args):
        matches = original_close_pairs(*args)
        candidates.extend(
            partner for row in matches.collect() for partner in row.partners
        )
        return matches

    monkeypatch.setattr(HammingJoin, "close_pairs", spy_close_pairs)
    assert_same_rows(
        find_near_duplicate_groups(table(spark, rows), SimilarityConfig(crowd_rows=8)),
        brute_force(rows),
    )
    assert 0 < len(candidates) < len(rows)


def test_deduplication_keeps_one_row_per_group_and_rows_with_null_ids(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    docs = table(
        spark,
        [
            (3, text),
            (3, text),
            (4, replace_random_words(text, 0, 1)),
            (None, text),
            (5, other_text),
            (5, "x"),
            (6, None),
        ],
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "text"),
        [(3, text), (None, text), (5, other_text), (6, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark, samples):
    folder = f"{samples}/sf0.01"
    expected = brute_force(read_sample_rows(folder, "documents", "doc_id", "text"))
    assert_same_rows(document_near_duplicates(spark, folder), expected)
