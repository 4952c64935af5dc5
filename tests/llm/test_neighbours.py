"""Tests for graph-based nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from quayside.llm.jobs import embedding_neighbours
from quayside.llm.neighbours.index import SearchConfig, build_index
from tests.helpers import assert_same_rows
from tests.llm.corpus import read_sample_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(points, queries, k):
    ids = np.array([vec_id for vec_id, _ in points])
    matrix = np.array([vector for _, vector in points], float)
    for query_id, query_vector in queries:
        scores = (matrix * query_vector).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def recall(result, expected):
    actual, exact = (
        {(row[0], row[2]): row[3] for row in rows}
        for rows in (result.collect(), expected)
    )
    assert all(
        actual[pair] == pytest.approx(exact[pair], rel=1e-12)
        for pair in actual.keys() & exact.keys()
    )
    return len(actual.keys() & exact.keys()) / len(exact)


def test_small_input_with_edge_case_vectors_is_ranked_exactly(spark):
    valid_rows = [
        (vec_id, [float(vec_id % 4), float(vec_id % 3) - 0.5]) for vec_id in range(15)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    edge_cases = [
        *enumerate(invalid_vectors, 100),
        (None, [9.0, 9.0]),
        valid_rows[3],
        (4, [-9.0, 9.0]),
        (20, [2.0]),
    ]
    vectors = table(spark, valid_rows + edge_cases, VECTORS_SCHEMA)
    valid_rows = [*valid_rows, (20, [2.0, 0.0])]
    assert_same_rows(
        build_index(vectors).search(vectors), brute_force(valid_rows, valid_rows, 20)
    )


def test_recall_for_unindexed_queries_with_clusters_hubs_and_duplicates(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))[rng.integers(12, size=2040)]
    matrix = (centres + 0.3 * rng.normal(size=centres.shape)) * rng.uniform(
        0.5, 1.5, (len(centres), 1)
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    points, queries = rows[:2000], rows[2000:]
    result = build_index(table(spark, points, VECTORS_SCHEMA)).search(
        table(spark, queries, VECTORS_SCHEMA), k=10
    )
    assert recall(result, brute_force(points, queries, 10)) >= 0.95


def test_low_recall_widens_beam_or_is_logged(spark, caplog):
    points = list(enumerate(np.random.default_rng(1).normal(size=(1500, 16)).tolist()))
    index = build_index(table(spark, points, VECTORS_SCHEMA), 6, 0.5)
    queries = table(spark, points[:50], VECTORS_SCHEMA)
    expected = list(brute_force(points, points[:50], 10))

    with caplog.at_level("INFO", "quayside.llm.neighbours.index"):
        narrow_beam_recall = recall(
            index.search(queries, 10, SearchConfig(beam=11, min_recall=0)), expected
        )
    assert narrow_beam_recall < 0.92
    assert caplog.messages == [
        f"Recall at 10 is about {narrow_beam_recall:.3f} with a beam of 11."
    ]
    assert recall(index.search(queries, 10, SearchConfig(beam=11)), expected) >= 0.92

    # If recall is too low at `max_beam`, search falls back to exact results, even when the queries need multiple scans.
    caplog.clear()
    fallback_result = index.search(
        table(spark, points[:1100], VECTORS_SCHEMA),
        10,
        SearchConfig(beam=11, max_beam=11),
    )
    assert [record.levelname for record in caplog.records] == ["WARNING"]
    assert caplog.messages[0].endswith("with a beam of 11.")
    assert recall(fallback_result, brute_force(points, points[:1100], 10)) == 1


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert build_index(empty_df).search(single_row_df).isEmpty()
    assert build_index(single_row_df).search(empty_df).isEmpty()


def test_recall_on_sample_data(spark, samples):
    points = read_sample_rows(f"{samples}/sf0.1", "embeddings", "vec_id", "embedding")
    expected = brute_force(
        points, [point for point in points if point[0] % 20 == 0], 20
    )
    assert recall(embedding_neighbours(spark, f"{samples}/sf0.1"), expected) >= 0.98
