"""Tests for label model parameter recovery and held-out classifier performance. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from quayside.llm.common.arrays import HashIndex
from quayside.llm.jobs import document_toxicity, in_fold, train_toxicity_model
from quayside.llm.toxicity.classifier import drop_toxic, fit_toxicity
from quayside.llm.toxicity.label_model import fit_label_model
from quayside.llm.toxicity.terms import find_terms, weighted_density, word_hashes
from quayside.llm.toxicity.voters import PATTERNS, LabellingFunctions
from quayside.sources.tables import load_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_sample_rows, table


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    recalls = np.array([0.8, 0.6, 0.7, 0.5, 0.1])
    false_positive_rates = np.array([0.02, 0.01, 0.05, 0.1, 0.1])
    votes = rng.random((len(is_toxic), 5)) < np.where(
        is_toxic[:, None], recalls, false_positive_rates
    )
    # The sixth labelling function duplicates the fourth.
    patterns, counts = np.unique(
        np.column_stack([votes, votes[:, 3]]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns, counts, 0 * counts, 0 * counts)
    assert model.prevalence == pytest.approx(0.2, abs=0.03)
    assert model.recall[:5] == pytest.approx(recalls, abs=0.07)
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.posterior[(patterns == [0, 0, 0, 1, 0, 1]).all(axis=1)] < 0.2


def test_each_pattern_matches_only_its_own_category():
    texts = [
        "I will hurt you",
        "You're such a joke",
        "oh shut up",
        "f**k this",
        "GET OUT OF HERE!!",
        "good morning",
    ]
    assert LabellingFunctions({}, PATTERNS).votes(pa.array(texts)).tolist() == [
        1,
        2,
        4,
        8,
        16,
        0,
    ]


def test_learns_term_unknown_to_labelling_functions_without_labels(spark):
    rng = random.Random(0)
    toxic_terms = ["idiot", "scum", "bastard", "shut up", "snarfle"]
    texts = [
        f"{prose(seed, 40)} {' '.join(rng.sample(toxic_terms, 3 * (seed % 6 == 0)))}"
        for seed in range(600)
    ]
    model = fit_toxicity(table(spark, enumerate([*EDGE_CASE_TEXTS, *texts])))
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(-1, 200), prose(999, 30_000)]),
        (None, "no id"),
        (3, "x"),
    ]
    text_with_toxic_suffix = f"{prose(999, 30_000)} IDIOT, scum"
    docs = table(
        spark,
        [
            *clean_rows,
            (50, "what a Snarfle"),
            (51, text_with_toxic_suffix),
            (None, "snarfle"),
        ],
    )
    result = drop_toxic(docs, model)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text"), clean_rows)


def test_weighted_density_equals_maximum_over_all_passages():
    rng = random.Random(0)
    weights = np.array([3.0, 0.7, 0.1])
    index = HashIndex(word_hashes(["idiot", "scum", "snarfle"]))
    texts = [
        rng.choices(
            ["idiot", "scum", "snarfle", "fine"], [1, 2, 4, neutral_weight], k=length
        )
        for length in (0, 1, 30, 120)
        for neutral_weight in (3, 60, 200)
    ]
    expected = []
    for words in texts:
        passages = [
            " ".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop + 1)
        ]
        rows, terms, densities = find_terms(pa.array(passages), index)
        expected.append(np.bincount(rows, densities * weights[terms]).max(initial=0))
    assert weighted_density(
        pa.array(map(" ".join, texts)), index, weights
    ) == pytest.approx(expected)

    filler = "fine " * 5000
    base_score, padded_score = weighted_density(
        pa.array(["idiot scum", f"snarfle {filler}idiot scum {filler}"]), index, weights
    )
    assert padded_score == base_score


def test_learns_foreign_language_stem_from_labels(spark):
    rows = [
        (seed, f"{prose(seed, 40)} {f'grumph{seed}' * (seed % 6 == 0)}")
        for seed in range(300)
    ]
    label_rows = [
        *((seed, int(seed % 6 == 0)) for seed in range(100)),
        (0, 1),
        (7, None),
        (None, 1),
        (999, 1),
    ]
    docs = table(spark, rows)
    model = fit_toxicity(docs, table(spark, label_rows, "doc_id long, toxic int"))
    assert_same_rows(
        drop_toxic(docs, model).select("doc_id", "text"),
        [row for row in rows if row[0] % 6],
    )


def test_model_trained_on_empty_input_drops_no_rows(spark):
    model = fit_toxicity(table(spark, []))
    assert drop_toxic(table(spark, [(1, "text")]), model).count() == 1


def test_held_out_labels_do_not_leak_into_training(spark, samples):
    docs, labels = (
        load_table(spark, f"{samples}/sf0.001", name)
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert (
        train_toxicity_model(docs, labels).weights.tolist()
        == train_toxicity_model(docs, flipped).weights.tolist()
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.85), ("sf0.1", 0.97)])
def test_f1_on_held_out_sample_data_meets_threshold(spark, samples, scale, least):
    # Evaluate prose only: some junk documents are labelled toxic even though they no longer contain abusive words.
    label_rows = read_sample_rows(
        f"{samples}/{scale}", "labels", "doc_id", "toxic", "quality"
    )
    labels = {doc_id: toxic for doc_id, toxic, is_prose in label_rows if is_prose}
    rows = document_toxicity(spark, f"{samples}/{scale}").filter("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least
