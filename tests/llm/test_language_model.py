"""Tests that the sharded Katz backoff model matches a reference model whose probabilities sum to one."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from quayside.llm.jobs import document_likelihoods
from quayside.llm.language_model.katz import fit_katz, good_turing_counts
from quayside.statements import load_statement
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, run_sql, table


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def grams(text, order):
    padded = ["start"] * (order - 1) + tokens(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def build_reference_model(texts, order):
    """Fit an in-memory Katz backoff model and return a function computing P(word | context)."""
    context_counts = defaultdict(dict)
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in grams(text, n))
        discounted = good_turing_counts(Counter(counts.values()), 5)
        for ngram, count in counts.items():
            context_counts[ngram[:-1]][ngram[-1]] = count, (
                count if count > 5 else discounted[count]
            )

    @cache
    def get_probs_and_backoff(context):
        total = sum(count for count, _ in context_counts[context].values()) + all(
            raw == adjusted for raw, adjusted in context_counts[context].values()
        )
        seen_probs = {
            word: adjusted / total
            for word, (_, adjusted) in context_counts[context].items()
        }
        unseen_mass = (
            1 - math.fsum(probability(context[1:], word) for word in seen_probs)
            if context
            else 1
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / unseen_mass

    def probability(context, word):
        seen_probs, backoff_weight = get_probs_and_backoff(context)
        return seen_probs.get(word) or backoff_weight * (
            probability(context[1:], word) if context else 1
        )

    return probability


def generate_texts(count):
    rng = random.Random(count)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


def test_discounted_counts_follow_katz_formula_and_stay_in_bounds():
    assert good_turing_counts({1: 100, 2: 30, 3: 10}, 2).tolist() == pytest.approx(
        [0, 0.3 / 0.7, 0.4 / 0.7]
    )
    assert good_turing_counts({2: 9}, 2).tolist() == [0, 0.5, 1.5]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_normalized_reference_model(spark, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *generate_texts(300),
        *["always the same words"] * 9,
    ]
    probability = build_reference_model(train_texts, order)
    vocabulary = {"unknown", *(token for text in train_texts for token in tokens(text))}
    for context in {
        ngram[:-1]
        for text in [*train_texts[-12:], "never seen W1"]
        for ngram in grams(text, order)
    }:
        assert math.fsum(
            probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)

    rows = [
        *enumerate([*train_texts, *generate_texts(50), "always the other"]),
        (None, "W1 W2"),
        (3, "x"),
    ]
    model = fit_katz(table(spark, enumerate(train_texts)), order, shard_tokens=700)
    expected = [
        (
            doc_id,
            sum(
                math.log10(probability(ngram[:-1], ngram[-1]))
                for ngram in grams(text, order)
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        model.score(table(spark, rows)).select("doc_id", "score"), expected
    )


def test_fits_and_scores_empty_tables(spark):
    model = fit_katz(table(spark, []))
    assert_same_rows(
        model.score(table(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert model.score(table(spark, [])).isEmpty()


def test_scores_null_and_blank_texts(spark):
    docs_df = table(spark, [(1, None), (2, " ")])
    scored_df = fit_katz(docs_df, order=1).score(docs_df)
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known"), [(1, 1, 1), (2, 1, 1)]
    )


def test_sample_counts_match_sql_and_held_out_score_beats_unigram_baseline(
    spark, samples
):
    data_dir = f"{samples}/sf0.01"
    result_df = document_likelihoods(spark, data_dir)
    assert_same_rows(
        result_df.drop("score"),
        run_sql(data_dir, load_statement(document_likelihoods, "add_one_word_scores")),
    )
    score, base_score = (
        result_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0
