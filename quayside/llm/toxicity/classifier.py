"""Training and scoring for the toxicity classifier.

1. Build labelling functions from fixed lexicons and patterns, plus lexicons induced from any available labels.
2. Apply them to every document and fit the label model to the vote pattern counts.
3. Train a logistic regression on word and stem densities against the posterior labels. It also learns weights for
   terms that no labelling function covers.
4. Retrain with hard negatives: replace each non-toxic text with its highest-scoring passage, which is also non-toxic.

Scores depend only on the text. A text scores at least as high as any of its passages, so length cannot dilute toxicity.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    xxhash64,
)

from quayside.llm.common.arrays import HashIndex
from quayside.llm.common.batches import split_batches
from quayside.llm.common.frames import (
    map_text_batches,
    text_or_empty,
    select_texts,
    scratch_workspace,
)
from quayside.llm.toxicity.label_model import LabelModel, fit_label_model
from quayside.llm.toxicity.terms import (
    TermOccurrences,
    collect_occurrences,
    select_predictive_terms,
    weighted_density,
    word_hashes,
)
from quayside.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    LabellingFunctions,
    induce_lexicons,
)

# One row per vote pattern is collected to the driver, so n labelling functions produce at most 2**n rows.
_MAX_LABELLING_FUNCTIONS = 24
# A term's ridge penalty is _RIDGE / evidence**2. Words from the supplied lexicons are assumed to have strong evidence.
_RIDGE = 40.0
_EVIDENCE_OF_LISTED_WORD = 30.0
_AMPLE_EVIDENCE = 100.0
_NUM_EPOCHS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term weights, plus the labelling function names (`voters`) and `label_model` used to train them."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    voters: list[str]
    label_model: LabelModel

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like texts with no weighted terms."""
        index = HashIndex(self.terms)
        weights = self.weights
        bias = self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            densities = [
                weighted_density(batch["text"], index, weights) for batch in batches
            ]
            return pa.array(_sigmoid(bias + np.concatenate([np.empty(0), *densities])))

        return toxicity(make_valid_utf8(text_or_empty(column)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 30_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train a toxicity model on `docs`, with optional `labels` (`doc_id`, `toxic` as 0 or 1).

    The label model is fitted to all documents. The lexicons and the classifier are each learned from at most
    `sample_size` distinct texts, sampled by lowest hash, using their `max_terms` most predictive terms.

    Duplicate texts count once, with their labels averaged. Null or unmatched labels are ignored, and documents with a
    null id are unlabelled. If there are no documents, the model classifies nothing as toxic. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select(
        "doc_id", xxhash64("text").alias("key"), make_valid_utf8("text").alias("text")
    )
    gold_labels = (
        spark.createDataFrame([], "doc_id long, toxic int")
        if labels is None
        else labels
    )
    is_toxic = col("toxic").cast("double") > 0
    gold_labels = gold_labels.select(
        col("doc_id").cast("long"), is_toxic.cast("double").alias("target")
    )
    seed_lexicons = {
        name: word_hashes(words.split()) for name, words in lexicons.items()
    }
    with scratch_workspace(spark) as scratch:
        labelled = scratch.table(
            texts.join(gold_labels.dropna(), "doc_id")
            .groupBy("key")
            .agg(avg("target").alias("target"))
        )
        sample = scratch.table(_sample_training_texts(texts, labelled, sample_size))
        terms = select_predictive_terms(sample, max_terms)
        voters = LabellingFunctions(
            {
                **seed_lexicons,
                **induce_lexicons(terms, *collect_occurrences(sample, terms.hashes)),
            },
            patterns,
        )
        if not 0 < len(voters.names) <= _MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There must be 1 to {_MAX_LABELLING_FUNCTIONS} voters, the learned ones included."
            )

        votes = map_text_batches(
            texts, partial(_apply_labelling_functions, voters), "key long, votes long"
        ).distinct()
        label_model, posteriors = _posterior_labels(
            scratch.table(votes.join(labelled, "key", "left")), voters
        )

        sample = scratch.replace(
            sample, _sample_training_texts(texts, posteriors, sample_size)
        )
        terms = select_predictive_terms(sample, max_terms)
        seed_only_hashes = np.setdiff1d(
            np.concatenate([terms.hashes[:0], *seed_lexicons.values()]), terms.hashes
        )
        hashes = np.concatenate([terms.hashes, seed_only_hashes])
        evidence = np.append(
            terms.evidence, np.full(len(seed_only_hashes), _EVIDENCE_OF_LISTED_WORD)
        )
        penalties = _RIDGE / np.minimum(evidence, _AMPLE_EVIDENCE) ** 2
        weights, _ = _fit_logistic_regression(
            *collect_occurrences(sample, hashes), penalties
        )
        weights, bias = _fit_logistic_regression(
            *collect_occurrences(sample, hashes, weights), penalties
        )
    return ToxicityModel(
        hashes[weights > 0], weights[weights > 0], bias, voters.names, label_model
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose text scores below the threshold, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _sample_training_texts(
    texts: DataFrame, targets: DataFrame, sample_size: int
) -> DataFrame:
    sampled_targets = broadcast(targets.orderBy("key").limit(sample_size))
    return (
        texts.join(sampled_targets, "key")
        .select("key", "text", "target")
        .drop_duplicates(["key"])
    )


def _apply_labelling_functions(
    voters: LabellingFunctions, batch: pa.RecordBatch
) -> dict:
    return {"key": batch["key"], "votes": voters.votes(batch["text"])}


def _posterior_labels(
    votes: DataFrame, voters: LabellingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and each text's `target`: its gold label if present, otherwise its posterior."""
    toxic_count = coalesce(F.round(F.sum("target"), 6), lit(0.0))
    pattern_counts = votes.groupBy("votes").agg(
        count("*") - count("target"), count("target") - toxic_count, toxic_count
    )
    patterns, *counts = (
        column.to_numpy()
        for column in pattern_counts.toArrow().sort_by("votes").columns
    )
    model = fit_label_model(
        patterns[:, None] >> np.arange(len(voters.names)) & 1, *counts
    )
    posteriors = broadcast(
        votes.sparkSession.createDataFrame(
            pa.table({"votes": patterns, "p": model.posterior})
        )
    )
    return model, votes.join(posteriors, "votes").select(
        "key", coalesce("target", "p").alias("target")
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    occurrences: TermOccurrences, targets: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to soft targets by coordinate descent. Weights are non-negative, so no term lowers a score."""
    order = np.argsort(occurrences.terms, kind="stable")
    term_offsets = np.searchsorted(
        occurrences.terms[order], np.arange(len(penalties) + 1)
    )
    columns = [
        (occurrences.rows[indices], occurrences.densities[indices].astype(float))
        for indices in np.split(order, term_offsets)[1:-1]
    ]
    weights, bias = np.zeros(len(penalties)), -2.0
    logits = np.full(len(targets), bias)
    for _ in range(_NUM_EPOCHS):
        for term, (rows, values) in enumerate(columns):
            probs = _sigmoid(logits[rows])
            gradient = (
                values @ (probs - targets[rows]) + penalties[term] * weights[term]
            )
            hessian = values**2 @ (probs * (1 - probs)) + penalties[term]
            step = min(max(-gradient / hessian, -1.0, -weights[term]), 1.0)
            weights[term] += step
            logits[rows] += step * values
        probs = _sigmoid(logits)
        step = float(
            np.clip((targets - probs).sum() / (probs @ (1 - probs) + 1), -1, 1)
        )
        bias += step
        logits += step
    return weights, bias
