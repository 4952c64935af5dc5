"""Extraction of terms (whole words and prefix stems) and selection of those that predict toxicity."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, least, lit, log

from quayside.llm.common.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    factorize,
    offsets_to_row_indices,
)
from quayside.llm.common.batches import flatten_list_column, to_list_column
from quayside.llm.common.frames import map_text_batches
from quayside.llm.common.words import PUNCTUATION_TRANSLATION, WordBatch

# A term's kind is its stem length in bytes, or WHOLE_WORD. Stems match inflections missing from the lexicons.
WHOLE_WORD = 0
TERM_KINDS = (WHOLE_WORD, 4, 5, 6, 7)

# Minimum log-likelihood ratio for a term's association with toxicity to count as significant.
_MIN_EVIDENCE = 6.0
# Term density is count / (1 + text length in words / _WORDS_PER_UNIT).
_WORDS_PER_UNIT = 200
# Weights are quantised to this step so that cumulative sums are exact and do not depend on earlier texts in the batch.
_WEIGHT_STEP = 2.0**-24


class Terms(NamedTuple):
    """Term hashes with their kinds and evidence (log-likelihood ratio) of association with toxicity."""

    hashes: np.ndarray
    kinds: np.ndarray
    evidence: np.ndarray


class TermOccurrences(NamedTuple):
    """Sparse document-term matrix of densities in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    densities: np.ndarray


def word_hashes(words: list[str]) -> np.ndarray:
    """Return the whole-word term hashes of the given words."""
    return WordBatch(
        pc.utf8_lower(pa.array(words, pa.string())), PUNCTUATION_TRANSLATION
    ).hashes()


def find_terms(texts: pa.Array, index: HashIndex) -> TermOccurrences:
    """Find occurrences of the indexed terms in each text."""
    offsets, rows, _, terms = _hits(texts, index)
    return _build_occurrences(rows, terms, np.diff(offsets))


def weighted_density(
    texts: pa.Array, index: HashIndex, weights: np.ndarray
) -> np.ndarray:
    """Return each text's maximum weighted term density over passages of any length, each scored as a standalone text."""
    _, rows, positions, terms = _hits(texts, index)
    return _find_densest_passages(rows, positions, weights[terms], len(texts))[0]


def select_predictive_terms(sample: DataFrame, max_terms: int) -> Terms:
    """Select the terms most strongly associated with a toxic `target`, in descending order of evidence.

    A stem is counted once per distinct matching word in a text, so stems with many inflections gain evidence faster.
    """
    base_rate = sample.agg(F.round(avg("target"), 9)).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return Terms(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0))
    term_count = col("uses")
    toxic_rate = least(col("toxic") / col("uses"), lit(1 - 1e-12))
    evidence = term_count * (
        toxic_rate * log(toxic_rate / base_rate)
        + (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate))
    )
    top_terms = (
        map_text_batches(
            sample,
            _term_totals,
            "term long, kind long, uses long, toxic double",
            max_bytes=2 << 20,
        )
        .groupBy("term", "kind")
        .agg(F.sum("uses").alias("uses"), F.round(F.sum("toxic"), 6).alias("toxic"))
        .filter(toxic_rate > max(base_rate, 0.5))
        .select("term", "kind", evidence.alias("evidence"))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    hashes, kinds, evidence = (
        column.to_numpy() for column in top_terms.toArrow().columns
    )
    return Terms(hashes.view(np.uint64), kinds, evidence)


def collect_occurrences(
    sample: DataFrame, hashes: np.ndarray, weights: np.ndarray | None = None
) -> tuple[TermOccurrences, np.ndarray]:
    """Collect the term occurrences and targets of a bounded sample to the driver.

    If `weights` is given, each text with a target below 0.5 is represented by its highest-scoring passage.
    """
    schema = "key long, target double, terms array<int>, densities array<float>"
    table = (
        map_text_batches(
            sample, partial(_term_lists, HashIndex(hashes), weights), schema
        )
        .toArrow()
        .sort_by("key")
    )
    terms, offsets = flatten_list_column(table["terms"].combine_chunks())
    densities, _ = flatten_list_column(table["densities"].combine_chunks())
    return (
        TermOccurrences(offsets_to_row_indices(offsets), terms, densities),
        table["target"].to_numpy(),
    )


def _length_norm(word_counts: np.ndarray) -> np.ndarray:
    return 1 + word_counts / _WORDS_PER_UNIT


def _build_occurrences(
    rows: np.ndarray, terms: np.ndarray, lengths: np.ndarray
) -> TermOccurrences:
    packed_keys, counts = np.unique(rows << 32 | terms, return_counts=True)
    rows, terms = np.divmod(packed_keys, 1 << 32)
    return TermOccurrences(rows, terms, counts / _length_norm(lengths[rows]))


def _find_densest_passages(
    rows: np.ndarray, positions: np.ndarray, hit_weights: np.ndarray, num_texts: int
) -> tuple[np.ndarray, ...]:
    """Return the density, start and stop of the passage with the highest weighted hit density in each text.

    Uses Dinkelbach's method: each iteration penalises every word by the best density so far, then updates the density
    from the passages with the highest net gain. A text has converged when its density stops increasing.
    """
    densities, (starts, stops) = np.zeros(num_texts), np.zeros((2, num_texts), np.int64)
    hit_weights = np.round(hit_weights / _WEIGHT_STEP) * _WEIGHT_STEP
    while len(rows):
        prev_densities = densities[rows]
        prefix_sums = np.cumsum(hit_weights) - hit_weights
        # Complex numbers compare by real part first, so the running maximum resets at each text.
        start_scores = rows + 1j * (
            prev_densities * positions / _WORDS_PER_UNIT - prefix_sums
        )
        first_hits = np.maximum.accumulate(
            np.where(
                start_scores == np.maximum.accumulate(start_scores),
                np.arange(len(rows)),
                0,
            )
        )
        passage_densities = (
            prefix_sums + hit_weights - prefix_sums[first_hits]
        ) / _length_norm(positions - positions[first_hits] + 1)
        np.maximum.at(densities, rows, passage_densities)
        improved = densities[rows] > prev_densities
        is_best = improved & (passage_densities == densities[rows])
        starts[rows[is_best]], stops[rows[is_best]] = (
            positions[first_hits[is_best]],
            positions[is_best] + 1,
        )
        rows = rows[improved]
        positions = positions[improved]
        hit_weights = hit_weights[improved]
    return densities, starts, stops


def _hits(texts: pa.Array, index: HashIndex) -> tuple[np.ndarray, ...]:
    """Return the word offsets of the texts, plus the row, word position and term of each hit, sorted by position."""
    words = WordBatch(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)
    positions, terms = (
        np.concatenate(parts) for parts in zip(*map(index.find, _terms_by_kind(words)))
    )
    order = np.argsort(positions, kind="stable")
    return (
        words.offsets,
        np.searchsorted(words.offsets, positions[order], "right") - 1,
        positions[order],
        terms[order],
    )


def _terms_by_kind(words: WordBatch) -> Iterator[np.ndarray]:
    return (
        words.hashes() if kind == WHOLE_WORD else words.stem_hashes(kind)
        for kind in TERM_KINDS
    )


def _term_totals(batch: pa.RecordBatch) -> dict:
    words = WordBatch(pc.utf8_lower(batch["text"]), PUNCTUATION_TRANSLATION)
    rows = offsets_to_row_indices(words.offsets)
    distinct_positions, _ = factorize(
        words.hashes() + rows.view(np.uint64) * GOLDEN_GAMMA
    )
    targets = batch["target"].to_numpy()[rows[distinct_positions]]
    parts = []
    for kind, hashes in zip(TERM_KINDS, _terms_by_kind(words)):
        unique_indices, codes = factorize(hashes[distinct_positions])
        totals = np.bincount(codes), np.bincount(codes, targets).astype(float)
        parts.append(
            (
                hashes[distinct_positions[unique_indices]].view(np.int64),
                np.full(len(unique_indices), kind),
                *totals,
            )
        )
    return dict(
        zip(("term", "kind", "uses", "toxic"), map(np.concatenate, zip(*parts)))
    )


def _term_lists(
    index: HashIndex, weights: np.ndarray | None, batch: pa.RecordBatch
) -> dict:
    word_offsets, rows, positions, terms = _hits(batch["text"], index)
    starts = word_offsets[:-1]
    stops = word_offsets[1:]
    if weights is not None:
        densest_spans = _find_densest_passages(
            rows, positions, weights[terms], len(batch)
        )[1:]
        starts, stops = np.where(
            batch["target"].to_numpy() < 0.5, densest_spans, (starts, stops)
        )
    in_span = (starts[rows] <= positions) & (positions < stops[rows])
    rows, terms, densities = _build_occurrences(
        rows[in_span], terms[in_span], stops - starts
    )
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    return {
        "key": batch["key"],
        "target": batch["target"],
        "terms": to_list_column(terms.astype(np.int32), offsets),
        "densities": to_list_column(densities.astype(np.float32), offsets),
    }
