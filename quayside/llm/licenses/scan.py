"""Scan documents with a suffix automaton built from all licence templates, and chain long matches into spans.

The scan is a single pass with no shuffle. A match cannot contain a bigram that is absent from every template, so the
automaton only runs on the segments between such bigrams. Segment detection is vectorized over the whole batch.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    lit,
    sort_array,
    transform,
    when,
)

from quayside.llm.common.arrays import HashIndex, factorize, row_sums
from quayside.llm.common.frames import map_text_batches, select_texts
from quayside.llm.common.words import PUNCTUATION_TRANSLATION, WordBatch
from quayside.llm.licenses.automaton import SuffixAutomaton
from quayside.llm.licenses.templates import TEMPLATES, LicenseTemplate

# A name match is weaker evidence than a match on the licence text.
_NAME_MATCH_SCORE = 0.5
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int64(),
        "is_name": pa.bool_(),
        **dict.fromkeys(
            ("start", "stop", "template_start", "template_stop"), pa.int64()
        ),
        "coverage": pa.float64(),
    }
)
_SCHEMA = """doc_id long, n_words long, spans array<struct<label: string, template: long, is_name: boolean, start: long,
    stop: long, template_start: long, template_stop: long, coverage: double>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 25,
    min_coverage: float = 0.4,
) -> DataFrame:
    """Detect licences and return `doc_id`, `n_words`, `spans`, sorted distinct `labels` and a `score` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every occurrence of a licence
    name produces a span. A notice span is an ordered chain of matches, each at least `min_match` words long and at most
    `max_gap` words apart, that covers at least `min_coverage` of the notice. When notice spans overlap, only the best
    is kept. Each span holds the `template` index and its word offsets (zero-based, `stop` exclusive) in the document
    and in the template. The score is the highest notice coverage, and at least 0.5 if a licence name matches.

    Null or empty text yields no words, no spans and a score of 0. Every input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    scores = transform(
        "spans",
        lambda span: when(span["is_name"], _NAME_MATCH_SCORE).otherwise(
            span["coverage"]
        ),
    )
    return map_text_batches(select_texts(docs), scanner.scan, _SCHEMA).withColumns(
        {
            "labels": sort_array(array_distinct("spans.label")),
            "score": coalesce(array_max(scores), lit(0.0)),
        }
    )


class _MatchChain(NamedTuple):
    """A sequence of one or more matches against a template. `words` is the number of matched words."""

    start: int
    stop: int
    template: int
    template_start: int
    template_stop: int
    words: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        self._templates = list(templates)
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = WordBatch(
            pa.array([template.text for template in templates], pa.string()),
            PUNCTUATION_TRANSLATION,
        )
        unique_indices, tokens = factorize(words.hashes())
        sequences = [
            sequence.tolist() for sequence in np.split(tokens, words.offsets[1:-1])
        ]
        self._vocabulary = HashIndex(words.hashes()[unique_indices])
        self._automaton = SuffixAutomaton(sequences)
        self._sizes = [len(sequence) for sequence in sequences]
        self._needed = [
            size if template.is_name else min_match
            for template, size in zip(templates, self._sizes)
        ]
        self._neighbours = np.unique(
            [
                a << 32 | b
                for sequence in sequences
                for a, b in zip(sequence, sequence[1:])
            ]
        )
        # For each vocabulary word, the minimum length of a valid match that can contain it.
        self._shortest_use = np.full(len(unique_indices), max(self._needed, default=0))
        for sequence, min_length in zip(sequences, self._needed):
            self._shortest_use[sequence] = np.minimum(
                self._shortest_use[sequence], min_length
            )

    def scan(self, batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"], PUNCTUATION_TRANSLATION)
        matches: defaultdict[int, list[_MatchChain]] = defaultdict(list)
        for row, start, tokens in self._stretches(words):
            matches[row] += self._matches(start, tokens)
        spans = [
            self._spans(matches[row]) if matches.get(row) else []
            for row in range(len(batch))
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }

    def _stretches(self, words: WordBatch) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row index, starting word offset and tokens of each segment long enough to contain a match."""
        positions, tokens = self._vocabulary.find(words.hashes())
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        same_segment = (np.diff(positions) == 1) & (np.diff(rows) == 0)
        same_segment[same_segment] = np.isin(
            (tokens[:-1] << 32 | tokens[1:])[same_segment], self._neighbours
        )
        offsets = np.concatenate(
            [[0], np.flatnonzero(~same_segment) + 1, [len(positions)]]
        )
        can_match = self._shortest_use[tokens] <= np.repeat(
            np.diff(offsets), np.diff(offsets)
        )
        for segment in np.flatnonzero(row_sums(can_match, offsets)):
            start = offsets[segment]
            row = int(rows[offsets[segment]])
            yield row, int(positions[start] - words.offsets[row]), tokens[
                start : offsets[segment + 1]
            ].tolist()

    def _matches(self, word_offset: int, tokens: list[int]) -> list[_MatchChain]:
        """Return all maximal matches between a segment and any template position that meet the minimum length."""
        longest_matches: dict[tuple[int, int, int], _MatchChain] = {}
        for stop, match in enumerate(
            self._automaton.matching_statistics(tokens), word_offset + 1
        ):
            seen: set[tuple[int, int]] = set()
            for state, length in self._automaton.shorter_matches(*match):
                for template, end in self._automaton.ends[state]:
                    if length >= self._needed[template] and (template, end) not in seen:
                        seen.add((template, end))
                        chain = _MatchChain(
                            stop - length, stop, template, end - length, end, length
                        )
                        longest_matches[chain.start, template, chain.template_start] = (
                            chain
                        )
        return list(longest_matches.values())

    def _spans(self, matches: list[_MatchChain]) -> list[dict]:
        name_matches = [
            match for match in matches if self._templates[match.template].is_name
        ]
        chains = self._chains(
            sorted(
                match
                for match in matches
                if not self._templates[match.template].is_name
            )
        )
        notice_matches = []
        is_covered = np.zeros(max(match.stop for match in matches), bool)
        for chain in sorted(
            chains, key=lambda chain: (-chain.words * self._coverage(chain), chain)
        ):
            if (
                self._coverage(chain) >= self._min_coverage
                and not is_covered[chain.start : chain.stop].any()
            ):
                is_covered[chain.start : chain.stop] = True
                notice_matches.append(chain)
        return [
            {
                **self._templates[chain.template]._asdict(),
                **chain._asdict(),
                "coverage": self._coverage(chain),
            }
            for chain in sorted(name_matches + notice_matches)
        ]

    def _chains(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the chain with the most matched words ending at each match. `matches` must be sorted by start."""
        active_chains: list[_MatchChain] = []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.stop <= self._max_gap
            ]
            best = match
            for chain in active_chains:
                # Avoid double-counting words the chain already covers in either the document or the template.
                added = min(
                    match.words,
                    match.stop - chain.stop,
                    match.template_stop - chain.template_stop,
                )
                within_gap = match.template_start - chain.template_stop <= self._max_gap
                if (
                    chain.template == match.template
                    and within_gap
                    and added > 0
                    and chain.words + added > best.words
                ):
                    best = chain._replace(
                        stop=match.stop,
                        template_stop=match.template_stop,
                        words=chain.words + added,
                    )
            active_chains.append(best)
            yield best

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.words / self._sizes[chain.template]
