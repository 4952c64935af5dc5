"""Labelling functions: cheap, noisy heuristics that either label a text as toxic or abstain."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.common.arrays import HashIndex
from quayside.llm.toxicity.terms import (
    TERM_KINDS,
    WHOLE_WORD,
    TermOccurrences,
    Terms,
    find_terms,
)

# Common abusive English words, by category.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers jerk dumbass stupid",
    "contempt": "scum vermin subhuman worthless pathetic disgusting despicable filth degenerate",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch cunt dickhead",
}

# RE2 patterns for English threats, personal attacks, obfuscated words and all-caps shouting.
PATTERNS = {
    "threat": r"(?i)\b(i will|i'll|gonna|going to) (kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "attack": r"(?i)\b(you are|you're) (such )?(an? )?(dumb|ugly|useless|joke|waste|failure)\b|\bi hate you\b",
    "dismissal": r"(?i)\b(shut up|go to hell|drop dead|nobody likes you)\b",
    "disguise": r"(?i)\b(f[*#@]{1,3}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
    "shouting": r"\b[A-Z]{3,}( [A-Z]{2,}){2,}!{2,}",
}

_MIN_PRECISION = 0.7
# Minimum density for a lexicon's "dense" labelling function to fire: about two matches in a 200-word text.
_DENSITY_THRESHOLD = 1.0


class LabellingFunctions:
    """Labelling functions built from hashed lexicons and regexes. Votes form a bitmask with one bit per entry in `names`.

    Each lexicon yields two functions: one fires on any matching term, the other only at or above the density threshold.
    """

    def __init__(
        self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]
    ) -> None:
        self.names = [
            *(f"{name}_{suffix}" for name in lexicons for suffix in ("any", "dense")),
            *patterns,
        ]
        self._patterns = list(patterns.values())
        hashes = np.unique(np.concatenate([np.empty(0, np.uint64), *lexicons.values()]))
        self._index = HashIndex(hashes)
        self._members = [np.isin(hashes, lexicon) for lexicon in lexicons.values()]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return the vote bitmask for each text."""
        rows, terms, densities = find_terms(texts, self._index)
        fired = []
        for in_lexicon in self._members:
            density = np.bincount(rows, densities * in_lexicon[terms], len(texts))
            fired += [density > 0, density >= _DENSITY_THRESHOLD]
        fired += [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in self._patterns
        ]
        return (1 << np.arange(len(fired))) @ np.array(fired)


def induce_lexicons(
    terms: Terms, occurrences: TermOccurrences, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Learn one lexicon per term kind from labelled texts, covering the languages of the corpus."""
    lexicons = {}
    for kind in TERM_KINDS:
        kind_mask = terms.kinds[occurrences.terms] == kind
        if selected := _greedy_term_cover(
            TermOccurrences(*(values[kind_mask] for values in occurrences)), labels
        ):
            lexicons[
                "learned_words" if kind == WHOLE_WORD else f"learned_stems_of_{kind}"
            ] = terms.hashes[selected]
    return lexicons


def _greedy_term_cover(occurrences: TermOccurrences, labels: np.ndarray) -> list[int]:
    """Greedily select high-precision terms by their marginal gain towards a target density in every toxic text.

    Words that merely co-occur with the truly toxic terms add no marginal gain and are excluded.
    """
    rows, terms, densities = occurrences
    is_precise = np.bincount(
        terms, densities * labels[rows]
    ) >= _MIN_PRECISION * np.bincount(terms, densities)
    is_candidate = is_precise[terms] & (labels[rows] > 0)
    rows = rows[is_candidate]
    terms = terms[is_candidate]
    densities = densities[is_candidate]
    residuals = 3 * _DENSITY_THRESHOLD * labels
    selected = []
    while (gains := np.bincount(terms, np.minimum(densities, residuals[rows]))).max(
        initial=0
    ) >= 2 * _DENSITY_THRESHOLD:
        selected.append(int(gains.argmax()))
        term_mask = terms == selected[-1]
        residuals[rows[term_mask]] = np.maximum(
            residuals[rows[term_mask]] - densities[term_mask], 0
        )
        rows = rows[~term_mask]
        terms = terms[~term_mask]
        densities = densities[~term_mask]
    return selected
