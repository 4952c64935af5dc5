"""Katz's back-off model (IEEE Trans. ASSP, 1987).

The probability of an observed n-gram is its Good-Turing discounted count divided by its context count. The leftover
probability mass is distributed over unseen n-grams in proportion to the next lower-order model, using a back-off
weight that normalizes each context to exactly one. Leftover unigram mass goes to the unknown token. There is no pruning.

The vocabulary, counts and back-off weights are stored as hash-partitioned tables in the shared directory. Only the
discounts and two totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from quayside.llm.common.arrays import factorize, lengths_to_offsets, ranges, row_sums
from quayside.llm.common.batches import Batches, split_batches
from quayside.llm.common.frames import select_texts, scratch_workspace
from quayside.llm.common.words import WHITESPACE_TRANSLATION, WordBatch
from quayside.llm.language_model.blocks import (
    Block,
    Blocks,
    KeyedTable,
    TableLayout,
    serialize_block,
)
from quayside.sources.scratch import Scratch, materialize

# Token ids. Out-of-vocabulary words map to 0.
_START, _END, _FIRST_WORD = 1, 2, 3
_BLOCK_BYTES = 3 << 20
_ROWS_PER_READ = 2
_DOCUMENT_TYPES = {
    "doc_ids": np.int64,
    "has_id": bool,
    "lengths": np.uint32,
    "words": np.uint64,
    "places": np.uint32,
}


def good_turing_counts(
    count_of_counts: dict[int, int], discount_cutoff: int
) -> np.ndarray:
    """Return the Good-Turing discounted value of each count from 0 to `discount_cutoff`.

    Falls back to an absolute discount of 0.5 where the estimate is invalid, as with small or heavily duplicated corpora.
    """
    counts = np.arange(discount_cutoff + 1)
    frequencies = np.array(
        [count_of_counts.get(count, 0) for count in range(discount_cutoff + 2)], float
    )
    with np.errstate(all="ignore"):
        correction = (discount_cutoff + 1) * frequencies[-1] / frequencies[1]
        discounted = (
            (counts + 1) * frequencies[1:] / frequencies[:-1] - counts * correction
        ) / (1 - correction)
    is_valid = (discounted > 0) & (discounted < counts) & (correction < 1)
    return np.where(is_valid, discounted, np.maximum(counts - 0.5, 0))


@dataclass(frozen=True)
class _ModelStats:
    """Statistics sent to every task: token count, vocabulary size, leftover unigram mass and discounted counts by order."""

    tokens: int = 0
    kinds: int = 0
    freed_by_words: float = 0.0
    discounted: tuple[np.ndarray, ...] = ()

    def kept(self, counts: np.ndarray, order: int) -> np.ndarray:
        table = self.discounted[order - 1]
        return np.where(
            counts < len(table), table[np.minimum(counts, len(table) - 1)], counts
        )

    def probability(self, block: Block, order: int) -> np.ndarray:
        """Return the conditional probability of each n-gram's last word, given the preceding `order - 1` words."""
        counts = block[f"gram{order}_count"]
        if order == 1:
            total, unseen_mass = _reserve_unseen_mass(self.tokens, self.freed_by_words)
            return np.where(counts > 0, self.kept(counts, 1), unseen_mass) / total
        totals = block[f"context{order}_total"]
        weights = block[f"context{order}_weight"]
        back_off_probs = np.where(totals > 0, weights, 1.0) * self.probability(
            block, order - 1
        )
        return np.where(
            counts > 0, self.kept(counts, order) / np.maximum(totals, 1), back_off_probs
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: the `vocabulary`, n-gram counts by order (`grams`), and `contexts` for orders 2 and above."""

    vocabulary: KeyedTable
    grams: dict[int, KeyedTable]
    contexts: dict[int, KeyedTable]
    constants: _ModelStats

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and two log10 probabilities for each row.

        `score` comes from this model and `base_score` from a unigram baseline with add-one smoothing.
        Null or empty text is scored as just the end token. Each input row produces one output row, including
        duplicates and rows with a null id. Other columns are ignored.
        """
        order = len(self.grams)
        with scratch_workspace(docs.sparkSession, _ROWS_PER_READ) as scratch:
            tokens = _with_token_ids(
                _tokenize_documents(docs, scratch), self.vocabulary, order, scratch
            )
            schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
            return materialize(
                self._looked_up(tokens, order, scratch).to_rows(
                    partial(_score_documents, self.constants), schema
                )
            )

    def _looked_up(self, ngrams: Blocks, order: int, scratch: Scratch) -> Blocks:
        """Join each n-gram with the counts and context statistics of its suffixes, up to length `order`."""
        lookups = [
            ngrams.look_up(
                f"gram{n}", self.grams[n], partial(_ngram_keys, n, 0), scratch
            )
            for n in range(1, order + 1)
        ]
        for n in range(2, order + 1):
            lookups.append(
                ngrams.look_up(
                    f"context{n}", self.contexts[n], partial(_ngram_keys, n, 1), scratch
                )
            )
        return ngrams.join(*lookups)

    def _with_next_order(
        self, tokens: Blocks, discount_cutoff: int, scratch: Scratch
    ) -> "KatzModel":
        order = len(self.grams) + 1
        shards = self.vocabulary.layout.shards
        int_dtype = self.vocabulary.layout.values["id"]
        layout = TableLayout(
            dict.fromkeys(_ngram_column_names(order, 0), int_dtype),
            {"count": int_dtype},
            shards,
        )
        ngrams = tokens.sum_by_key(partial(_ngram_keys, order, 0), _unit_counts, layout)
        histogram = (
            ngrams.blocks()
            .to_rows(
                partial(_count_of_counts, discount_cutoff + 2),
                "times long, grams long, tokens long",
            )
            .groupBy("times")
            .agg(F.sum("grams").alias("grams"), F.sum("tokens").alias("tokens"))
            .collect()
        )
        count_of_counts = {row.times: row.grams for row in histogram}
        discounted = good_turing_counts(count_of_counts, discount_cutoff)
        if order == 1:
            unseen_mass = sum(
                count_of_counts.get(count, 0) * (count - adjusted)
                for count, adjusted in enumerate(discounted)
            )
            totals = sum(row.tokens for row in histogram), sum(count_of_counts.values())
            return replace(
                self,
                grams={1: ngrams},
                constants=_ModelStats(*totals, unseen_mass, (discounted,)),
            )

        constants = replace(
            self.constants, discounted=(*self.constants.discounted, discounted)
        )
        value_types = dict.fromkeys(("total", "freed", "weight"), float)
        context_layout = TableLayout(
            dict.fromkeys(_ngram_column_names(order, 1), int_dtype), value_types, shards
        )
        contexts = self._looked_up(ngrams.blocks(), order - 1, scratch).sum_by_key(
            partial(_ngram_keys, order, 1),
            partial(_context_sums, constants, order),
            context_layout,
            _back_off_weights,
        )
        contexts = KeyedTable(
            contexts.rows.drop("freed"),
            replace(context_layout, values={"total": float, "weight": float}),
        )
        return KatzModel(
            self.vocabulary,
            {**self.grams, order: ngrams},
            {**self.contexts, order: contexts},
            constants,
        )


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    discount_cutoff: int = 5,
    shard_tokens: int = 1_000_000,
) -> KatzModel:
    """Fit a model on the `text` of all rows, including duplicates. Counts above `discount_cutoff` are not discounted.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is treated as empty.
    With no training rows, every token is unknown and has probability one. `shard_tokens` only affects partitioning.
    """
    if order < 1:
        raise ValueError("The order is at least 1.")
    with scratch_workspace(docs.sparkSession, _ROWS_PER_READ) as scratch:
        doc_blocks = _tokenize_documents(docs, scratch)
        num_tokens = (
            doc_blocks.rows.agg(F.sum(length("places") + length("lengths"))).first()[0]
            or 0
        ) // 4
        int_dtype = np.uint32 if num_tokens < 1 << 31 else np.uint64
        layout = TableLayout(
            {"word": np.uint64}, {"id": int_dtype}, num_tokens // shard_tokens + 1
        )
        vocabulary = doc_blocks.sum_by_key(
            _distinct_words,
            _word_counts,
            layout,
            partial(_assign_word_ids, layout.shards),
        )
        tokens = _with_token_ids(doc_blocks, vocabulary, order, scratch)
        model = KatzModel(vocabulary, {}, {}, _ModelStats())
        for _ in range(order):
            model = model._with_next_order(tokens, discount_cutoff, scratch)
        return model


def _tokenize_documents(docs: DataFrame, scratch: Scratch) -> Blocks:
    # Sort so that a retried task produces the same blocks.
    texts = select_texts(docs).sortWithinPartitions("doc_id", "text")
    rows = texts.mapInArrow(
        _build_document_blocks,
        ", ".join(["block long", *(f"{name} binary" for name in _DOCUMENT_TYPES)]),
    )
    return Blocks(scratch.table(rows, bucket_by="block"), _DOCUMENT_TYPES)


def _build_document_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield dictionary-encoded blocks: `words` holds the distinct word hashes and `places` indexes into them."""
    for batch_idx, batch in enumerate(split_batches(batches, max_bytes=_BLOCK_BYTES)):
        words = WordBatch(batch["text"], WHITESPACE_TRANSLATION)
        hashes = words.hashes()
        unique_indices, inverse = factorize(hashes)
        block = {
            "doc_ids": batch["doc_id"].fill_null(0).to_numpy(),
            "has_id": batch["doc_id"].is_valid().to_numpy(zero_copy_only=False),
            "lengths": np.diff(words.offsets),
            "words": hashes[unique_indices],
            "places": inverse,
        }
        yield pa.record_batch(
            serialize_block(
                TaskContext.get().partitionId() << 32 | batch_idx,
                block,
                _DOCUMENT_TYPES,
            )
        )


def _distinct_words(block: Block) -> list[np.ndarray]:
    return [block["words"]]


def _word_counts(block: Block) -> Block:
    return {"id": np.bincount(block["places"])}


def _assign_word_ids(shards: int, shard: Block) -> Block:
    """Replace word counts with ids that are unique across shards. Frequent words get small ids, which compress well."""
    ranks = np.argsort(np.argsort(-shard["id"], kind="stable"))
    return {"id": _FIRST_WORD + ranks * shards + shard["block"]}


def _with_token_ids(
    doc_blocks: Blocks, vocabulary: KeyedTable, order: int, scratch: Scratch
) -> Blocks:
    word_ids = doc_blocks.look_up("word", vocabulary, _distinct_words, scratch)
    return doc_blocks.join(word_ids).with_columns(partial(_token_columns, order))


def _ngram_column_names(order: int, skipped: int) -> list[str]:
    """Return an n-gram's column names, omitting the last `skipped` columns. `back0` is the predicted token."""
    return [f"back{lag}" for lag in reversed(range(skipped, order))]


def _ngram_keys(order: int, skipped: int, block: Block) -> list[np.ndarray]:
    return [block[name] for name in _ngram_column_names(order, skipped)]


def _token_columns(order: int, block: Block) -> Block:
    lengths = block["lengths"].astype(np.int64)
    tokens = np.insert(block["word_id"][block["places"]], np.cumsum(lengths), _END)
    positions = ranges(0, lengths + 1)
    return {
        f"back{lag}": np.where(positions < lag, _START, np.roll(tokens, lag))
        for lag in range(order)
    }


def _unit_counts(block: Block) -> Block:
    return {"count": np.ones(len(block["back0"]))}


def _count_of_counts(highest: int, shard: Block) -> dict:
    capped_counts = np.minimum(shard["count"], highest).astype(np.int64)
    num_ngrams = np.bincount(capped_counts)
    num_tokens = np.bincount(capped_counts, shard["count"])
    return {
        "times": np.arange(len(num_ngrams)),
        "grams": num_ngrams,
        "tokens": num_tokens.astype(np.int64),
    }


def _context_sums(constants: _ModelStats, order: int, shard: Block) -> Block:
    """Return the values to sum by context. `weight` accumulates the lower-order probability of observed next words."""
    counts = shard["count"]
    discounts = counts - constants.kept(counts, order)
    return {
        "total": counts,
        "freed": discounts,
        "weight": constants.probability(shard, order - 1),
    }


def _back_off_weights(sums: Block) -> Block:
    totals, unseen_mass = _reserve_unseen_mass(sums["total"], sums["freed"])
    return {
        "total": totals,
        "weight": unseen_mass
        / totals
        / np.maximum(1 - sums["weight"], np.finfo(float).eps),
    }


def _reserve_unseen_mass(
    total: np.ndarray | float, unseen_mass: np.ndarray | float
) -> tuple:
    """Add a pseudocount of one where nothing was discounted, so that unseen words have non-zero probability."""
    return total + (unseen_mass == 0), unseen_mass + (unseen_mass == 0)


def _score_documents(constants: _ModelStats, block: Block) -> dict:
    offsets = lengths_to_offsets(block["lengths"].astype(np.int64) + 1)
    counts = block["gram1_count"]
    return {
        "doc_id": pa.array(block["doc_ids"], mask=~block["has_id"]),
        "n_tokens": np.diff(offsets),
        "n_known": row_sums(counts > 0, offsets),
        "base_score": row_sums(
            np.log10((counts + 1.0) / (constants.tokens + constants.kinds + 1)), offsets
        ),
        "score": row_sums(
            np.log10(constants.probability(block, len(constants.discounted))), offsets
        ),
    }
