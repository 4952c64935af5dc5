"""Tests that sequence packing preserves all tokens, places pieces contiguously and leaves little unused capacity."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.jobs import default_tokenizer_path, packed_documents
from quayside.llm.packing.encoder import Encoder
from quayside.llm.packing.patterns import best_fit_decreasing, plan_patterns
from quayside.llm.packing.sequences import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_sample_rows, table

FRAGMENTS = [
    *"aZ7é日😀.,'!\n\r\t\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(default_tokenizer_path())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def get_sequence_lengths(packed_rows):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def pack_sequentially(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    return sorted(free_capacities)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_plan_includes_each_piece_exactly_once(lengths):
    patterns = list(plan_patterns(Counter(lengths), 40).elements())
    assert sorted(length for pattern in patterns for length in pattern) == sorted(
        lengths
    )
    assert all(sum(pattern) <= 40 for pattern in patterns)
    assert sorted(
        40 - sum(pattern)
        for pattern in best_fit_decreasing(Counter(lengths), 40).elements()
    ) == pack_sequentially(lengths, 40)


def test_exact_complements_beat_best_fit_on_adversarial_input():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        plan_patterns(histogram, 100).total(),
        best_fit_decreasing(histogram, 100).total(),
    ) == (900, 1100)


def test_plan_size_does_not_scale_with_piece_count():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**9) // length + 1 for length in range(1, 2049)
    }
    patterns = plan_patterns(histogram, 2048)
    assert len(patterns) < 3 * 2048
    assert patterns.total() * 2048 < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(prose(seed, seed) for seed in range(60))]),
        (None, "no id"),
        (3, "x"),
        (3, "x"),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(table(spark, rows), default_tokenizer_path(), 64), 64
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], expected_pieces(tokenizer, rows, 64)
    )
    assert max(get_sequence_lengths(packed_rows)) <= 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_accepts_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = table(spark, [(5, -1)] * 40, "length long, offset long")
    assert get_sequence_lengths(pack_pieces(pieces, 10).collect()) == [10] * 20
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces, 4)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_into_pieces(table(spark, []), default_tokenizer_path())
    ).isEmpty()


def test_sample_data_uses_no_more_sequences_than_best_fit(spark, samples, tokenizer):
    folder = f"{samples}/sf0.01"
    packed_rows = packed_documents(spark, folder).collect()
    pieces = expected_pieces(
        tokenizer, read_sample_rows(folder, "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) <= 2048 and len(lengths) <= len(
        pack_sequentially([row.length for row in packed_rows], 2048)
    )
