"""Test token pieces against the reference tokenizer and bin packing against exhaustive search."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fillrate.llm.packing import (
    PoolingConfig,
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack,
)
from fillrate.llm.tokens import TOKEN_TYPE, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

PIECE_SCHEMA = "name BIGINT, length BIGINT"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, placement) for placement in placements)


def get_sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(20, 31))
def test_lower_bound_never_exceeds_optimum(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= min_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_best_fit_selects_fullest_bin_with_capacity():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_round_trip_token_ids(spark, name, by_word):
    rng = random.Random(1)
    tokenizer_edge_cases = [
        "It's ΟΔΟΣ İx e\u0301 \u0301a\x1cb\x85c",
        "a<|endoftext|>b <|startoftext|>",
    ]
    tokenizer_edge_cases += [
        "a. a., é! İ. 1. x'. it's, ß?! <|endoftext|>. e\u0301. a.b;",
        "x" * 3000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(generate_random_text(rng, n) for n in (5, 20, 20, 40, 30_000)),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(name), 1, 64, by_word
    )
    packed_df = pack(pieces, 64).pieces
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == 64 * row.piece == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert max(map(len, sequences.values())) == 64


def test_pools_above_lower_bound_exchange_pieces_to_reduce_bin_count(build):
    lengths = np.random.default_rng(0).integers(20, 60, 1500).tolist()
    pieces = build.table(PIECE_SCHEMA, *enumerate(lengths))
    packing = pack(pieces, 100, PoolingConfig(max_pieces=100, partners=3))
    rows = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    sequence_lengths = get_sequence_lengths(rows)
    initial_certificates = [cert for cert in certificates if cert.exchange == 0]
    assert len(initial_certificates) == 15 < len(certificates)
    assert all(cert.lower_bound <= cert.bins for cert in certificates)
    assert max(sequence_lengths) <= 100 and len(sequence_lengths) < sum(
        cert.bins for cert in initial_certificates
    )


def test_sequences_follow_requested_order(build):
    lengths = np.random.default_rng(1).integers(1, 60, 1000).tolist()
    pieces = build.table(PIECE_SCHEMA, *reversed(list(enumerate(lengths))))
    rows = pack(
        pieces, 100, PoolingConfig(max_pieces=100, partners=4), order=["name"]
    ).pieces.collect()
    assert max(get_sequence_lengths(rows)) <= 100
    assert (
        np.corrcoef([(row.name, row.sequence_id) for row in rows], rowvar=False)[0, 1]
        > 0.95
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            8,
            by_word=True,
        )


def test_pools_at_lower_bound_are_not_repacked(build):
    pieces = build.table(PIECE_SCHEMA, *[(None, 40)] * 30)
    packing = pack(pieces, 100, PoolingConfig(max_pieces=10, partners=2))
    assert sorted(packing.certificates.collect()) == [
        (0, pool, 5, 5) for pool in range(3)
    ]
    assert get_sequence_lengths(packing.pieces.collect()) == [80] * 15


def test_pieces_with_invalid_lengths_get_null_offsets(build):
    pieces = build.table(PIECE_SCHEMA, (1, None), (2, 0), (3, 11), (4, 10))
    packed_df = pack(
        with_conflicting_columns(pieces, "offset", "piece_key", "pool"), 10
    ).pieces.orderBy("name")
    assert [(row.offset, row.piece_key, row.pool) for row in packed_df.collect()] == [
        *[(None, "extra", "extra")] * 3,
        (0, "extra", "extra"),
    ]


def test_empty_corpus_produces_no_sequences(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1, 8, True
    )
    assert pack(pieces, 8).pieces.collect() == []
