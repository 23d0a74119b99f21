"""Tests for exact deduplication against a pure-Python reference that groups normalised texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from fillrate.llm.exact_dedup import (
    ChunkingConfig,
    chunk_texts,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.builders import index_by
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

SMALL_CHUNKS = ChunkingConfig(min_bytes=32, cut_bits=5, max_bytes=128)


def normalise_text(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def brute_force_dedup(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[normalise_text(text)].append(doc_id)
    return sorted(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def make_near_duplicate_texts():
    rng = random.Random(1)
    first = generate_random_text(rng, 300)
    second = generate_random_text(rng, 300)
    variants = [
        first,
        first.replace(" ", "\r\n "),
        f" {first}",
        first.upper(),
        first[:-1],
    ]
    short_texts = [generate_random_text(rng, 1) for _ in range(40)]
    return [
        *EDGE_CASE_TEXTS,
        *variants,
        first + second,
        second + first,
        *short_texts,
        *[first] * 30,
    ]


@pytest.mark.parametrize(
    "bits", [64, 2], ids=["distinct fingerprints", "colliding fingerprints"]
)
def test_groups_only_exact_duplicates(spark, bits):
    texts = make_near_duplicate_texts()
    result_df = find_exact_duplicates(
        documents(spark, texts), ChunkingConfig(32, 5, 128, fingerprint_bits=bits)
    )
    assert sorted(result_df.collect()) == brute_force_dedup(texts)


def test_compares_long_texts_in_full(spark):
    long_text = generate_random_text(random.Random(2), 1000) * 600
    texts = [
        long_text + "a",
        long_text + "b",
        long_text + "a",
        "x" * 100_000,
        "x" * 100_001,
    ]
    assert sorted(
        find_exact_duplicates(documents(spark, texts)).collect()
    ) == brute_force_dedup(texts)


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    text = generate_random_text(random.Random(3), 2000)
    texts = [text, f"something new {text}", *EDGE_CASE_TEXTS]
    rows_by_id = index_by("doc_id", chunk_texts(documents(spark, texts), SMALL_CHUNKS))
    for doc_id, original in enumerate(texts):
        assert b"".join(rows_by_id[doc_id].chunks).decode() == normalise_text(original)
    chunks_before, chunks_after = (
        set(map(bytes, rows_by_id[doc_id].chunks)) for doc_id in (0, 1)
    )
    assert (
        max(map(len, chunks_before)) <= 128
        and len(chunks_before & chunks_after) > 0.9 * len(chunks_before) > 50
    )


def test_retained_rows_are_unchanged_with_edge_case_ids_and_conflicting_columns(spark):
    docs_df = documents(
        spark, ["a  b", "a b", "c", "c", "d"], doc_id=[7, 9, 3, 3, None]
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "salt", "dropped_id", "chunks", "_rank"
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] + row[4:] for row in deduplicated_df.collect()) == [
        (3, "c", *["extra"] * 5),
        (7, "a  b", *["extra"] * 5),
    ]


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
