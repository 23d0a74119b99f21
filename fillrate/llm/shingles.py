"""Convert documents to sets of hashed word n-grams (shingles)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fillrate.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    splitmix64,
    split_words,
    iter_text_slices,
)

# The remaining high bits are reserved for callers to encode an n-gram sort order.
GRAM_BITS = 58


def shingle_sets(docs_df: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size``, 128-bit ``digest`` and sorted ``grams``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words has one n-gram; a null text or one without words has none. If ``share`` is below
    1, ``grams`` contains only the hashes in that lowest fraction of the hash range.
    """
    hash_threshold = int(share * 2**GRAM_BITS)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                ngrams, offsets = _distinct_ngram_hashes(texts, width)
                sample_mask = ngrams < hash_threshold
                sample_offsets = lengths_to_offsets(sample_mask)[offsets]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "size": np.diff(offsets),
                        "digest": [
                            xxhash.xxh128_digest(ngrams[start:end])
                            for start, end in pairwise(offsets)
                        ],
                        "grams": pa.ListArray.from_arrays(
                            sample_offsets, ngrams[sample_mask]
                        ),
                    }
                )

    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts_df.mapInArrow(
        shingle_batches, "doc_id long, size long, digest binary, grams array<long>"
    )


def _distinct_ngram_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a ragged array (values, offsets)."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]

    # Zero-pad each text so n-grams never cross text boundaries and short texts still yield one.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * parent_indices(words.offsets)] = (
        word_hashes
    )
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(1, width + 1)) | np.uint64(1)
    ):
        window_hashes += padded[position : position + len(window_hashes)] * multiplier
    window_hashes = (splitmix64(window_hashes) >> np.uint64(64 - GRAM_BITS)).view(
        np.int64
    )

    word_counts = np.diff(words.offsets)
    ngram_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    ngrams = np.concatenate(
        [
            np.sort(window_hashes[start : start + n])
            for start, n in zip(starts, ngram_counts)
        ]
    )
    offsets = lengths_to_offsets(ngram_counts)
    is_first_occurrence = run_start_mask(ngrams)
    is_first_occurrence[offsets[:-1][ngram_counts > 0]] = True
    return ngrams[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
