"""Exact deduplication using content-defined chunking.

A rolling hash splits each text at boundaries that depend only on nearby bytes, so a passage yields
the same chunks wherever it appears. Chunks are deduplicated by content to detect fingerprint
collisions. Each document is then represented by its ordered list of chunk IDs, which is under 1% of
its size, and only these lists are grouped and joined. The text is shuffled once, as bounded-size
chunks, after map-side deduplication.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fillrate.llm.batches import (
    to_binary_array,
    splitmix64,
    iter_text_slices,
    utf8_bytes,
)
from fillrate.llm.frames import deduplicate_by_id, with_group_leader, exclude_doc_ids
from fillrate.toolkit.joins import broadcast_if_small, lookup_join
from fillrate.toolkit.scratch import materialize

_WINDOW_BYTES = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    After ``min_bytes``, each position ends the chunk with probability ``2 ** -cut_bits``, up to a
    limit of ``max_bytes``. These settings do not affect deduplication results: lowering
    ``fingerprint_bits`` only produces more collisions to resolve.
    """

    min_bytes: int = 256
    cut_bits: int = 10
    max_bytes: int = 8192
    fingerprint_bits: int = 64

    def __post_init__(self) -> None:
        if not _WINDOW_BYTES <= self.min_bytes <= self.max_bytes:
            raise ValueError(
                f"min_bytes must lie between {_WINDOW_BYTES} and max_bytes."
            )

    def fingerprint(self, chunk: Column) -> Column:
        """Return the chunk's hash, truncated to ``fingerprint_bits`` bits."""
        return shiftright(xxhash64(chunk), 64 - self.fingerprint_bits)


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    They are not trimmed, and null is treated as empty. The smallest ``doc_id`` in each group is
    kept. ``text_sha256`` is the digest of the normalised text and is not used for matching. Rows
    with a null ID are dropped, the rest are deduplicated by ID, and other columns are ignored.
    """
    return _group_by_chunk_ids(deduplicate_by_id(docs.select("doc_id", "text")), config)


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(docs, _group_by_chunk_ids(docs, config).where("NOT kept"))


def chunk_texts(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Normalise and chunk each text, returning ``doc_id``, ordered ``chunks`` and ``text_sha256``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                data, offsets = _collapse_whitespace(*utf8_bytes(texts))
                boundaries = _find_chunk_boundaries(data, offsets, config)
                chunks = pa.ListArray.from_arrays(
                    np.searchsorted(boundaries, offsets),
                    to_binary_array(data, boundaries),
                )
                digests = [
                    hashlib.sha256(data[a:b]).hexdigest() for a, b in pairwise(offsets)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "chunks": chunks,
                        "text_sha256": digests,
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, chunks array<binary>, text_sha256 string"
    )


def _group_by_chunk_ids(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Group documents by chunk fingerprints, adding variant numbers where fingerprints collide."""
    chunked = chunk_texts(docs, config)
    fingerprints = transform("chunks", config.fingerprint).alias("fingerprints")
    signatures = materialize(chunked.select("doc_id", "text_sha256", fingerprints))
    chunks = chunked.select("doc_id", posexplode("chunks").alias("position", "chunk"))
    chunks = chunks.withColumn("fingerprint", config.fingerprint(col("chunk")))

    chunk_counts = (
        chunks.select("fingerprint", "chunk").distinct().groupBy("fingerprint").count()
    )
    collisions = materialize(chunk_counts.where("count > 1").select("fingerprint"))
    group_keys = ["fingerprints"]
    if not collisions.isEmpty():
        signatures = signatures.join(
            _resolve_fingerprint_collisions(chunks, collisions), "doc_id", "left"
        )
        signatures = signatures.withColumn("variants", coalesce("variants", array()))
        group_keys.append("variants")

    return with_group_leader(signatures, group_keys).selectExpr(
        "doc_id",
        "leader AS keep_id",
        "group_size",
        "doc_id = leader AS kept",
        "text_sha256",
    )


def _resolve_fingerprint_collisions(
    chunks: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Number the distinct chunks sharing a fingerprint and list each document's variants in order."""
    colliding = materialize(
        chunks.join(broadcast_if_small(collisions), "fingerprint", "left_semi")
    )
    variant_id = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    variants = (
        colliding.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant_id)
    )
    by_position = sort_array(collect_list(struct("position", "variant")))
    resolved = lookup_join(colliding, variants, "fingerprint", "chunk")
    return materialize(
        resolved.groupBy("doc_id").agg(by_position["variant"].alias("variants"))
    )


def _collapse_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of whitespace within a text with a single space."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    drop_mask = np.zeros(len(data) + 1, bool)
    drop_mask[1:-1] = is_space[1:] & is_space[:-1]
    drop_mask[offsets] = False
    collapsed = np.where(is_space, np.uint8(0x20), data)[~drop_mask[:-1]]
    return collapsed, offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, config: ChunkingConfig
) -> np.ndarray:
    """Return the byte offsets of all chunks.

    A hash-based boundary is at least one window into its text, so it never depends on the
    preceding text in the buffer.
    """
    # Gear hash: each byte's value is shifted by its distance from the end of the window.
    # Vectorised by doubling the window on each pass.
    hashes = splitmix64(np.arange(1, 257)).astype(np.uint32)[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    candidates = [
        *(np.flatnonzero(hashes < 1 << 32 - config.cut_bits) + 1).tolist(),
        len(data),
    ]

    boundaries = [0]
    for end in offsets[1:].tolist():
        while (start := boundaries[-1]) < end:
            candidate = candidates[
                bisect_left(candidates, min(start + config.min_bytes, end))
            ]
            boundaries.append(min(candidate, start + config.max_bytes, end))
    return np.array(boundaries)
