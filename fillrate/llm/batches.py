"""NumPy and Arrow helpers for processing text batches inside Spark tasks.

A ragged array is a flat array with ``offsets``: item ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens, stored as a ragged array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counted(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the distinct tokens of each text and their term frequencies."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs = np.sort(parent_indices(self.offsets) * vocab_size + self.codes)
        run_starts = np.flatnonzero(run_start_mask(pairs))
        text_indices, codes = np.divmod(pairs[run_starts], vocab_size)
        offsets = np.searchsorted(text_indices, np.arange(len(self.offsets)))
        return TokenizedTexts(self.vocabulary, codes, offsets), np.diff(
            run_starts, append=len(pairs)
        )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` chunks of about ``max_bytes``, with nulls as empty strings.

    Texts are never split, so task memory is bounded by ``max_bytes`` plus the longest text.
    """
    _release_unused_memory()
    starts = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // max_bytes)).tolist()
    for start, end in pairwise([*boundaries, len(texts)]):
        yield slice(start, end), texts[start:end].fill_null("")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of non-null texts as a read-only ragged array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of non-null texts as a read-only ragged array."""
    utf32_bytes = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per item."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on runs of ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(texts))


def dictionary_encode_parts(parts: pa.Array) -> TokenizedTexts:
    """Dictionary-encode one list of strings per text, dropping empty strings."""
    tokens = parts.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = pc.dictionary_encode(tokens.filter(non_empty))
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start:start + length`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def segment_reduce(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each item's elements as float64 with ``ufunc`` (default: sum). Empty items give 0."""
    results = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = offsets[1:] > offsets[:-1]
    results[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return results


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _release_unused_memory() -> None:
    """Return unused memory to the OS, since reused workers otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
