"""Feature hashing of words using character n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fillrate.llm.batches import TokenizedTexts, code_points, parent_indices

# A sparse matrix in COO format (rows, columns, values). Duplicate entries are summed.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]

# The odd number nearest to 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B9)


def normalize_words(words: TokenizedTexts, noise_pattern: str) -> TokenizedTexts:
    """Lowercase words and remove matches of ``noise_pattern``. Some words may become empty."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), noise_pattern, ""
    )
    encoded = pc.dictionary_encode(normalized)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )


@dataclass(frozen=True)
class CharNgramHasher:
    """Hash words to sparse feature vectors of dimension ``2 ** bits``.

    ``patterns`` maps the zero-based character offsets that form a feature to that feature's weight.
    Each pattern slides over the word, which is padded with a space at both ends. A vector has unit
    L2 norm if all its features are distinct.
    """

    patterns: Mapping[tuple[int, ...], float]
    bits: int

    def entries(self, words: pa.Array) -> SparseEntries:
        """Return the feature vectors of ``words`` as a sparse matrix with one row per word."""
        matches = list(self._matches(words))
        rows = np.concatenate([rows for rows, _, _ in matches])
        columns = np.concatenate([columns for _, columns, _ in matches])
        values = np.concatenate(
            [np.full(len(rows), weight) for rows, _, weight in matches]
        )
        return rows, columns, values * self._scales(words)[rows]

    def products(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute the inner product of each word's feature vector with each row of ``weights``."""
        totals = np.zeros((len(weights), len(words)))
        for rows, columns, pattern_weight in self._matches(words):
            for total, weight_row in zip(totals, weights):
                total += pattern_weight * np.bincount(
                    rows, weight_row[columns], len(words)
                )
        return (totals * self._scales(words)).T

    def _matches(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        characters, offsets = code_points(padded)
        rows = parent_indices(offsets)
        for pattern, weight in self.patterns.items():
            num_windows = max(len(characters) - pattern[-1], 0)
            hashes = np.full(num_windows, len(pattern), np.uint32)
            for position in pattern:
                hashes ^= hashes >> np.uint32(15)
                hashes += characters[position : position + num_windows]
                hashes *= _GOLDEN_RATIO_32
            valid_starts = np.flatnonzero(rows[:num_windows] == rows[pattern[-1] :])
            yield rows[valid_starts], (hashes[valid_starts] >> 32 - self.bits).astype(
                np.intp
            ), weight

    def _scales(self, words: pa.Array) -> np.ndarray:
        padded_lengths = pc.utf8_length(words).to_numpy() + 2
        squared_norms = sum(
            np.maximum(padded_lengths - pattern[-1], 0) * w**2
            for pattern, w in self.patterns.items()
        )
        return 1 / np.sqrt(np.maximum(squared_norms, 1))
