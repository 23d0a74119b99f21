"""Support vector machine with a subsequence string kernel, using the Nyström approximation.

Two words are similar if they share character subsequences, and a match is down-weighted for each
character it skips (Lodhi et al., 2002), so ``idxiot`` stays close to ``idiot``. Each word is
represented by its whitened kernel values against a few landmark words (Williams and Seeger, 2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from fillrate.llm.batches import concat_ranges, iter_text_slices
from fillrate.llm.linear import fit_svm
from fillrate.llm.spelling import CharNgramHasher

_GRAM_SLICE_BYTES = 32 << 10


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted kernel over subsequences of ``length`` characters with up to ``max_gap`` skips.

    Each skip multiplies the weight by ``decay``. Subsequences are hashed to ``bits`` bits.
    """

    length: int = 4
    max_gap: int = 2
    decay: float = 0.7
    bits: int = 20

    @property
    def spelling(self) -> CharNgramHasher:
        """The explicit feature map whose inner products equal the kernel."""
        tail_positions = combinations(
            range(1, self.length + self.max_gap), self.length - 1
        )
        patterns = [(0, *positions) for positions in tail_positions]
        return CharNgramHasher(
            {p: self.decay ** (p[-1] + 1 - self.length) for p in patterns}, self.bits
        )

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between ``words`` and ``landmarks``."""
        landmark_rows, features, weights = self.spelling.entries(landmarks)
        order = np.argsort(features, kind="stable")
        landmark_rows = landmark_rows[order]
        features = features[order]
        weights = weights[order]
        gram = np.zeros((len(words), len(landmarks)))
        for row_slice, word_batch in iter_text_slices(words, _GRAM_SLICE_BYTES):
            rows, columns, values = self.spelling.entries(word_batch)
            starts = np.searchsorted(features, columns)
            counts = np.searchsorted(features, columns, "right") - starts
            match_indices = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(rows, counts) * len(landmarks) + landmark_rows[match_indices]
            )
            products = np.repeat(values, counts) * weights[match_indices]
            gram[row_slice] = np.bincount(
                flat_indices, products, gram[row_slice].size
            ).reshape(gram[row_slice].shape)
        return gram


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM whose margin is ``bias`` plus a weighted sum of landmark kernel values."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        words: pa.Array,
        signs: np.ndarray,
        costs: np.ndarray,
    ) -> KernelMachine:
        """Fit an SVM to ``words`` labelled by ``signs``, restricted to the span of the landmarks."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        gram = kernel.gram(words, landmarks)
        weights = fit_svm(
            lambda weights: gram @ (whitening @ weights[:-1]) + weights[-1],
            lambda residuals: np.append(residuals @ gram @ whitening, residuals.sum()),
            signs,
            costs,
        )
        return cls(kernel, landmarks, whitening @ weights[:-1], float(weights[-1]))

    def margins(self, words: pa.Array) -> np.ndarray:
        """Compute the margin of each word.

        The kernel is linear in its features, so the landmarks are first collapsed into one table of
        subsequence weights. The cost per word is then independent of the number of landmarks.
        """
        hasher = self.kernel.spelling
        landmark_rows, features, values = hasher.entries(self.landmarks)
        weight_table = np.zeros((1, 2**hasher.bits), np.float32)
        np.add.at(
            weight_table[0],
            features,
            (values * self.coefficients[landmark_rows]).astype(np.float32),
        )
        return self.bias + hasher.products(words, weight_table)[:, 0]
