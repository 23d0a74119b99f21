"""Document quality classifier using an additive model over language-agnostic text statistics."""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fillrate.llm.additive import AdditiveModel, BoostingConfig
from fillrate.llm.batches import (
    TokenizedTexts,
    dictionary_encode_parts,
    segment_reduce,
    run_start_mask,
    split_words,
    utf8_bytes,
)
from fillrate.llm.frames import sample_labelled_docs, with_text_columns

# ASCII character classes. The fraction of a text's bytes in each class is a feature.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "white_space": string.whitespace,
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "compressed_share",
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "echoed_words",
    "line_length",
    "distinct_lines",
    "finished_lines",
)


@dataclass(frozen=True)
class QualityModel:
    """Classifier that scores a document by summing lookup table entries for its ``FEATURES``."""

    additive: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_rows: int = 20_000,
        config: BoostingConfig = BoostingConfig(),
    ) -> QualityModel:
        """Train on at most ``max_rows`` documents with a ``label`` of 0 or 1 in ``labels_df``.

        Features are computed on the executors, so the text is never collected to the driver. Null
        labels and labels for unknown ids are skipped. With no labels, every score is 0.5.
        """
        sample_df = with_text_columns(
            sample_labelled_docs(docs_df, labels_df, max_rows),
            lambda texts: extract_text_features(texts).T,
            ", ".join(f"{name} double" for name in FEATURES),
        )
        table = sample_df.drop("text").toArrow().sort_by("doc_id")
        features = np.column_stack([table[name].to_numpy() for name in FEATURES])
        return cls(AdditiveModel.fit(features, table["label"].to_numpy(), config))

    def transform(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace the ``score`` (probability of good quality) and ``predicted`` columns.

        ``predicted`` is 1 when the score is at least 0.5. Null text is scored as an empty string,
        whose features are all 0. Only the ``text`` column is read, without truncation.
        """

        def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            probabilities = self.additive.predict(extract_text_features(texts))
            return probabilities, (probabilities >= 0.5).astype(np.int32)

        return with_text_columns(docs_df, score_batch, "score double, predicted int")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    features = _byte_features(texts) | _word_features(texts) | _line_features(texts)
    return np.column_stack([features[name] for name in FEATURES])


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)
    text_bytes = [data[start:end] for start, end in pairwise(offsets)]
    byte_counts = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    compressed_sizes = np.array(
        [min(len(zlib.compress(text, 1)), len(text)) for text in text_bytes]
    )
    return {"compressed_share": compressed_sizes / sizes} | {
        name: byte_counts[:, list(chars.encode())].sum(axis=1) / sizes
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    distinct, frequencies = words.counted()
    word_counts = np.diff(words.offsets)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    repeats_previous = ~run_start_mask(words.codes)
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    return {
        "words": word_counts,
        "word_length": _mean_per_text(lengths, words),
        "short_words": _mean_per_text(lengths <= 3, words),
        "distinct_words": np.diff(distinct.offsets) / np.maximum(word_counts, 1),
        "commonest_word": segment_reduce(frequencies, distinct.offsets, np.maximum)
        / np.maximum(word_counts, 1),
        "echoed_words": _mean_per_text(repeats_previous, words),
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    distinct, _ = lines.counted()
    ends_sentence = pc.match_substring_regex(
        lines.vocabulary, r"""[.!?…。]["')]?\s*$"""
    )
    return {
        "line_length": _mean_per_text(
            pc.binary_length(lines.vocabulary).to_numpy()[lines.codes], lines
        ),
        "distinct_lines": np.diff(distinct.offsets)
        / np.maximum(np.diff(lines.offsets), 1),
        "finished_lines": _mean_per_text(
            ends_sentence.to_numpy(zero_copy_only=False)[lines.codes], lines
        ),
    }


def _mean_per_text(values: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    return segment_reduce(values, tokens.offsets) / np.maximum(
        np.diff(tokens.offsets), 1
    )
