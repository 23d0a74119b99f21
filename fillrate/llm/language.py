"""Hierarchical language identification with linear support vector machines (SVMs).

One-vs-rest classifiers select the language family. One-vs-one classifiers then vote within that
family, so each can specialise in separating two closely related languages. Features are the
character n-grams of a text's distinct words, so repeated words have no extra effect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, xxhash64

from fillrate.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    parent_indices,
    segment_reduce,
    concat_ranges,
    split_words,
)
from fillrate.llm.frames import valid_utf8_text, with_text_columns
from fillrate.llm.linear import fit_svm, sigmoid
from fillrate.llm.spelling import CharNgramHasher, normalize_words
from fillrate.toolkit.joins import broadcast_if_small, lookup_join
from fillrate.toolkit.ranking import unique_column_name

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES: Mapping[str, Sequence[str]] = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_NGRAM_HASHER = CharNgramHasher(
    {(0,): 1.0, (0, 1): 1.0, (0, 1, 2): 1.0, (0, 1, 2, 3): 1.0}, bits=16
)

# Training snippet lengths in words. Snippets are short because short texts are hardest to classify.
_SNIPPET_WORDS = (1, 2, 3, 6, 12)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Settings for training on about ``docs_per_language`` per language, up to ``max_docs`` total."""

    docs_per_language: int = 500
    max_docs: int = 50_000
    cost: float = 1.0


@dataclass(frozen=True)
class LanguageFamily:
    """One-vs-one classifiers for related languages.

    ``weights`` has one row per language pair. A positive margin favours the pair's first language.
    """

    languages: Sequence[str]
    weights: np.ndarray

    def elect(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most-voted language and that language's smallest pairwise margin."""
        num_texts = len(words.offsets) - 1
        num_languages = len(self.languages)
        margins = np.full((num_texts, num_languages, num_languages), np.inf)
        first, second = np.triu_indices(num_languages, 1)
        margins[:, first, second] = _compute_margins(words, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        predicted = ((margins > 0).sum(axis=2) + sigmoid(min_margins) / 2).argmax(
            axis=1
        )
        return (
            np.array(self.languages, object)[predicted],
            min_margins[np.arange(num_texts), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Two-level language classifier with one row of one-vs-rest ``weights`` per family."""

    families: Sequence[LanguageFamily]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        config: LanguageTrainingConfig = LanguageTrainingConfig(),
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, skipping rows with no language or no letters.

        Duplicate texts count once. With no training data, the model predicts ``und`` for every text.
        """
        snippets, labels = _sample_training_snippets(docs, config)
        family_by_language = {
            code: name for name, codes in families.items() for code in codes
        }
        members: dict[object, list[str]] = {}
        for language in sorted(set(labels)):
            members.setdefault(
                family_by_language.get(language, (language,)), []
            ).append(language)

        def fit_classifiers(
            problems: Sequence[tuple[Sequence[str], Sequence[str]]],
        ) -> np.ndarray:
            weights = np.zeros((len(problems), 2**_NGRAM_HASHER.bits), np.float32)
            for row, (positive_labels, included_labels) in zip(weights, problems):
                mask = np.isin(labels, included_labels)
                row[:] = _fit_binary_svm(
                    snippets.filter(mask),
                    np.isin(labels[mask], positive_labels),
                    config,
                )
            return weights

        family_models = [
            LanguageFamily(
                group,
                fit_classifiers([([a], [a, b]) for a, b in combinations(group, 2)]),
            )
            for group in members.values()
        ]
        return cls(
            family_models,
            fit_classifiers(
                [(group, sorted(set(labels))) for group in members.values()]
            ),
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` column and its confidence ``score``, from 0 to 1.

        A text that is null or has no letters gets ``und`` with score 0. Ties go to the first
        language in code point order. Only ``text`` is read, and it is not truncated.
        """
        return with_text_columns(docs, self.predict, "lang_pred string, score double")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``.

        Rows are returned unchanged. A text with zero margin on every classifier scores 0.25. A model
        trained on no languages drops only texts without letters.
        """
        if not self.families:
            return docs.where(valid_utf8_text().rlike(r"\p{L}"))
        lang_col = unique_column_name(docs, "lang_pred")
        score_col = unique_column_name(docs, "score")
        scored = with_text_columns(
            docs, self.predict, f"{lang_col} string, {score_col} double"
        )
        is_identified = (col(lang_col) != UNDETERMINED) & (col(score_col) >= min_score)
        return scored.where(is_identified).drop(lang_col, score_col)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and the product of its family and language confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        words = _distinct_words(texts)
        margins = _compute_margins(words, self.weights)
        sorted_margins = np.sort(margins, axis=1)
        margin_gaps = sorted_margins[:, -1] - (
            sorted_margins[:, -2] if len(self.families) > 1 else -np.inf
        )
        predicted_families = np.where(
            np.diff(words.offsets) > 0, margins.argmax(axis=1), -1
        )
        for family_idx, family in enumerate(self.families):
            rows = np.flatnonzero(predicted_families == family_idx)
            if len(rows):
                languages[rows], min_margins = family.elect(_select_texts(words, rows))
                scores[rows] = sigmoid(2 * margin_gaps[rows]) * sigmoid(4 * min_margins)
        return languages, scores


def _distinct_words(texts: pa.Array) -> TokenizedTexts:
    """Return each text's distinct words that contain a letter, stripped to letters and marks."""
    words, _ = normalize_words(split_words(texts), r"[^\pL\pM]+").counted()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    mask = has_letter[words.codes]
    return TokenizedTexts(
        words.vocabulary, words.codes[mask], lengths_to_offsets(mask)[words.offsets]
    )


def _select_texts(words: TokenizedTexts, rows: np.ndarray) -> TokenizedTexts:
    lengths = np.diff(words.offsets)[rows]
    vocab_idx, codes = np.unique(
        words.codes[concat_ranges(words.offsets[rows], lengths)], return_inverse=True
    )
    return TokenizedTexts(
        words.vocabulary.take(vocab_idx), codes, lengths_to_offsets(lengths)
    )


def _compute_margins(words: TokenizedTexts, weights: np.ndarray) -> np.ndarray:
    """Return a (texts, classifiers) matrix of margins.

    Sums are divided by the square root of the word count so that confidence grows with text length.
    """
    totals = segment_reduce(
        _NGRAM_HASHER.products(words.vocabulary, weights)[words.codes], words.offsets
    )
    return totals / np.sqrt(np.maximum(np.diff(words.offsets), 1))[:, None]


def _fit_binary_svm(
    snippets: pa.Array, is_positive: np.ndarray, config: LanguageTrainingConfig
) -> np.ndarray:
    """Fit a binary SVM with balanced class weights."""
    words = split_words(snippets)
    rows, columns, values = _NGRAM_HASHER.entries(words.vocabulary)
    snippet_idx = parent_indices(words.offsets)
    scales = 1 / np.sqrt(np.diff(words.offsets))[snippet_idx]

    def matvec(weights: np.ndarray) -> np.ndarray:
        by_word = np.bincount(rows, values * weights[columns])
        return np.bincount(snippet_idx, scales * by_word[words.codes])

    def rmatvec(coefficients: np.ndarray) -> np.ndarray:
        by_word = np.bincount(words.codes, scales * coefficients[snippet_idx])
        return np.bincount(columns, values * by_word[rows], 2**_NGRAM_HASHER.bits)

    class_frequency = np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    return fit_svm(
        matvec, rmatvec, 2.0 * is_positive - 1, config.cost / (2 * class_frequency)
    )


def _sample_training_snippets(
    docs: DataFrame, config: LanguageTrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Take a bounded, stratified sample by text hash and return its snippets and language labels."""
    labelled = docs.where(col("lang") != UNDETERMINED).where(
        col("text").rlike(r"\p{L}")
    )
    labelled = labelled.select("lang", "text", xxhash64("text").alias("draw"))
    text_counts = labelled.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    rank = (col("draw") / 2.0**64 + 0.5) * col("texts")
    ranked = lookup_join(labelled, broadcast_if_small(text_counts), "lang").withColumn(
        "rank", rank
    )
    sampled_docs = ranked.where(col("rank") <= config.docs_per_language)
    sample = (
        with_text_columns(sampled_docs, _extract_snippets, "snippets array<string>")
        .select("rank", "lang", "snippets")
        .distinct()
        .orderBy("rank", "lang")
        .limit(config.max_docs)
        .collect()
    )
    snippets = pa.array(
        [snippet for row in sample for snippet in row.snippets], pa.string()
    )
    return snippets, np.array(
        [row.lang for row in sample for _ in row.snippets], object
    )


def _extract_snippets(texts: pa.Array) -> tuple[list[list[str]]]:
    """Build short snippets from words sampled by hash from across each text.

    Scripts without spaces produce arbitrarily long words, so words are first split into pieces of
    at most 32 characters.
    """
    words = _distinct_words(texts)
    boundaries = lengths_to_offsets(np.array(_SNIPPET_WORDS))
    snippets = []
    for start, end in pairwise(words.offsets.tolist()):
        text_words = words.vocabulary.take(words.codes[start:end]).to_pylist()
        pieces = {
            word[i : i + 32] for word in text_words for i in range(0, len(word), 32)
        }
        shuffled = sorted(
            pieces,
            key=lambda piece: xxhash.xxh3_64_intdigest(piece.encode(), end - start),
        )
        snippets.append(
            [
                " ".join(shuffled[a:b])
                for a, b in pairwise(boundaries)
                if a < len(shuffled)
            ]
        )
    return (snippets,)
