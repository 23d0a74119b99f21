"""Toxicity scoring with a string-kernel support vector machine that is robust to obfuscated words.

A sentence is scored by its highest-margin word, called its witness. Training uses multiple-instance
learning (Andrews et al., 2003): Spark selects each sentence's witness under the current SVM, and
the SVM is refitted on the witnesses. A labelled text may contain one or more sentences. Every
sentence of a clean text is treated as clean; in a toxic text, the highest-margin sentence and all
sentences with a positive margin are treated as toxic.

Punctuation inside words is removed and spelled-out words are merged; the kernel tolerates inserted
letters and digits. Logistic regression calibrates a text's word margins into its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length

from fillrate.llm.batches import (
    TokenizedTexts,
    parent_indices,
    segment_reduce,
    run_start_mask,
    split_words,
    iter_text_slices,
)
from fillrate.llm.frames import sample_labelled_docs, with_text_columns
from fillrate.llm.linear import fit_logistic, sigmoid
from fillrate.llm.spelling import normalize_words
from fillrate.llm.string_kernel import KernelMachine, SubsequenceKernel
from fillrate.toolkit.scratch import materialize

MarginFunction = Callable[[pa.Array], np.ndarray]

# Minimum number of consecutive single letters that are merged into one word.
_MIN_SPELLED_OUT_LETTERS = 3

# Longer tokens are still scored, but are not used as training words.
_MAX_WITNESS_LENGTH = 64

# Placeholder for an inserted character in training. It cannot occur in a normalized word.
_FILLER = "*"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings, including limits on labelled texts, witnesses per class and landmarks."""

    max_rows: int = 20_000
    max_witnesses: int = 2_000
    landmarks: int = 512
    turns: int = 3
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic calibration weights for text-level features.

    Features are capped at ``ceiling``, their training maximum, to avoid extrapolation.
    """

    machine: KernelMachine
    calibration: np.ndarray
    ceiling: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> ToxicityModel:
        """Fit on at most ``max_rows`` texts that have a ``label`` of 0 or 1 in ``labels``.

        Texts are never collected to the driver. Null labels and labels for unknown ids are skipped.
        With no labels every score is 0.5; with a single class all scores are biased towards it.
        """
        sample = materialize(sample_labelled_docs(docs, labels, config.max_rows))
        margin_fn, clean_weights = _fit_initial_margins(sample, config), {}
        for _ in range(max(config.turns, 1)):
            toxic_weights, hard_negatives = _select_witnesses(sample, margin_fn, config)
            clean_weights = hard_negatives | {
                word: weight
                for word, weight in clean_weights.items()
                if word not in hard_negatives
            }
            machine = _fit_kernel_machine(toxic_weights, clean_weights, config)
            margin_fn = machine.margins

        features_df = with_text_columns(
            sample,
            lambda texts: [list(_extract_margin_features(texts, machine))],
            "evidence array<double>",
        )
        table = features_df.drop("text").toArrow().sort_by("doc_id")
        features = pc.list_flatten(table["evidence"]).to_numpy().reshape(-1, 4)
        calibration = fit_logistic(features, table["label"].to_numpy())
        return cls(machine, calibration, features.max(axis=0, initial=-1))

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` (toxicity probability) and ``predicted`` columns.

        ``predicted`` is 1 when the score is at least 0.5. Null or empty text is scored like a short
        text with no toxic words. Only the ``text`` column is read, without truncation.
        """

        def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            features = np.minimum(
                _extract_margin_features(texts, self.machine), self.ceiling
            )
            probabilities = sigmoid(features @ self.calibration)
            return probabilities, (probabilities >= 0.5).astype(np.int32)

        return with_text_columns(docs, score_texts, "score double, predicted int")


def _split_words_and_sentences(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize texts and return their normalized words and sentence offsets."""
    raw_words = split_words(texts)
    is_sentence_end = pc.is_in(
        pc.utf8_slice_codeunits(raw_words.vocabulary, -1), pa.array(".!?")
    )
    sentence_ends = (
        np.flatnonzero(is_sentence_end.to_numpy(zero_copy_only=False)[raw_words.codes])
        + 1
    )
    return _merge_spelled_out_words(
        normalize_words(raw_words, r"[^\pL\pM\pN]+")
    ), np.union1d(sentence_ends, raw_words.offsets)


def _merge_spelled_out_words(words: TokenizedTexts) -> TokenizedTexts:
    """Replace the first token in each run of single letters with the word the run spells."""
    letter_positions = np.flatnonzero(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes] == 1
    )
    text_indices = np.searchsorted(words.offsets, letter_positions, "right")
    run_starts = np.flatnonzero(
        run_start_mask(letter_positions - np.arange(len(letter_positions)))
        | run_start_mask(text_indices)
    )
    letters = words.vocabulary.take(words.codes[letter_positions])
    merged_words = pc.binary_join(
        pa.ListArray.from_arrays(np.append(run_starts, len(letter_positions)), letters),
        "",
    )
    is_spelled_out = (
        np.diff(run_starts, append=len(letter_positions)) >= _MIN_SPELLED_OUT_LETTERS
    )
    codes = words.codes.copy()
    codes[letter_positions[run_starts[is_spelled_out]]] = len(
        words.vocabulary
    ) + np.arange(is_spelled_out.sum())
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, merged_words.filter(is_spelled_out)]),
        codes,
        words.offsets,
    )


def _extract_margin_features(texts: pa.Array, machine: KernelMachine) -> np.ndarray:
    """Return per-text features: intercept, max margin, log positive margin sum, log word count."""
    words, _ = _split_words_and_sentences(texts)
    margins = machine.margins(words.vocabulary).clip(-1, 1)[words.codes]
    max_margins = segment_reduce(margins + 1, words.offsets, np.maximum) - 1
    log_positive_sums = np.log1p(segment_reduce(margins.clip(min=0), words.offsets))
    return np.column_stack(
        [
            np.ones(len(texts)),
            max_margins,
            log_positive_sums,
            np.log1p(np.diff(words.offsets)),
        ]
    )


def _fit_initial_margins(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> MarginFunction:
    """Fit initial margins, positive for words whose texts have a significant toxic majority."""

    def weight_words_by_label(
        texts: pa.Array, labels: np.ndarray
    ) -> tuple[pa.Array, ...]:
        words, _ = _split_words_and_sentences(texts)[0].counted()
        return (
            words.vocabulary,
            words.codes,
            2.0 * labels[parent_indices(words.offsets)] - 1,
        )

    # Lower bound of the Wilson score interval (z = 2), minus 0.5.
    wilson_margin = expr(
        "(toxic + 2 - 2 * sqrt(toxic * clean / (toxic + clean) + 1)) / (toxic + clean + 4) - 0.5"
    )
    word_margins = (
        _sum_word_weights(sample, weight_words_by_label)
        .where("toxic > 0")
        .select("word", wilson_margin.alias("lean"))
    )
    top_words = (
        word_margins.orderBy(desc("lean"), "word").limit(config.max_witnesses).toArrow()
    )
    margins = np.append(top_words["lean"].to_numpy(), -1)
    return lambda words: margins[
        pc.index_in(words, top_words["word"]).fill_null(-1).to_numpy()
    ]


def _select_witnesses(
    sample: DataFrame, margin_fn: MarginFunction, config: ToxicityTrainingConfig
) -> tuple[dict[str, float], dict[str, float]]:
    """Return the most frequent toxic witnesses and the highest-margin clean ones, with weights.

    Each toxic text splits a total weight of at most 2 across its toxic sentences, so the model does
    not learn benign words from long or heavily duplicated texts.
    """

    def weight_witnesses(texts: pa.Array, labels: np.ndarray) -> tuple[pa.Array, ...]:
        words, sentence_offsets = _split_words_and_sentences(texts)
        margins = margin_fn(words.vocabulary)[words.codes]
        max_margins = segment_reduce(margins, sentence_offsets, np.maximum)
        sentence_indices = parent_indices(sentence_offsets)
        max_positions = np.flatnonzero(margins == max_margins[sentence_indices])
        witnesses = words.codes[
            max_positions[run_start_mask(sentence_indices[max_positions])]
        ]
        text_offsets = np.searchsorted(sentence_offsets, words.offsets)
        text_indices = parent_indices(text_offsets)
        is_candidate = (max_margins > 0) | (
            max_margins
            == segment_reduce(max_margins, text_offsets, np.maximum)[text_indices]
        )
        toxic_weights = is_candidate * np.minimum(
            2 / segment_reduce(is_candidate, text_offsets)[text_indices], 1
        )
        return (
            words.vocabulary,
            witnesses,
            np.where(labels[text_indices] == 1, toxic_weights, -1.0),
        )

    scored_df = with_text_columns(
        _sum_word_weights(sample, weight_witnesses).withColumnRenamed("word", "text"),
        lambda words: [margin_fn(words)],
        "margin double",
    )
    witnesses_df = materialize(scored_df)

    def collect_top_witnesses(weight_column: str, sort_column: str) -> list[Row]:
        ranked = witnesses_df.where(col(weight_column) > 0).orderBy(
            desc(sort_column), desc(weight_column), "text"
        )
        return (
            ranked.limit(config.max_witnesses).select("text", weight_column).collect()
        )

    return dict(collect_top_witnesses("toxic", "toxic")), dict(
        collect_top_witnesses("clean", "margin")
    )


def _sum_word_weights(
    sample: DataFrame, weight_fn: Callable[[pa.Array, np.ndarray], tuple]
) -> DataFrame:
    """Sum the ``toxic`` and ``clean`` weights of each ``word`` over the sample.

    ``weight_fn`` maps texts and labels to a vocabulary, indices into it, and one weight per index
    (negative for clean). Each slice is pre-aggregated before the shuffle.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                vocabulary, codes, weights = weight_fn(
                    texts, batch["label"][row_slice].to_numpy()
                )
                # Multiples of 1/1024 add exactly, so the result is independent of summation order.
                weights = np.round(weights * 1024) / 1024
                sums = [
                    np.bincount(
                        codes, class_weights.clip(min=0), len(vocabulary)
                    ).astype(np.float64)
                    for class_weights in (weights, -weights)
                ]
                aggregated = pa.record_batch(
                    [vocabulary, *sums], ["word", "toxic", "clean"]
                )
                yield aggregated.filter(sum(sums) > 0)

    partial_sums = sample.mapInArrow(
        aggregate_batches, "word string, toxic double, clean double"
    )
    grouped = partial_sums.where(
        length("word").between(1, _MAX_WITNESS_LENGTH)
    ).groupBy("word")
    return grouped.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit_kernel_machine(
    toxic_weights: dict[str, float],
    clean_weights: dict[str, float],
    config: ToxicityTrainingConfig,
) -> KernelMachine:
    """Fit the SVM on the witnesses, augmenting the top toxic ones with single-character insertions.

    The top-ranked words of both classes are used as landmarks.
    """
    top_toxic_words = list(toxic_weights)[: config.landmarks // 2]
    landmarks = list(dict.fromkeys([*top_toxic_words, *clean_weights]))[
        : config.landmarks
    ]
    augmented_weights = {
        word[:i] + _FILLER + word[i:]: toxic_weights[word] / len(word)
        for word in top_toxic_words
        for i in range(1, len(word))
    }
    positive_weights = toxic_weights | augmented_weights
    return KernelMachine.fit(
        config.kernel,
        pa.array(landmarks, pa.string()),
        pa.array([*positive_weights, *clean_weights], pa.string()),
        np.repeat([1.0, -1.0], [len(positive_weights), len(clean_weights)]),
        config.cost * np.array([*positive_weights.values(), *clean_weights.values()]),
    )
