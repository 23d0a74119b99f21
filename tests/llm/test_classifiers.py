"""Tests for the quality, language and toxicity models: holdout accuracy, algorithms, edge cases."""

import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fillrate.llm.additive import AdditiveModel, BoostingConfig
from fillrate.llm.language import LanguageModel
from fillrate.llm.quality import FEATURES, QualityModel, extract_text_features
from fillrate.llm.string_kernel import KernelMachine, SubsequenceKernel
from fillrate.llm.toxicity import ToxicityModel
from tests.builders import index_by, column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"

# Synthetic languages: those in the same family share all but one letter.
ALPHABETS = dict(de="abcdü", nl="abcdj", sv="abcdå", es="mnopñ", pt="mnopã", zz="wxyz")

# Synthetic test data: mild insults, and non-toxic text to insert them into.
INSULTS = ["nitwit", "blockhead", "numbskull", "dimwit"]
NON_TOXIC_TEXT = (
    "you are a kind helpful neighbour and this block number has the head office with us"
)


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    lang_codes = list(ALPHABETS) * 40
    texts = [generate_random_text(rng, 30, ALPHABETS[code]) for code in lang_codes]
    return LanguageModel.fit(
        documents(spark, [*texts, "abcd", None], lang=[*lang_codes, None, "xx"])
    )


@pytest.fixture(scope="module")
def toxicity(spark, build):
    rng = random.Random(2)
    sentences = [rng.sample(NON_TOXIC_TEXT.split(), 6) for _ in range(400)]
    for words in sentences[::4]:
        words[rng.randrange(6)] = rng.choice(INSULTS)
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    docs_df = documents(
        spark, [*(" ".join(words) + "." for words in sentences), None, ""]
    )
    return ToxicityModel.fit(
        docs_df, build.table(LABEL_SCHEMA, *labels, (400, 0), (401, 0), (1, None))
    )


@pytest.fixture(scope="module")
def quality(spark, build):
    rng = random.Random(3)
    texts = [
        (
            f"{generate_random_text(rng, 50)}."
            if i % 2
            else f"{generate_random_text(rng, 1)} " * 50
        )
        for i in range(80)
    ]
    labels = [(i, i % 2) for i in range(80)]
    return QualityModel.fit(
        documents(spark, texts), build.table(LABEL_SCHEMA, *labels, (999, 1), (3, 1))
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = ((features[:, 1] > 0.3) != (features[:, 3] > 0.3)).astype(int)

    def fit_and_evaluate(num_pairs):
        model = AdditiveModel.fit(
            features[:2000], labels[:2000], BoostingConfig(pairs=num_pairs)
        )
        return model, ((model.predict(features[2000:]) >= 0.5) == labels[2000:]).mean()

    (pairwise_model, pairwise_accuracy), (_, baseline_accuracy) = fit_and_evaluate(
        1
    ), fit_and_evaluate(0)
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert pairwise_accuracy > 0.95 and baseline_accuracy < 0.9


def test_quality_features_match_hand_computed_values():
    text_features, empty_features = extract_text_features(
        pa.array(["Go go go.\n\n#1 #1\nGo go go.", ""])
    )
    assert dict(zip(FEATURES, text_features)) | {
        "compressed_share": 1
    } == pytest.approx(
        {
            "upper_case": 2 / 26,
            "digits": 2 / 26,
            "punctuation": 2 / 26,
            "exclamations": 0,
            "symbols": 2 / 26,
            "white_space": 8 / 26,
            "compressed_share": 1,
            "words": 8,
            "word_length": 18 / 8,
            "short_words": 1,
            "distinct_words": 4 / 8,
            "commonest_word": 2 / 8,
            "echoed_words": 1 / 8,
            "line_length": 23 / 3,
            "distinct_lines": 2 / 3,
            "finished_lines": 2 / 3,
        }
    )
    assert not empty_features.any()


def test_quality_model_scores_full_text(spark, quality):
    clean_text = generate_random_text(random.Random(4), 60) + "."
    scored_df = quality.transform(
        documents(spark, [clean_text, clean_text + " spam" * 600_000])
    )
    assert column("predicted", scored_df.orderBy("doc_id")) == [1, 0]


def test_distinguishes_languages_within_families(languages):
    assert [
        (list(family.languages), len(family.weights)) for family in languages.families
    ] == [
        (["de", "nl", "sv"], 3),
        (["es", "pt"], 1),
        (["zz"], 0),
    ]
    rng = random.Random(5)
    lang_codes = list(ALPHABETS) * 30
    texts = pa.array(
        [generate_random_text(rng, 10, ALPHABETS[code]).upper() for code in lang_codes]
    )
    predicted, scores = languages.predict(texts)
    assert (
        fmean(predicted == lang_codes) > 0.98
        and (scores <= 1).all()
        and fmean(scores) > 0.9
    )


def test_rejects_texts_without_letters_or_in_unknown_language(spark, languages):
    digit_prefixed_text = "1 " * 1_500_000 + "wxyz zyx"
    texts = [
        None,
        "",
        "12 ?! \u0301",
        "\N{PILL}",
        "ѣѳѵ",
        digit_prefixed_text,
        "wxyz xyzw",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "lang_pred", "computed"
    )
    rows_by_id = index_by("doc_id", languages.transform(docs_df))
    assert [(rows_by_id[i].lang_pred, rows_by_id[i].score) for i in range(4)] == [
        ("und", 0)
    ] * 4
    assert rows_by_id[4].lang_pred in ALPHABETS and rows_by_id[5].lang_pred == "zz"
    assert (
        sorted(languages.keep_identified(docs_df).collect())
        == sorted(docs_df.collect())[5:]
    )


def test_language_model_handles_single_language_and_empty_training_set(spark):
    docs_df = documents(spark, ["abc", "12"], lang=["en", None])
    assert LanguageModel.fit(docs_df).predict(pa.array(["xyz"])) == (["en"], [1])
    empty_model = LanguageModel.fit(docs_df.limit(0))
    assert column("lang_pred", empty_model.transform(docs_df)) == ["und", "und"]
    assert column("text", empty_model.keep_identified(docs_df)) == ["abc"]


def test_kernel_sums_over_common_gapped_subsequences():
    kernel = SubsequenceKernel(length=2, max_gap=1, decay=0.5)
    # " ab " contains " a", "ab", "b " and the gapped " b", "a ". " axb " shares the first three,
    # with "ab" gapped. The squared norms of their feature vectors are 3 + 2 / 4 and 4 + 3 / 4.
    gram = kernel.gram(pa.array(["ab", "axb", "xy", ""]), pa.array(["ab"]))
    assert gram[:, 0] == pytest.approx([1, 2.5 / (3.5 * 4.75) ** 0.5, 0, 0])


def test_margins_match_explicit_kernel_expansion():
    kernel = SubsequenceKernel()
    landmarks = pa.array(INSULTS)
    machine = KernelMachine(kernel, landmarks, np.array([1.0, -2.0, 0.5, 3.0]), bias=-1)
    words = pa.array([*NON_TOXIC_TEXT.split(), "nit1wit", "", "a"])
    expected_margins = kernel.gram(words, landmarks) @ machine.coefficients - 1
    assert machine.margins(words) == pytest.approx(expected_margins, abs=1e-6)


def test_flags_obfuscated_insults_but_not_benign_substrings(spark, toxicity):
    obfuscated_words = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d i m w i t",
        "blockxhead",
        "numb5skull",
        "nitwiit",
    ]
    benign_words = ["block", "head", "number", "with", "a b c d", "stranger"]
    docs_df = documents(
        spark,
        [f"you are a {word} and this." for word in obfuscated_words + benign_words],
    )
    assert (
        column("predicted", toxicity.transform(docs_df).orderBy("doc_id"))
        == [1] * 6 + [0] * 6
    )


def test_flags_insults_at_end_of_long_text(spark, toxicity):
    long_text = f"{NON_TOXIC_TEXT}. " * 40_000
    docs_df = documents(spark, [long_text, long_text + "nitwit. blockhead. dimwit."])
    assert column("predicted", toxicity.transform(docs_df).orderBy("doc_id")) == [0, 1]


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_all_edge_case_rows(request, spark, name):
    model = request.getfixturevalue(name)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "one"], doc_id=[None, *range(1, 9), 4]
    )
    rows = model.transform(
        with_conflicting_columns(docs_df, "score", "predicted", "computed")
    ).collect()
    assert len(rows) == 10 and {row.computed for row in rows} == {"extra"}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert model.transform(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_fit_handles_empty_and_single_class_labels(spark, kind):
    docs_df = documents(spark, ["some words here", None, "more"])
    labels_df = docs_df.select("doc_id", lit(0).alias("label"))
    assert set(
        column("score", kind.fit(docs_df, labels_df.limit(0)).transform(docs_df))
    ) == {0.5}
    assert set(
        column("predicted", kind.fit(docs_df, labels_df).transform(docs_df))
    ) == {0}
