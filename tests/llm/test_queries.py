"""Test the corpus queries and pipeline on the sample tables."""

import os
import zlib
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from fillrate.llm import queries, queries_sql
from fillrate.sources.tables import DataFolder
from fillrate.toolkit.scratch import materialize
from tests.builders import index_by, column
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents, with_conflicting_columns, split_words


@pytest.fixture(scope="module")
def data(spark):
    return DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def docs(data):
    return index_by("doc_id", data.table("documents"))


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", ["exact_copies", "nearest_vectors", "near_copies"])
def test_query_matches_reference_sql(spark, data, name):
    result = getattr(queries, name)(spark, data.path)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), data.path)


def test_shards_cover_all_documents_and_are_balanced_within_one_document(
    spark, data, docs
):
    rows = index_by("doc_id", queries.balanced_shards(spark, data.path))
    shard_sizes = Counter()
    for doc_id, doc in docs.items():
        content = doc.text.encode()
        assert rows[doc_id][1:4] == (len(content) + 8, zlib.crc32(content), "bytes")
        shard_sizes[rows[doc_id].shard] += len(content) + 8
    max_doc_size = max(row.size for row in rows.values())
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 24) <= max_doc_size
        for shard in range(24)
    )


def test_all_pages_are_classified_and_rules_take_precedence(spark, data):
    rows = index_by("page_id", queries.url_verdicts(spark, data.path)).values()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert len(rows) == data.table("pages").count()
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all(row.verdict == verdict_by_rule[row.rule] for row in rows if row.rule)


@pytest.mark.parametrize(
    "query, label, held_out, folds",
    [
        (queries.quality_scores, "quality", 1, 3),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_balanced_accuracy_on_holdout(
    spark, data, docs, query, label, held_out, folds
):
    rows = index_by("doc_id", query(spark, data.path))
    assert all(
        rows[doc_id].held_out == (assign_fold(doc_id, folds) == held_out)
        for doc_id in docs
    )
    holdout_labels = [
        row for row in data.table("labels").collect() if rows[row.doc_id].held_out
    ]
    recalls = [
        fmean(
            rows[row.doc_id].predicted == value
            for row in holdout_labels
            if row[label] == value
        )
        for value in (0, 1)
    ]
    assert fmean(recalls) >= 0.85


def test_language_detection_accuracy_on_holdout(spark, data, docs):
    rows = index_by("doc_id", queries.document_languages(spark, data.path))
    holdout_ids = [doc_id for doc_id in docs if assign_fold(doc_id, 4) == 2]
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == set(holdout_ids)
    assert (
        fmean(rows[doc_id].lang_pred == docs[doc_id].lang for doc_id in holdout_ids)
        >= 0.98
    )


def test_source_mix_meets_target_word_count_per_source(spark, data, docs):
    rows = index_by("doc_id", queries.source_mix(spark, data.path))
    sampled_word_counts, targets = Counter(), {}
    for doc_id, doc in docs.items():
        row = rows[doc_id]
        assert row.size == len(split_words(doc.text)) and 0 <= row.taken <= 3 * row.size
        sampled_word_counts[doc.source] += row.taken
        targets[doc.source] = row.target
    assert sampled_word_counts == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows.values())
    )


def test_packed_sequences_match_tokenizer_and_are_nearly_full(spark, data, docs):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for doc_id, doc in sorted(docs.items()):
        token_ids = [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            content = b"".join(
                token_id.to_bytes(4, "little")
                for token_id in token_ids[start : start + 4096]
            )
            expected.append(
                (doc_id, piece, start, len(content) // 4, zlib.crc32(content))
            )
    rows = sorted(queries.packed_sequences(spark, data.path).collect())
    assert [row[:5] for row in rows] == expected
    assert (
        len({row.sequence_id for row in rows})
        <= 1.01 * sum(row.length for row in rows) / 4096
    )


def test_each_stage_processes_previous_stage_output(spark, sample):
    clean_df = sample.table("documents").select("doc_id", "text", "lang", "source")
    original = max(clean_df.collect(), key=lambda doc: len(set(doc.text.split())))
    injected_df = documents(
        spark,
        [
            None,
            "123 456",
            original.text.replace(" ", "  "),
            f"{original.text} more",
            original.text,
        ],
        doc_id=[9001, 9002, 9003, 9004, original.doc_id],
    )
    df = with_conflicting_columns(
        clean_df.union(injected_df), "score", "size", "position"
    )
    columns = df.columns
    id_counts_by_stage = [Counter(column("doc_id", df))]
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, sample.path))
        if name == "packing":
            df = df.where(col("piece") == 0)
        else:
            assert df.columns == columns
        id_counts_by_stage.append(Counter(column("doc_id", df)))

    initial, language_filtered, exact_deduped, near_deduped, mixed, packed = (
        id_counts_by_stage
    )
    assert set(initial - language_filtered) == {9001, 9002}
    assert (
        9003 not in exact_deduped
        and 9004 in exact_deduped
        and max(exact_deduped.values()) == 1
    )
    assert (
        9004 not in near_deduped
        and near_deduped < exact_deduped
        and len(near_deduped) > 0.8 * len(initial)
    )
    assert set(mixed) < set(near_deduped) and 1 < max(mixed.values()) <= 3
    assert packed == mixed


def test_packing_stage_accepts_any_input_plan(spark, sample):
    materialized_df = materialize(
        with_conflicting_columns(documents(spark, ["a b", None]), "_metadata", "place")
    )
    for docs in (
        materialized_df,
        materialized_df.union(materialized_df).distinct(),
        materialized_df.repartition(2).select("*"),
    ):
        packed_df = corpus_pipeline.pack_sequences(spark, docs, sample.path)
        assert sorted(packed_df.select("doc_id", "length").collect()) == [
            (0, 3),
            (1, 1),
        ]


def test_sequences_preserve_file_order_beyond_five_digit_part_numbers(
    spark, sample, tmp_path
):
    for doc_id, name in enumerate(["other", "part-00002", "part-99999", "part-100000"]):
        half_sequence_table = pa.table({"doc_id": [doc_id], "text": ["a " * 2100]})
        pq.write_table(half_sequence_table, tmp_path / f"{name}.parquet")
    packed_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(tmp_path)), sample.path
    )
    assert column("doc_id", packed_df.orderBy("sequence_id")) == [0, 1, 2, 3]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
