"""Queries that run each corpus operator on a full table, given a session and a data directory.

The directory holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, xxhash64

from fillrate.errors import MissingInputError
from fillrate.llm import (
    curriculum,
    exact_dedup,
    impact_search,
    packing,
    sharding,
    url_filter,
)
from fillrate.llm.jaccard_join import JaccardJoin, SimilarityConfig
from fillrate.llm.language import LanguageModel
from fillrate.llm.quality import QualityModel
from fillrate.llm.tokens import tokenize_into_pieces
from fillrate.llm.toxicity import ToxicityModel
from fillrate.sources.tables import DataFolder
from fillrate.toolkit.scratch import materialize

SHARDS = 24
RECORD_HEADER_BYTES = 8
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)

# Training starts with a broad source mix and shifts toward the heavily weighted sources.
SOURCE_SHARES = (
    curriculum.SourceWeight(5, schedule=(0.75, 0.95, 1.35)),
    curriculum.SourceWeight(2),
    curriculum.SourceWeight(1, schedule=(2.0, 0.9, 0.2)),
)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical id and size of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(_load_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size, keeping identical texts adjacent."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = _load_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_key"),
    )
    sharded_df = sharding.assign_shards(
        materialize(records_df), SHARDS, col("size"), col("text_key"), col("doc_id")
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer inner product, excluding itself."""
    vectors_df = _load_table(spark, data_dir, "embeddings").select(
        "vec_id", impact_search.quantize_vector(col("embedding"), 256).alias("vector")
    )
    index = impact_search.build_index(vectors_df)
    return impact_search.search(
        index, vectors_df.where("vec_id % 50 = 0"), k=5, skip_own_id=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's ranks."""
    return url_filter.classify_pages(_load_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    return _score_documents(
        spark, data_dir, QualityModel, "quality", _in_fold(1, folds=3)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = _load_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    model = LanguageModel.fit(docs_df.where("NOT held_out"))
    return model.transform(docs_df).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    return _score_documents(
        spark, data_dir, ToxicityModel, "toxic", _in_fold(0, folds=5)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words used by the curriculum and its first position."""
    docs_df = _load_table(spark, data_dir, "documents")
    mix = curriculum.mix_sources(
        docs_df, curriculum.build_round_robin_plan(docs_df, SOURCE_SHARES)
    )
    usage_df = mix.order.groupBy("doc_id").agg(
        F.sum("words").alias("taken"), F.min("position").alias("first_position")
    )
    return mix.documents.join(usage_df, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "first_position",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    return pack_documents(_load_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    docs_df = _load_table(spark, data_dir, "documents")
    return JaccardJoin(docs_df, SimilarityConfig(width=3, percent=90)).components()


def pack_documents(
    docs_df: DataFrame, order: Sequence[str] = (), tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    Sequence ids follow the ``order`` columns, if any. ``tokenizer_dir`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    tokenizer_path = os.path.join(resolved_dir, TOKENIZER_FILE)
    pieces_df = tokenize_into_pieces(
        docs_df,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        by_word=True,
        keep=order,
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(checksummed_df, SEQUENCE_TOKENS, order=order).pieces.drop(
        *order
    )


def _score_documents(
    spark: SparkSession,
    data_dir: str,
    kind: type[QualityModel | ToxicityModel],
    label: str,
    held_out: Column,
) -> DataFrame:
    docs_df = _load_table(spark, data_dir, "documents")
    labels_df = _load_table(spark, data_dir, "labels").select(
        "doc_id", col(label).alias("label")
    )
    scored_df = kind.fit(docs_df, labels_df.where(~held_out)).transform(docs_df)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return DataFolder(spark, data_dir).table(name)
