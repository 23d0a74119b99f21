"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data folder. All but the last
preserve the input schema. Each result is materialized as Parquet, so losing an executor never
recomputes an earlier stage. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, regexp_extract, struct

from fillrate.llm import curriculum, exact_dedup, queries
from fillrate.llm.jaccard_join import JaccardJoin, SimilarityConfig
from fillrate.llm.language import LanguageModel
from fillrate.sources.tables import DataFolder
from fillrate.toolkit.scratch import materialize

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier and drop texts that are null, have no letters or are unmatched."""
    _limit_arrow_batch_size(spark)
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    _limit_arrow_batch_size(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    _limit_arrow_batch_size(spark)
    return JaccardJoin(docs, SimilarityConfig(width=5, percent=80)).one_per_component()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, in curriculum order."""
    plan = curriculum.build_round_robin_plan(docs, queries.SOURCE_SHARES)
    return curriculum.arrange_in_training_order(
        docs, plan, curriculum.MixBudget(whole_documents=True)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences; a repeated document is packed once per occurrence.

    Sequence ids follow the stored row order, which is the curriculum order.
    """
    _limit_arrow_batch_size(spark)
    positioned_docs = docs.select(
        "doc_id", "text", _source_row_position(docs).alias("place")
    )
    return queries.pack_documents(positioned_docs, order=["place"])


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB, unless the session already configures a limit.

    Executors are reused across stages, so their heaps are fully grown while Python workers run
    alongside them. Each batch is copied several times off-heap. Batch size does not affect results.
    """
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "8m"))


def _source_row_position(docs: DataFrame) -> Column:
    """Return a sort key of source file and row index, or read order if not file-backed.

    Part numbers are only padded to five digits, so they are compared numerically, not as strings.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    file_name = metadata["file_name"]
    part_number = regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("long")
    return struct(
        part_number.alias("part"),
        file_name.alias("file"),
        metadata["row_index"].alias("row"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder."""
    docs = DataFolder(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
