"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fillrate.llm.batches import iter_text_slices
from fillrate.toolkit.joins import broadcast_if_small
from fillrate.toolkit.ranking import first_per_key, unique_column_name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which may affect plans but never results."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced so that Python can decode it."""
    return make_valid_utf8(col("text").cast("string"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the smallest ``order_col`` (nulls last) for each non-null ID.

    The duplicate check reads only the ID column, so full rows are not shuffled when IDs are already
    unique. Remaining ties are broken by a hash of the whole row.
    """
    non_null = df.where(col(id_col).isNotNull())
    if non_null.groupBy(id_col).count().where("count > 1").isEmpty():
        return non_null
    row_hash = xxhash64(to_json(struct("*")))
    return first_per_key(
        non_null, [id_col], [col(order_col).asc_nulls_last(), row_hash]
    )


def with_group_leader(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``leader``, the smallest ``doc_id`` with the same non-null keys, and ``group_size``.

    To handle arbitrary skew, each group is salted across the shuffle partitions, and only one
    partial aggregate per salt is sent to the task that combines them.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(df)))
    )
    window = Window.partitionBy(*keys)
    group_stats = salted.groupBy(*keys, "salt").agg(
        F.min(F.min("doc_id")).over(window).alias("leader"),
        F.sum(count("*")).over(window).alias("group_size"),
    )
    return salted.join(group_stats, [*keys, "salt"]).drop("salt")


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, preserving column order."""
    id_col = unique_column_name(docs, "dropped_id")
    ids = broadcast_if_small(excluded.select(col("doc_id").alias(id_col)))
    return docs.join(ids, col("doc_id") == col(id_col), "left_anti")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents labelled 0 or 1.

    Sampling takes the smallest ID hashes, so it is independent of input partitioning. A document
    with several labels gets the highest. Only the sampled IDs are broadcast, which avoids shuffling
    the text.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    labels_by_doc = labels.where(col("label").isin(0, 1)).groupBy("doc_id")
    sampled_labels = (
        labels_by_doc.agg(F.max("label").cast("int").alias("label"))
        .join(docs, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = docs.join(broadcast(sampled_labels), "doc_id")
    return sample.select("doc_id", valid_utf8_text().alias("text"), "label")


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to slices of the ``text`` column.

    ``compute`` receives non-null texts and returns one array per column. There is no shuffle, only
    the text is sent to Python, and existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(texts), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF twice.
    compute_udf = arrow_udf(compute_batches, schema).asNondeterministic()
    struct_col = unique_column_name(docs, "computed")
    computed = docs.withColumn(struct_col, compute_udf(valid_utf8_text()))
    return computed.withColumns(
        {name: col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)
