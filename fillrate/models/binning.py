"""Feature binning: each input becomes one small integer, regardless of its one-hot width."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple, TypedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from fillrate.columns import TARGET
from fillrate.errors import InvalidDataError
from fillrate.models.preprocessing import FeatureSlot, prepared_column
from fillrate.operators.datasets import WEIGHT
from fillrate.toolkit.joins import broadcast_if_small, lookup_join

EPSILON = np.finfo(float).eps

_BLOCK_LINES = 50_000
_MIN_EDGE_SAMPLE_LINES = 10_000

# Each task gets enough training lines to amortize its launch overhead. Once there are _SMALL_TASKS
# tasks, partitions grow instead, up to a size that still fits in memory.
_MIN_LINES_PER_TASK = 30_000
_SMALL_TASKS = 256
_MAX_LINES_PER_TASK = 250_000


class Bins(NamedTuple):
    """The ``size`` bins of a column whose feature vector entries start at index ``slot``.

    For numeric columns, ``edges`` are the inclusive upper bounds of the bins. Categorical columns
    have no edges: each one-hot indicator is a bin, and the last bin holds all unseen values.
    """

    column: str
    slot: int
    size: int
    edges: np.ndarray | None

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold any bin index."""
        return np.min_scalar_type(self.size - 1)

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each preprocessed value."""
        bin_indices = (
            values if self.edges is None else np.searchsorted(self.edges, values)
        )
        return bin_indices.astype(self.dtype)


class TrainingBlock(TypedDict):
    """A block of lines: bin indices per input, targets, weights and earlier trees' predictions.

    This is a plain dictionary because executors store it without having this package installed.
    """

    bins: list[np.ndarray]
    targets: np.ndarray
    weights: np.ndarray | None
    scores: np.ndarray | float


def repartition_deterministically(lines: DataFrame, train_rows: int) -> DataFrame:
    """Repartition by ``so_number``, sort by it within partitions, then drop the column.

    Seeded sampling and floating-point sums depend on partitioning and row order. Fixing both makes
    training reproducible regardless of the input file layout or the cluster it runs on.
    """
    num_partitions = max(
        min(math.ceil(train_rows / _MIN_LINES_PER_TASK), _SMALL_TASKS),
        math.ceil(train_rows / _MAX_LINES_PER_TASK),
    )
    return (
        lines.repartition(num_partitions, "so_number")
        .sortWithinPartitions("so_number")
        .drop("so_number")
    )


def fit_bins(
    lines: DataFrame,
    slots: Sequence[FeatureSlot],
    train_rows: int,
    max_bins: int,
    seed: int,
    products: DataFrame | None = None,
) -> list[Bins]:
    """Compute the bins for each input, in feature vector order.

    Edges are quantiles of the same sample MLlib would draw: about 10,000 lines or ``max_bins``
    squared, whichever is larger. Trees are still trained on all lines. Inputs missing from
    ``lines`` are looked up in ``products``.
    """
    columns = [prepared_column(slot.input) for slot in slots]
    numeric_columns = [
        column for column, slot in zip(columns, slots) if slot.category is None
    ]
    num_bins = min(max_bins, train_rows)
    fraction = min(max(num_bins**2, _MIN_EDGE_SAMPLE_LINES) / train_rows, 1.0)
    has_weights = WEIGHT in lines.columns
    weight_sql = f"{WEIGHT if has_weights else '1D'} AS {WEIGHT}"
    line_columns = [
        column for column in lines.columns if column in (*numeric_columns, "product")
    ]
    sample = _sample_like_mllib(
        lines.selectExpr("so_number", *line_columns, weight_sql),
        train_rows,
        fraction,
        seed,
    )
    if products is not None:
        sample = _with_product_inputs(sample, products)
    total_weight = lines.groupBy().sum(WEIGHT).first()[0] if has_weights else train_rows

    def fit_column_bins(column: str) -> Bins:
        if column not in numeric_columns:
            return Bins(column, columns.index(column), columns.count(column) + 1, None)
        edges = _compute_bin_edges(
            sample[column].to_numpy(),
            sample[WEIGHT].to_numpy(),
            fraction * total_weight,
            num_bins,
        )
        return Bins(column, columns.index(column), len(edges) + 1, edges)

    return [fit_column_bins(column) for column in dict.fromkeys(columns)]


def bin_lines(
    lines: DataFrame, inputs: Sequence[Bins], products: DataFrame | None = None
) -> DataFrame:
    """Return each line's ``so_number`` and a packed ``record`` of its bins, target and weight.

    Inputs from ``products`` are binned once per product and appended to the record.
    """
    if products is None:
        return _pack_records(lines, inputs, "so_number")
    product_records = _pack_records(products, inputs, "product").withColumnRenamed(
        "record", "shared"
    )
    joined = lookup_join(
        lines, broadcast_if_small(product_records), "product", match_nulls=True
    ).drop("product")
    records = _pack_records(joined, inputs, "so_number", "shared")
    return records.selectExpr("so_number", "concat(record, shared) AS record")


def binned_blocks(
    lines: DataFrame,
    inputs: Sequence[Bins],
    train_rows: int | None = None,
    products: DataFrame | None = None,
) -> RDD[TrainingBlock]:
    """Group lines into blocks determined only by ``so_number``, coalesced to one task per core.

    Lines are binned first so that only the compact records are shuffled and sorted.
    """
    product_fields = [] if products is None else _record_fields(products, inputs)
    record_dtype = np.dtype(_record_fields(lines, inputs) + product_fields)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_arrays = [
            batch["record"].cast(pa.binary(record_dtype.itemsize)) for batch in batches
        ]
        if not record_arrays:
            return
        concatenated = pa.concat_arrays(record_arrays)
        records = np.frombuffer(
            concatenated.buffers()[1], record_dtype, len(concatenated)
        )
        for start in range(0, len(records), _BLOCK_LINES):
            chunk = records[start : start + _BLOCK_LINES]
            block = TrainingBlock(
                bins=[chunk[bins.column].copy() for bins in inputs],
                targets=chunk[TARGET].copy(),
                weights=chunk[WEIGHT].copy() if WEIGHT in record_dtype.names else None,
                scores=0.0,
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    partitioned = repartition_deterministically(
        bin_lines(lines, inputs, products), train_rows or lines.count()
    )
    blocks = partitioned.mapInArrow(build_blocks, "block BINARY").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    return blocks.coalesce(lines.sparkSession.sparkContext.defaultParallelism)


def _record_fields(df: DataFrame, inputs: Sequence[Bins]) -> list[tuple[str, np.dtype]]:
    target_and_weight_fields = [
        (name, np.dtype(float)) for name in (TARGET, WEIGHT) if name in df.columns
    ]
    return [
        (bins.column, bins.dtype) for bins in inputs if bins.column in df.columns
    ] + target_and_weight_fields


def _pack_records(
    df: DataFrame, inputs: Sequence[Bins], *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns`` and a ``record`` of any inputs, target and weight present."""
    record_dtype = np.dtype(_record_fields(df, inputs))
    bins_by_column = {bins.column: bins for bins in inputs}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), record_dtype)
            for name in record_dtype.names:
                values = np.asarray(batch[name])
                records[name] = (
                    bins_by_column[name].of(values)
                    if name in bins_by_column
                    else values
                )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * record_dtype.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
            packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            yield batch.select(passthrough_columns).append_column("record", packed)

    return df.mapInArrow(
        encode_batches,
        f"{df.select(*passthrough_columns).schema.toDDL()}, record BINARY",
    )


def _with_product_inputs(sample: pa.Table, products: DataFrame) -> pa.Table:
    """Append product columns to the sampled lines, preserving row order."""
    product_keys = broadcast(
        products.sparkSession.createDataFrame(sample.select(["product"]))
    )
    matched_products = lookup_join(
        products, product_keys, "product", how="left_semi", match_nulls=True
    ).toArrow()
    product_inputs = matched_products.take(
        pc.index_in(sample["product"], matched_products["product"])
    ).drop_columns("product")
    return pa.table(
        sample.columns + product_inputs.columns,
        sample.column_names + product_inputs.column_names,
    )


def _sample_like_mllib(
    lines: DataFrame, train_rows: int, fraction: float, seed: int
) -> pa.Table:
    """Sample the same lines as MLlib for a given seed. PySpark's samplers would select other rows.

    Only row hashes are sampled; the values are then looked up for the sampled hashes.
    """
    if fraction == 1:
        return repartition_deterministically(lines, train_rows).toArrow()
    spark = lines.sparkSession
    hashed_lines = lines.withColumn(
        "fingerprint", xxhash64(*lines.drop("so_number").columns)
    )
    partitioned_jdf = repartition_deterministically(
        hashed_lines.select("so_number", "fingerprint"), train_rows
    )._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_jrdd = partitioned_jdf.javaRDD().sample(False, fraction, sample_seed)
    sampled_hashes = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_jrdd, partitioned_jdf.schema()),
        spark,
    ).toArrow()
    matched_lines = hashed_lines.join(
        broadcast(spark.createDataFrame(sampled_hashes)), "fingerprint", "left_semi"
    )
    distinct_rows = (
        matched_lines.drop("so_number").dropDuplicates(["fingerprint"]).toArrow()
    )
    row_indices = pc.index_in(
        sampled_hashes["fingerprint"], distinct_rows["fingerprint"]
    )
    if row_indices.null_count:
        raise InvalidDataError(
            "The training lines changed while being read. Store them first."
        )
    return distinct_rows.take(row_indices)


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Return midpoint edges of equal-weight bins. Zeros pad the sample to ``expected_weight``."""
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 100 * EPSILON * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum()
    edges = []
    target_weight = expected_weight / num_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            edges.append(midpoint)
            target_weight += expected_weight / num_bins
    return np.array(edges)
