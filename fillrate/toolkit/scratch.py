"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored there outlives any executor, so a lost machine costs only its running tasks.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillrate.errors import MissingInputError
from fillrate.toolkit import files
from fillrate.toolkit.session import is_local

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise MissingInputError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fillrate-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/fillrate-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, so later passes scan only the columns needed."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = {f"measure_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in metric_exprs]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to keep its partitioning and row order stable."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as the rows of a report."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
