"""Output tables with idempotent writes, so a restarted job does not duplicate rows.

Every write overwrites a specific month partition or numbered batch, which makes retries safe.
Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from fillrate.errors import MissingInputError
from fillrate.toolkit import files
from fillrate.toolkit.joins import with_keys_of
from fillrate.toolkit.ranking import first_per_key

# Written after the data, so it doubles as a commit marker. Spark ignores it on read.
_SCHEMA_FILE = "_schema.json"

# Upsert table column holding the ID of the batch that wrote each row.
BATCH_COLUMN = "_batch"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def month_filter(months: Iterable[date], column: str = "batch_month") -> Column:
    """Build a month predicate that supports partition pruning and row group pushdown."""
    date_literals = ", ".join(f"DATE '{month}'" for month in sorted(months))
    return expr(f"{column} IN ({date_literals})") if date_literals else lit(False)


class MonthlyTable:
    """A table partitioned by month, whose partitions are overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str = "batch_month",
        file_format: str = "parquet",
        **options: Any,
    ) -> None:
        self.spark = spark
        self.path = path
        self.column = partition_col
        self.file_format = file_format
        self.options = options

    def replace(self, df: DataFrame, months: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``months``."""
        partition_dirs = set(files.list_subfolders(self.spark, self.path))
        existing_months = {
            month for month in months if self._folder(month) in partition_dirs
        }
        if existing_months:
            incoming_months = {
                month for (month,) in df.select(self.column).distinct().collect()
            }
            empty_df = df.drop(self.column).limit(0)
            for month in existing_months - incoming_months:
                path = f"{self.path}/{self._folder(month)}"
                empty_df.write.save(path, self.file_format, "overwrite", **self.options)
        writer = df.write.partitionBy(self.column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path, self.file_format, "overwrite", **self.options)
        _write_schema(self.spark, self.path, df.schema)

    def read(self) -> DataFrame:
        """Read all partitions."""
        files.require_exists(
            self.spark, f"{self.path}/{_SCHEMA_FILE}", "finished table"
        )
        schema = _read_schema(self.spark, self.path)
        return self.spark.read.load(self.path, self.file_format, schema, **self.options)

    def _folder(self, month: date) -> str:
        return f"{self.column}={month}"


class BatchTable:
    """A Parquet table written in numbered batches, with one directory per batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._created: set[int] = set()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and read it back."""
        batch_dir = self._folder(batch_id)
        if not files.exists(self.spark, batch_dir):
            self._created.add(batch_id)
        df.write.mode("overwrite").parquet(batch_dir)
        _write_schema(self.spark, batch_dir, df.schema)
        return self.spark.read.schema(df.schema).parquet(batch_dir)

    def batches(self, through: int | None = None) -> list[int]:
        """Return the IDs of committed batches in ascending order, up to ``through`` if given."""
        dir_names = files.list_subfolders(self.spark, self.path, holding=_SCHEMA_FILE)
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in dir_names)
        return [
            batch_id for batch_id in batch_ids if through is None or batch_id <= through
        ]

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            raise MissingInputError(f"Nothing has been stored at {self.path} yet.")
        batch_dirs = [self._folder(batch_id) for batch_id in batch_ids]
        return self.spark.read.schema(_read_schema(self.spark, batch_dirs[-1])).parquet(
            *batch_dirs
        )

    def size(self, batch_ids: list[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            files.size(self.spark, self._folder(batch_id)) for batch_id in batch_ids
        )

    def expire(self, through: int) -> None:
        """Delete batches up to and including ``through``, but only those this instance created."""
        for batch_id in [
            created_id for created_id in self._created if created_id <= through
        ]:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._folder(batch_id)
            )
            fs.delete(hadoop_path, True)
            self._created.remove(batch_id)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


def keep_latest_by(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return the standard upsert merge function, which keeps each key's row from its latest batch."""
    return lambda df: first_per_key(df, key_cols, [desc(BATCH_COLUMN)])


class UpsertTable:
    """A merge-on-read keyed table on plain Parquet, with write cost proportional to changed rows.

    An upsert writes only its changes, at most one row per key, and ``merge`` reduces the stored
    rows to one per key on read. Every ``snapshot_every`` batches the table is compacted into a
    snapshot that readers start from, but only if the new changes are at least half the size of the
    last snapshot. This bounds write amplification to a small constant factor.

    A writer expires its own change sets and snapshots one compaction after they are superseded,
    giving in-flight readers time to finish. It never deletes data written by an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
    ) -> None:
        self._changes = BatchTable(spark, f"{path}/changes")
        self._snapshots = BatchTable(spark, f"{path}/snapshots")
        self._merge = merge
        self._snapshot_every = snapshot_every

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch of changes and return a DataFrame that reads them back."""
        # Compact earlier batches only: they are final, while the current batch may be retried.
        if batch_id % self._snapshot_every == 0:
            self._compact(through=batch_id - 1)
        return self._changes.write(
            changes_df.withColumn(BATCH_COLUMN, _batch_literal(batch_id)), batch_id
        ).drop(BATCH_COLUMN)

    def has_batches(self, through: int | None = None) -> bool:
        """Return whether any upsert has been committed, up to batch ``through`` if given."""
        return any(self._pieces(through))

    def read(
        self, through: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through``, or as of the latest batch by default.

        ``keys`` is an optional single-column DataFrame of keys to filter on before merging.
        """
        snapshot_ids, change_ids = self._pieces(through)
        if not snapshot_ids:
            df = self._changes.read(change_ids)
        elif not change_ids:
            df = self._snapshots.read(snapshot_ids)
        else:
            df = self._snapshots.read(snapshot_ids).unionByName(
                self._changes.read(change_ids)
            )
        if keys is not None:
            df = with_keys_of(df, keys, *keys.columns)
        return (self._merge(df) if len(snapshot_ids + change_ids) > 1 else df).drop(
            BATCH_COLUMN
        )

    def _compact(self, through: int) -> None:
        snapshot_ids, change_ids = self._pieces(through)
        if not change_ids or 2 * self._changes.size(change_ids) < self._snapshots.size(
            snapshot_ids
        ):
            return
        self._snapshots.write(
            self.read(through).withColumn(BATCH_COLUMN, _batch_literal(through)),
            through,
        )
        for previous_id in snapshot_ids:
            self._changes.expire(through=previous_id)
            self._snapshots.expire(through=previous_id - 1)

    def _pieces(self, through: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the change sets after it."""
        snapshot_ids = self._snapshots.batches(through)[-1:]
        last_compacted_id = snapshot_ids[0] if snapshot_ids else -1
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches(through)
            if batch_id > last_compacted_id
        ]


def _batch_literal(batch_id: int) -> Column:
    return lit(batch_id).cast("long")


def _write_schema(spark: SparkSession, directory: str, schema: StructType) -> None:
    files.write_text(spark, f"{directory}/{_SCHEMA_FILE}", schema.json())


def _read_schema(spark: SparkSession, directory: str) -> StructType:
    return StructType.fromJson(files.read_json(spark, f"{directory}/{_SCHEMA_FILE}"))
