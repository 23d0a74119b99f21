"""Exact median imputation and uncapped one-hot encoding, fitted on the training lines only.

The vocabulary has a slot for every product and pharmacy, so it is kept as a DataFrame. Tree models
use the bounded variant in ``fillrate.models.preprocessing``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, posexplode

from fillrate.columns import UNKNOWN
from fillrate.operators.datasets import model_inputs
from fillrate.operators.features import INVENTORY_FEATURES, PURCHASE_FEATURES
from fillrate.toolkit import files
from fillrate.toolkit.joins import broadcast_if_small, lookup_join
from fillrate.toolkit.quantiles import exact_quantiles
from fillrate.toolkit.ranking import NumberedRows, with_position
from fillrate.toolkit.session import run_concurrently

_PRODUCT_FEATURES = {*INVENTORY_FEATURES.columns, *PURCHASE_FEATURES.columns}
_VOCABULARY_DDL = "feature STRING, category STRING, slot BIGINT, train_rows BIGINT"


def impute_numeric_sql(column: str, median: float | None) -> str:
    """Return SQL that casts a numeric input to double and replaces null and NaN with the median."""
    if median is None:
        return "double(NULL)"
    return f"nvl(nanvl(double({column}), NULL), double('{median!r}'))"


def filled_category(column: str) -> str:
    """Return SQL that casts a categorical input to an untrimmed string, or ``UNKNOWN`` if null."""
    return f"nvl(string({column}), '{UNKNOWN}')"


def compute_training_medians(
    train: DataFrame, line_count_sql: str = "1L"
) -> dict[str, float]:
    """Compute the exact median of each numeric input that has at least one training value.

    ``line_count_sql`` is a SQL expression for the number of training lines each row represents.
    """
    numeric_columns = model_inputs(train).numeric
    product_columns = [
        column for column in numeric_columns if column in _PRODUCT_FEATURES
    ]
    quantiles = exact_quantiles(
        train, numeric_columns, [0.5], repeating=product_columns, times=line_count_sql
    )
    return {column: median for column, (median,) in quantiles.items()}


def impute(dataset: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill missing values in the input columns. Numeric inputs without a median become all null."""
    numeric_columns, categorical_columns = model_inputs(dataset)
    impute_exprs = {
        column: impute_numeric_sql(column, medians.get(column))
        for column in numeric_columns
    }
    impute_exprs |= {column: filled_category(column) for column in categorical_columns}
    return dataset.withColumns(
        {column: expr(sql) for column, sql in impute_exprs.items()}
    )


def count_categories(
    train: DataFrame, columns: list[str], line_count_sql: str = "1L"
) -> DataFrame:
    """Count ``train_rows`` per ``category`` and ``feature_no``, the index into ``columns``."""
    categories = expr(f"array({', '.join(map(filled_category, columns))})").cast(
        "array<string>"
    )
    exploded_categories = posexplode(categories).alias("feature_no", "category")
    return (
        train.select(exploded_categories, expr(line_count_sql).alias("lines"))
        .groupBy("feature_no", "category")
        .agg(expr("nvl(sum(lines), 0) AS train_rows"))
    )


def build_category_vocabulary(train: DataFrame) -> NumberedRows:
    """Assign a zero-based ``slot`` to each training category, ordered by feature, then category."""
    columns = model_inputs(train).categorical
    indexed_categories, vocabulary_size = with_position(
        count_categories(train, columns), ["feature_no", "category"], "slot"
    )
    feature = get(lit(columns).cast("array<string>"), "feature_no").alias("feature")
    return NumberedRows(
        indexed_categories.select(
            feature, "category", expr("slot - 1 AS slot"), "train_rows"
        ),
        vocabulary_size,
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """The feature vector layout: numeric inputs first, then one slot per category."""

    medians: dict[str, float]
    categorical: list[str]
    width: int
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> FeatureEncoding:
        """Compute the medians and the category vocabulary from the training lines."""
        medians, (vocabulary, vocabulary_size) = run_concurrently(
            train.sparkSession,
            lambda: compute_training_medians(train),
            lambda: build_category_vocabulary(train),
        )
        return cls(
            medians,
            model_inputs(train).categorical,
            len(medians) + vocabulary_size,
            vocabulary,
        )

    def encode(self, dataset: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Encode each line as ``width``, ``numeric_values`` and ascending ``hot_slots``.

        Categories not seen in training set no slot.
        """
        numeric_sql = ", ".join(
            impute_numeric_sql(column, median)
            for column, median in self.medians.items()
        )
        encoded = dataset.selectExpr(
            *passthrough_columns,
            f"CAST(array({numeric_sql}) AS array<double>) AS numeric_values",
            *(f"{filled_category(column)} AS {column}" for column in self.categorical),
        )
        for column in self.categorical:
            slot_lookup = self.vocabulary.where(col("feature") == column).selectExpr(
                f"category AS {column}", f"slot + {len(self.medians)} AS {column}_slot"
            )
            encoded = lookup_join(encoded, broadcast_if_small(slot_lookup), column)
        slot_columns_sql = ", ".join(f"{column}_slot" for column in self.categorical)
        hot_slots_sql = f"array_compact(CAST(array({slot_columns_sql}) AS array<bigint>)) AS hot_slots"
        return encoded.selectExpr(
            *passthrough_columns,
            f"{self.width}L AS width",
            "numeric_values",
            hot_slots_sql,
        )

    def save(self, path: str) -> None:
        """Save the encoding, partitioned by feature so Spark can estimate each lookup's size."""
        self.vocabulary.write.mode("overwrite").partitionBy("feature").parquet(
            f"{path}/vocabulary"
        )
        layout = {
            "medians": self.medians,
            "categorical": self.categorical,
            "width": self.width,
        }
        files.write_json(self.vocabulary.sparkSession, f"{path}/layout.json", layout)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoding:
        """Load an encoding written by ``save``."""
        files.require_exists(spark, f"{path}/layout.json", "saved encoding")
        vocabulary = spark.read.schema(_VOCABULARY_DDL).parquet(f"{path}/vocabulary")
        return cls(
            **files.read_json(spark, f"{path}/layout.json"), vocabulary=vocabulary
        )
