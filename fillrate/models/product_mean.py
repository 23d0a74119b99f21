"""Interpretable model: each product's mean fulfillment rate, or the global mean if it is unseen."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, nvl, try_divide

from fillrate.columns import PREDICTION, TARGET
from fillrate.models import Model
from fillrate.models.baseline import MEAN_DECIMALS, mean_rate, require_training_lines
from fillrate.toolkit import files
from fillrate.toolkit.scratch import materialize_with_metrics

_MEANS_DDL = "product STRING, train_rows BIGINT, product_mean DOUBLE"


@dataclass(frozen=True)
class ProductMeanModel(Model):
    """Per-product means. The table grows with the catalogue, so it is joined, never collected."""

    means: DataFrame
    global_mean: float
    train_rows: int

    @classmethod
    def fit(cls, train: DataFrame) -> ProductMeanModel:
        """Fit on valid order lines. The global mean is averaged over lines, not products."""
        product_stats = train.groupBy("product").agg(
            count("*").alias("train_rows"),
            mean_rate(col(TARGET)).alias("product_mean"),
            F.sum(TARGET).alias("total"),
        )
        global_mean_expr = F.round(
            try_divide(F.sum("total"), F.sum("train_rows")), MEAN_DECIMALS
        )
        means, (train_rows, global_mean) = materialize_with_metrics(
            product_stats, F.sum("train_rows"), global_mean_expr
        )
        require_training_lines(train_rows)
        return cls(means.drop("total"), global_mean, train_rows)

    def product_table(self, history: DataFrame | None) -> DataFrame:
        """Return the product means. The optional history is joined only for the review rules."""
        means = self.means.select("product", "product_mean")
        return means if history is None else means.join(history, "product", "full")

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add the prediction column and the ``used_global_mean`` flag."""
        prediction_cols = {
            PREDICTION: nvl("product_mean", lit(self.global_mean)),
            "used_global_mean": isnull("product_mean"),
        }
        return lines.withColumns(prediction_cols).drop("product_mean")

    def save(self, path: str) -> None:
        """Write the means as Parquet, then the JSON metadata that completes the model."""
        self.means.write.mode("overwrite").parquet(f"{path}/means")
        metadata = {"global_mean": self.global_mean, "train_rows": self.train_rows}
        files.write_json(self.means.sparkSession, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductMeanModel:
        """Load a model written by ``save``."""
        files.require_exists(
            spark, f"{path}/model.json", "product-mean model", "Train it first."
        )
        means = spark.read.schema(_MEANS_DDL).parquet(f"{path}/means")
        return cls(means, **files.read_json(spark, f"{path}/model.json"))
