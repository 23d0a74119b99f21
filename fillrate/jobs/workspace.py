"""Shared output directory through which jobs pass artifacts to downstream jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fillrate.toolkit.scratch import create_scratch_dir


@dataclass(frozen=True)
class Workspace:
    """A root directory on any file system Spark can write to, and the artifact paths under it."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create an empty, session-scoped workspace in the shared checkpoint directory."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def within(self, *parts: str) -> Workspace:
        """Return a nested workspace, so a new candidate does not overwrite the current one."""
        return Workspace(self.spark, self.path(*parts))

    @property
    def dataset(self) -> str:
        """Path to the candidate's train and test rows, distinguished by ``is_test``."""
        return self.path("artifacts", "feature_dataset")

    @property
    def model(self) -> str:
        """Path to the trained candidate model, including its preprocessing."""
        return self.path("artifacts", "model")

    @property
    def model_settings(self) -> str:
        """Path to the settings used to train the candidate."""
        return self.path("artifacts", "settings.json")

    @property
    def training_report(self) -> str:
        """Path to the report comparing candidate and baseline metrics."""
        return self.path("reports", "training_metrics.json")

    @property
    def product_mean_model(self) -> str:
        """Path to the trained product-mean model."""
        return self.path("artifacts", "product_mean_model")

    @property
    def product_mean_report(self) -> str:
        """Path to the report comparing product-mean and global-mean metrics."""
        return self.path("reports", "product_mean_metrics.json")

    @property
    def manifest(self) -> str:
        """Path to the staging deployment manifest."""
        return self.path("artifacts", "staging", "deployment_manifest.json")

    @property
    def predictions(self) -> str:
        """Path to the routed predictions (CSV)."""
        return self.path("reports", "batch_predictions")

    @property
    def review_queue(self) -> str:
        """Path to the human review queue (CSV)."""
        return self.path("reports", "human_review_queue")
