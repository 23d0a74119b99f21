"""End-to-end tests for the training, scoring, staging, diagnostics and retraining jobs."""

import json
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fillrate.columns import PREDICTION, TARGET
from fillrate.errors import InvalidDataError
from fillrate.functions.metrics import GATE_COLUMN, METRIC_NAMES
from fillrate.jobs import (
    monitoring,
    staging,
    training,
)
from fillrate.models.trees import TreeModel
from fillrate.operators.lines import scorable_lines
from fillrate.plans.training import mean_baseline
from fillrate.settings import DEFAULT_SETTINGS, LENIENT_SETTINGS
from fillrate.toolkit import files
from tests.builders import FEW_TREES_SETTINGS, JAN, column


def read_json(path):
    return json.loads(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def held_out(sample):
    """Map each holdout order number to its actual fulfillment rate."""
    return dict(
        training.build_holdout_dataset(sample.sources)
        .where("is_test")
        .select("so_number", TARGET)
        .collect()
    )


def test_training_persists_report_dataset_and_quarantine(
    spark, sample, training_run, held_out
):
    workspace, report = training_run
    baseline = mean_baseline(spark, sample.path).first()
    assert read_json(workspace.training_report) == report
    assert report["baseline"] == pytest.approx(
        {name: baseline[name] for name in METRIC_NAMES}
    )
    assert report["promotion_check"] == {GATE_COLUMN: True}
    assert report["candidate"]["mae"] <= 0.9 * baseline.mae

    importances = report["input_importances"]
    assert sum(importances.values()) == pytest.approx(1)
    assert not {"so_number", "row_no", "quantity_invoiced", TARGET} & set(importances)

    coverage = report["categories"]["product"]
    assert (
        coverage["indicators"] > 1
        and coverage["unseen_lines"] < report["row_counts"]["train"]
    )

    dataset_df = spark.read.parquet(workspace.dataset)
    quarantine_df = spark.read.parquet(
        workspace.path("validation", "training", "quarantine")
    )
    assert set(column("so_number", dataset_df.where("is_test"))) == set(held_out)
    assert (
        dataset_df.count() + quarantine_df.count()
        == report["row_counts"]["sales_invoiced"]
    )


def test_strict_training_fails_validation_before_saving_model(sample, workspace):
    with pytest.raises(InvalidDataError, match="Validation failed"):
        training.train(sample.sources, workspace, DEFAULT_SETTINGS)
    assert not Path(workspace.model).exists()


def test_model_failing_gate_is_staged_but_blocked_from_production(build, workspace):
    sources = build.sources(sales=[{"quantity_invoiced": str(n)} for n in range(12)])
    report = training.train(
        sources, workspace, replace(FEW_TREES_SETTINGS, strict=True)
    )
    manifest = staging.deploy_to_staging(workspace)
    assert report["promotion_check"] == {GATE_COLUMN: False}
    assert (
        manifest["deployment_stage"],
        manifest["production_promotion_allowed"],
    ) == ("staging", False)
    assert manifest["production_block_reason"] == staging.BLOCK_REASON


def test_staged_model_matches_trained_model(spark, sample, trained):
    manifest = staging.deploy_to_staging(trained)
    assert read_json(trained.manifest) == manifest
    assert (
        manifest["production_promotion_allowed"]
        and manifest["production_block_reason"] is None
    )
    assert datetime.fromisoformat(
        manifest["deployment_timestamp"]
    ).utcoffset() == timedelta(0)

    staged = staging.load_staged(trained)
    dataset_df = spark.read.parquet(trained.dataset)
    scored_df = staged.model.transform(
        TreeModel.load(spark, trained.model).transform(dataset_df), "staged"
    )
    assert scored_df.where(col("staged") != col(PREDICTION)).isEmpty()
    assert (staged.settings, staged.model.version) == (
        LENIENT_SETTINGS,
        manifest["model_version"],
    )


def test_missing_promotion_check_blocks_promotion(spark, trained):
    files.write_json(spark, trained.training_report, {})
    assert staging.deploy_to_staging(trained)["production_promotion_allowed"] is False


def test_product_mean_training_rejects_invalid_sales(build, workspace):
    invalid_df = build.sales(
        {}, {"row_no": 9, "unit_price": "-1"}, {"quantity_invoiced": "99"}
    )
    for sales_df, settings, message in (
        (build.sales(), LENIENT_SETTINGS, "has no rows"),
        (
            build.sales({}).drop("product"),
            LENIENT_SETTINGS,
            "missing required columns: Product",
        ),
        (build.sales({}), LENIENT_SETTINGS, "no training line"),
        (invalid_df, DEFAULT_SETTINGS, r"row 3 \('S3'\) is invalid: over_invoiced"),
    ):
        with pytest.raises(InvalidDataError, match=message):
            training.train_product_means(sales_df, workspace, settings)


def test_reruns_include_late_arriving_outcomes_without_duplicates(
    build, sample, workspace
):
    log_df = build.log({}, {"prediction_id": 1})
    forms_df = build.forms({})
    for sales_rows, expected_mae, expected_rate in (
        ([{"quantity_invoiced": None}], None, None),
        ([{}], pytest.approx(0.05), 0.75),
    ):
        sources = build.sources(sales=sales_rows)
        (report,) = monitoring.monitor(
            sources, log_df, sample.registry, workspace
        ).collect()
        (entry,) = monitoring.write_audit_trail(
            log_df, sample.registry, forms_df, sources.sales, workspace
        ).collect()
        assert (report.report_month, report.n_predictions, report.mae) == (
            JAN,
            1,
            expected_mae,
        )
        assert (entry.human_decision, entry.actual_fulfillment_rate) == (
            "approved",
            expected_rate,
        )
