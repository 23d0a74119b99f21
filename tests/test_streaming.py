"""Streaming output matches the batch SQL regardless of micro-batch splits, failures or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fillrate.jobs.staging import deploy_to_staging
from fillrate.jobs.training import train_product_means
from fillrate.models.trees import TreeModel
from fillrate.operators.features import product_history
from fillrate.plans import streams_sql
from fillrate.plans.ingest import request_validation
from fillrate.settings import LENIENT_SETTINGS
from fillrate.sources.stored import BatchTable
from fillrate.sources.tables import DataFolder
from fillrate.streaming import outcomes, serving, upkeep
from fillrate.streaming.runner import run_stream
from tests.builders import index_by, column, patch_to_fail_once
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job on incrementally arriving files, failing once mid-micro-batch and restarting."""
    source = DataFolder(spark, str(tmp_path / "inbox"))

    def write_input_file(name, file_index, num_files):
        table = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
        table_dir = Path(source.path, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(list(range(file_index, len(table), num_files))),
            table_dir / f"{file_index}.parquet",
        )

    def run(job, *table_names, fail_on_table, num_files=3):
        def run_job():
            return job(
                *(source.stream(name, files_per_batch=1) for name in table_names)
            )

        for name in table_names:
            write_input_file(name, 0, num_files)
        run_job()
        for file_index in range(1, num_files):
            for name in table_names:
                write_input_file(name, file_index, num_files)
        patch_to_fail_once(
            monkeypatch,
            BatchTable,
            "write",
            lambda table, *_: f"/{fail_on_table}" in table.path,
        )
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()
        return run_job()

    return run


def test_purchase_features(replay, awkward_dir, workspace):
    result_df = replay(
        lambda purchases_df: upkeep.maintain_purchase_features(purchases_df, workspace),
        "purchase_orders",
        fail_on_table="current",
    )
    assert_matches_sql(result_df, streams_sql.STREAM_PURCHASE_FEATURES, awkward_dir)


def test_daily_review_load_from_twenty_files(replay, awkward_dir, workspace):
    result_df = replay(
        lambda log_df: upkeep.maintain_review_load(log_df, workspace),
        "prediction_log",
        fail_on_table="by_day",
        num_files=20,
    )
    assert_matches_sql(result_df, streams_sql.STREAM_DAILY_REVIEW_LOAD, awkward_dir)


def test_review_forms(spark, replay, awkward, workspace):
    result_df = replay(
        lambda forms_df: upkeep.maintain_review_forms(forms_df, workspace),
        "review_decisions",
        fail_on_table="unassigned",
    )
    assert_matches_sql(result_df, streams_sql.REVIEW_FEEDBACK_MERGE, awkward.path)
    unassigned_df = BatchTable(
        spark, workspace.path("streams", "review_feedback", "unassigned")
    ).read()
    null_key_df = awkward.review_forms.where("so_number IS NULL")
    assert set(index_by("decision_id", unassigned_df)) == set(
        column("decision_id", null_key_df)
    )


def test_outcome_matching(replay, awkward_dir, workspace):
    def run_matching(log_df, sales_df):
        return outcomes.match_outcomes(log_df, sales_df, workspace)

    result_df = replay(
        run_matching, "prediction_log", "sales_invoiced", fail_on_table="matches"
    )
    assert_matches_sql(result_df, streams_sql.STREAM_OUTCOME_MATCH, awkward_dir)


def test_pending_prediction_is_matched_then_retracted_by_invalid_row_with_lower_row_no(
    spark, build, workspace, tmp_path
):
    source = DataFolder(spark, str(tmp_path))
    build.log({}).write.parquet(f"{source.path}/prediction_log.parquet")

    def append_sales_and_match(*sales_rows):
        build.sales(*sales_rows).write.mode("append").parquet(
            f"{source.path}/sales_invoiced.parquet"
        )
        streams = source.stream("prediction_log"), source.stream("sales_invoiced")
        return column("row_no", outcomes.match_outcomes(*streams, workspace))

    assert append_sales_and_match() == []
    assert append_sales_and_match({"row_no": 50}) == [50]
    assert append_sales_and_match({"row_no": 7, "quantity_invoiced": None}) == []


def test_product_mean_responses_and_rejections(spark, replay, awkward, workspace):
    def serve(requests_df):
        return serving.serve_product_means(
            requests_df, awkward.inventory, awkward.purchases, workspace
        )

    train_product_means(awkward.sales, workspace, LENIENT_SETTINGS)
    responses_df = replay(serve, "score_requests", fail_on_table="responses")
    assert_matches_sql(
        responses_df, streams_sql.STREAM_PRODUCT_MEAN_SCORING, awkward.path
    )
    state_dir = Path(
        workspace.path("streams", "product_mean_scoring", "checkpoint", "state")
    )
    assert [operator_dir.name for operator_dir in state_dir.iterdir()] == ["0"]

    stored_df = BatchTable(
        spark, workspace.path("streams", "product_mean_scoring", "requests")
    ).read()
    rejected_df = request_validation(spark, awkward.path).where("NOT accepted")
    expected_df = rejected_df.join(awkward.requests.distinct(), "request_id")
    assert_same_rows(
        stored_df.where("NOT accepted")
        .select("request_id", "reject_reason", "rejected_body")
        .collect(),
        expected_df.select("request_id", "reject_reason", "body").collect(),
    )


def test_stream_uses_loaded_model_after_retraining(
    build, awkward, workspace, monkeypatch
):
    def retrain_then_run_stream(*args, **kwargs):
        train_product_means(build.sales(*[{"quantity_invoiced": "0"}] * 5), workspace)
        run_stream(*args, **kwargs)

    train_product_means(awkward.sales, workspace, LENIENT_SETTINGS)
    monkeypatch.setattr(serving, "run_stream", retrain_then_run_stream)
    responses_df = serving.serve_product_means(
        awkward.stream("score_requests"),
        awkward.inventory,
        awkward.purchases,
        workspace,
    )
    assert_matches_sql(
        responses_df, streams_sql.STREAM_PRODUCT_MEAN_SCORING, awkward.path
    )
