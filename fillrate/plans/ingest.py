"""Ingestion queries for uploaded files, monthly batches and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillrate.jobs.ingest import UploadStore
from fillrate.jobs.sales_history import SalesHistory
from fillrate.jobs.workspace import Workspace
from fillrate.operators.requests import parse_requests
from fillrate.sources import uploads
from fillrate.sources.schemas import PURCHASES, SALES
from fillrate.sources.tables import DataFolder


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded sales files as raw strings, mapping columns by header name."""
    return uploads.parse_raw_records(DataFolder(spark, data_dir).uploads, SALES)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded purchase files as typed records, converting missing-value tokens to null."""
    return uploads.parse_typed_records(DataFolder(spark, data_dir).uploads, PURCHASES)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded files whose header is missing required columns."""
    return uploads.find_uploads_missing_columns(DataFolder(spark, data_dir).uploads)


def upload_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads and report each file's status and stored record count."""
    store = UploadStore(Workspace.temporary(spark))
    store.ingest(DataFolder(spark, data_dir).uploads)
    return store.summary()


def monthly_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly batches into the sales history one at a time and report per-batch counts."""
    sales = DataFolder(spark, data_dir).sales
    history = SalesHistory(Workspace.temporary(spark))
    history.load(sales)
    return history.summary()


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated scoring requests, each with its order line or rejection reason."""
    requests = DataFolder(spark, data_dir).requests.select("request_id", "body")
    return parse_requests(requests).distinct()
