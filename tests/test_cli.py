"""End-to-end CLI tests, from three CSV input files to the review queue."""

import csv
import json
from pathlib import Path

import pytest

from fillrate import cli
from fillrate.sources.schemas import INVENTORY, PURCHASES, SALES
from tests.builders import (
    DEFAULT_PURCHASE,
    DEFAULT_SALE,
    DEFAULT_STOCK,
    read_exported_records,
)


def write_csv(path, schema, rows):
    with path.open("w", newline="", encoding="utf-8-sig") as csv_file:
        csv.writer(csv_file).writerows(
            [schema.headers, *([row[name] for name in schema.columns] for row in rows)]
        )


@pytest.fixture
def csv_dir(tmp_path):
    """Write synthetic sources: Balm is in stock and ships in full; Tonic is out of stock and ships short."""
    tonic = {"product_name": "Tonic"}
    out_of_stock = dict.fromkeys(["qty_on_hand", "lagos", "ibadan"], "0")
    lines = [
        {"quantity_invoiced": "20"},
        {"product": "Tonic", "quantity_invoiced": "2"},
    ] * 50
    sales = [
        DEFAULT_SALE | line | {"so_number": f"S{n}", "unit_price": n}
        for n, line in enumerate(lines)
    ]
    write_csv(
        tmp_path / "Product_Inventory.csv",
        INVENTORY,
        [DEFAULT_STOCK, DEFAULT_STOCK | tonic | out_of_stock],
    )
    write_csv(
        tmp_path / "Purchase_Orders.csv",
        PURCHASES,
        [
            DEFAULT_PURCHASE | {"po_number": "P1"},
            DEFAULT_PURCHASE | tonic | {"po_number": "P2"},
        ],
    )
    write_csv(tmp_path / "renamed.csv", SALES, sales)
    settings = {"data": {"sales_invoiced": "renamed.csv"}, "training": {"trees": 3}}
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    return tmp_path


def test_cli_jobs_run_end_to_end_from_csv(spark, csv_dir, workspace, capsys):
    def run_job(job):
        path_args = ["--data", str(csv_dir), "--workspace", workspace.root]
        assert (
            cli.main(
                [job, *path_args, "--settings", str(csv_dir / "settings.json")], spark
            )
            == 0
        )
        return json.loads(capsys.readouterr().out)

    assert run_job("validate")["errors"] == []
    report = run_job("train")
    assert (report["row_counts"]["train"], report["row_counts"]["test"]) == (80, 20)
    assert run_job("score") == {"rows_scored": 100, "rows_to_review": 50}
    assert run_job("review-queue") == {"rows_to_review": 50}
    assert run_job("diagnose") == pytest.approx(report["candidate"])
    assert run_job("stage")["production_promotion_allowed"]
    assert run_job("train-product-means")["candidate"]["mae"] == pytest.approx(0)
    assert run_job("score-product-means") == {"rows_scored": 100, "rows_to_review": 50}

    first_record = read_exported_records(workspace.review_queue)[0]
    assert (first_record["SO_Number"], first_record["predicted_risk_band"]) == (
        "S99",
        "Critical",
    )
    assert "zero-stock history" in first_record["review_reason"]


def test_invalid_input_prints_error_and_returns_exit_code_one(
    spark, sample_dir, workspace, capsys
):
    assert (
        cli.main(
            ["validate", "--data", sample_dir, "--workspace", workspace.root], spark
        )
        == 1
    )
    assert "Validation failed" in capsys.readouterr().err
    assert (
        cli.main(
            ["train", "--data", workspace.root, "--workspace", workspace.root], spark
        )
        == 1
    )
    assert "No table product_inventory" in capsys.readouterr().err
