"""Test that monthly batch jobs are order-independent, resumable and idempotent."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from fillrate.errors import MissingInputError
from fillrate.jobs.feature_versions import FeatureVersionStore
from fillrate.jobs.sales_history import SalesHistory
from fillrate.plans.validation import validate_all
from fillrate.settings import ReviewThresholds, Settings
from fillrate.toolkit import files
from tests.builders import FEB, JAN, MAR, column

REVIEW_ALL = Settings(human_review=ReviewThresholds(high_value_shortfall=0))


def test_later_invalid_duplicate_with_lower_row_no_removes_line_from_history(
    build, workspace
):
    history = SalesHistory(workspace)
    history.load(build.sales({"row_no": 50}))
    history.load(build.sales({"row_no": 7, "unit_price": "-1", "batch_month": FEB}))
    assert history.lines.read().collect() == []
    assert sorted(history.summary().collect()) == [
        (JAN, 1, 0, 1, 1, 0, 0),
        (FEB, 1, 0, 1, 0, 0, 0),
    ]


def test_batch_stays_deduplicated_when_one_order_is_superseded(build, workspace):
    history = SalesHistory(workspace)
    duplicates = [{"so_number": "T"}] * 2
    history.load(
        build.sales(
            {"row_no": 50}, *duplicates, {"so_number": "S1", "batch_month": FEB}
        )
    )
    assert sorted(column("row_no", history.lines.read())) == [2, 4]


def test_loading_missing_batch_raises(build, workspace):
    with pytest.raises(MissingInputError, match="No delivery for 2025-02"):
        SalesHistory(workspace).load(build.sales({}), [FEB])


def test_feature_versions_are_immutable_and_traceable_from_predictions(
    spark, build, workspace
):
    january_stock = {"cost": "10"}
    store = FeatureVersionStore(workspace)
    assert store.update(build.inventory(january_stock), build.purchases()) == [JAN]
    stock = build.inventory(
        january_stock, {"cost": "99"}, {"cost": "20", "batch_month": MAR}
    )
    purchases = build.purchases({"product_name": "Tonic", "batch_month": FEB})
    assert store.update(stock, purchases) == [FEB, MAR]
    assert store.update(stock, purchases) == []

    def read_costs(version):
        return dict(store.read(version).select("product", "inv_cost_avg").collect())

    assert [read_costs(version) for version in store.names()] == [
        {"Balm": 10},
        {"Balm": 10, "Tonic": None},
        {"Balm": 15, "Tonic": None},
    ]
    run_metadata = files.read_json(
        spark, workspace.path("features/versions/runs", str(FEB), "run.json")
    )
    assert run_metadata["deliveries"] == [str(JAN), str(FEB)]

    prediction_log = build.log(
        *({"prediction_timestamp": datetime(2025, month, 1)} for month in (1, 3, 4))
    )
    lineage_df = store.trace(prediction_log).select(
        "prediction_id", "feature_version", "inv_cost_avg"
    )
    assert sorted(lineage_df.collect()) == [(1, None, None), (2, FEB, 10), (3, MAR, 15)]
