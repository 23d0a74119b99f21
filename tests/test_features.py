"""Test feature aggregation, dataset construction, train/test splits and feature encoding."""

import hashlib
from dataclasses import replace
from datetime import date

import pytest

from fillrate.errors import InvalidDataError
from fillrate.jobs.training import feature_dataset
from fillrate.models.encoding import FeatureEncoding, impute, compute_training_medians
from fillrate.operators import datasets, features, point_in_time, splits
from fillrate.operators.lines import scorable_lines
from fillrate.settings import TrainingSettings
from tests.builders import index_by, column


def test_inventory_features_use_numeric_means_and_categorical_modes(build):
    inventory = build.inventory(
        {"sales_price": "40", "cost": "10", "vendors": "b", "class": None},
        {
            "sales_price": "20",
            "cost": "15",
            "qty_on_hand": "0",
            "vendors": " B",
            "class": " ",
        },
        {
            "sales_price": "0",
            "cost": "5",
            "qty_on_hand": "?",
            "vendors": "",
            "class": None,
        },
        {"product_name": None},
    )
    (row,) = features.INVENTORY_FEATURES.summarise(inventory).collect()
    assert (row.inv_margin_avg, row.inv_margin_pct_avg, row.inv_qty_on_hand_avg) == (
        10,
        0.5,
        6,
    )
    assert (row.inv_zero_stock_rate, row.inv_record_count) == (1 / 3, 3)
    assert (row.inv_vendor, row.inv_class) == ("B", "UNKNOWN")


def test_receipt_rate_is_mean_of_ratios(build):
    purchases = build.purchases(
        {"qty_ordered": "100", "qty_received": "100"},
        {"qty_ordered": "2", "qty_received": "1", "delivery_date": "1/1/2025"},
        {"qty_ordered": "0", "qty_received": "0", "order_date": None},
        {"qty_received": None, "order_date": None},
    )
    (row,) = features.PURCHASE_FEATURES.summarise(purchases).collect()
    assert (row.po_receipt_rate_avg, row.po_lead_time_days_avg) == (0.75, 2.5)
    assert (row.po_short_receipt_rate, row.po_record_count) == (0.25, 4)


def test_datasets_join_on_exact_product_name_and_exclude_invoiced_quantity(build):
    sources = build.sources(
        inventory=[{}, {}], purchases=[{}, {}], sales=[{}, {"product": "Balm "}]
    )
    dataset = feature_dataset(sources)
    lines = index_by("so_number", dataset)
    assert (lines["S1"].order_value, lines["S1"].fulfillment_rate) == (600, 0.75)
    assert (lines["S1"].inv_record_count, lines["S1"].po_record_count) == (2, 2)
    assert set(lines["S2"][7:]) == {None}

    numeric_cols, categorical_cols = datasets.model_inputs(dataset)
    assert (len(numeric_cols), len(categorical_cols)) == (19, 7)
    history_df = features.product_history(sources.inventory, sources.purchases)
    uninvoiced_df = scorable_lines(sources.sales.drop("quantity_invoiced"))
    inference_df = datasets.build_inference_dataset(uninvoiced_df, history_df)
    assert set(inference_df.collect()) == set(
        dataset.drop("fulfillment_rate").collect()
    )


def test_leakage_guard_drops_outcomes_and_identifiers(build):
    ddl = "SO_Number STRING, row_no INT, Quantity_Invoiced INT, fulfillment_rate DOUBLE"
    dataset = build.table(
        f"{ddl}, is_test BOOLEAN, urgent BOOLEAN, route STRING, weight_kg INT"
    )
    assert datasets.model_inputs(dataset) == (["urgent", "weight_kg"], ["route"])


def test_point_in_time_features_exclude_data_on_or_after_order_date(build):
    past_sources = build.sources(
        inventory=[{"qty_on_hand": "10"}, {"qty_on_hand": "30"}]
    )
    future_stock = build.inventory({"date_added": "2025-01-20", "qty_on_hand": "0"})
    future_purchases = build.purchases(
        {"delivery_date": "20/01/2025", "qty_received": "0"}
    )
    all_sources = replace(
        past_sources,
        inventory=past_sources.inventory.union(future_stock),
        purchases=past_sources.purchases.union(future_purchases),
    )
    (line,) = point_in_time.build_point_in_time_dataset(past_sources).collect()
    assert (line.available_stock, line.stock_age_days, line.po_receipt_rate_avg) == (
        20,
        17,
        0.8,
    )
    assert point_in_time.build_point_in_time_dataset(all_sources).collect() == [line]


def make_numbered_lines(build, count):
    rows = ((f"S{n}", n * n, 1.5) for n in range(count))
    return build.table(
        "so_number STRING, row_no BIGINT, fulfillment_rate DOUBLE", *rows
    )


def held_out(split_df):
    return set(column("so_number", split_df.where("is_test")))


def sample_by_hash(count, sample_size, seed=42):
    so_numbers = [f"S{n}" for n in range(count)]
    return set(
        sorted(
            so_numbers,
            key=lambda so_number: hashlib.md5(f"{seed}:{so_number}".encode()).digest(),
        )[:sample_size]
    )


@pytest.mark.parametrize(
    "count, share, size", [(12, 0.25, 3), (100, 0.07, 7), (1, 0.2, 1), (0, 0.2, 0)]
)
def test_holdout_size_is_exact_regardless_of_partitioning(build, count, share, size):
    lines = make_numbered_lines(build, count).repartition(5)
    split_df = splits.holdout_split(lines, TrainingSettings(test_share=share, seed=7))
    assert held_out(split_df) == sample_by_hash(count, size, seed=7)
    assert column("fulfillment_rate", split_df) == [1.0] * count


def test_full_digest_breaks_hash_prefix_ties(build, monkeypatch):
    monkeypatch.setattr(splits, "_KEY_DIGITS", 1)
    assert held_out(
        splits.holdout_split(make_numbered_lines(build, 403))
    ) == sample_by_hash(403, 81)


def test_holdout_split_requires_target_column(build):
    with pytest.raises(InvalidDataError, match="no target column"):
        splits.holdout_split(make_numbered_lines(build, 3).drop("fulfillment_rate"))


@pytest.mark.parametrize(
    "count, last", [(11, {"S8", "S9", "S10"}), (1, {"S0"}), (0, set())]
)
def test_ordered_splits_hold_out_last_rows(build, count, last):
    lines = make_numbered_lines(build, count).repartition(3)
    assert (
        held_out(splits.ordered_split(lines))
        == held_out(splits.ordered_split_with_position(lines))
        == last
    )


@pytest.mark.parametrize(
    "days, tested",
    [([1] * 8 + [2, 3], [2, 3]), ([1] * 6 + [2] * 3 + [3], [2, 2, 2, 3])],
)
def test_time_split_keeps_same_day_rows_together(build, days, tested):
    lines = build.table(
        "sales_order_date DATE", *((date(2025, 1, day),) for day in days)
    )
    test_dates = column("sales_order_date", splits.time_split(lines).where("is_test"))
    assert [order_date.day for order_date in test_dates] == tested


def test_saved_encoding_is_fitted_on_training_rows_only(spark, build, tmp_path):
    dataset = build.table(
        "so_number STRING, is_test BOOLEAN, never DOUBLE, size INT, colour STRING, shape STRING",
        ("a", False, None, 1, "red", "flat"),
        ("b", False, None, 2, None, "flat"),
        ("c", False, None, 3, "UNKNOWN", "flat"),
        ("d", False, None, 10, "red ", "flat"),
        ("e", True, 5.0, None, "green", "flat"),
        ("f", True, 5.0, 900, None, "tall"),
    )
    train_df = dataset.where("NOT is_test")
    imputed = index_by("so_number", impute(dataset, compute_training_medians(train_df)))
    assert (imputed["e"].size, imputed["e"].never, imputed["f"].colour) == (
        2.5,
        None,
        "UNKNOWN",
    )

    FeatureEncoding.fit(train_df).save(str(tmp_path))
    encoded = index_by(
        "so_number",
        FeatureEncoding.load(spark, str(tmp_path)).encode(dataset, "so_number"),
    )
    assert {
        so_number: row[1:] for so_number, row in encoded.items() if so_number in "adef"
    } == {
        "a": (5, [1.0], [2, 4]),
        "d": (5, [10.0], [3, 4]),
        "e": (5, [2.5], [4]),
        "f": (5, [900.0], [1]),
    }
