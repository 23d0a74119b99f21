"""Tests for input checks and row-level validation rules, using isolated synthetic violations."""

import json
from dataclasses import replace
from datetime import date

import pytest
from fillrate.operators.lines import get_open_lines, scorable_lines, valid_lines
from fillrate.operators.violations import with_violation
from fillrate.sources.schemas import PURCHASES, SALES
from tests.builders import FEB, JAN, column

SWAPPED_DATES = {"order_date": "08/01/2025", "delivery_date": "02/01/2025"}


def collect_violations(df, schema):
    return column("violation", with_violation(df, schema).orderBy("row_no"))


def test_deduplication_keeps_lowest_row_no_even_if_invalid(build):
    sales_df = build.sales(
        {"so_number": "A", "row_no": 9, "batch_month": JAN},
        {"so_number": "A", "quantity_invoiced": "21", "batch_month": FEB},
        {"so_number": "A "},
        {"so_number": None},
        {"so_number": None},
    )
    expected = ["over_invoiced", None, "empty_value", "duplicate_key", "duplicate_key"]
    assert collect_violations(sales_df, SALES) == expected
    assert column("so_number", valid_lines(sales_df)) == ["A "]


def test_total_is_compared_in_double_precision(build):
    purchases_df = build.purchases(
        {"total": "400.01"}, {"qty_received": "10", "total": "100.01"}
    )
    assert collect_violations(purchases_df, PURCHASES) == [None, "wrong_total"]


def test_typed_columns_are_validated_like_raw_strings(build):
    purchases_df = build.purchases({}, SWAPPED_DATES)
    assert collect_violations(PURCHASES.typed(purchases_df), PURCHASES) == [
        None,
        "delivery_before_order",
    ]


def test_line_is_open_only_when_quantity_invoiced_is_blank(build):
    invoiced_quantities = [None, " ", "tbc", "99", "0"]
    sales_df = build.sales(
        *({"quantity_invoiced": qty} for qty in invoiced_quantities),
        {"so_number": "S1"}
    )
    assert sorted(column("so_number", get_open_lines(sales_df))) == ["S1", "S2"]
    assert scorable_lines(sales_df).count() == 5
