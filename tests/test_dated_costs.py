"""Test that the as-of join to purchases and stock uses one window and only data before the order date."""

import re

from fillrate.operators.point_in_time import build_point_in_time_dataset
from tests.builders import index_by


def test_purchases_and_stock_share_one_window(build, capsys):
    sales = [{"sales_order_date": f"2025-01-0{day}"} for day in (3, 4, 8, 9)]
    stock = [{}, {"date_added": "2025-01-08", "qty_on_hand": "20"}]
    dataset = build_point_in_time_dataset(build.sources(inventory=stock, sales=sales))
    dataset.explain()
    assert len(re.findall(r"Window \[last\(", capsys.readouterr().out)) == 1
    features_by_order = {
        so_number: (line.po_record_count, line.available_stock, line.stock_age_days)
        for so_number, line in index_by("so_number", dataset).items()
    }
    assert features_by_order == {
        "S1": (0, None, None),
        "S2": (0, 12, 1),
        "S3": (0, 12, 5),
        "S4": (1, 20, 1),
    }
