"""Test the point-in-time lookup of a product's main vendor, which must not shuffle order lines."""

from datetime import date

from fillrate.operators.point_in_time import with_main_vendor
from tests.builders import column


def test_looks_up_main_vendor_as_of_order_date_without_shuffle(build, capsys):
    deliveries = [("B", 2), ("A", 3), ("B", 4), ("C", 4), ("B", 5), (" ", 5)]
    purchases_df = build.purchases(
        *(
            {"vendor": vendor, "delivery_date": f"{day}/01/2025"}
            for vendor, day in deliveries
        )
    )
    orders = [("Balm", day) for day in (2, 3, 4, 4, 5, 6)] + [("Tonic", 7), (None, 8)]
    orders_df = build.table(
        "product STRING, sales_order_date DATE",
        *((product, date(2025, 1, day)) for product, day in orders),
    )
    result_df = with_main_vendor(orders_df, purchases_df)
    result_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    vendors = column("vendor", result_df.orderBy("sales_order_date"))
    assert vendors == [None, "B", "A", "A", "B", "B", None, None]
