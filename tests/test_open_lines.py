"""Test that the few open or invalid sales rows are found without shuffling the full table."""

from fillrate.operators.lines import get_open_lines
from fillrate.operators.violations import find_violating_rows
from fillrate.sources.schemas import SALES
from tests.builders import TableBuilder, column


def test_validation_broadcasts_duplicate_keys(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    invalid_df = find_violating_rows(
        TableBuilder(session).sales({}, {}, {"so_number": "S1"}), SALES
    )
    invalid_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert column("row_no", invalid_df) == [3]


def test_line_is_open_only_if_first_occurrence_is_open(build):
    uninvoiced = {"quantity_invoiced": " "}
    sales_df = build.sales(
        uninvoiced,
        {},
        {"unit_price": "-1"},
        uninvoiced,
        {"so_number": "S1"},
        *(
            uninvoiced | {"so_number": so_number}
            for so_number in ("S1", "S2", "S3", None)
        ),
    )
    assert sorted(column("row_no", get_open_lines(sales_df))) == [1, 4]
