"""Test that a sales backlog is checked for duplicate order numbers once, not once per batch."""

from unittest.mock import Mock

from fillrate.jobs import sales_history
from tests.builders import FEB, JAN, MAR, column


def test_backlog_is_checked_for_duplicates_once(build, workspace, monkeypatch):
    key_lookup_spy = Mock(wraps=sales_history.with_keys_of)
    monkeypatch.setattr(sales_history, "with_keys_of", key_lookup_spy)
    duplicate_rows = [
        {"so_number": "T", "batch_month": month} for month in (JAN, FEB, MAR, MAR)
    ]
    history = sales_history.SalesHistory(workspace)
    assert history.load(build.sales(*duplicate_rows, {"batch_month": MAR})) == [
        JAN,
        FEB,
        MAR,
    ]
    assert sorted(column("row_no", history.lines.read())) == [1, 5]
    assert sorted(column("row_no", history.quarantine.read())) == [2, 3, 4]
    assert key_lookup_spy.call_count == 1
