"""Test that outcome matching stores pending rows once and looks them up by order number."""

from pathlib import Path

from fillrate.sources.stored import BatchTable
from fillrate.sources.tables import DataFolder
from fillrate.streaming.outcomes import match_outcomes


def test_pending_rows_are_stored_once_and_matched_from_either_stream(
    spark, build, workspace, tmp_path
):
    input_folder = DataFolder(spark, str(tmp_path / "inbox"))

    def append_and_match(log_rows, sales_rows):
        build.log(*log_rows).write.mode("append").parquet(
            f"{input_folder.path}/prediction_log.parquet"
        )
        build.sales(*sales_rows).write.mode("append").parquet(
            f"{input_folder.path}/sales_invoiced.parquet"
        )
        streams = input_folder.stream("prediction_log"), input_folder.stream(
            "sales_invoiced"
        )
        matches_df = match_outcomes(*streams, workspace).select(
            "prediction_id", "row_no"
        )
        return sorted(map(tuple, matches_df.collect()))

    first_sales = [{"row_no": 10}, {"row_no": 30, "so_number": "S3"}]
    assert append_and_match([{}, {"so_number": "S2"}], first_sales) == [(1, 10)]
    assert not list(Path(workspace.root).glob("streams/*/checkpoint/state/*"))
    received_table = BatchTable(
        spark, workspace.path("streams/outcome_matching/received/changes")
    )
    assert received_table.read().count() == 4

    later_log = [{}, {"prediction_id": 3, "so_number": "S3"}]
    later_sales = [{"row_no": 5}, {"row_no": 20}, {"row_no": 40}]
    assert append_and_match(later_log, later_sales) == [(1, 5), (2, 20), (3, 30)]
    assert append_and_match([], [{"so_number": None}]) == [(1, 5), (2, 20), (3, 30)]
