"""Test that download planning sends the driver no data that grows with the product code count."""

from portolan.download import planning
from tests.helpers import collect_sorted_rows, table


def test_call_log_codes_are_not_broadcast(spark, capsys):
    files_df = table(spark, "file_name string", [("a",), ("b",)])
    codes_df = table(
        spark, "id string, code_level int", [("01", 2), ("02", 2), ("03", 2)]
    )
    # The URL is synthetic test data.
    call = {"file_name": "a", "api_string": "?cc=01%2C03", "row_count": 1}
    pending_df = planning.find_pending_requests(
        files_df, codes_df, 2, table(spark, "api_calls", [call, call])
    )
    assert collect_sorted_rows(pending_df) == [
        ("a", 0, ["02"]),
        ("b", 0, ["01", "02", "03"]),
    ]
    pending_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
