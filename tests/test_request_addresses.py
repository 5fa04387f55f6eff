"""Test that request URLs are built without broadcasting the pending requests."""

from portolan.download import planning
from tests.helpers import collect_sorted_rows, table


def test_requests_are_not_broadcast_even_if_estimated_smaller_than_files(spark, capsys):
    schema = "file_name string, freq string, times string, partners string, side int"
    files_df = table(
        spark, schema, [(f"file {i}", "A", "2014", "4", 1) for i in range(50)]
    )
    request = "file 7", 0, ["01", "02"]
    requests_df = table(
        spark, "file_name string, request_no bigint, codes array<string>", [request]
    )
    urls_df = planning.with_request_urls(requests_df, files_df)
    assert [row[:3] for row in collect_sorted_rows(urls_df)] == [
        ("file 7", 0, "01 to 02")
    ]
    urls_df.explain()
    assert "BuildLeft" not in capsys.readouterr().out
