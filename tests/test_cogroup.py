"""Test the shuffle size and data integrity of the blocked cogroup."""

from portolan.operators.cogroup import cogroup_blocks
from tests.helpers import measure_job_io


def test_code_arrays_are_shuffled_losslessly_in_under_two_bytes_per_code(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    codes_expr = (
        "transform(sequence(1, 100), place -> 11 * pmod(xxhash64(id, place), 80))"
    )
    input_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id",
        "nullif(int(id % 4), 3) AS period",
        f"if(id > 9, {codes_expr}, NULL) AS codes",
    )
    side_df = spark.range(2).selectExpr("int(id) AS period")
    results = []
    key = ("period", [0, 1, 2])
    schema = input_df.schema.toNullable().toDDL()
    cogrouped_df = cogroup_blocks(
        input_df, side_df, key, "id", len, lambda _, batch: [batch], schema
    )
    assert (
        measure_job_io(spark, lambda: results.append(cogrouped_df.toArrow()))[
            "shuffled_bytes"
        ]
        < 2 * 100 * 4500
    )
    assert (
        results[0].sort_by("id").to_pylist()
        == input_df.filter("period < 2").toArrow().to_pylist()
    )
