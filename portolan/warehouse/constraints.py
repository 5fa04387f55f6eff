"""Primary and foreign key checks, since Parquet does not enforce constraints."""

from functools import reduce

from pyspark.sql import DataFrame

from portolan.operators.keys import find_duplicate_keys, find_orphan_keys
from portolan.warehouse.mirror import FLOW_KEY


def check_keys(
    flows: DataFrame, training: DataFrame, countries: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per constraint, with counts of the rows and distinct keys that violate it."""
    countries = countries.select("code")
    products = products.select("code")
    case_key = ["origin", "cmd", "yr"]
    first_target = training.filter("target_no = 1").select(case_key)
    violations = {
        "flows_key": find_duplicate_keys(flows, FLOW_KEY),
        "flows_origin": find_orphan_keys(flows, ["origin"], countries),
        "flows_destination": find_orphan_keys(flows, ["destination"], countries),
        "flows_cmd": find_orphan_keys(flows, ["cmd"], products),
        "training_key": find_duplicate_keys(training, [*case_key, "target_no"]),
        "training_origin": find_orphan_keys(training, ["origin"], countries),
        "training_cmd": find_orphan_keys(training, ["cmd"], products),
        "training_second_target": find_orphan_keys(
            training.filter("target_no = 2"), case_key, first_target
        ),
    }
    summaries = (
        bad_keys.selectExpr(
            f"'{check_name}' AS check_name",
            "coalesce(sum(rows), 0) AS bad_rows",
            "count(*) AS bad_keys",
            "count(*) = 0 AS passed",
        )
        for check_name, bad_keys in violations.items()
    )
    return reduce(DataFrame.unionByName, summaries)
