"""Tests for forecast publishing and the dashboard queries."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from portolan.forecast import dashboard, release
from tests.helpers import collect_sorted_rows, table, training_rows

OLD_ROWS = [
    (1, "004", 7, 0.5, "Ré ", ' a "b"', None, ""),
    (1, "004", 7, 0.5, "Ré ", ' a "b"', None, ""),
    (2, "010", 8, 0.25, "B", "c", "d", "e"),
]


@pytest.fixture
def published(spark, store) -> release.ForecastFile:
    assert store.forecast.read().isEmpty()
    store.forecast.publish(table(spark, "published_forecasts", OLD_ROWS), [1, 2])
    return store.forecast


def test_publish_overwrites_only_given_target_even_with_empty_input(spark, published):
    new_row = (2, "020", 9, 0.125, None, None, None, None)
    for _ in range(2):
        published.publish(table(spark, "published_forecasts", [new_row]), [2])
        assert collect_sorted_rows(published.read()) == [*OLD_ROWS[:2], new_row]
    published.publish(table(spark, "published_forecasts", []), [2])
    assert collect_sorted_rows(published.read()) == OLD_ROWS[:2]
    assert collect_sorted_rows(published.read(release=0)) == OLD_ROWS


def test_failed_publish_leaves_forecast_unchanged(published):
    failing_df = published.read().withColumn(
        "cmd", F.expr("bigint(raise_error(origin))")
    )
    with pytest.raises(PySparkException):
        published.publish(failing_df, [2])
    assert collect_sorted_rows(published.read()) == OLD_ROWS


def test_map_codes_and_publication_thresholds(spark, rough):
    rows = [(1, 4, 1, 0.001), (1, 842, 1, 0.0)]
    rows += [(2, 1234, 1, 0.005), (2, 757, 1, 0.006), (2, 4, 1, None)]
    scores_df = table(
        spark, "target_no int, origin bigint, cmd bigint, proba_pred double", rows
    )
    prepared_df = release.prepare_for_publication(
        scores_df, rough.countries, rough.products
    )
    assert collect_sorted_rows(
        prepared_df, "target_no", "origin", "published", "cmd_name"
    ) == [
        (1, "004", True, None),
        (1, "840", False, None),
        (2, "004", False, None),
        (2, "1234", False, None),
        (2, "756", True, None),
    ]


def test_country_note_depends_on_forecast_count(spark):
    counts = {"None": 0, "One": 1, "Few %s": 19, "Many": 20}
    rows = [(1, name) for name, count in counts.items() for _ in range(count)] + [
        (2, "None")
    ]
    notes_df = dashboard.build_country_notes(
        table(spark, "target_no int, ctry_name string", rows)
    )
    hint = " Try predicting comparative advantage."
    assert collect_sorted_rows(
        notes_df.filter("target_no = 1"), "forecasts", "note"
    ) == [
        (0, "None already exports all the products in the database." + hint),
        (1, "There is only 1 product One has not exported." + hint),
        (19, "There are only 19 products Few %s has not exported." + hint),
        (20, "There are 20 products Many has not exported."),
    ]


def test_filter_forecasts_by_name_or_code(spark):
    forecasts_df = table(spark, "published_forecasts", OLD_ROWS)
    assert (
        collect_sorted_rows(
            dashboard.filter_forecasts(forecasts_df, 1, ctry_name="Ré ")
        )
        == OLD_ROWS[:2]
    )
    assert collect_sorted_rows(
        dashboard.filter_forecasts(forecasts_df, 2, origin="010"), "ctry_name"
    ) == [("B",)]
    assert (
        collect_sorted_rows(dashboard.filter_forecasts(forecasts_df, 1, cmd_name="c"))
        == []
    )


def test_outcomes_does_not_broadcast_training_rows_or_forecasts(spark, capsys):
    forecast_rows = [
        (1, "840", 7, 0.5),
        (1, "840", 7, 0.75),
        (2, "840", 8, 0.25),
        (2, "004", 8, 1.0),
    ]
    outcomes_df = release.outcomes(
        table(spark, "published_forecasts", forecast_rows), training_rows(spark)
    )
    assert collect_sorted_rows(outcomes_df, "target_no", "cmd", "score") == [
        (1, 7, 0.75),
        (2, 8, 0.25),
    ]
    outcomes_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert not [
        line for line in plan_lines if "BroadcastHashJoin" in line and "cmd" in line
    ]
