"""Tests of discovery labels against a year-by-year reference over every possible history."""

import re
from collections import defaultdict
from itertools import product

import pytest

from portolan.discovery.labels import DiscoveryRule, label_panel
from portolan.discovery.panels import PresencePanels
from tests.helpers import collect_sorted_rows, table


def expected_labels(history: str, rule: DiscoveryRule) -> list[tuple[int, int]]:
    """Return the expected (year, label) pairs for one history, with zero-based years."""
    quiet_ends = [
        match.end() - 1 for match in re.finditer("0" * rule.quiet_years, history)
    ]
    lasting_starts = [
        match.start() for match in re.finditer("1" * rule.lasting_years, history)
    ]
    last_yr = lasting_starts[0] if lasting_starts else len(history) - rule.lasting_years
    if not quiet_ends or quiet_ends[0] >= last_yr:
        return []
    attempt_years = [
        yr for yr in range(quiet_ends[0], last_yr + 1) if history[yr] == "1"
    ]
    has_failed_attempt = attempt_years and not (
        len(attempt_years) > 1 and attempt_years[-1] == last_yr
    )
    if has_failed_attempt and not lasting_starts and not rule.keep_failed_attempts:
        return []
    return [
        (yr, int(yr in lasting_starts[:1]))
        for yr in range(rule.quiet_years, last_yr + 1)
    ]


def compute_actual_labels(
    spark, histories: list[str], rule: DiscoveryRule
) -> dict[str, list]:
    panel_df = table(
        spark,
        "pair string, history string",
        [(history, history) for history in histories],
    )
    labels_by_history = defaultdict(list)
    for history, *label in collect_sorted_rows(
        label_panel(panel_df, range(len(histories[0])), rule).long_form()
    ):
        labels_by_history[history].append(tuple(label))
    return labels_by_history


def test_labels_for_known_histories(spark):
    expected = {
        "000111000": [(3, 1)],
        "100000000": [(3, 0), (4, 0), (5, 0), (6, 0)],
        "000110111": [(3, 0), (4, 0), (5, 0), (6, 1)],
        "101000111": [(3, 0), (4, 0), (5, 0), (6, 1)],
        "000000011": [(3, 0), (4, 0), (5, 0), (6, 0)],
    }
    unlabelled = [
        "000000100",
        "000001000",
        "000010010",
        "000001011",
        "111000000",
        "010101010",
    ]
    assert (
        compute_actual_labels(spark, [*expected, *unlabelled], DiscoveryRule())
        == expected
    )


@pytest.mark.parametrize(
    ("years", "rule"),
    [
        *((years, DiscoveryRule()) for years in (1, 3, 5, 6, 7, 9, 12)),
        (11, DiscoveryRule(keep_failed_attempts=True)),
        (9, DiscoveryRule(quiet_years=2, lasting_years=4)),
        (6, DiscoveryRule(quiet_years=1, lasting_years=1)),
    ],
)
def test_labels_match_reference_for_all_histories(spark, years, rule):
    histories = ["".join(digits) for digits in product("01", repeat=years)]
    actual = compute_actual_labels(spark, histories, rule)
    for history in histories:
        assert actual[history] == expected_labels(history, rule), history


def test_presence_panel_supports_more_than_64_years(spark):
    flows = [(1, 2, 7, yr, 101) for yr in (1950, 2012, 2013, 2019)]
    flows += [(1, 2, 7, 2000, 100), (1, 3, 7, 2000, 100)]
    flows += [(9, 2, 7, 2000, 500), (1, 2, 8, 2000, 500)]
    countries_df = table(spark, "code bigint", [(1,), (2,)])
    products_df = table(spark, "code bigint", [(7,)])
    presence = PresencePanels.of(
        table(spark, "trade_flows", flows), countries_df, products_df
    )
    panel_df = presence.as_flags(presence.exports())
    expected_flags = [int(yr in (1950, 2012, 2013, 2019)) for yr in range(1950, 2020)]
    assert collect_sorted_rows(panel_df) == [
        (1, 7, 1950, expected_flags),
        (2, 7, 1950, [0] * 70),
    ]
