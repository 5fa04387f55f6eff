"""Tests for boosted tree training, calibration and evaluation."""

import numpy as np
import pytest
from pytest import approx
from portolan.model import queries, training
from tests.helpers import collect_sorted_rows, table, training_rows


def add_labels(df):
    return training.filter_labelled(training.with_year_range(df))


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def test_year_splits(spark):
    df = table(
        spark, "target_no int, yr int", [(1, 2002), (1, 2003), (1, 2005), (2, 2009)]
    )
    forward_splits = [(2003, False, 2002), (2003, True, 2003)]
    forward_splits += [(2005, False, 2002), (2005, False, 2003), (2005, True, 2005)]
    assert (
        collect_sorted_rows(training.build_year_splits(df), "test_yr", "is_test", "yr")
        == forward_splits
    )
    bidirectional_splits_df = training.build_year_splits(df, later_years_too=True)
    assert collect_sorted_rows(
        bidirectional_splits_df, "test_yr", "is_test", "yr"
    ) == sorted([*forward_splits, (2003, False, 2005)])
