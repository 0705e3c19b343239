"""Tests for Welch's t-test, using values that can be verified by hand."""

import math

import pytest

from tracksieve.functions.statistics import student_t_p_value
from tracksieve.session import create_small_dataframe

# The two-sided p-value has a closed form for these degrees of freedom.
CLOSED_FORM_P_VALUES = {
    1.0: lambda t: 1 - 2 * math.atan(t) / math.pi,
    2.0: lambda t: 1 - t / math.sqrt(2 + t * t),
    1e12: lambda t: math.erfc(t / math.sqrt(2)),
}


@pytest.fixture
def gappy_handoff(spark):
    """Return custom features with missing values, plus a non-feature column prefixed ``FEAT_``."""
    rows = [(1, 1.0), (1, 3.0), (1, None), (0, 5.0), (0, 7.0), (0, math.nan)]
    return create_small_dataframe(
        spark, rows, "liked int, `feat_it's.new` double"
    ).selectExpr("*", "double(NULL) AS feat_unknown", "1d AS FEAT_other")


def test_p_values_match_closed_form(spark):
    cases = [
        (t, dof)
        for t in (0.0, 0.01, -1.0, 1.96, 4.5, -44.0)
        for dof in CLOSED_FORM_P_VALUES
    ]
    cases_df = create_small_dataframe(spark, cases, "t double, df double")
    for t, dof, p in cases_df.withColumn("p", student_t_p_value("t", "df")).collect():
        assert p == pytest.approx(CLOSED_FORM_P_VALUES[dof](abs(t)), abs=4e-7)


def test_p_value_is_null_for_null_or_non_finite_inputs(spark):
    cases = [(None, 5.0), (1.0, None), (math.nan, 5.0), (math.inf, 5.0)]
    cases_df = create_small_dataframe(spark, cases, "t double, df double")
    assert {p for [p] in cases_df.select(student_t_p_value("t", "df")).collect()} == {
        None
    }
