"""Test scalar SQL expressions against hand-computed values and Python's dates and arithmetic."""

from __future__ import annotations

from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starhouse.functions import dates, numbers, text
from starhouse.functions.sql import literal, quoted
from starhouse.runtime import create_literal_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, schema, rows):
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_literal_df(spark, tuples, schema)
        .selectExpr(expression)
        .collect()
    ]


def assert_expression_results(spark, expression, schema, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, cases))) == cases
    )


def real_day(number):
    try:
        return (
            datetime.strptime(str(number), "%Y%m%d").date()
            if len(str(number)) == 8
            else None
        )
    except ValueError:
        return None


def test_date_from_int_accepts_only_valid_calendar_dates(spark):
    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999)
    int_dates = [
        year * 10000 + month_day for year in years for month_day in range(1400)
    ]
    int_dates += [0, -20200101, -2020011, 5489, 202001011, 2**31 - 1, -(2**31)]
    assert evaluate_expression(
        spark, dates.date_from_int("n"), "n int", int_dates
    ) == list(map(real_day, int_dates))


def test_date_from_text_parses_strictly(spark):
    invalid_inputs = [
        "2021-2-03",
        "2021-02-30",
        "2021-02-03 ",
        "2021-02-03\n",
        "2021",
        "0000-01-01",
    ]
    invalid_inputs += ["", None]
    cases = {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid_inputs)}
    assert_expression_results(spark, dates.date_from_text("s"), "s string", cases)


def test_timestamp_from_text_accepts_optional_valid_time(spark):
    invalid_inputs = [
        "2021-02-03T04:05:06",
        "2021-02-03 24:00:00",
        "2021-02-03 04:05:60",
    ]
    invalid_inputs += ["2021-02-03 04:05"]
    valid_cases = {
        value: datetime.fromisoformat(value)
        for value in ("2021-02-03", "2021-02-03 04:05:06")
    }
    assert_expression_results(
        spark,
        dates.timestamp_from_text("s"),
        "s string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_month_and_year_diff_count_calendar_boundaries(spark):
    across_years = (date(2020, 12, 31), date(2021, 1, 1))
    within_year = (date(2021, 1, 1), date(2021, 12, 31))
    schema = "a date, b date"
    assert_expression_results(
        spark, dates.month_diff("a", "b"), schema, {across_years: 1, within_year: 11}
    )
    assert_expression_results(
        spark, dates.year_diff("a", "b"), schema, {across_years: 1, within_year: 0}
    )


def test_int_divide_truncates_toward_zero_and_never_raises(spark):
    cases = {
        (7, 2): 3,
        (-7, 2): -3,
        (7, 0): None,
        (None, 2): None,
        (-(2**31), -1): 2**31,
    }
    assert_expression_results(
        spark, numbers.int_divide("a", "b"), "a int, b int", cases
    )
    assert_expression_results(
        spark,
        numbers.int_divide_or_zero("a", "b"),
        "a int, b int",
        {(7, 0): 0, (None, 0): 0, (7, 2): 3},
    )


@pytest.mark.parametrize(
    "values, mean", [([1, 2], 1), ([-1, -2, None], -1), ([None], None)]
)
def test_int_mean_truncates_to_integer(spark, values, mean):
    assert evaluate_expression(spark, numbers.int_mean("n"), "n int", values) == [mean]


def test_stable_round_ignores_floating_point_error(spark):
    cases = {0.25: 0.3, -0.25: -0.3, 1.1499999999999997: 1.2, 1.1499: 1.1}
    assert_expression_results(spark, numbers.stable_round("x", 1), "x double", cases)


def test_format_percent(spark):
    cases = {
        (1, 2): "50%",
        (1, 1): "100%",
        (3, 40): "7.5%",
        (1, 2500): "0.04%",
        (201, 20000): "1.01%",
        (-201, 20000): "-1.01%",
        (-1, 10**9): "0%",
        (1, 0): "%",
        (None, 5): "%",
    }
    assert_expression_results(
        spark, numbers.format_percent("a", "b"), "a long, b long", cases
    )


@few_examples
@given(
    st.lists(st.tuples(st.integers(0, 2**62), st.integers(1, 2**62 - 1)), min_size=20)
)
def test_format_percent_is_exact_at_any_magnitude(spark, pairs):
    ratios = [(part, part + remainder) for part, remainder in pairs]
    labels = evaluate_expression(
        spark, numbers.format_percent("a", "b"), "a long, b long", ratios
    )
    for (part, total), label in zip(ratios, labels):
        assert Fraction(label[:-1]) * 100 == int(
            Fraction(10000 * part, total) + Fraction(1, 2)
        )


@few_examples
@given(st.lists(st.text(st.sampled_from("a'\"\\%_`$ {}\né😀")), min_size=10))
def test_string_literals_round_trip(spark, values):
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_identifiers_round_trip(spark):
    assert spark.range(1).toDF("a `b`.c").selectExpr(quoted("a `b`.c")).columns == [
        "a `b`.c"
    ]


def test_decode_ignores_only_case_and_surrounding_spaces(spark):
    cases = {
        " s ": "Single",
        "S": "Single",
        "S\t": "n/a",
        "ſ": "n/a",
        "Single": "n/a",
        None: "n/a",
    }
    assert_expression_results(
        spark, text.decode("s", {"S": "Single"}), "s string", cases
    )


def test_strip_prefix_removes_only_one_leading_occurrence(spark):
    cases = {"NASK1": "K1", "nasK1": "K1", "NASNAS1": "NAS1"}
    cases |= {" NAS1": " NAS1", "NA": "NA", None: None}
    assert_expression_results(spark, text.strip_prefix("s", "NAS"), "s string", cases)


def test_coalesce_available_prefers_primary_source(spark):
    cases = {
        ("Male", "Female"): "Male",
        ("n/a", "Female"): "Female",
        ("n/a", None): "n/a",
    }
    assert_expression_results(
        spark, text.coalesce_available("a", "b"), "a string, b string", cases
    )
