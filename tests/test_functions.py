"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

from __future__ import annotations

import csv
import io
import math
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from creditloom.functions.csv_fields import fields
from creditloom.functions.json_documents import parse_json_strict
from creditloom.functions.labels import LabelRule, default_label
from creditloom.functions.loan_fields import parse_numeric_feature, parse_month_index
from creditloom.functions.numbers import finite, first_digits, parse_id, percent_number
from creditloom.functions.rewards import present_value
from creditloom.sources.tables import create_local_table
from tests.tables import INF, NAN


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    df = create_local_table(spark, [{"x": value} for value in cases], f"x {data_type}")
    assert [row[0] for row in df.select(expression).collect()] == list(cases.values())


@pytest.mark.parametrize("given", [str, col])
def test_finite_preserves_finite_values_exactly(spark, given):
    finite_cases = {
        value: value for value in (0.0, -1.5, 5e-324, 1.7976931348623157e308)
    }
    assert_expression_results(
        spark,
        finite(given("x")),
        finite_cases | dict.fromkeys([NAN, INF, -INF, None]),
        "double",
    )


def test_parses_percentages(spark):
    valid_cases = {
        "13.21%": 13.21,
        "  9.56% ": 9.56,
        "13.21": 13.21,
        "13.21%%": 13.21,
        "-.5e1%": -5.0,
    }
    invalid_inputs = [
        "",
        "%",
        "n/a",
        "nan",
        "Infinity",
        "12,5%",
        "5 %",
        "%5",
        "5f",
        "5\n",
        "1e400",
        None,
    ]
    assert_expression_results(
        spark, percent_number("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_extracts_first_digits(spark):
    cases = {
        " 36 months": 36,
        "< 1 year": 1,
        "10+ years": 10,
        "2-3 years": 2,
        "n/a": None,
        "": None,
        "٣": None,
    }
    assert_expression_results(spark, first_digits("x"), cases)


def test_parses_identifiers(spark):
    assert_expression_results(
        spark,
        parse_id("x"),
        {"007": 7, "9" * 18: 10**18 - 1}
        | dict.fromkeys(["9" * 19, "-1", "1 ", "1.0", ""]),
    )


def test_label_rules(spark):
    labels_expr = array(default_label("x"), default_label("x", LabelRule.NARROW))
    cases = {
        " Fully Paid ": [0, 0],
        "Charged Off": [1, 1],
        "Default": [1, None],
        "Does not meet the credit policy. Status:Fully Paid": [0, 0],
        "Does not meet the credit policy. Status:Current": [1, None],
        "fully paid": [None, None],
        None: [None, None],
    }
    assert_expression_results(spark, labels_expr, cases)


def test_numeric_columns_pass_through_and_log_income_is_clipped_at_zero(spark):
    rows = [
        {"term": 36, "annual_inc": income} for income in (math.e - 1, -3.0, NAN, None)
    ]
    loans_df = create_local_table(spark, rows, "term int, annual_inc double")
    parsed = loans_df.select(
        parse_numeric_feature(loans_df, "term"),
        parse_numeric_feature(loans_df, "log_annual_inc"),
    ).collect()
    assert [tuple(row) for row in parsed] == [
        (36.0, pytest.approx(1.0)),
        (36.0, 0.0),
        (36.0, None),
        (36.0, None),
    ]


def test_month_parsing_requires_exact_format(spark):
    cases = {"Jan-2017": 1, "Dec-2018": 24} | dict.fromkeys(
        ["JAN-2017", "Jan-17", "Jan-2017\n", "Foo-2017", None]
    )
    assert_expression_results(spark, parse_month_index("x") - 2017 * 12, cases)


@pytest.mark.parametrize("discount", [0.99, 1])
def test_present_value_sums_discounted_payments(spark, discount):
    cases = {
        n: pytest.approx(sum(600 / n * discount**k for k in range(1, n + 1)))
        for n in (1, 2, 60)
    }
    assert_expression_results(
        spark, present_value(lit(600.0), col("x"), discount), cases, "int"
    )


def test_csv_fields_round_trip(spark):
    rng, cases = Random(3), {}
    for _ in range(300):
        record = [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(record)
        cases[buffer.getvalue()] = record
    cases['"' + 'x"",' * 50_000 + '"' + "," * 5000] = ['x",' * 50_000] + [""] * 5000
    assert_expression_results(
        spark,
        fields(col("x")),
        cases | dict.fromkeys(['"', 'a"b', '"a"b', ' "a"', '"a""', '"a" ,b']),
    )


def test_strict_json_parsing_rejects_malformed_documents_and_wrong_types(spark):
    invalid_inputs = [None, "", "[1,", "[1]]", "[1] x", "[1][2]", "{}", "1", "null"]
    assert_expression_results(
        spark,
        parse_json_strict("x", "array<double>"),
        {" [1, -Infinity]\n": [1, -INF]} | dict.fromkeys(invalid_inputs),
    )
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1, "b": {"c": 2}',
        '{"a": 1}}',
        "{'a': 1}",
        '[{"a": 1}]',
    ]
    assert_expression_results(
        spark,
        parse_json_strict("x", "struct<a: double>")["a"],
        {'{"b": NaN, "a": 1}': 1} | dict.fromkeys(invalid_inputs),
    )
