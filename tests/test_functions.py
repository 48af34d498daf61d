"""Tests for column expressions, using edge cases and pure-Python reference results."""

import datetime
import itertools
import math

import pytest
from pyspark.sql import functions as F

from wardstat.functions import coding, dates, distributions, formatting, text
from wardstat.functions.sql import literal, quoted


@pytest.fixture
def evaluate(table):
    def evaluate_expression(expression, values, data_type="string"):
        df = table([(value,) for value in values], f"x {data_type}")
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def python_date(value):
    if len(value) != 8 or not (value.isascii() and value.isdigit()):
        return None
    try:
        return datetime.date(int(value[:4]), int(value[4:6]), int(value[6:]))
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_registry_date_accepts_only_valid_dates(spark, evaluate, ansi):
    years = ("0000", "0001", "1582", "1900", "2000", "2020", "2021", "9999")
    values = [
        f"{y}{m:02}{d:02}" for y, m, d in itertools.product(years, range(14), range(33))
    ]
    # Synthetic malformed dates: replace each position of a valid date with an invalid character.
    values += [
        "20101111"[:i] + c + "20101111"[i + 1 :]
        for i in range(8)
        for c in " +-.eT\t\n٣"
    ]
    values += [
        "",
        "-1",
        "2021-03-04",
        "2021034",
        "202103041",
        "20210304\n",
        " 20210304",
        "101101.1",
    ]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert evaluate(dates.parse_registry_date("x"), values) == list(
            map(python_date, values)
        )
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_distinguishes_blank_from_malformed_dates(evaluate):
    values = [None, "", "-1", " -1", "20210230"]
    assert evaluate(dates.is_blank_date("x"), values) == [
        True,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("born", "on", "age"),
    [
        ("2000-02-29", "2020-02-28", 19),
        ("2000-02-29", "2020-02-29", 20),
        ("2000-02-29", "2021-02-28", 21),
        ("2000-03-31", "2018-03-30", 17),
        ("2000-03-31", "2000-03-31", 0),
        ("2000-03-31", "2000-03-30", None),
    ],
)
def test_age_counts_completed_years(evaluate, born, on, age):
    assert evaluate(dates.age_in_years(f"DATE '{born}'", "date(x)"), [on]) == [age]


def test_date_arithmetic(evaluate):
    start_dates = [datetime.date(2020, 2, 27)]
    assert evaluate(dates.shift_days("x", 3), start_dates, "date") == [
        datetime.date(2020, 3, 1)
    ]
    assert evaluate(
        dates.days_between("x", "DATE '2020-02-20'"), start_dates, "date"
    ) == [-7]


def test_trim_removes_only_unicode_whitespace(evaluate):
    padded = [
        pattern.format(c) for c in text.WHITE_SPACE for pattern in ("{}a b", "a b{}")
    ]
    assert set(evaluate(text.trim_whitespace("x"), padded)) == {"a b"}
    unchanged = ["", "Écija", "à", "~", "​x", "\x1fx", None]
    assert evaluate(text.trim_whitespace("x"), unchanged) == unchanged


def test_measurements_accept_only_non_negative_decimals(table):
    valid_cases = {
        "1,5": 1.5,
        " 2.5\t": 2.5,
        "5.": 5,
        ",5": 0.5,
        "+1E2": 100,
        "1,2e-1": 0.12,
        "-0": 0,
    }
    invalid_inputs = [
        "<5",
        "-2",
        "1.234,5",
        "1d",
        "NaN",
        "Infinity",
        ".",
        "",
        "４２",
        "1e999",
        "0x1p3",
        "1 2",
        None,
    ]
    parsed_df = (
        table([(value,) for value in (*valid_cases, *invalid_inputs)], "x string")
        .withColumn("number", text.parse_decimal("x"))
        .select("x", text.valid_measurement_or_null("number"))
    )
    assert dict(parsed_df.collect()) == valid_cases | dict.fromkeys(invalid_inputs)


def test_digit_check_and_label_helpers(evaluate):
    values = ["12", "４２", "½", "1,5", "-1", "12\n", "", None]
    assert evaluate(text.is_all_digits("x"), values) == [True] * 3 + [False] * 5
    assert evaluate(text.second_word("x"), ["Ola 3 invierno", "Ola", "Ola  3"]) == [
        "3",
        None,
        "",
    ]
    assert evaluate(text.rewrite_label("x", r"wave_(\d)", "Wave $1"), [" wave_3"]) == [
        "Wave 3"
    ]


def test_recode_nulls_or_keeps_unmapped_codes(evaluate):
    codes = ["a", "b", None]
    labels = {"a": "it's \\ ${home}"}
    assert evaluate(coding.recode("x", labels), codes) == [labels["a"], None, None]
    assert evaluate(coding.recode("x", labels, keep_unmapped=True), codes) == [
        labels["a"],
        "b",
        None,
    ]


def test_one_hot_encoding_and_decoding(table):
    encoded_df = table([("A",), ("B",), ("C",), (None,)], "x string").withColumns(
        coding.one_hot("x", ["A", "B", None])
    )
    label = coding.from_one_hot({"x_a": "first", "x_b": "second"})
    assert list(
        map(tuple, encoded_df.select("x_a", "x_b", "x_none", label).collect())
    ) == [
        (1, 0, 0, "first"),
        (0, 1, 0, "second"),
        (0, 0, 0, "first"),
        (0, 0, 1, "first"),
    ]


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = ["a'b\\c\n${x}%_", 0.1, -3, True, datetime.date(1, 1, 1), [1.5, math.inf]]
    result_df = spark.range(1).selectExpr(
        *(f"{literal(value)} AS {quoted('a`.b')}" for value in values)
    )
    assert list(result_df.first()) == values
    assert set(result_df.columns) == {"a`.b"}


def test_report_formats(evaluate):
    assert evaluate(formatting.format_thousands("x"), [12, 1234567], "int") == [
        "12",
        "1.234.567",
    ]
    assert evaluate(formatting.format_fixed_point("x", 2), [0.125, None], "double") == [
        "0.13",
        None,
    ]
    assert evaluate(
        formatting.format_count_with_percent("7", "x"), [57.46, None], "double"
    ) == ["7 (57.5)", "7"]
    quartiles = formatting.format_median_with_quartiles("x", "x - 14", "x + 12", 0)
    assert evaluate(quartiles, [68.0, None], "double") == ["68 [54,80]", None]
    p_values = [0.0009, 0.0568, None]
    assert evaluate(formatting.format_p_value("x"), p_values, "double") == [
        "<0.001",
        "0.057",
        None,
    ]
    assert evaluate(F.isnull(coding.percent("1", "x")), [0], "int") == [True]


def test_normal_tails(evaluate):
    z_scores = [-8.0, -1.0, 0.0, 0.3, 1.959964, 7.0]
    cdf = [math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores]
    assert evaluate(distributions.normal_cdf("x"), z_scores, "double") == pytest.approx(
        cdf, 1e-12, 0
    )
    p_values = evaluate(
        distributions.normal_p_value("x"), [1.959964, -50.0, None], "double"
    )
    assert p_values == [pytest.approx(0.05), 1e-16, None]


def test_chi_squared_tails(evaluate):
    statistics = [0.0, 0.5, 7.0, 60.0]
    closed_forms = {
        "1": lambda x: math.erfc(math.sqrt(x / 2)),
        "4": lambda x: math.exp(-x / 2) * (1 + x / 2),
    }
    for dof, tail_probability in closed_forms.items():
        actual = evaluate(
            distributions.chi_squared_p_value("x", dof), statistics, "double"
        )
        assert actual == pytest.approx(
            list(map(tail_probability, statistics)), 1e-12, 0
        )
    assert evaluate(
        distributions.chi_squared_p_value("x", "3"), [1e300, None], "double"
    ) == [1e-16, None]
    assert evaluate(distributions.chi_squared_p_value("x", "0"), [1.0], "double") == [
        None
    ]


def test_kolmogorov_tail(evaluate):
    statistics = [0.2, 0.6, 0.999, 1.0, 1.358, 4.0]
    expected = [
        2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 200))
        for x in statistics
    ]
    assert evaluate(
        distributions.kolmogorov_p_value("x"), statistics, "double"
    ) == pytest.approx(expected, 1e-12, 0)
    assert evaluate(
        distributions.kolmogorov_p_value("x"), [0.0, 9.0, None], "double"
    ) == [1, 1e-16, None]
