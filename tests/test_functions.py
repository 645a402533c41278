"""Test column expressions against plain Python references. All strings and identifiers are synthetic."""

import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from claimwright.functions.clock import (
    timestamp_literal,
    utc_date,
    format_utc_timestamp,
)
from claimwright.functions.identifiers import npi_invalid_reason, surrogate_key
from claimwright.functions.numbers import (
    mean_amount,
    prorate,
    ratio,
    read_amount,
    read_count,
)
from claimwright.functions.statistics import (
    is_outlier,
    mean,
    median_of_sorted,
    sample_stddev,
)
from claimwright.functions.text import normalize_column_names
from claimwright.operators.frames import create_small_dataframe
from tests.builders import VALID_NPI, to_sorted_tuples


def _evaluate(spark, values, column, data_type="string") -> list:
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def _parse_decimal_in_python(
    text: str, step: str, min_value: Decimal, max_value: Decimal
) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text.strip())
    if number.copy_abs() > 10**20:
        return None
    rounded = number.quantize(Decimal(step), ROUND_HALF_UP)
    return rounded if min_value <= rounded <= max_value else None


def test_read_count_rounds_half_away_from_zero_and_nulls_invalid_input(spark):
    cases = {
        "12.5": 13,
        "-12.5": -13,
        "0.49": 0,
        " 7 ": 7,
        "1e2": 100,
        "2147483647.4": 2147483647,
        "1e-999999999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "$5",
        "1,204",
        "\t5",
        "5\n",
        "٣",
        "2147483647.5",
        "1e2147483647",
        "1d",
    ]
    assert _evaluate(spark, [*cases, *invalid], read_count("x")) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


def test_read_amount_rounds_half_away_from_zero_and_nulls_invalid_input(spark):
    cases = {
        "10.005": "10.01",
        "-10.005": "-10.01",
        "-0.004": "0",
        "6.237e+01": "62.37",
        ".5": "0.5",
        "0e99": "0",
    }
    invalid = [
        "1e16",
        "9999999999999999.995",
        "1e2147483647",
        "Infinity",
        "1٣5",
        "1 5",
        "1..5",
    ]
    expected = [*map(Decimal, cases.values()), *[None] * len(invalid)]
    assert _evaluate(spark, [*cases, *invalid], read_amount("x")) == expected


@pytest.mark.parametrize(
    ("reader", "step", "lowest", "highest"),
    [
        (read_count, "1", -(2**31), 2**31 - 1),
        (read_amount, "0.01", "-9999999999999999.99", "9999999999999999.99"),
    ],
)
def test_numeric_parsing_matches_python_on_random_strings(
    spark, reader, step, lowest, highest
):
    rng = random.Random(1)
    alphabet = "0123456789" * 3 + "0055...+-eE \t,f٣"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(4000)]
    expected = [
        _parse_decimal_in_python(text, step, Decimal(lowest), Decimal(highest))
        for text in texts
    ]
    assert dict(zip(texts, _evaluate(spark, texts, reader("x")))) == dict(
        zip(texts, expected)
    )


def test_prorate_rounds_once(spark):
    rng = random.Random(2)
    cases = [
        (Decimal("0.01"), 1, 2),
        (Decimal("0.01"), -1, 2),
        (Decimal("0.01"), 49_999_999, 100_000_000),
    ]
    for _ in range(500):
        amount = Decimal(rng.randrange(10 ** rng.randint(1, 18))).scaleb(-2)
        cases.append(
            (
                amount,
                rng.randint(-(10**12), 10**12),
                rng.randint(1, 10 ** rng.randint(1, 12)),
            )
        )
    df = create_small_dataframe(
        spark, cases, "amount decimal(38,2), part bigint, whole bigint"
    )
    with localcontext(prec=80):
        expected = [
            (amount * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount, part, whole in cases
        ]
    assert [
        row[0] for row in df.select(prorate(df.amount, df.part, df.whole)).collect()
    ] == expected


def test_ratio_is_null_unless_denominator_is_positive(spark):
    assert _evaluate(spark, [4, 0, -4, None], ratio(F.lit(1), "x"), "int") == [
        0.25,
        None,
        None,
        None,
    ]


def test_mean_of_identical_amounts_is_independent_of_row_count(spark):
    df = spark.range(1, 60).selectExpr(
        "id", "explode(array_repeat(33.33BD, int(id))) AS fee"
    )
    assert to_sorted_tuples(
        df.groupBy("id").agg(mean_amount("fee").alias("mean")).select("mean").distinct()
    ) == [(33.33,)]


def test_sample_stddev_is_zero_for_identical_values_and_null_for_single_value(spark):
    df = create_small_dataframe(
        spark, [("many", 0.1)] * 7 + [("one", 0.1)], "name string, x double"
    )
    assert to_sorted_tuples(df.groupBy("name").agg(mean("x"), sample_stddev("x"))) == [
        ("many", 0.1, 0.0),
        ("one", 0.1, None),
    ]


def test_is_outlier_uses_exclusive_two_tailed_threshold(spark):
    scores = [2.0, 2.0000000000000004, 2.001, -2.001, None]
    assert _evaluate(spark, scores, is_outlier("x"), "double") == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_median_of_sorted(spark):
    arrays = [[3.0], [1.0, 2.0], [1.0, 2.0, 9.0]]
    assert _evaluate(spark, arrays, median_of_sorted(F.col("x")), "array<double>") == [
        3,
        1.5,
        2,
    ]


def test_normalize_column_names_lowercases_unicode_and_deduplicates(spark):
    name_lists = [["Year", "YEAR", None, " ÅR_1"], None]
    assert _evaluate(
        spark, name_lists, normalize_column_names("x"), "array<string>"
    ) == [["year", " år_1"], []]


def test_npi_invalid_reason(spark):
    malformed = [
        "",
        "123",
        VALID_NPI + "\n",
        VALID_NPI + "0",
        "123456789x",
        "١٢٣٤٥٦٧٨٩٣",
    ]
    reasons = _evaluate(
        spark, [VALID_NPI, "1234567894", *malformed], npi_invalid_reason(F.col("x"))
    )
    assert reasons == [None, "check_digit", *["format"] * len(malformed)]


def test_surrogate_key_avoids_concatenation_collisions(spark):
    natural_keys = [
        ("1-2", "3"),
        ("1", "2-3"),
        ("", None),
        (None, ""),
        (None, None),
        ("-", "-"),
        ("a", "b"),
        ("A", "b"),
    ]
    df = create_small_dataframe(spark, natural_keys, "a string, b string")
    keys = [key for (key,) in df.select(surrogate_key("a", "b")).collect()]
    assert len(set(keys)) == len(natural_keys)
    assert {len(key) for key in keys} == {64}


def test_dates_and_timestamps_use_utc_in_non_utc_session(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 5, 999_999)
    df = spark.range(1).select(
        timestamp_literal(timestamp).alias("naive"),
        timestamp_literal(timestamp.replace(tzinfo=UTC)).alias("zoned"),
    )
    assert to_sorted_tuples(
        df.select(utc_date("naive"), format_utc_timestamp("zoned"))
    ) == [(date(2024, 3, 10), "20240310_023005")]
