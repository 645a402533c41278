"""Numeric parsing of source strings, and monetary arithmetic that is exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats for source strings. Spark's casts are more permissive: they also accept tabs,
# line breaks and non-ASCII digits.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Rejects nonzero numbers with an exponent of a billion or more.
_NO_HUGE_EXPONENT_PATTERN = r"^(?![^1-9eE]*+[1-9][^eE]*+[eE]\+?0*+[0-9]{10})"

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
_INTEGRAL_TYPE = "decimal(38,0)"


def _parse_number(
    expr: str, fast_path_condition: str, rounding_type: str, result_type: str
) -> Column:
    """Parse a numeric string, casting simple values directly and running the slower regex only on the rest.

    Extreme exponents bypass the decimal cast, which hangs on '1e-999999999', rejects '0e99' and
    fails the whole job on '1e2147483647'.
    """
    digit_at_both_ends = f"{expr} >= '0' AND {expr} < ':' AND contains('0123456789', substring({expr}, -1))"
    return F.expr(f"""coalesce(
            IF({digit_at_both_ends} AND {fast_path_condition}, try_cast({expr} AS {result_type}), NULL),
            CASE
                WHEN {expr} NOT RLIKE r'{_NO_HUGE_EXPONENT_PATTERN}{DECIMAL_PATTERN}' THEN NULL
                WHEN abs(try_cast({expr} AS double)) < 0.001 THEN cast(0 AS {result_type})
                ELSE try_cast(try_cast({expr} AS {rounding_type}) AS {result_type})
            END
        )""")


def read_count(column: str) -> Column:
    """Parse a string column as an int, rounded half away from zero; null if malformed or out of range."""
    quoted = f"`{column}`"
    return _parse_number(quoted, f"NOT contains({quoted}, '.')", "decimal(10,0)", "int")


def read_amount(column: str) -> Column:
    """Parse a string column as a decimal, rounded half away from zero to cents; null if malformed or out of range."""
    quoted = f"`{column}`"
    # A decimal point in the last seven characters rules out an extreme exponent.
    fast_path_condition = f"contains(substring({quoted}, -7), '.') AND length({quoted}) = octet_length({quoted})"
    return _parse_number(quoted, fast_path_condition, AMOUNT_TYPE, AMOUNT_TYPE)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value between ``-limit`` and ``limit``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double; null unless the divisor is positive."""
    divisor = as_column(divisor)
    return F.when(
        divisor > 0, as_column(numerator).cast("double") / divisor.cast("double")
    )


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous``; null unless ``previous`` is positive."""
    return ratio(as_column(current) - as_column(previous), previous)


def money_ratio(amount: Column | str, divisor: Column | str) -> Column:
    """Return the ``ratio`` of an amount to a count or another amount, scaling both to integer cents first.

    Both operands are then exact as doubles, so equal fractions produce identical doubles. Otherwise,
    providers with the same flat fee would differ in the last bit and be ranked as outliers.
    """
    return ratio(as_column(amount) * 100, as_column(divisor) * 100)


def mean_amount(column: str) -> Column:
    """Aggregate: return the unrounded mean of a monetary column."""
    return money_ratio(F.sum(column), F.count(column))


def total_amount(volume: str, price: Column | str) -> Column:
    """Aggregate: return the exact sum of volume times price."""
    return F.sum(F.col(volume) * as_column(price))


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator``, rounded once, half away from zero, to cents.

    Decimal division would round to six places first, causing double-rounding errors near half a cent.
    This uses integer cents and divides before multiplying so that large totals do not overflow. The
    denominator must be a positive integer.
    """
    cents = (amount * 100).cast(_INTEGRAL_TYPE)
    numerator = numerator.cast(_INTEGRAL_TYPE)
    scaled_quotient = F.call_function("div", cents, denominator) * numerator
    scaled_remainder = (cents % denominator) * numerator
    rounding_offset = F.when(scaled_remainder < 0, -denominator).otherwise(denominator)
    rounded_remainder = F.call_function(
        "div", scaled_remainder * 2 + rounding_offset, denominator * 2
    )
    return ((scaled_quotient + rounded_remainder) * F.expr("0.01")).cast(TOTAL_TYPE)
