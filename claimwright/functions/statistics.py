"""Means, standard deviations and z-scores that avoid false outliers caused by floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwright.functions.numbers import as_column, ratio

OUTLIER_Z_THRESHOLD = 2.0

# A z-score exactly at the threshold picks up floating-point error that depends on row order.
_Z_SCORE_TOLERANCE = 1e-10


def mean(value: Column | str) -> Column:
    """Aggregate: return the mean, with no rounding error when all values are equal."""
    value = as_column(value).cast("double")
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def sample_stddev(value: Column | str) -> Column:
    """Aggregate: return the sample standard deviation; null for a single value, exactly 0 if all are equal."""
    stddev = F.stddev_samp(value)
    return F.when(F.min(value) < F.max(value), stddev).when(stddev.isNotNull(), 0.0)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its length is even."""
    count = F.size(values)
    return (
        F.get(values, F.shiftright(count - 1, 1))
        + F.get(values, F.shiftright(count, 1))
    ) / 2


def z_score(value: Column | str, center: Column | str, stddev: Column | str) -> Column:
    """Return the signed distance from ``center`` in standard deviations; null unless ``stddev`` is positive."""
    return ratio(as_column(value).cast("double") - as_column(center), stddev)


def is_outlier(z: Column | str, threshold: float = OUTLIER_Z_THRESHOLD) -> Column:
    """Return whether the absolute z-score strictly exceeds the threshold; false if it is null."""
    return F.coalesce(F.abs(z) > threshold + _Z_SCORE_TOLERANCE, F.lit(False))


def outlier_margin(
    stddev: Column | str, threshold: float = OUTLIER_Z_THRESHOLD
) -> Column:
    """Return the maximum distance from the center at which a value is not an outlier."""
    return as_column(stddev) * (threshold + _Z_SCORE_TOLERANCE)


def mean_absolute_log_error(predicted: Column | str, actual: Column | str) -> Column:
    """Aggregate: return the mean absolute difference of ln(1 + x), a measure of relative error."""
    return F.avg(F.abs(F.log1p(predicted) - F.log1p(actual)))
