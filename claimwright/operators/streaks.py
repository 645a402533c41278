"""Gaps-and-islands detection for streaks of consecutive calendar years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_streak_number(
    df: DataFrame, key_col: str, year_col: str, same: Sequence[str] = ()
) -> DataFrame:
    """Add ``streak``, which starts at 1 and increments after a missing year or a change in any ``same`` column.

    ``df`` must have one row per key and year, so each window partition is bounded by the number of years.
    """
    year_window = Window.partitionBy(key_col).orderBy(year_col)
    continues_streak = F.lag(year_col).over(year_window).eqNullSafe(F.col(year_col) - 1)
    for column in same:
        continues_streak &= F.lag(column).over(year_window).eqNullSafe(F.col(column))
    streak_number = F.count_if(~F.col("_continues")).over(year_window).cast("int")
    return df.withColumn("_continues", continues_streak).select(
        *df.columns, streak_number.alias("streak")
    )
