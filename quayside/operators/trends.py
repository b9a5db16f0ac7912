"""Trend analysis of past audit reports for each feed (one table from one source).

The input comes from :func:`quayside.sources.reports.parse_report_entries`, which returns one row
per feed and day.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.audit import error_rate, lost_lines

FEED_KEYS = ["source", "table_name"]
DAYS_PER_WEEK = 7

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"


def compute_monthly_totals(entries: DataFrame) -> DataFrame:
    """Return each feed's monthly volume, error rate and earliest day with the most lost lines."""
    return entries.groupBy(
        *FEED_KEYS, F.trunc("report_date", "month").alias("report_month")
    ).agg(
        F.count("*").alias("report_days"),
        F.sum("parquet_rows").alias("parquet_rows"),
        F.sum("csv_lines").alias("csv_lines"),
        F.try_divide(F.sum(lost_lines()), F.sum("csv_lines")).alias("error_rate"),
        F.min_by("report_date", F.struct(-lost_lines(), "report_date")).alias(
            "worst_date"
        ),
    )


def _is_fraction_greater(
    left: tuple[Column, Column], right: tuple[Column, Column]
) -> Column:
    """Test ``left > right`` exactly for two ``(numerator, denominator)`` fractions.

    ``left`` holds decimals of up to 31 digits and ``right`` holds longs of up to 18. Their cross
    products would overflow a decimal, so ``right`` is processed in six-digit chunks. The running
    difference is clamped once it is too large for the remaining digits to change its sign.
    """
    base = 10**6
    clamp_limit = F.lit(str(10**31)).cast(_INTEGER_DECIMAL_TYPE)
    difference = F.lit(0).cast(_INTEGER_DECIMAL_TYPE)
    for divisor in (base**2, base, 1):
        numerator_chunk, denominator_chunk = (
            F.call_function("div", term, F.lit(divisor)) % base for term in right
        )
        clamped = F.greatest(F.least(difference, clamp_limit), -clamp_limit)
        difference = (
            clamped * base + left[0] * denominator_chunk - left[1] * numerator_chunk
        )
    return difference > 0


def detect_error_spikes(
    entries: DataFrame,
    margin: Fraction = Fraction(1, 10),
    lookback_days: int = 14,
    min_entries: int = 5,
) -> DataFrame:
    """Return the days on which a feed's error rate exceeded its baseline by more than ``margin``.

    The baseline is the median over the preceding ``lookback_days``, so one spike doesn't mask the
    next. It requires at least ``min_entries`` entries; days with no lines are excluded. Rates are
    compared as exact fractions for any whole-percent margin.
    """
    lookback_window = (
        Window.partitionBy(*FEED_KEYS)
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-lookback_days, -1)
    )
    history_size = F.size("earlier")
    low, high = (
        F.get("earlier", F.shiftright(history_size - offset, 1)) for offset in (1, 0)
    )
    # Compare success rates instead: a rise in the error rate is an equal drop in the success rate.
    median_success_rate = (
        low.rows * high.lines + high.rows * low.lines,
        low.lines * high.lines * 2,
    )
    rows = F.col("parquet_rows")
    lines = F.col("csv_lines")
    success_rate_plus_margin = (
        rows * margin.denominator + lines * margin.numerator,
        lines * margin.denominator,
    )
    entry = F.struct(
        "error_rate",
        rows.cast(_INTEGER_DECIMAL_TYPE).alias("rows"),
        lines.cast(_INTEGER_DECIMAL_TYPE).alias("lines"),
    )
    median_error_rate = (low.error_rate + high.error_rate) / 2
    return (
        entries.filter(lines > 0)
        .withColumn("error_rate", error_rate())
        .withColumn(
            "earlier", F.sort_array(F.collect_list(entry).over(lookback_window))
        )
        .filter(
            (history_size >= min_entries)
            & _is_fraction_greater(median_success_rate, success_rate_plus_margin)
        )
        .select(
            *FEED_KEYS,
            "report_date",
            "error_rate",
            median_error_rate.alias("usual_rate"),
        )
    )


def forecast_volume(entries: DataFrame) -> DataFrame:
    """Forecast each feed's line count for the seven days after the latest report of any feed.

    A least-squares line is fitted per feed and weekday to capture both trend and weekly
    seasonality. A weekday needs at least two non-empty entries, and missing days are not treated
    as zeros.
    """
    history_df = entries.filter(F.col("csv_lines") > 0).withColumn(
        "day", F.unix_date("report_date")
    )
    fitted_df = (
        history_df.groupBy(*FEED_KEYS, F.pmod("day", DAYS_PER_WEEK).alias("weekday"))
        .agg(
            F.count("*").alias("training_days"),
            F.avg("day").alias("mean_day"),
            F.avg("csv_lines").alias("mean_lines"),
            F.regr_slope("csv_lines", "day").alias("slope"),
        )
        .filter(F.col("training_days") >= 2)
        .withColumn("first_day", history_df.agg(F.max("day") + 1).scalar())
    )
    first_day = F.col("first_day")
    forecast_day = first_day + F.pmod(F.col("weekday") - first_day, DAYS_PER_WEEK)
    expected_lines = F.col("mean_lines") + F.col("slope") * (
        forecast_day - F.col("mean_day")
    )
    return fitted_df.select(
        *FEED_KEYS,
        F.date_from_unix_date(forecast_day).alias("forecast_date"),
        "training_days",
        F.greatest(expected_lines, F.lit(0.0)).alias("expected_lines"),
    )
