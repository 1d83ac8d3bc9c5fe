"""Forecasting for multiple daily time series in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    nvl,
    sequence,
    to_date,
    try_divide,
    unix_date,
    when,
)

from demoyard.errors import InvalidSpec

# Forecasts closer to zero than this are floating-point noise.
EPSILON = 1e-6

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 120

# A slope fitted to a short series would mostly reflect weekly seasonality, so it is shrunk
# towards 0: by half at this many days, and only slightly at three times as many.
HALF_TREND_DAYS = 21


def forecast(
    df: DataFrame,
    target_col: str,
    time_col: str,
    periods: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Forecast each series `periods` days past its last date using linear regression.

    `target_col` is summed per key and date of `time_col`; missing dates are not filled with zero.
    A series needs at least two dates. Returns the keys, `step`, `forecast_date` and `forecast`.
    """
    if periods < 1:
        raise InvalidSpec("a forecast needs at least one period")
    daily_totals = (
        df.dropna(subset=[target_col, time_col])
        .groupBy(*keys, unix_date(to_date(time_col)).alias("_x"))
        .agg(F.sum(target_col).alias("_y"))
    )
    linear_fits = daily_totals.groupBy(*keys).agg(
        expr("regr_slope(_y, _x) AS _slope"),
        expr("max(_x) AS _last"),
        expr("(max(_x) * count(*) - sum(_x)) / count(*) AS _last_past_mean"),
        expr("double(avg(_y)) AS _mean"),
    )
    prediction = "_mean + _slope * (_last_past_mean + step)"
    return (
        linear_fits.where("_slope IS NOT NULL")
        .withColumn("step", explode(sequence(lit(1), lit(periods))))
        .select(
            *keys,
            "step",
            expr("date_from_unix_date(_last + step) AS forecast_date"),
            expr(f"IF(abs({prediction}) <= {EPSILON}, 0, {prediction}) AS forecast"),
        )
    )


def seasonal_forecast(
    df: DataFrame, target_col: str, date_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add `forecast`, a linear trend multiplied by a weekday seasonality factor.

    Expects one row per key and date. The model is fitted on rows where `target_col` is not null
    and predicts every row. A weekday's factor is its mean divided by the overall mean. The trend
    is a weighted least-squares fit to the seasonally adjusted values, with high-volume weekdays
    weighted more because their counts are less noisy. All estimates give recent days more weight.
    Forecasts are never negative.
    """
    value = col(target_col)
    day = unix_date(date_col)
    weight = col("_recency") * col("_factor")

    def build_window(*extra_keys: Column | str) -> WindowSpec:
        # Sort by date so that floating-point sums are deterministic across runs.
        window = Window.partitionBy(*keys, *extra_keys).orderBy(date_col)
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def window_sum(term: Column, *extra_keys: Column) -> Column:
        return F.sum(term).over(build_window(*extra_keys))

    def weighted_mean(*extra_keys: Column) -> Column:
        return try_divide(
            window_sum(col("_value"), *extra_keys),
            window_sum(col("_recency"), *extra_keys),
        )

    observed_day = when(isnotnull(value), day)
    age_days = F.max(observed_day).over(build_window()) - observed_day
    slope_denominator = window_sum(weight * col("_x") ** 2) + HALF_TREND_DAYS**3 / 12
    slope = window_sum(col("_value") * col("_x")) / slope_denominator
    trend = try_divide(window_sum(col("_value")), window_sum(weight)) + slope * col(
        "_x"
    )
    return (
        df.withColumn("_recency", F.pow(0.5, age_days / HALF_LIFE_DAYS))
        .withColumn("_value", value * col("_recency"))
        .withColumn("_mean", weighted_mean())
        .withColumn(
            "_factor",
            nvl(try_divide(weighted_mean(dayofweek(date_col)), "_mean"), lit(1.0)),
        )
        .withColumn(
            "_x", day - try_divide(window_sum(weight * day), window_sum(weight))
        )
        .select(
            *df.columns, greatest(trend * col("_factor"), lit(0.0)).alias("forecast")
        )
    )
