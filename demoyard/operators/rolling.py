"""Rolling aggregates over the last n calendar days of a daily time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window

# Each series is split into buckets of this many days, which are processed in parallel.
BUCKET_DAYS = 1024


def with_rolling_aggregates(
    daily_df: DataFrame,
    aggregates: Mapping[str, tuple[Column, int]],
    keys: Sequence[str] = (),
    date_col: str = "date",
) -> DataFrame:
    """Add a column for each `name: (aggregate, days)`, over a window ending on the row's date.

    Missing days contribute nothing. `daily_df` should have one row per key and date; a window
    partition then holds at most one bucket of a series plus its lookback days.
    """
    lookback_days = max(days for _, days in aggregates.values()) - 1
    bucketed = daily_df.selectExpr(
        "*",
        f"unix_date(`{date_col}`) AS _day",
        f"""posexplode(sequence(floor(unix_date(`{date_col}`) / {BUCKET_DAYS}),
                                floor((unix_date(`{date_col}`) + {lookback_days}) / {BUCKET_DAYS})))
            AS (_ahead, _stretch)""",
    )
    window = Window.partitionBy(*keys, "_stretch").orderBy("_day")
    columns = {
        name: aggregate.over(window.rangeBetween(1 - days, 0))
        for name, (aggregate, days) in aggregates.items()
    }
    return (
        bucketed.withColumns(columns)
        .where("_ahead = 0")
        .drop("_day", "_ahead", "_stretch")
    )
