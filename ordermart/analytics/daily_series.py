"""Gap-filled daily time series per region.

Metrics are pre-aggregated to one row per region and day, so the size of a window partition is
bounded by the number of days, regardless of the region's order volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.sources.scratch import materialize


def region_day_window() -> WindowSpec:
    """Return a window partitioned by region and ordered by date; range offsets are in days."""
    return Window.partitionBy("region").orderBy(F.unix_date("full_date"))


def fill_missing_days(daily_metrics: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a zero-filled row for each calendar date missing from a region in `daily_metrics`.

    Rows outside the calendar are kept with `in_calendar` false, since running totals may need them.
    Collecting the regions into one array is safe because the region mapping defines only a few.
    """
    daily_metrics = materialize(daily_metrics, "daily-figures")
    regions = daily_metrics.agg(F.collect_set("region")).scalar()
    date_spine = calendar.select("full_date", regions.alias("regions")).selectExpr(
        "full_date", "explode(regions) AS region", "true AS in_calendar"
    )
    return (
        date_spine.join(daily_metrics, ["full_date", "region"], "full")
        .fillna(0)
        .fillna(False)
    )
