"""Forecast daily unit sales per category group.

A single group's daily sales are noisy, so trend and monthly and weekday seasonality are estimated
across the marketplace. Each group gets its share of that baseline, adjusted for its own weekday
pattern and recent sales, with the adjustments shrunk for low-volume groups. The full history is
used, with exponentially decaying weights.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martlet.functions.measures import ratio, zero_fill
from martlet.functions.time import as_date
from martlet.marts.selections import billable_orders
from martlet.schemas import PURCHASE_TS

GROUP = "category_group"
HALF_LIFE = timedelta(weeks=26)
RECENT = timedelta(weeks=4)

# Outlier thresholds: a promotional spike exceeds this multiple of the rolling 75th percentile, and
# an outage is at least this many consecutive days without sales. Neither reflects normal demand.
SPIKE_FACTOR = 2
OUTAGE_DAYS = 7

# Sales volume at which a group's own pattern and the marketplace pattern get equal weight.
CREDIBLE_UNITS = 2000


def daily_units(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Count billable order lines per category group and purchase date."""
    order_dates = billable_orders(orders).select(
        "order_id", as_date(PURCHASE_TS).alias("day")
    )
    return (
        items.join(products.select("product_id", GROUP), "product_id")
        .join(order_dates, "order_id")
        .groupBy(GROUP, "day")
        .agg(F.count("*").alias("units"))
    )


def forecast_demand(daily_sales: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast `days` days from `start` for every group with sales before that date.

    `actual_units` comes from `daily_sales` for comparison and does not affect the forecast.
    """
    history = daily_sales.where(F.col("day") < start)
    daily_totals = history.groupBy("day").agg(F.sum("units"))
    first_day, baseline = _marketplace_baseline(
        dict(daily_totals.collect()), start, days
    )
    date_spine = (
        history.select(GROUP)
        .distinct()
        .select(GROUP, F.posexplode(F.lit(baseline)).alias("offset", "baseline"))
        .where(~F.isnan("baseline"))
        .withColumn("day", F.date_add(F.lit(first_day), "offset"))
        .join(daily_sales, [GROUP, "day"], "left")
        .fillna({"units": 0})
    )

    def decayed_sum(column: str, window: WindowSpec, since: date = first_day) -> Column:
        in_training_period = (F.col("day") >= since) & (F.col("day") < start)
        weight = F.pow(0.5, F.date_diff(F.lit(start), "day") / HALF_LIFE.days)
        return zero_fill(
            F.sum(F.when(in_training_period, weight * F.col(column))).over(window)
        )

    def adjustment(window: WindowSpec, since: date = first_day) -> Column:
        actual = decayed_sum("units", window, since)
        expected = decayed_sum("expected", window, since)
        return (actual + CREDIBLE_UNITS) / (expected + CREDIBLE_UNITS)

    by_group = Window.partitionBy(GROUP)
    by_weekday = Window.partitionBy(GROUP, F.weekday("day"))
    share = zero_fill(
        ratio(decayed_sum("units", by_group), decayed_sum("baseline", by_group))
    )
    forecast = (
        F.col("expected")
        * adjustment(by_weekday)
        * adjustment(by_group, start - RECENT)
    )
    return (
        date_spine.withColumn("expected", share * F.col("baseline"))
        .select(GROUP, "day", forecast, "units")
        .toDF(GROUP, "day", "forecast_units", "actual_units")
        .where(F.col("day") >= start)
    )


def _marketplace_baseline(
    daily_totals: Mapping[date, int], start: date, days: int
) -> tuple[date, np.ndarray]:
    """Return the first date with sales and the daily baseline starting on that date.

    The baseline is a linear trend times weekday and month factors. Spike and outage days are NaN.
    """
    if not daily_totals:
        return start, np.zeros(days)
    first_day = min(daily_totals)
    history_days = (start - first_day).days
    dates = [first_day + timedelta(offset) for offset in range(history_days + days)]
    units = np.array([daily_totals.get(day, 0) for day in dates[:history_days]])
    is_outlier = _detect_spikes_and_outages(pd.Series(units))
    inlier_idx = np.flatnonzero(~is_outlier)
    offsets = np.arange(len(dates))
    weights = 0.5 ** ((inlier_idx[-1] - inlier_idx) / HALF_LIFE.days)

    # With only a few weeks of history, weekly seasonality would be mistaken for a trend.
    degree = 1 if len(inlier_idx) >= 2 * RECENT.days else 0
    trend = np.polyfit(inlier_idx, units[inlier_idx], degree, w=np.sqrt(weights))
    baseline = np.polyval(trend, offsets).clip(min=0)
    months = np.array([day.month for day in dates])
    for periods, smoothing in ((offsets % 7, 1), (months, CREDIBLE_UNITS)):
        for period in np.unique(periods):
            period_idx = inlier_idx[periods[inlier_idx] == period]
            factor = (units[period_idx].sum() + smoothing) / (
                baseline[period_idx].sum() + smoothing
            )
            baseline[periods == period] *= factor
    baseline[:history_days][is_outlier] = np.nan
    return first_day, baseline


def _detect_spikes_and_outages(units: pd.Series) -> np.ndarray:
    has_sales = units > 0
    p75 = (
        units.where(has_sales)
        .rolling(2 * RECENT.days, min_periods=1, center=True)
        .quantile(0.75)
    )
    gap_days = (~has_sales).groupby(has_sales.cumsum()).transform("sum")
    return (
        (units > SPIKE_FACTOR * p75) | (~has_sales & (gap_days >= OUTAGE_DAYS))
    ).to_numpy()
