"""Weekly demand forecasts per state for the next six months, to size regional warehouses and their stock.

A single state's weekly series is too noisy to estimate trend or seasonality. Both are fitted on the marketplace's
weekly totals only, and the forecast is allocated to states by their share of demand over the last year.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvoice.catalog import job
from parcelvoice.functions.dates import truncate_to_period, utc
from parcelvoice.operators import facts
from parcelvoice.session import materialize
from parcelvoice.sources.tables import open_core

HISTORY_UNTIL = "2023-07-03"
HORIZON_WEEKS = 26
# Use whole weeks, so that demand peaks tied to a weekday stay aligned across years.
YEAR_WEEKS = 52
FITTED_WEEKS = 3 * YEAR_WEEKS
# Leading weeks within this cumulative share of demand are dropped: they reflect launch or outlier dates, not growth.
LAUNCH_SHARE = 0.01
# A week of the year gets a seasonal effect only if it deviates from the trend by this many standard errors.
MIN_DEVIATION = 3
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
MAD_SCALE_FACTOR = 1.4826


def forecast_weekly_totals(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast ``horizon`` weeks from consecutive weekly ``totals``, as a linear trend times yearly seasonality.

    The trend is the median slope between all pairs of weeks (Theil-Sen), which is robust to demand spikes. With less
    than a year of history, trend and seasonality cannot be separated, so the forecast falls back to the mean.
    """
    totals = totals[np.cumsum(totals) > LAUNCH_SHARE * totals.sum()]
    if len(totals) < YEAR_WEEKS or not np.median(totals):
        return np.full(horizon, totals[-YEAR_WEEKS:].mean() if len(totals) else 0.0)
    past_weeks, future_weeks = np.split(np.arange(len(totals) + horizon), [len(totals)])
    earlier, later = np.triu_indices(len(totals), 1)
    slope = np.median((totals[later] - totals[earlier]) / (later - earlier))
    intercept = np.median(totals - slope * past_weeks)

    relative_residuals = totals / np.maximum(intercept + slope * past_weeks, 1) - 1
    year_counts = np.bincount(past_weeks % YEAR_WEEKS)
    seasonality = np.bincount(past_weeks % YEAR_WEEKS, relative_residuals) / year_counts
    standard_error = (
        MAD_SCALE_FACTOR * np.median(np.abs(relative_residuals)) / np.sqrt(year_counts)
    )
    seasonality[np.abs(seasonality) < MIN_DEVIATION * standard_error] = 0
    return np.maximum(intercept + slope * future_weeks, 0) * (
        1 + seasonality[future_weeks % YEAR_WEEKS]
    )


def forecast_demand(
    sales: DataFrame, region_col: str, until: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast weekly item demand for each region with prior ``sales``, from the Monday on or before ``until``.

    Each row of ``sales`` is one item, dated by ``purchased_at``; rows from that Monday on are ignored.
    ``baseline_items`` is the region's weekly mean over the preceding year.
    """
    cutoff = date.fromisoformat(until)
    monday = cutoff - timedelta(days=cutoff.weekday())
    weeks_ago = (
        (F.datediff(F.lit(monday), truncate_to_period("purchased_at", "week")) / 7)
        .cast("int")
        .alias("weeks_ago")
    )
    weekly = materialize(
        sales.filter(F.col("purchased_at") < utc(str(monday)))
        .groupBy(region_col, weeks_ago)
        .count(),
        "demand",
    )

    totals_by_lag = dict(
        weekly.filter(F.col("weeks_ago") <= FITTED_WEEKS)
        .groupBy("weeks_ago")
        .sum("count")
        .collect()
    )
    totals = np.array(
        [totals_by_lag.get(lag, 0) for lag in range(FITTED_WEEKS, 0, -1)], float
    )
    factors = forecast_weekly_totals(totals, horizon) / (
        totals[-YEAR_WEEKS:].mean() or 1
    )

    last_year_total = F.sum(
        F.when(F.col("weeks_ago") <= YEAR_WEEKS, F.col("count")).otherwise(0)
    )
    baselines = weekly.groupBy(region_col).agg(
        (last_year_total / YEAR_WEEKS).alias("baseline_items")
    )
    return baselines.select(
        "*", F.posexplode(F.lit(factors.tolist())).alias("week", "factor")
    ).select(
        region_col,
        F.date_add(F.lit(monday), 7 * F.col("week")).alias("week_start"),
        "baseline_items",
        (F.col("baseline_items") * F.col("factor")).alias("expected_items"),
    )


@job
def forecast_state_demand(
    spark: SparkSession, data_dir: str, until: str = HISTORY_UNTIL
) -> DataFrame:
    """Forecast weekly item demand per state for the next 26 weeks, accounting for trend and seasonality."""
    core = open_core(spark, data_dir)
    sales = facts.build_item_facts(
        core["order_items"], facts.order_facts(core), "customer_state", "purchased_at"
    )
    return forecast_demand(sales, "customer_state", until)
