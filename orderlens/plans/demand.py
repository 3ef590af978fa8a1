"""Weekly unit sales per product category, and a forecast of the next weeks that is proven on past ones."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import parse_ts
from orderlens.operators.stats import scalar
from orderlens.plans.sellers import distinct_lines

HALF_LIVES = (1, 2, 4, 8, 16)  # weeks after which a past week counts half


def weekly_units(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item lines per category and week (named by its Monday), by the order's earliest valid purchase time."""
    dated = orders.groupBy("order_id").agg(F.min(parse_ts("order_purchase_timestamp")).alias("at")).filter("at is not null")
    lines = distinct_lines(items).join(dated, "order_id").join(
        products.select("product_id", "category_english"), "product_id", "left")
    return lines.groupBy(F.coalesce("category_english", F.lit("unknown")).alias("category"),
                         F.to_date(F.date_trunc("week", "at")).alias("week")).agg(F.count(F.lit(1)).alias("units"))


def _smoothed(start: Column, half_life: int) -> Column:
    """Mean of the weeks before ``start`` since the first one sold in, recent ones weighing more; no sales count as 0."""
    age = lambda week: F.date_diff(start, week) / 7
    decay = 0.5 ** (1 / half_life)
    weights = (1 - F.pow(F.lit(decay), age(F.min("week")))) / (1 - decay)
    return F.sum(F.col("units") * F.pow(F.lit(decay), age(F.col("week")) - 1)) / weights


def forecast_weeks(weekly: DataFrame, start: str, weeks: int = 8) -> DataFrame:
    """Expected units per category for each of ``weeks`` weeks from the Monday ``start``, from earlier weeks only.

    Each category's past weeks are smoothed. Of several speeds of forgetting, the one that would have erred least over
    the ``weeks`` weeks before ``start`` is taken.
    """
    first = date.fromisoformat(start)
    trial = F.lit(first - timedelta(weeks=weeks))
    past = weekly.filter(F.col("week") < F.lit(first))
    tried = past.filter(F.col("week") < trial).groupBy("category").agg(*[_smoothed(trial, h).alias(f"h{h}") for h in HALF_LIVES])
    seen = _with_units(tried, past, first - timedelta(weeks=weeks), weeks)
    errors = scalar(seen, **{f"h{h}": F.sum(F.abs(F.col(f"h{h}") - F.col("units"))) for h in HALF_LIVES})
    best = min(HALF_LIVES, key=lambda h: errors.value(f"h{h}") or 0.0)
    expected = past.groupBy("category").agg(_smoothed(F.lit(first), best).alias("forecast"))
    return _spread(expected, first, weeks)


def _spread(per_category: DataFrame, first: date, weeks: int) -> DataFrame:
    return per_category.withColumn("week", F.explode(F.array(*[F.lit(first + timedelta(weeks=i)) for i in range(weeks)])))


def _with_units(per_category: DataFrame, weekly: DataFrame, first: date, weeks: int) -> DataFrame:
    return _spread(per_category, first, weeks).join(weekly, ["category", "week"], "left").na.fill(0, ["units"])


def tested_forecast(weekly: DataFrame, start: str, weeks: int = 8) -> DataFrame:
    """The forecast of past weeks beside the units sold in them."""
    return forecast_weeks(weekly, start, weeks).join(weekly, ["category", "week"], "left").na.fill(0, ["units"]).select(
        "category", "week", "units", "forecast")


def forecast_errors(tested: DataFrame, weekly: DataFrame, start: str) -> DataFrame:
    """Summed absolute errors of the forecast, and of one that repeats each category's units of the week before."""
    before = weekly.filter(F.col("week") == F.lit(date.fromisoformat(start) - timedelta(weeks=1))).select(
        "category", F.col("units").alias("repeated"))
    both = tested.join(before, "category", "left").na.fill(0, ["repeated"])
    return both.agg(F.sum(F.abs(F.col("forecast") - F.col("units"))).alias("forecast_error"),
                    F.sum(F.abs(F.col("repeated") - F.col("units"))).cast("double").alias("repeating_error"))
