"""Monthly first-purchase cohorts of persons and their retention.

A person (``customer_unique_id``) may own several buyer accounts, so cohorts join the clean orders to the clean
customers first. The cohort month is found with a per-person aggregation joined back, not with a window over each
person, so a person with very many orders is combined map-side. Retention cells are kept long
(``cohort_month, cohort_period``); the wide matrix is a pivot over a fixed list of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import cents, month_index, pct, round_half_away, year_month
from orderlens.operators.stats import scalar
from orderlens.schemas import MONEY

PERIODS = tuple(range(13))


def assign_cohorts(clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Delivered orders with a purchase time, tagged with the person's cohort month and months since then."""
    orders = (
        clean.filter((F.col("order_status") == "delivered") & F.col("order_purchase_ts").isNotNull())
        .join(customers_clean.select("customer_id", "customer_unique_id"), "customer_id")
        .select(
            "order_id", "customer_unique_id", "order_purchase_ts", "revenue",
            F.trunc("order_purchase_ts", "month").alias("order_month"),
        )
    )
    cohorts = orders.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    return orders.join(cohorts, "customer_unique_id").select(
        "order_id", "customer_unique_id", "order_purchase_ts", "revenue", "order_month", "cohort_month",
        (month_index("order_month") - month_index("cohort_month")).cast("int").alias("cohort_period"),
    )


def _cells(assigned: DataFrame, max_period: int = 12) -> DataFrame:
    return assigned.filter(F.col("cohort_period") <= max_period)


def cohort_retention(assigned: DataFrame, max_period: int = 12) -> DataFrame:
    cells = _cells(assigned, max_period).groupBy("cohort_month", "cohort_period").agg(
        F.countDistinct("customer_unique_id").cast("long").alias("active_persons")
    )
    sizes = cells.filter(F.col("cohort_period") == 0).select(
        "cohort_month", F.col("active_persons").alias("cohort_size")
    )
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "cohort_period", "active_persons", "cohort_size",
        (F.lit(100.0) * F.col("active_persons") / F.col("cohort_size")).alias("retention_pct"),
    )


def cohort_revenue(assigned: DataFrame, max_period: int = 12) -> DataFrame:
    g = _cells(assigned, max_period).groupBy("cohort_month", "cohort_period").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.countDistinct("customer_unique_id").cast("long").alias("active_persons"),
    )
    return g.select(
        "cohort_month", "cohort_period", "revenue", "active_persons",
        (round_half_away(cents("revenue").cast("double") / F.col("active_persons"), 0) / 100.0).alias(
            "revenue_per_active"
        ),
    )


def cohort_matrix(retention: DataFrame, periods=PERIODS) -> DataFrame:
    """One row per cohort, one column ``p<k>`` per period; absent cells are NULL."""
    wide = retention.groupBy("cohort_month").pivot("cohort_period", list(periods)).agg(F.first("retention_pct"))
    cols = [F.col(str(p)).cast("double").alias(f"p{p}") for p in periods]
    return wide.select(year_month("cohort_month").alias("cohort_month"), *cols).withColumn(
        "has_p1", F.col("p1").isNotNull()
    )


def retention_curve(retention: DataFrame) -> DataFrame:
    with_p1 = retention.filter(F.col("cohort_period") == 1).select("cohort_month").withColumn("__p1", F.lit(True))
    r = retention.join(with_p1, "cohort_month", "left")
    return r.groupBy("cohort_period").agg(
        F.avg("retention_pct").alias("avg_retention_all"),
        F.count(F.lit(1)).cast("long").alias("cohorts_observed"),
        F.avg(F.when(F.col("__p1"), F.col("retention_pct"))).alias("avg_retention_p1"),
    )


def monthly_customers(assigned: DataFrame) -> DataFrame:
    active = assigned.groupBy("order_month").agg(
        F.countDistinct("customer_unique_id").cast("long").alias("active_customers")
    )
    new = (
        assigned.select("customer_unique_id", "cohort_month").distinct()
        .groupBy(F.col("cohort_month").alias("order_month")).agg(F.count(F.lit(1)).cast("long").alias("new_customers"))
    )
    months = active.join(new, "order_month", "left").withColumn(
        "new_customers", F.coalesce(F.col("new_customers"), F.lit(0)).cast("long")
    )
    # One row per month present: the window is bounded by the calendar.
    last3 = Window.orderBy("order_month").rowsBetween(-2, 0)
    return months.select(
        "order_month", "active_customers", "new_customers",
        (F.sum("active_customers").over(last3) / F.count("active_customers").over(last3)).alias("rolling_active_3m"),
    )


def cohort_metrics(assigned: DataFrame, retention: DataFrame) -> DataFrame:
    """One-row cohort headline: retention at months 1, 3, 6 and 12, repeat behaviour, best and worst cohorts."""
    at = {p: F.avg(F.when(F.col("cohort_period") == p, F.col("retention_pct"))) for p in (1, 3, 6, 12)}
    p1 = F.col("cohort_period") == 1
    day = F.datediff(F.col("cohort_month"), F.lit("1970-01-01"))
    # Highest (lowest) period-1 retention; the earliest month wins a tie.
    best_key = F.when(p1, F.struct(F.col("retention_pct"), (-day).alias("d")))
    worst_key = F.when(p1, F.struct(F.col("retention_pct"), day.alias("d")))
    persons = assigned.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    rep = scalar(
        persons,
        repeat=F.count_if(F.col("n") > 1),
        persons=F.count(F.lit(1)),
        avg_rep=F.avg(F.when(F.col("n") > 1, F.col("n"))),
    )
    return retention.agg(
        *[F.coalesce(round_half_away(v, 2), F.lit(0.0)).alias(f"retention_m{p}") for p, v in at.items()],
        F.max_by(F.when(p1, F.col("cohort_month")), best_key).alias("__best"),
        F.min_by(F.when(p1, F.col("cohort_month")), worst_key).alias("__worst"),
        F.max(F.when(p1, F.col("retention_pct"))).alias("__best_rate"),
        F.min(F.when(p1, F.col("retention_pct"))).alias("__worst_rate"),
        round_half_away(F.avg(F.when(F.col("cohort_period") == 0, F.col("cohort_size"))), 0).cast("long").alias(
            "avg_cohort_size"),
        F.count_if(F.col("cohort_period") == 0).cast("long").alias("n_cohorts"),
    ).select(
        "retention_m1", "retention_m3", "retention_m6", "retention_m12",
        pct(rep.getField("repeat"), rep.getField("persons")).alias("repeat_rate_pct"),
        F.coalesce(round_half_away(rep.getField("avg_rep"), 2), F.lit(0.0)).alias("avg_orders_repeat"),
        year_month(F.col("__best")).alias("best_cohort"),
        round_half_away(F.col("__best_rate"), 2).alias("best_rate"),
        year_month(F.col("__worst")).alias("worst_cohort"),
        round_half_away(F.col("__worst_rate"), 2).alias("worst_rate"),
        "avg_cohort_size", "n_cohorts",
    )
