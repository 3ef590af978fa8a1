"""Sellers, routes and freight: how sellers do against their buyers' regions, delivery promises, and overbilled freight.

Item lines carry the sellers. A line is identified by its order and line number; repeated copies of it count once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import pct, place_name, round_half_away
from orderlens.operators.joins import fixed
from orderlens.operators.materialize import materialize
from orderlens.operators.ranking import running_totals
from orderlens.operators.stats import scalar
from orderlens.schemas import MONEY

EARTH_RADIUS_KM = 6371.0


def distinct_lines(items: DataFrame) -> DataFrame:
    return items.dropDuplicates(["order_id", "order_item_id"])


def seller_scorecard(
    items: DataFrame, clean: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Sales, cancellations, reviews and lateness per seller, beside the late share that the buyers' states lead one to expect.

    An order of several sellers counts once for each. Sellers without orders have 0 sales and no shares.
    """
    delivered, late = F.col("order_status") == "delivered", F.col("is_late_delivery") == 1
    orders = clean.select("order_id", "customer_id", "order_status", "is_late_delivery", "review_score").join(
        customers.select("customer_id", "state"), "customer_id", "left")
    own = distinct_lines(items).groupBy("seller_id", "order_id").agg(F.sum(F.col("price").cast(MONEY)).alias("sales"))
    # One row per seller and buyer state, so a seller with a large share of all orders is summed up before any shuffle.
    reviewed = F.when(F.col("review_score") != -1, F.col("review_score"))
    by_state = own.join(orders, "order_id").groupBy("seller_id", "state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales"),
        F.count_if(F.col("order_status").isin("canceled", "unavailable")).alias("cancelled"),
        F.count_if(delivered).alias("delivered"), F.count_if(delivered & late).alias("late"),
        F.sum(reviewed).alias("score"), F.count(reviewed).alias("reviews"),
    )
    states = orders.filter(delivered).groupBy("state").agg(
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"), F.first("state").alias("__state")).drop("state")
    expected = F.sum(F.col("delivered") * F.coalesce("late_share", F.lit(0.0)))
    per_seller = by_state.join(fixed(states), F.col("state").eqNullSafe(F.col("__state")), "left").groupBy("seller_id").agg(
        *[F.sum(c).alias(c) for c in ("orders", "sales", "cancelled", "delivered", "late", "score", "reviews")],
        expected.alias("expected"),
    )
    scored = materialize(sellers.select("seller_id").join(per_seller, "seller_id", "left").select(
        "seller_id",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"),
        pct(F.col("cancelled"), F.col("orders")).alias("cancelled_pct"),
        pct(F.col("late"), F.col("delivered")).alias("late_pct"),
        pct(F.col("expected"), F.col("delivered")).alias("expected_late_pct"),
        F.when(F.col("reviews") > 0, round_half_away(F.col("score") * 100.0 / F.col("reviews"), 0) / 100.0).alias("avg_review"),
    ))
    # Rows with equal sales share a rank, so ranks are counted over distinct amounts and joined back.
    amounts = scored.groupBy("sales").agg(F.count(F.lit(1)).alias("__n"))
    ranks = running_totals(amounts, [F.col("sales").desc()], sums={"__upto": F.col("__n")}, position=None)
    return scored.join(ranks.select("sales", (F.col("__upto") - F.col("__n") + 1).cast("long").alias("sales_rank")), "sales").select(
        "seller_id", "orders", "sales", "cancelled_pct", "late_pct", "expected_late_pct", "avg_review", "sales_rank")


def delivery_promises(
    clean: DataFrame, customers: DataFrame, sellers: DataFrame, share_met: float = 0.95
) -> DataFrame:
    """Per route from seller state to buyer state: the promise in days that a share of orders would have met, and the given one.

    Days are calendar days. Orders are counted per route and day first, so a busy route is never sorted row by row.
    """
    days = lambda end: F.date_diff(F.to_date(end), F.to_date("order_purchase_ts"))
    delivered = clean.filter((F.col("order_status") == "delivered") & F.col("order_delivered_ts").isNotNull())
    routes = delivered.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").join(
        customers.select("customer_id", F.col("state").alias("buyer_state")), "customer_id", "left")
    ends = [F.coalesce(c, F.lit("unknown")).alias(c) for c in ("seller_state", "buyer_state")]
    per_day = routes.select(
        *ends, "is_late_delivery", days("order_delivered_ts").alias("day"), days("estimated_delivery").alias("promised"),
    ).groupBy("seller_state", "buyer_state", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_late_delivery") == 1).alias("late"),
        F.sum("promised").alias("promised"), F.count("promised").alias("promises"))
    # A route has one row per delivery time in days, so its few rows fit in one array.
    per_route = per_day.groupBy("seller_state", "buyer_state").agg(
        F.sum("n").alias("orders"), F.sum("late").alias("late"), F.sum("promised").alias("promised"),
        F.sum("promises").alias("promises"), F.array_sort(F.collect_list(F.struct("day", "n"))).alias("days"))
    upto = lambda d: F.aggregate(F.filter("days", lambda x: x.day <= d.day), F.lit(0).cast("long"), lambda a, x: a + x.n)
    enough = F.filter("days", lambda d: upto(d) * 100 >= F.col("orders") * round(share_met * 100))
    return per_route.select(
        "seller_state", "buyer_state", F.col("orders").cast("long"),
        pct(F.col("late"), F.col("orders"), None).alias("late_pct"),
        F.when(F.col("promises") > 0, F.col("promised") / F.col("promises")).alias("promised_days"),
        F.array_min(F.transform(enough, lambda d: d.day)).cast("int").alias("needed_days"))


def place_points(geolocation: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean point of the distinct geolocation rows per state and city, and per state."""
    rows = geolocation.distinct().select(
        place_name("geolocation_state").alias("place_state"), place_name("geolocation_city").alias("place_city"),
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    mean = [F.avg("lat").alias("lat"), F.avg("lng").alias("lng")]
    return rows.groupBy("place_state", "place_city").agg(*mean), rows.groupBy("place_state").agg(*mean)


def located(df: DataFrame, key: str, state: str, city: str, points: tuple[DataFrame, DataFrame], prefix: str) -> DataFrame:
    """``key`` with the point of its city or, if that is unknown, of its state: ``<prefix>_lat`` and ``<prefix>_lng``."""
    cities, states = points
    named = df.dropDuplicates([key]).select(key, place_name(state).alias("place_state"), place_name(city).alias("place_city"))
    known = named.join(cities, ["place_state", "place_city"], "left").join(
        states.withColumnsRenamed({"lat": "state_lat", "lng": "state_lng"}), "place_state", "left")
    return known.select(key, *[F.coalesce(c, f"state_{c}").alias(f"{prefix}_{c}") for c in ("lat", "lng")])


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    a1, a2 = F.radians(lat1), F.radians(lat2)
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(a1) * F.cos(a2) * half(lng1, lng2)
    # rounding may lift the chord of opposite points above 1; least() would turn a missing point into the far side
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def least_squares(df: DataFrame, y: str, xs: list[str]) -> tuple[float, list[float]]:
    """Intercept and coefficients of the ordinary least-squares fit of ``y`` on ``xs``, from one aggregate.

    Covariances merge exactly across tasks and don't lose digits as plain sums of products would. Columns that don't
    vary, or that repeat others, get the smallest coefficients that fit. Without rows all are NaN.
    """
    pairs = {f"c{i}_{j}": F.covar_pop(a, b) for i, a in enumerate(xs) for j, b in enumerate([*xs, y]) if i <= j}
    found = scalar(df, **pairs, **{f"m{i}": F.avg(c) for i, c in enumerate([*xs, y])})
    if found.value("m0") is None:
        return float("nan"), [float("nan")] * len(xs)
    k = range(len(xs))
    cov = np.array([[found.value(f"c{min(i, j)}_{max(i, j)}") for j in k] for i in k])
    means = np.array([found.value(f"m{i}") for i in k])
    spread = np.sqrt(np.diag(cov))
    varies = spread > 1e-9 * np.abs(means)  # less is rounding
    scale = np.where(varies, spread, 1.0)
    with_y = np.array([found.value(f"c{i}_{len(xs)}") for i in k])
    cov = np.where(np.outer(varies, varies), cov, 0.0)
    slopes = np.linalg.lstsq(cov / np.outer(scale, scale), np.where(varies, with_y, 0.0) / scale, rcond=1e-12)[0] / scale
    return float(found.value(f"m{len(xs)}") - slopes @ means), [float(b) for b in slopes]


def freight_audit(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame,
    geolocation: DataFrame, overbilled_from: float = 3.0,
) -> DataFrame:
    """Item lines with the freight that their distance, weight and price explain, and what was billed beyond it.

    A linear fit over all lines with known distance and weight and some freight gives the expected amount. Lines above
    it by more than ``overbilled_from`` times the fit's root mean square error are overbilled.
    """
    points = place_points(geolocation)
    buyers = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id")).join(
        located(customers, "customer_id", "customer_state", "customer_city", points, "buyer"), "customer_id", "left")
    lines = (
        distinct_lines(items)
        .join(buyers.drop("customer_id"), "order_id", "left")
        .join(located(sellers, "seller_id", "seller_state", "seller_city", points, "seller"), "seller_id", "left")
        .join(products.dropDuplicates(["product_id"]).select("product_id", "product_weight_g"), "product_id", "left")
    )
    known = materialize(lines.select(
        "order_id", "order_item_id", "freight_value", "price", F.col("product_weight_g").cast("double").alias("weight"),
        great_circle_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "buyer_lat", "buyer_lng")]).alias("distance")))
    factors = ["distance", "weight", "price"]
    fitted = known.filter(F.col("distance").isNotNull() & F.col("weight").isNotNull() & (F.col("freight_value") > 0))
    constant, slopes = least_squares(fitted, "freight_value", factors)
    expected = reduce(lambda a, b: a + b, [F.lit(slope) * F.col(c) for slope, c in zip(slopes, factors)], F.lit(constant))
    excess = F.col("freight_value") - expected
    error = scalar(fitted, rms=F.sqrt(F.avg(excess * excess))).getField("rms")
    return known.select(
        "order_id", F.col("order_item_id").cast("int"), round_half_away("distance").alias("distance_km"),
        round_half_away(expected).alias("expected_freight"), round_half_away(excess).alias("excess"),
        F.coalesce(excess > F.lit(overbilled_from) * error, F.lit(False)).alias("overbilled"))
