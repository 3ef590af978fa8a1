"""Persons over time: purchases, chances and times of a return, what discounts do to it, and where persons lived.

A person (``customer_unique_id``) may hold several buyer accounts (``customer_id``), often one per order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import floor_days, parse_ts, place_name, round_half_away

RETURN_DAYS = 180
RECENT_DAYS = (30, 90, 180, 365)


def _moment(at: str) -> Column:
    return F.lit(at).cast("timestamp_ntz")


def _days_later(ts: Column, days: int) -> Column:
    return ts + F.make_dt_interval(F.lit(days))


def accounts(customers: DataFrame) -> DataFrame:
    """The person of each account; repeated account rows count once."""
    return customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_unique_id")


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with a valid purchase time and a known account: its person and earliest such time, whatever its status."""
    dated = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min(parse_ts("order_purchase_timestamp")).alias("purchased"))
    return dated.filter(F.col("purchased").isNotNull()).join(accounts(customers), "customer_id").select(
        "order_id", "customer_unique_id", "purchased")


def _history(bought: DataFrame, at: Column) -> DataFrame:
    """What is known of each person's purchases before ``at``, and nothing that happens later."""
    before = bought.filter(F.col("purchased") < at)
    g = before.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("purchases_before"), F.min("purchased").alias("first"), F.max("purchased").alias("last"),
        *[F.count_if(F.col("purchased") >= _days_later(at, -d)).alias(f"within_{d}") for d in RECENT_DAYS])
    since_last, since_first = floor_days(at, "last"), floor_days(at, "first")
    return g.select(
        "customer_unique_id", "purchases_before", F.log1p("purchases_before").alias("log_purchases"),
        F.log1p(since_last).alias("log_since_last"), F.log1p(since_first).alias("log_since_first"),
        (F.col("purchases_before") * 30.0 / (since_first + 30)).alias("rate"),
        (F.col("purchases_before") > 1).cast("double").alias("repeated"),
        *[F.log1p(f"within_{d}").alias(f"log_within_{d}") for d in RECENT_DAYS])


FEATURES = ("log_purchases", "log_since_last", "log_since_first", "rate", "repeated", *[f"log_within_{d}" for d in RECENT_DAYS])


def asked(bought: DataFrame, at: str, days_before: int = 0, days: int = RETURN_DAYS) -> DataFrame:
    """Persons with a purchase before a date, their history up to it, and whether they buy again within ``days`` of it."""
    moment = _days_later(_moment(at), -days_before)
    came = bought.filter((F.col("purchased") >= moment) & (F.col("purchased") < _days_later(moment, days)))
    returned = came.select("customer_unique_id").distinct().withColumn("returned", F.lit(1))
    return _history(bought, moment).join(returned, "customer_unique_id", "left").na.fill(0, ["returned"])


def fit_return_model(bought: DataFrame, at: str, days: int = RETURN_DAYS) -> PipelineModel:
    """Learns who returned within the ``days`` before ``at``, from what was known when they began."""
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              LogisticRegression(labelCol="returned", regParam=0.001)]
    return Pipeline(stages=stages).fit(asked(bought, at, days_before=days, days=days))


def return_scores(model: PipelineModel, bought: DataFrame, at: str) -> DataFrame:
    return model.transform(asked(bought, at)).select(
        "customer_unique_id", "purchases_before", F.col("returned").cast("int"),
        vector_to_array("probability")[1].alias("return_probability"))


def return_auc(scores: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="returned").evaluate(scores)


def delivered_orders(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered clean orders of known accounts with their person."""
    return clean.filter("order_status = 'delivered'").join(customers.select("customer_id", "customer_unique_id"), "customer_id")


def _in_turn() -> Window:
    return Window.partitionBy("customer_unique_id").orderBy("order_purchase_ts", "order_id")


def repurchase_timing(delivered: DataFrame, end: str) -> DataFrame:
    """How many first-time buyers are still away after each day, by whether their first order came late.

    This is the Kaplan–Meier estimate: persons who haven't returned by ``end`` count as long as they were watched.
    """
    # Spark keeps each task's first two orders of a person before the shuffle.
    early = delivered.filter(F.col("order_purchase_ts") < _moment(end)).select(
        "customer_unique_id", "order_purchase_ts", "order_id", "is_late_delivery", F.row_number().over(_in_turn()).alias("nth"),
    ).filter("nth <= 2")
    nth = lambda n, c: F.max(F.when(F.col("nth") == n, F.col(c)))
    persons = early.groupBy("customer_unique_id").agg(
        nth(1, "order_purchase_ts").alias("first"), nth(2, "order_purchase_ts").alias("second"), nth(1, "is_late_delivery").alias("late"))
    per_day = persons.groupBy(
        F.when(F.col("late") == 1, "late").otherwise("on_time").alias("first_delivery"),
        floor_days(F.coalesce("second", _moment(end)), "first").alias("day"),
    ).agg(F.count(F.lit(1)).alias("persons"), F.count("second").alias("returned"))
    # One row per group and day: bounded by the calendar.
    days = Window.partitionBy("first_delivery").orderBy("day")
    at_risk = F.sum("persons").over(days.rowsBetween(0, Window.unboundedFollowing))
    return per_day.withColumn("at_risk", at_risk).withColumn(
        "still_away", F.product(1 - F.col("returned") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, 0)),
    ).filter("returned > 0").select("first_delivery", "day", "at_risk", "returned", "still_away")


def discount_effect(delivered: DataFrame, before: str, within_days: int = 90) -> DataFrame:
    """Share of discounted and full-price orders that the person's next order follows, by number of earlier orders.

    ``margin`` is the half-width of the 95 % confidence interval of the difference.
    """
    follows = F.timestamp_diff("MICROSECOND", F.col("order_purchase_ts"), F.lead("order_purchase_ts").over(_in_turn()))
    compared = delivered.select(
        "order_purchase_ts", "has_discount", F.least(F.row_number().over(_in_turn()) - 1, F.lit(2)).alias("earlier_orders"),
        F.coalesce(follows < within_days * 86_400_000_000, F.lit(False)).alias("followed"),
    ).filter(F.col("order_purchase_ts") < _moment(before))
    given = F.col("has_discount") == 1
    counts = compared.groupBy("earlier_orders").agg(
        F.count_if(given).alias("discounted"), F.count_if(~given).alias("full_price"),
        F.count_if(given & F.col("followed")).alias("a"), F.count_if(~given & F.col("followed")).alias("b"))
    n, m = F.col("discounted"), F.col("full_price")
    p, q = F.when(n > 0, F.col("a") / n), F.when(m > 0, F.col("b") / m)
    margin = F.when((n > 0) & (m > 0), 196 * F.sqrt(p * (1 - p) / n + q * (1 - q) / m))
    return counts.select(
        "earlier_orders", "discounted", "full_price", *[round_half_away(c, 6).alias(name) for name, c in (
            ("discounted_pct", 100 * p), ("full_price_pct", 100 * q), ("effect", 100 * (p - q)), ("margin", margin))])


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The places where each person lived, as versions that follow each other in time.

    An account tells the place at its earliest purchase; accounts without a purchase time, city or state tell nothing.
    """
    used = orders.groupBy("customer_id").agg(F.min(parse_ts("order_purchase_timestamp")).alias("at")).filter("at is not null")
    told = customers.dropDuplicates(["customer_id"]).join(used, "customer_id").select(
        "customer_unique_id", "customer_id", "at", place_name("customer_city").alias("city"), F.col("customer_state").alias("state"),
    ).filter("city is not null and state is not null")
    in_time = Window.partitionBy("customer_unique_id").orderBy("at", "customer_id")
    place = F.struct("city", "state")
    moved = told.withColumn("moved", F.coalesce(F.lag(place).over(in_time) != place, F.lit(True)))
    return moved.filter("moved").select(
        "customer_unique_id", F.row_number().over(in_time).alias("version"), "city", "state", F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"))


def orders_with_address(bought: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every purchase with the version of its person's address that was valid then, if one was."""
    fits = (F.col("purchased") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("purchased") < F.col("valid_to")))
    a = addresses.withColumnRenamed("customer_unique_id", "person")
    return bought.join(a, (F.col("customer_unique_id") == F.col("person")) & fits, "left").drop("person")
