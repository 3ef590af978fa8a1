"""Sellers, freight, products, reviews, demand and persons over time: hand-made cases and laws that must hold.

Rows built here are made up for the tests.
"""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import customers, demand, persons, products, quarantine, reports, reviews, sellers
from orderlens.sources.raw import read_all, read_raw

TS = "timestamp_ntz"


# products
def _similar(bought):
    buyers = defaultdict(set)
    for product, person in bought:
        buyers[product].add(person)
    out = {}
    for a in buyers:
        near = [(-len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), b, len(buyers[a] & buyers[b])) for b in buyers if b != a]
        for place, (similarity, b, shared) in enumerate(sorted(n for n in near if n[2])[:5], 1):
            out[a, place] = b, shared, -similarity
    return out


@pytest.mark.parametrize("chunk", [2, 200])
def test_similar_products_match_brute_force_with_a_popular_product_and_large_baskets(spark, monkeypatch, chunk):
    monkeypatch.setattr(products, "CHUNK", chunk)
    draw = random.Random(3)
    bought = {("hit", f"u{k}") for k in range(300)} | {(f"p{draw.randrange(25):02}", f"u{draw.randrange(80)}") for _ in range(400)}
    bought |= {(f"p{k:02}", "collector") for k in range(25)} | {("alone", "u999")}
    rows = products.similar_products(spark.createDataFrame(sorted(bought), "product_id string, customer_unique_id string")).collect()
    assert {(r.product_id, r.place): (r.similar_product_id, r.shared_buyers, r.similarity) for r in rows} == _similar(bought)
    assert len(rows) == 26 * 5


def test_buyers_come_from_every_line_of_delivered_orders(table):
    items = table("order_id string, product_id string", ("o1", "a"), ("o1", "b"), ("o1", "b"), ("o2", "c"), ("o3", "a"), ("o4", "d"))
    clean = table("order_id string, order_status string, customer_id string", ("o1", "delivered", "c1"), ("o2", "canceled", "c1"),
                  ("o3", "delivered", "c2"), ("o4", "delivered", None))
    people = table("customer_id string, customer_unique_id string", ("c1", "u"), ("c2", "u"))
    assert sorted(map(tuple, products.product_buyers(items, clean, people).collect())) == [("a", "u"), ("b", "u")]


# freight
def test_least_squares_finds_the_plane_and_allows_for_columns_that_do_not_vary(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(5000, 3, (200, 2))
    rows = [(float(a), float(b), 7.0, 2 + 0.5 * float(a) - 3 * float(b)) for a, b in x]
    constant, slopes = sellers.least_squares(spark.createDataFrame(rows, "a double, b double, c double, y double"), "y", ["a", "b", "c"])
    assert constant == pytest.approx(2, abs=1e-5) and slopes == pytest.approx([0.5, -3, 0], abs=1e-8)
    assert all(map(math.isnan, sellers.least_squares(spark.createDataFrame([], "a double, y double"), "y", ["a"])[1]))


def test_freight_is_judged_by_distance_also_where_places_are_missing(spark, table):
    places = table("geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
                   (0, 0, "São Tomé", "AA"), (0, 0, "São Tomé", "AA"), (0, 2, "SAO TOME ", "aa"), (0, 11, "far", "BB"), (0, 13, "off", "BB"))
    who = "customer_id string, customer_city string, customer_state string"
    buyers = table(who, ("near", "sao tome", "AA"), ("state", "nowhere", "BB"), ("lost", "nowhere", "ZZ"))
    shops = table("seller_id string, seller_city string, seller_state string", ("s", " são tomé", "AA"))
    goods = table("product_id string, product_weight_g double", ("g", 100), ("heavy", 900), ("unknown", None))
    orders = table("order_id string, customer_id string", ("a", "near"), ("b", "state"), ("c", "lost"), ("d", "state"), ("d", None), ("e", "near"))
    line = "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double"
    lines = [("a", 1, "g", "s", 10, 5), ("a", 1, "g", "s", 10, 5), ("b", 1, "g", "s", 10, 25), ("c", 1, "g", "s", 10, 9),
             ("d", 1, "heavy", "s", 10, 33), ("e", 1, "unknown", "s", 10, 9), ("e", 2, "g", "s", 10, 0), ("gone", 1, "g", "s", 10, 5)]
    found = {(r.order_id, r.order_item_id): r for r in sellers.freight_audit(
        orders, table(line, *lines), buyers, goods, shops, places).collect()}
    assert len(found) == 7
    degree = math.pi * 6371 / 180
    assert found["a", 1].distance_km == 0 and found["b", 1].distance_km == pytest.approx(11 * degree, abs=0.01)
    assert found["c", 1].distance_km is None and found["gone", 1].distance_km is None
    # three fitted lines lie on one plane; a free line is measured against it, but doesn't shape it
    assert [found[k, 1].expected_freight for k in "abd"] == [5, 25, 33] and found["e", 2].excess == -5
    assert found["e", 1].expected_freight is None and not any(r.overbilled for r in found.values())


def test_far_too_much_freight_stands_out(spark, data_root):
    rows = jobs.freight_audit(spark, os.path.join(data_root, "sf0.01"))
    sums = rows.groupBy("overbilled").agg(F.count("*").alias("n"), F.min("excess").alias("least"), F.avg("excess").alias("mean")).collect()
    found = {r.overbilled: r for r in sums}
    assert 0 < found[True].n < found[False].n / 20 and found[True].least > 0 and abs(found[False].mean) < 5


# sellers
def test_an_order_of_two_sellers_counts_for_both(table):
    items = table("order_id string, order_item_id int, seller_id string, price double", ("o1", 1, "a", 10), ("o1", 2, "b", 5), ("o1", 2, "b", 5),
                  ("o1", 3, "b", 5), ("o2", 1, "a", 0.1), ("o3", 1, "a", 7), ("dropped", 1, "b", 99))
    clean = table("order_id string, customer_id string, order_status string, is_late_delivery int, review_score int",
                  ("o1", "x", "delivered", 1, 4), ("o2", "y", "delivered", 0, -1), ("o3", "gone", "canceled", 0, 1), ("o4", "x", "delivered", 0, 5))
    people = table("customer_id string, state string", ("x", "S"), ("y", "T"))
    shops = table("seller_id string", ("a",), ("b",), ("idle",), ("idle too",))
    got = {r.seller_id: tuple(r)[1:] for r in sellers.seller_scorecard(items, clean, people, shops).collect()}
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert got == {
        "a": (3, money("17.10"), 33.33, 50.0, 25.0, 2.5, 1), "b": (1, money(10), 0.0, 100.0, 50.0, 4.0, 2),
        "idle": (0, money(0), None, None, None, None, 3), "idle too": (0, money(0), None, None, None, None, 3)}


def test_a_promise_covers_nineteen_orders_in_twenty(spark):
    rows = [(f"o{k}", "delivered", datetime(2018, 1, 1, 23), datetime(2018, 1, 2 + k, 1), None if k else datetime(2018, 1, 11), 0, "s", "c")
            for k in range(20)]
    columns = f"order_id string, order_status string, order_purchase_ts {TS}, order_delivered_ts {TS}, estimated_delivery {TS}, is_late_delivery int, seller_id string, customer_id string"
    shops = spark.createDataFrame([("s", "A")], "seller_id string, seller_state string")
    people = spark.createDataFrame([("other", "B")], "customer_id string, state string")
    needed = lambda some: tuple(sellers.delivery_promises(spark.createDataFrame(some, columns), people, shops).first())
    assert needed(rows) == ("A", "unknown", 20, 0.0, 10.0, 19)
    assert needed(rows[1:]) == ("A", "unknown", 19, 0.0, None, 20)


# reviews
def test_words_count_once_a_review_in_any_case(table):
    texts = [("r1", "o", 1, "MÁ", "má! má2ma\nruim😀ruim"), ("r1", "o", 1, "MÁ", "má! má2ma\nruim😀ruim"), ("r2", "o", 2, None, "ruim"),
             ("r3", "o", 5, "bom", None), ("r4", "o", 4, None, " 12 "), ("r5", "o", 3, "ruim", "bom"), ("r6", "o", 5, None, "Bom, ma")]
    rows = reviews.complaint_words(table(
        "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string", *texts)).collect()
    odds = lambda b, g: round(math.log((b + 0.5) / (2 - b + 0.5)) - math.log((g + 0.5) / (2 - g + 0.5)), 4)
    assert {r.word: tuple(r)[1:] for r in rows} == {
        "má": (1, 0, odds(1, 0)), "ma": (1, 1, 0.0), "ruim": (2, 0, odds(2, 0)), "bom": (0, 2, odds(0, 2))}


# revenue
def test_effects_add_up_to_the_change_in_revenue(spark, data_root):
    rows = jobs.revenue_change_drivers(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len({r.order_month for r in rows}) > 15
    assert all(abs(r.volume_effect + r.mix_effect + r.value_effect - r.revenue_change) <= Decimal("0.02") for r in rows)


def test_a_month_is_explained_by_orders_mix_and_value(table):
    sold = [("a", "2018-01-05", 10), ("a", "2018-01-06", 20), ("b", "2018-01-07", 50), ("b", "2018-01-08", 50), ("a", "2018-03-01", 30), ("new", "2018-03-02", 8)]
    fact = table(f"order_id int, order_status string, product_id string, order_purchase_ts {TS}, revenue decimal(18,2)",
                 *[(k, "delivered", p, f"{day} 00:00:00", r) for k, (p, day, r) in enumerate(sold)])
    goods = table("product_id string, category_english string", ("a", "a"), ("b", "b"))
    got = {r.category: tuple(map(float, tuple(r)[2:])) for r in reports.revenue_change_drivers(fact, goods).collect()}
    assert got == {"a": (0, -15, 0, 15), "b": (-100, -50, -50, 0), "unknown": (8, 0, 8, 0)}


# faulty rows
def test_faulty_and_sound_rows_add_up_to_the_input(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    faults = jobs.raw_quarantine_run(spark, folder, out_dir=scratch).collect()
    whole = read_all(spark, folder, list(quarantine.REFERENCES))
    for name, rows in whole.items():
        parts = [spark.read.parquet(os.path.join(scratch, kind, f"{name}.parquet")) for kind in ("sound", "faulty")]
        assert Counter(rows.collect()) == Counter(parts[0].collect()) + Counter(parts[1].drop("reasons").collect())
        reasons = parts[1].select(F.explode("reasons")).count()
        assert reasons == sum(r.row_count for r in faults if r.table_name == name)
    assert jobs.monthly_growth(spark, os.path.join(scratch, "sound")).count() > 10  # sound rows are a folder of raw tables


def test_a_row_may_have_several_faults_and_an_unknown_text_is_no_date(table):
    orders = table("order_id string, customer_id string, order_purchase_timestamp string, order_approved_at string",
                   ("o", None, "2017-02-30 14:00:00", None), ("o", None, "2017-02-30 14:00:00", None), ("p", "c", " 2017-02-03 14:00:00 ", "??"))
    known = table("customer_id string", ("c",), ("c",), (None,))
    found = quarantine.with_reasons({"raw_orders": orders, "raw_customers": known})
    assert sorted(tuple(r) for r in quarantine.fault_counts(found).collect()) == [
        ("raw_orders", "o", "bad_purchase", 2), ("raw_orders", "o", "no_account", 2), ("raw_orders", "p", "bad_approval", 1)]


# persons
def _purchases(spark, *rows):
    return spark.createDataFrame([(f"o{k}", who, datetime.fromisoformat(at)) for k, (who, at) in enumerate(rows)],
                                 f"order_id string, customer_unique_id string, purchased {TS}")


def test_return_chances_know_nothing_of_later_days(spark, data_root):
    folder, at = os.path.join(data_root, "sf0.01"), "2018-04-20 00:00:00"
    bought = persons.purchases(read_raw(spark, folder, "raw_orders"), read_raw(spark, folder, "raw_customers")).cache()
    scores = persons.return_scores(persons.fit_return_model(bought, at), bought, at)
    assert persons.return_auc(scores) >= 0.65
    chances = {r.customer_unique_id: r.return_probability for r in scores.collect()}
    past = bought.filter(F.col("purchased") < at).repartition(5)
    later = persons.return_scores(persons.fit_return_model(past, at), past, at).collect()
    assert {r.customer_unique_id for r in later} == set(chances) and not any(r.returned for r in later)
    assert all(abs(chances[r.customer_unique_id] - r.return_probability) < 1e-6 for r in later)


def test_a_return_counts_from_the_day_to_the_last_of_the_period(spark):
    bought = _purchases(spark, ("a", "2018-01-01"), ("a", "2018-04-20"), ("b", "2018-04-19 23:59:59"), ("b", "2018-10-17"), ("c", "2018-04-20"))
    got = {r.customer_unique_id: (r.purchases_before, r.returned) for r in persons.asked(bought, "2018-04-20 00:00:00").collect()}
    assert got == {"a": (1, 1), "b": (1, 0)}


def test_segments_of_a_day_depend_on_earlier_orders_only(spark, data_root):
    wh = jobs._wh(spark, os.path.join(data_root, "sf0.001"), jobs.DEFAULT)
    rows = customers.segment_history(wh.clean_fact, wh.customers_clean, jobs.DEFAULT).collect()
    days, seen = sorted({r.as_of for r in rows}), defaultdict(dict)
    for r in rows:
        seen[r.customer_unique_id][r.as_of] = r
    assert days[-1] == date(2018, 10, 17)
    for own in seen.values():  # once listed, a person stays, and every row names the segment of the one before
        assert sorted(own) == [d for d in days if d >= min(own)]
        assert [own[d].previous_segment for d in sorted(own)] == [None, *[own[d].rfm_segment for d in sorted(own)[:-1]]]
    early = wh.clean_fact.filter(F.col("order_purchase_ts") < "2017-09-01")
    before = customers.segment_history(early, wh.customers_clean, jobs.DEFAULT).filter("as_of <= '2017-09-01'").collect()
    assert sorted(before) == sorted(r for r in rows if r.as_of <= date(2017, 9, 1))
    moves = customers.segment_moves(spark.createDataFrame(rows)).agg(F.sum("persons")).first()[0]
    assert moves == len(rows)


def test_places_follow_each_other_in_time(table):
    orders = table("order_id string, customer_id string, order_purchase_timestamp string", ("1", "a", "2018-01-01 00:00:00"),
                   ("2", "b", "2018-02-01 00:00:00"), ("3", "c", "2018-03-01 00:00:00"), ("4", "d", "2018-04-01 00:00:00"), ("5", "e", "N/A"))
    people = table("customer_id string, customer_unique_id string, customer_city string, customer_state string", ("a", "u", "São X ", "S"),
                   ("a", "u", "São X ", "S"), ("b", "u", "SAO X", "S"), ("c", "u", "Y", "S"), ("d", "u", "sao x", "S"), ("e", "u", "Z", "S"))
    history = persons.address_history(orders, people)
    day = lambda month: datetime(2018, month, 1)
    assert sorted(tuple(r)[1:] for r in history.collect()) == [
        (1, "sao x", "S", day(1), day(3)), (2, "y", "S", day(3), day(4)), (3, "sao x", "S", day(4), None)]
    lived = persons.orders_with_address(persons.purchases(orders, people), history).select("order_id", "version").collect()
    assert sorted(map(tuple, lived)) == [("1", 1), ("2", 1), ("3", 2), ("4", 3)]


def _delivered(spark, *rows):
    return spark.createDataFrame([(f"o{k}", who, datetime.fromisoformat(at), late, cut) for k, (who, at, late, cut) in enumerate(rows)],
                                 f"order_id string, customer_unique_id string, order_purchase_ts {TS}, is_late_delivery int, has_discount int")


def test_persons_still_away_count_as_long_as_they_were_watched(spark):
    rows = _delivered(spark, ("a", "2018-01-01", 0, 0), ("a", "2018-01-11", 1, 0), ("b", "2018-01-01", 0, 0), ("b", "2018-01-21", 0, 0),
                      ("c", "2018-10-02", 0, 0), ("d", "2018-01-01", 1, 0))
    assert [tuple(r) for r in persons.repurchase_timing(rows, "2018-10-17 00:00:00").orderBy("day").collect()] == [
        ("on_time", 10, 3, 1, pytest.approx(2 / 3)), ("on_time", 20, 1, 1, 0.0)]


def test_discounts_are_compared_among_persons_with_as_many_earlier_orders(spark):
    rows = _delivered(spark, ("a", "2018-01-01", 0, 1), ("a", "2018-03-31 23:00:00", 0, 0), ("b", "2018-01-01", 0, 1), ("b", "2018-04-01", 0, 0),
                      ("c", "2018-01-01", 0, 0), ("d", "2018-08-01", 0, 0))
    got = [tuple(r) for r in persons.discount_effect(rows, "2018-07-19 00:00:00").orderBy("earlier_orders").collect()]
    assert got == [(0, 2, 1, 50.0, 0.0, 50.0, pytest.approx(196 * math.sqrt(0.125), abs=1e-6)), (1, 0, 2, None, 0.0, None, None)]


# demand
def test_forecasts_beat_repeating_the_last_week_and_ignore_later_sales(spark, data_root):
    wh = jobs._wh(spark, os.path.join(data_root, "sf0.01"), jobs.DEFAULT)
    weekly = demand.weekly_units(wh.raw("raw_orders"), wh.raw("raw_order_items"), wh.products_clean).cache()
    tested = demand.tested_forecast(weekly, "2018-07-02").cache()
    errors = demand.forecast_errors(tested, weekly, "2018-07-02").first()
    assert errors.forecast_error <= 0.9 * errors.repeating_error
    rows = tested.collect()
    assert len(rows) == 8 * len({r.category for r in rows}) and all(r.forecast >= 0 for r in rows)
    earlier = demand.forecast_weeks(weekly.filter("week < '2018-07-02'"), "2018-07-02").collect()
    assert {(r.category, r.week): r.forecast for r in earlier} == {(r.category, r.week): r.forecast for r in rows}
