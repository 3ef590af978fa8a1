"""Faulty raw rows, set aside with their reasons before the warehouse is built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import parse_ts

TIMES = {
    "bad_purchase": "order_purchase_timestamp", "bad_approval": "order_approved_at",
    "bad_delivery": "order_delivered_customer_date", "bad_estimate": "order_estimated_delivery_date",
}
# By table: each reason, the column that must name a known row, and the table whose first column holds the known ones.
REFERENCES = {
    "raw_orders": (("no_account", "customer_id", "raw_customers"),),
    "raw_order_items": (("no_order", "order_id", "raw_orders"), ("no_product", "product_id", "raw_products"),
                        ("no_seller", "seller_id", "raw_sellers")),
    "raw_payments": (("no_order", "order_id", "raw_orders"),),
    "raw_reviews": (("no_order", "order_id", "raw_orders"),),
    "raw_products": (("no_category", "product_category_name", "raw_categories"),),
}


def _reasons(found: list[Column]) -> Column:
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def with_reasons(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every row of the tables with its ``reasons``, an empty array for sound rows.

    References are checked against the full tables, so a row isn't faulty because the row it names is.
    """
    checked = {}
    for name, df in tables.items():
        found = [F.when(F.col(c).isNotNull() & parse_ts(c).isNull(), F.lit(reason)) for reason, c in TIMES.items()
                 if c in df.columns]
        out = df
        for reason, column, other in REFERENCES.get(name, ()):
            key = tables[other].columns[0]
            known = tables[other].select(F.col(key).alias(f"__{reason}")).filter(F.col(key).isNotNull()).distinct()
            out = out.join(known, F.col(column) == F.col(f"__{reason}"), "left")
            found.append(F.when(F.col(f"__{reason}").isNull(), F.lit(reason)))
        checked[name] = out.select(*df.columns, _reasons(found).alias("reasons"))
    return checked


def fault_counts(checked: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, value of the table's first column and reason; a row counts under each of its reasons."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"),
                  F.explode("reasons").alias("reason"))
        for name, df in checked.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "row_key", "reason").agg(
        F.count(F.lit(1)).alias("row_count"))
