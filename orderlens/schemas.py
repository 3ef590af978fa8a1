"""Declared schemas of the nine raw marketplace tables and the money type used throughout."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S),
    ),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "raw_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S), ("payment_installments", I),
        ("payment_value", D),
    ),
    "raw_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "raw_categories": _schema(("product_category_name", S), ("product_category_name_english", S)),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
}

# Columns that an export may hold; they are read when present.
OPTIONAL_COLUMNS: dict[str, T.StructType] = {
    "raw_orders": _schema(("discount_amount", D), ("channel_id", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
