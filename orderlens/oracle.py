"""SQL (DuckDB dialect) that states the expected result of a query, keyed by query name.

Each statement reads the raw tables as views named after them; see ``orderlens.plans.duckdb_sql`` and
``orderlens.plans.duckdb_people_sql``.
"""

from orderlens.plans import duckdb_people_sql as people

ORACLE_SQL: dict[str, str] = {
    "seller_scorecard": people.SELLER_SCORECARD_SQL,
    "delivery_promises": people.DELIVERY_PROMISES_SQL,
    "similar_products": people.SIMILAR_PRODUCTS_SQL,
    "complaint_words": people.COMPLAINT_WORDS_SQL,
    "revenue_change_drivers": people.REVENUE_CHANGE_DRIVERS_SQL,
    "segment_history": people.SEGMENT_HISTORY_SQL,
    "repurchase_timing": people.REPURCHASE_TIMING_SQL,
    "discount_effect": people.DISCOUNT_EFFECT_SQL,
    "address_history_build": people.ADDRESS_HISTORY_SQL,
    "payment_reconciliation": people.PAYMENT_RECONCILIATION_SQL,
    "raw_quarantine_run": people.RAW_QUARANTINE_SQL,
}
