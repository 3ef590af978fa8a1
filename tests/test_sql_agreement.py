"""Each query against its plain-SQL statement run by DuckDB on the same tables (scale 0.01)."""

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from orderlens import jobs
from orderlens.oracle import ORACLE_SQL
from orderlens.schemas import RAW_TABLES


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    sf = os.path.join(data_root, "sf0.01")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t + '.parquet')}')")
    return con, sf


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, duck, name):
    con, sf = duck
    got = getattr(jobs, name)(spark, sf)
    res = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert set(cols) == set(got.columns), (cols, got.columns)
    actual = got.select(*cols).collect()
    assert len(actual) == len(expected)
    assert _rows(actual) == _rows(expected)


NARROWED_QUANTILE_QUERIES = ("impute_orders", "winsorize_orders", "impute_products", "rfm_scores",
                           "high_ltv_discount_leakage", "clv_tier_stats", "warehouse_checks", "clv_by_segment",
                           "freight_spread_by_category")


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd, t + '.parquet')}')")
    got = getattr(jobs, name)(spark, odd)
    res = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    assert _rows(got.select(*cols).collect()) == _rows(res.fetchall())
