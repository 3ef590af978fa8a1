"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation. The numeric rules are
chosen to be reproducible in any SQL engine:

* money is ``decimal(18,2)``; sums of money are exact;
* a mean of money is taken in whole cents (``sum(cents) / count``), so the one division is the only rounding step;
* rounding to ``n`` places is half away from zero: ``floor(|x|·10ⁿ + 0.5) / 10ⁿ`` with the sign restored;
* a day difference is the floor of elapsed seconds / 86400 (12 hours early is −1, 12 hours late is 0).
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import MONEY

WHITE_SPACE = " \t\n\r\f\v"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: str | Column) -> Column:
    """Zone-less timestamp from text written ``YYYY-MM-DD HH:MM:SS`` after trimming; anything else is NULL."""
    t = F.btrim(col(c), F.lit(WHITE_SPACE))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


@cache
def _accented() -> tuple[str, str]:
    """Lower-case letters that are a base letter with accents, and their base letters."""
    plain = {}
    for code in range(0xC0, 0x2000):
        letter = chr(code)
        base = [c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c)]
        if letter == letter.lower() and len(base) == 1 and base[0] != letter:
            plain[letter] = base[0]
    return "".join(plain), "".join(plain.values())


def place_name(c: str | Column) -> Column:
    """A place's name in lower case, without accents and outer white space."""
    lower = F.lower(F.btrim(col(c), F.lit(WHITE_SPACE)))
    return F.regexp_replace(F.translate(lower, *_accented()), r"\p{M}+", "")


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def dec(value: str | float) -> Column:
    """Exact decimal literal (a float literal would turn decimal arithmetic into double arithmetic)."""
    return F.lit(Decimal(str(value)))


def cents(c: str | Column) -> Column:
    """Whole cents of a money value as a long."""
    return (col(c).cast(MONEY) * 100).cast("long")


def round_half_away(x: str | Column, places: int = 2) -> Column:
    """Round a double half away from zero; NULL stays NULL."""
    x = col(x).cast("double")
    scale = float(10**places)
    whole = F.when(x < 0, -F.floor(-x * scale + 0.5)).otherwise(F.floor(x * scale + 0.5))
    return (whole / scale) if places else whole.cast("double")


def round_money(x: str | Column) -> Column:
    """Round a double amount to cents (half away from zero) and type it as money."""
    return round_half_away(x, 2).cast(MONEY)


def money_mean(c: str | Column) -> Column:
    """Unrounded mean of a money column, computed from exact cent sums."""
    return F.sum(cents(c)).cast("double") / F.count(col(c)) / 100.0


def money_mean_2dp(c: str | Column) -> Column:
    """Mean of a money column rounded half away from zero to cents."""
    return round_half_away(F.sum(cents(c)).cast("double") / F.count(col(c)), 0) / 100.0


def scaled_mean(c: str | Column, places: int = 2) -> Column:
    """Unrounded mean of a double column whose values carry at most ``places`` decimals (summed exactly)."""
    scale = float(10**places)
    return F.sum(F.round(col(c) * scale).cast("long")).cast("double") / F.count(col(c)) / scale


def scaled_mean_2dp(c: str | Column, places: int = 2) -> Column:
    """Mean of a ``places``-decimal double column rounded half away from zero to 2 places."""
    scale = float(10**places)
    total = F.sum(F.round(col(c) * scale).cast("long")).cast("double")
    return round_half_away(total * 100.0 / (F.count(col(c)) * scale), 0) / 100.0


def int_mean(c: str | Column) -> Column:
    """Unrounded mean of an integer column (exact sum, one division)."""
    return F.sum(col(c).cast("long")).cast("double") / F.count(col(c))


def int_mean_2dp(c: str | Column) -> Column:
    """Mean of an integer column rounded half away from zero to 2 places."""
    return round_half_away(F.sum(col(c).cast("long")) * 100.0 / F.count(col(c)), 0) / 100.0


def safe_div(a: Column, b: Column) -> Column:
    """a / b as a double, NULL when b is 0 or NULL."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def pct(part: Column, whole: Column, places: int | None = 2) -> Column:
    """100·part / whole, NULL on a zero base, optionally rounded.

    The rounded value is scaled before the one division, so that an exact tie such as 23 of 4000 is seen as one.
    """
    scale = float(10 ** (places or 0))
    value = F.when(whole != 0, F.lit(100.0 * scale) * part.cast("double") / whole.cast("double"))
    return value if places is None else round_half_away(value, 0) / scale


def money_pct(part: Column, whole: Column, places: int | None = 2) -> Column:
    """100·part / whole for money amounts, taken on exact cents."""
    return pct(cents(part), cents(whole), places)


def floor_days(end: str | Column, start: str | Column) -> Column:
    """Whole days from start to end, floored: floor(elapsed seconds / 86400)."""
    seconds = F.timestamp_diff("SECOND", col(start), col(end))
    return F.floor(seconds / 86400).cast("int")


def epoch_micros(ts: str | Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col(ts))


def keyed_uniform(salt: str, key: str | Column, seed: int = 42) -> Column:
    """Reproducible draw in [0, 1): first 8 hex digits of md5('<seed>:<salt>:<key>') / 2³².

    Unlike ``rand()``, the value depends only on the key, never on partitioning or row order.
    """
    text = F.concat(F.lit(f"{seed}:{salt}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / 4294967296.0


def date_id(ts: str | Column) -> Column:
    """Integer yyyymmdd key of a timestamp's date."""
    t = col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def year_month(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def month_index(d: str | Column) -> Column:
    """12·year + month, so that the difference of two indexes counts calendar months."""
    return F.year(col(d)) * 12 + F.month(col(d))


def ceil_div(a: Column, b: Column) -> Column:
    """Ceiling of a / b for non-negative longs a and positive b, in exact integer arithmetic."""
    return F.floor((a + b - 1) / b)
