"""Business constants and tuning knobs, gathered in one frozen settings object.

Every operator takes a ``Settings`` (or uses ``DEFAULT``), so thresholds are parameters rather than literals
scattered through the code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


# Acquisition channels: (channel_id, channel_name, channel_type, cac, assignment weight).
DEFAULT_CHANNELS: tuple[tuple[str, str, str, str, float], ...] = (
    ("CH001", "Google Ads", "paid", "45", 0.25),
    ("CH002", "Organic Search", "organic", "5", 0.30),
    ("CH003", "Email Campaign", "owned", "12", 0.15),
    ("CH004", "Social Media Ads", "paid", "38", 0.15),
    ("CH005", "Referral", "referral", "18", 0.05),
    ("CH006", "Direct", "direct", "0", 0.10),
)

# Expected customer lifespan in years by delivered order count: (minimum orders, years), highest band first.
DEFAULT_LIFESPANS: tuple[tuple[int, float], ...] = ((6, 4.0), (3, 2.5), (2, 1.5), (1, 1.0))


@dataclass(frozen=True)
class Settings:
    """Thresholds, dates and seeds shared by the whole pipeline."""

    as_of: str = "2018-10-17 00:00:00"
    calendar_start: str = "2016-01-01"
    calendar_end: str = "2019-12-31"
    seed: int = 42
    margin: str = "0.40"

    # simulated discounts: share of orders discounted and the discount rate range
    discount_share: float = 0.15
    discount_rate_min: float = 0.05
    discount_rate_span: float = 0.25
    channels: tuple = DEFAULT_CHANNELS

    # cleaning
    iqr_factor: float = 1.5
    value_tiers: tuple = (("low", 50), ("medium", 150), ("high", 500))
    churn_days: int = 180

    # leakage
    deep_discount_pct: float = 20.0
    expensive_price: float = 200.0
    late_claim_rate: float = 0.08
    late_refund_rate: float = 0.40
    heavy_weight_g: float = 5000.0
    freight_ratio: float = 0.30
    high_value_quantile: float = 0.80
    pricing_min_orders: int = 5
    pricing_range_pct: float = 50.0
    pricing_below_median: float = 0.8

    # lifetime value
    clv_margin: float = 0.40
    data_span_years: float = 2.0
    lifespans: tuple = DEFAULT_LIFESPANS

    # churn
    test_share: float = 0.2
    cv_folds: int = 5
    cv_parallelism: int = 8  # model fits submitted at once; above cv_folds, so that no boosted fit waits for another
    risk_edges: tuple = (0.33, 0.66)

    # execution
    rank_buckets: int = 0  # 0 means the session's default parallelism

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
