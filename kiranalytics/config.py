"""Business rules and defaults shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Regions a customer record may carry, exactly as spelled in the feeds.
REGIONS = ("North", "South", "East", "West", "Central", "Northeast")

# Key prefixes that valid feed records must start with.
CUSTOMER_ID_PREFIX = "CUST-"
ORDER_ID_PREFIX = "ORD-"
SKU_PREFIX = "SKU-"

# Accepted range of a line's unit price (amount / count), in rupees.
MIN_UNIT_PRICE = 10
MAX_UNIT_PRICE = 100000

# SKU category by the first digit after the SKU prefix.
SKU_CATEGORIES = {"1": "Electronics", "2": "Clothing", "3": "Books", "4": "Home"}

# Region given to orders whose mobile matches no customer.
UNKNOWN = "Unknown"

# Value segments from the spend percentiles, highest first: (name, percentile).
SEGMENTS = (
    ("VIP", 0.8),
    ("High Value", 0.6),
    ("Medium Value", 0.4),
    ("Low Value", 0.2),
)
LOWEST_SEGMENT = "Minimal"

# Churn risk thresholds in days since the last order.
HIGH_RISK_DAYS = 45
MEDIUM_RISK_DAYS = 30

# Quality score penalties and grade floors.
QUALITY_PENALTIES = {
    "duplicate_mobiles": 10,
    "missing_names": 5,
    "duplicate_order_ids": 10,
    "zero_amounts": 5,
    "negative_amounts": 10,
    "low_integrity": 15,
}
INTEGRITY_FLOOR = 95.0
GRADES = (("Excellent", 95), ("Good", 85), ("Fair", 70))
LOWEST_GRADE = "Poor"


@dataclass(frozen=True)
class KpiParams:
    """Parameters of a KPI run. ``as_of`` replaces the wall clock everywhere."""

    as_of: dt.datetime = dt.datetime(2026, 1, 1)
    window_days: int = 30
    top_n: int = 10
    top_spenders_days: int = 30
    top_spenders_limit: int = 10
    region1: str = "North"
    region2: str = "South"
    regions: tuple = field(default=REGIONS)


def ts(value: str | dt.datetime) -> dt.datetime:
    """Accept an ISO text or a datetime for an ``as_of`` parameter."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)
