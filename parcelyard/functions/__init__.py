"""Column expressions: keys, dates, zips, ratios, distances and tiers."""

from parcelyard.functions.columns import (
    IMPACT_TIERS, OPEN_END_DATE, TIER_1, TIER_2, TIER_3, TIER_4, TIER_5,
    date_key, date_key_within, date_spine, day_of_week_sunday0, expand_ranges,
    haversine_km, impact_tier, month_label, nan_to_null, normalize_zip,
    safe_ratio, surrogate_key, tier_risk_bonus,
)

__all__ = [
    "IMPACT_TIERS", "OPEN_END_DATE", "TIER_1", "TIER_2", "TIER_3", "TIER_4", "TIER_5",
    "date_key", "date_key_within", "date_spine", "day_of_week_sunday0", "expand_ranges",
    "haversine_km", "impact_tier", "month_label", "nan_to_null", "normalize_zip",
    "safe_ratio", "surrogate_key", "tier_risk_bonus",
]
