"""Column-to-column expressions: parsing, labels, calendar features, formatting."""

from tillroll.functions.calendar import (
    calendar_features,
    date_key,
    week_of_month,
    weekday_index,
    weekday_name,
)
from tillroll.functions.formatting import format_metric
from tillroll.functions.labels import (
    CHURN_TIERS,
    churn_tier,
    forecast_bounds,
    payment_type,
    price_category,
    revenue_segment,
    segment_label,
)
from tillroll.functions.parsing import (
    invalid_reason,
    is_valid_line,
    parse_sale_date,
    parse_sale_time,
)

__all__ = [
    "CHURN_TIERS",
    "calendar_features",
    "churn_tier",
    "date_key",
    "forecast_bounds",
    "format_metric",
    "invalid_reason",
    "is_valid_line",
    "parse_sale_date",
    "parse_sale_time",
    "payment_type",
    "price_category",
    "revenue_segment",
    "segment_label",
    "week_of_month",
    "weekday_index",
    "weekday_name",
]
