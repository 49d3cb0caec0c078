"""Column-level functions: normalisation, parsing, business rules and measures."""

from tagfunnel.functions.measures import money_sum, nz, percent_half_up, ratio
from tagfunnel.functions.parsing import (
    is_iso_day,
    parse_mixed_date,
    parse_plain_number,
    parse_strict_day,
)
from tagfunnel.functions.rules import (
    aging_bucket,
    calendar_month,
    campaign_aging_bucket,
    conversion_period,
    crm_channel,
    day_part,
    hour_label,
    month_label,
    month_start,
    monthly_aging_bucket,
    months_from,
    send_channel,
)
from tagfunnel.functions.text import (
    bare_sale_key,
    brand_key,
    normalize_brand,
    normalize_key,
    sale_key,
    strip_space,
    title_words,
)

__all__ = [
    "aging_bucket", "calendar_month", "bare_sale_key", "brand_key", "campaign_aging_bucket", "conversion_period", "crm_channel",
    "day_part", "hour_label", "is_iso_day", "money_sum", "month_label", "month_start",
    "monthly_aging_bucket", "months_from", "normalize_brand", "normalize_key", "nz",
    "parse_mixed_date", "parse_plain_number", "parse_strict_day", "percent_half_up",
    "ratio", "sale_key", "send_channel", "strip_space", "title_words",
]
