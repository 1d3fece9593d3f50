"""Column expressions: text coercion, labels and measures, all JVM-side."""

from starmart.functions.coerce import parse_order_timestamp, plain_number, whole_number
from starmart.functions.measures import (
    cell_freight_with_tax,
    delivery_flag,
    delivery_status,
    freight_tax,
    freight_tax_rate,
    freight_with_tax,
    line_revenue,
    ratio_pct,
    status_or_unknown,
)
from starmart.functions.text import date_text, first_word, full_name, last_word, money_text, number_text, percent_text

__all__ = [
    "cell_freight_with_tax", "date_text", "delivery_flag", "number_text", "delivery_status", "first_word", "freight_tax",
    "freight_tax_rate", "freight_with_tax", "full_name", "last_word", "line_revenue",
    "money_text", "parse_order_timestamp", "percent_text", "plain_number", "ratio_pct",
    "status_or_unknown", "whole_number",
]
