"""Column expressions shared by the loaders and reports."""

from retailstar.functions.text import strip_control, normalize_gender
from retailstar.functions.parsing import (
    parse_price,
    parse_quantity,
    parse_order_date,
    order_date_text,
)
from retailstar.functions.calendar import (
    date_key,
    day_name,
    month_name,
    weekday_flag,
    day_type,
    season,
    year_month,
)
from retailstar.functions.arrival import arrival_struct, ARRIVAL_COLUMNS

__all__ = [
    "strip_control",
    "normalize_gender",
    "parse_price",
    "parse_quantity",
    "parse_order_date",
    "order_date_text",
    "date_key",
    "day_name",
    "month_name",
    "weekday_flag",
    "day_type",
    "season",
    "year_month",
    "arrival_struct",
    "ARRIVAL_COLUMNS",
]
