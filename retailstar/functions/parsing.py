"""Strict parsers for the numeric and date text of the feeds.

Each parser returns NULL when the text is not valid, so that the loaders can
turn a NULL into a reject reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.functions.text import strip_control

# An optional sign, digits, and optionally a point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A date written exactly as yyyy-MM-dd.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Largest magnitude a decimal(10,2) can hold.
PRICE_LIMIT = "99999999.99"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_price(col: Column | str) -> Column:
    """Parse a price such as ``48.99$``, ``$ 48.99`` or ``\\t48.99``.

    Every ``$`` is deleted and blank padding is stripped; what remains must be a
    plain decimal number (no thousands separator, no exponent).  It is rounded
    half away from zero to two places and must fit ``decimal(10,2)``.
    """
    text = strip_control(F.translate(_col(col), "$", ""))
    wide = text.try_cast("decimal(38,2)")
    fits = F.abs(wide) <= F.lit(PRICE_LIMIT).cast("decimal(10,2)")
    return F.when(text.rlike(DECIMAL_TEXT) & fits, wide.cast("decimal(10,2)"))


def parse_quantity(col: Column | str) -> Column:
    """Parse a quantity: optional sign and digits within the 32-bit range."""
    text = strip_control(_col(col))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def order_date_text(col: Column | str) -> Column:
    """The text of an order time before its first space (all of it if none)."""
    return F.substring_index(_col(col), " ", 1)


def parse_order_date(col: Column | str) -> Column:
    """Read the date part of an order time, strictly as ``yyyy-MM-dd``.

    The time of day and any trailing text are dropped.  A leading space, a
    ``T`` separator, one-digit months or days and other layouts give NULL.
    """
    text = order_date_text(col)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
