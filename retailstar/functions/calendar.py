"""Calendar attributes of order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """Integer key of a date: ``(y AND -2048) XOR (y*2048 + m*64 + d)``.

    This is the hash code the warehouse has always used as its date key, so
    2019-01-05 gives 4134981.  Computed in 32-bit integers.
    """
    d = _col(col)
    y = F.year(d)
    packed = y * F.lit(2048) + F.month(d) * F.lit(64) + F.dayofmonth(d)
    return y.bitwiseAND(F.lit(-2048)).bitwiseXOR(packed).cast("int")


def day_name(col: Column | str) -> Column:
    """Upper-case English day name, such as ``SATURDAY``."""
    return F.upper(F.date_format(_col(col), "EEEE"))


def month_name(col: Column | str) -> Column:
    """Upper-case English month name, such as ``JANUARY``."""
    return F.upper(F.date_format(_col(col), "MMMM"))


def _is_weekend(d: Column) -> Column:
    # dayofweek numbers Sunday 1 to Saturday 7.
    return F.dayofweek(d).isin(1, 7)


def weekday_flag(col: Column | str) -> Column:
    """1 from Monday to Friday, 0 on Saturday and Sunday."""
    return F.when(_is_weekend(_col(col)), F.lit(0)).otherwise(F.lit(1))


def day_type(col: Column | str) -> Column:
    """``Weekend`` on Saturday and Sunday, else ``Weekday``."""
    return F.when(_is_weekend(_col(col)), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def season(col: Column | str) -> Column:
    """Meteorological season of a date: Dec-Feb Winter, Mar-May Spring,
    Jun-Aug Summer, Sep-Nov Fall."""
    m = F.month(_col(col))
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def year_month(col: Column | str) -> Column:
    """The date written as ``yyyy-MM``."""
    return F.date_format(_col(col), "yyyy-MM")
