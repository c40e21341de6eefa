"""Column expressions on edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.functions import (
    date_key,
    day_type,
    normalize_gender,
    parse_order_date,
    parse_price,
    parse_quantity,
    season,
    strip_control,
    weekday_flag,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_control_removes_tabs_and_line_breaks(spark):
    assert one_column(spark, ["\t a \n", "\x00b\x1f", "c"], strip_control) == ["a", "b", "c"]


def test_parse_price(spark):
    values = ["48.99$", "48.99 $", " 48.99$ ", "$ 48.99", "48.99", "49.0$", "\t48.99", "48.995",
              "0.00$", "-3.50$", "1,069.99$", "free", "", "99999999.99$", "99999999.995$", "1e3", ".5", None]
    assert one_column(spark, values, parse_price) == [
        Decimal("48.99"), Decimal("48.99"), Decimal("48.99"), Decimal("48.99"), Decimal("48.99"),
        Decimal("49.00"), Decimal("48.99"), Decimal("49.00"), Decimal("0.00"), Decimal("-3.50"),
        None, None, None, Decimal("99999999.99"), None, None, None, None,
    ]


def test_parse_quantity(spark):
    values = ["1", " 2", "2 ", "+1", "0", "-4", "two", "1.0", "", None, "2147483647", "2147483648", "007"]
    assert one_column(spark, values, parse_quantity) == [1, 2, 2, 1, 0, -4, None, None, None, None, 2147483647, None, 7]


def test_parse_order_date(spark):
    values = ["2019-01-05 09:30:00", "2019-01-05", "2019-01-05T09:30:00", "05/01/2019 09:30", " 2019-01-05",
              "2021-3-7", "2019-02-30", "2091-01-01 trailing text", "", None, "2019-01-05\t09:30"]
    assert one_column(spark, values, parse_order_date) == [
        dt.date(2019, 1, 5), dt.date(2019, 1, 5), None, None, None, None, None, dt.date(2091, 1, 1), None, None, None,
    ]


def test_normalize_gender(spark):
    values = ["female", "Male", "F", "m", " F", "Female ", "  ", "U", "Non-binary", "\tx\t"]
    assert one_column(spark, values, normalize_gender) == ["F", "M", "F", "m", "F", "F", "", "U", "N", "x"]


def test_calendar(spark):
    dates = [dt.date(2019, 1, 5), dt.date(2019, 1, 7), dt.date(2019, 12, 1), dt.date(2019, 3, 31),
             dt.date(2019, 6, 1), dt.date(2019, 9, 30), dt.date(2091, 12, 31)]
    assert one_column(spark, dates, date_key, "date") == [
        (y & -2048) ^ (y * 2048 + m * 64 + d) for y, m, d in ((x.year, x.month, x.day) for x in dates)
    ]
    assert one_column(spark, dates[:1], date_key, "date") == [4134981]
    assert one_column(spark, dates, weekday_flag, "date") == [0, 1, 0, 0, 0, 1, 1]
    assert one_column(spark, dates, day_type, "date")[:2] == ["Weekend", "Weekday"]
    assert one_column(spark, dates, season, "date") == ["Winter", "Winter", "Winter", "Spring", "Summer", "Fall", "Winter"]
