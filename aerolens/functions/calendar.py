"""Calendar fields of a UTC timestamp, as stored with every hourly row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names, Monday first, and January first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def day_of_week(d: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(d)


def time_of_day(hour: Column) -> Column:
    """1 for hours 6-11, 2 for 12-17, 3 for 18-21, else 4."""
    return (
        F.when((hour >= 6) & (hour <= 11), F.lit(1))
        .when((hour >= 12) & (hour <= 17), F.lit(2))
        .when((hour >= 18) & (hour <= 21), F.lit(3))
        .otherwise(F.lit(4))
    )


def weekday_name(dow: Column) -> Column:
    """English weekday name of a Monday-0 weekday number."""
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), dow)


def month_name(month: Column) -> Column:
    """English month name of a month number 1-12."""
    return F.get(F.array(*[F.lit(n) for n in MONTH_NAMES]), month - 1)


def calendar_columns(ts: Column) -> list[Column]:
    """date, hour, day, month, year, day_of_week, is_weekend and time_of_day of a UTC timestamp."""
    dow = day_of_week(ts)
    return [
        F.to_date(ts).alias("date"),
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        dow.alias("day_of_week"),
        F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
        time_of_day(F.hour(ts)).alias("time_of_day"),
    ]
