"""Date ranges and the calendar columns used as grouping keys in reports."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def response_day(timestamp_expr: str) -> Column:
    """Return the date of the timestamp."""
    return F.expr(f"CAST({timestamp_expr} AS date) AS response_day")


def response_month(timestamp_expr: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({timestamp_expr} AS date), 'month') AS response_month")


def response_year(timestamp_expr: str) -> Column:
    """Return the calendar year of the timestamp."""
    return F.expr(f"year({timestamp_expr}) AS response_year")


def response_quarter(timestamp_expr: str) -> Column:
    """Return the calendar quarter of the timestamp, from 'Q1' (January to March) to 'Q4'."""
    return F.expr(f"concat('Q', quarter({timestamp_expr})) AS response_quarter")
