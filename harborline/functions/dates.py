"""Date parsing and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

#: Only text that is exactly four digits, '-', two digits, '-', two digits is a date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly; anything else becomes NULL, never an error.

    '2019-3-4', a trailing time, '20190304', padded text and impossible days such
    as '2020-02-30' all give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def as_date(df_schema_type, c: str | Column) -> Column:
    """Keep a DATE column as it is; parse a text column with :func:`strict_date`."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(df_schema_type, DateType):
        return c
    if isinstance(df_schema_type, StringType):
        return strict_date(c)
    return strict_date(c.cast("string"))


def year_month(c: str | Column) -> Column:
    """A date as 'yyyy-MM' text, NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")


def arrival_month(c: str | Column = "actual_arrival_date") -> Column:
    """The month of actual arrival as 'yyyy-MM'; the estimated date is never a fallback."""
    return year_month(c)


def previous_month(month: str | Column) -> Column:
    """The calendar month before a 'yyyy-MM' label, as 'yyyy-MM'."""
    month = F.col(month) if isinstance(month, str) else month
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def month_index(month: str | Column) -> Column:
    """Months since year 0 of a 'yyyy-MM' label, so calendar gaps can be measured."""
    month = F.col(month) if isinstance(month, str) else month
    return (F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1)
