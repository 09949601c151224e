"""Calendar columns of a review date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review date must be written exactly like 2015-07-04.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(col) -> Column:
    """The date of a ``yyyy-MM-dd`` string, or null when it is not a real date.

    ``2015/07/04``, ``2014-6-3``, ``2016-13-01`` and ``2015-02-30`` all give
    null; impossible days are rejected.  The shape is checked first, so a
    plain cast, much cheaper than parsing by a pattern, reads the rest.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_SHAPE), c.try_cast("date"))


def month_index(date) -> Column:
    """``year * 12 + month``: consecutive months, December next to January."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 12 + F.month(d)).cast("int")


def period(date, grain: str) -> Column:
    """Calendar ``year`` or ``month`` index of a date column."""
    d = F.col(date) if isinstance(date, str) else date
    if grain == "year":
        return F.year(d).cast("int")
    if grain == "month":
        return month_index(d)
    raise ValueError(f"unknown grain {grain!r}; use 'year' or 'month'")


def period_name(grain: str) -> str:
    """Column name of the period key of a grain."""
    return {"year": "year", "month": "month_index"}[grain]
