"""Calendar days read from text, without letting a time or zone offset move the day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day joined by hyphens, one- or two-digit month and day, optionally
# followed by a space or "T" and anything else (a time, an offset).
_DAY_PREFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T]|$)"
# Year-month-day and nothing else, padding optional.
_DAY_ONLY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def calendar_day(text: Column) -> Column:
    """The leading ``yyyy-M-d`` date of ``text`` as a date; null when there is none.

    Slashes, a missing day, an impossible date or leading text give null.
    """
    return F.when(text.rlike(_DAY_PREFIX), text.try_cast("date"))


def plain_day(text: Column) -> Column:
    """``text`` read as exactly ``yyyy-M-d``; null when it is anything else."""
    return F.when(text.rlike(_DAY_ONLY), text.try_cast("date"))


def strict_day(text: Column, what: str = "purchase_date") -> Column:
    """``text`` read as exactly ``yyyy-M-d``; anything else stops the job naming the value."""
    day = plain_day(text)
    return F.when(day.isNotNull(), day).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), F.coalesce(text, F.lit("NULL"))))
    )


def strict_quarter(text: Column) -> Column:
    """Quarter of the year, 1 to 4, of a ``yyyy-M-d`` text; the year is ignored."""
    return F.quarter(strict_day(text))
