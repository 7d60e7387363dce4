"""The six record validity rules.

Each rule is a boolean Column that is true for an *invalid* row, false for a
valid one and null when an input it tests is missing (the rule is undecided).
Rules are keyed by the names the cleaning reports print.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.dates import calendar_day


def rule_age_range(col: str = "age", lo: int = 0, hi: int = 120) -> Column:
    """Age below ``lo`` or above ``hi``; both bounds are valid."""
    return (F.col(col) < lo) | (F.col(col) > hi)


def rule_negative_income(col: str = "income") -> Column:
    """Income below zero; zero, negative zero and NaN pass."""
    return F.col(col) < 0


def rule_negative_avg_price(col: str = "purchase_avg_price") -> Column:
    """Extracted purchase average price below zero."""
    return F.col(col) < 0


def rule_negative_login_count(col: str = "login_count") -> Column:
    """Extracted login count below zero (after truncation toward zero)."""
    return F.col(col) < 0


def rule_date_order(first: str = "registration_date", last: str = "last_login") -> Column:
    """Registered on a later calendar day than the last login; the same day passes."""
    return calendar_day(F.col(first)) > calendar_day(F.col(last))


def rule_phone_letters(col: str = "phone_number") -> Column:
    """Phone number holding an ASCII letter, such as an ``x12`` extension or ``N/A``."""
    return F.col(col).rlike("[a-zA-Z]")


def default_rules() -> dict[str, Column]:
    """The six rules in report order, under their report names."""
    return {
        "age异常": rule_age_range(),
        "income异常": rule_negative_income(),
        "avg_price异常": rule_negative_avg_price(),
        "login_count异常": rule_negative_login_count(),
        "注册时间异常": rule_date_order(),
        "电话格式异常": rule_phone_letters(),
    }
