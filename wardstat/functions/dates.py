"""Registry date parsing and date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_registry_date(text: str) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight ASCII digits; return null for any other text.

    Integer arithmetic is several times faster here than a date formatter, which throws and catches
    an exception for every invalid date.
    """
    date_int = f"try_cast({text} AS INT)"
    year = f"{date_int} DIV 10000"
    month = f"{date_int} DIV 100 % 100"
    day = f"{date_int} % 100"
    month_start = f"add_months(DATE '0001-01-01', int(12 * ({year}) + {month} - 13))"
    # The cast alone would accept a sign and padding, so the first and last characters must be digits.
    is_eight_digits = (
        f"octet_length({text}) = 8 AND {text} >= '0001' AND {text} <= '99991231'"
        f" AND substring(binary({text}), 8) BETWEEN binary('0') AND binary('9')"
    )
    is_valid_date = (
        f"{month} >= 1 AND {month} <= 12 AND {day} >= 1"
        f" AND ({day} <= 28 OR {day} <= day(last_day({month_start})))"
    )
    return F.expr(
        f"IF({is_eight_digits} AND {is_valid_date}, date_add({month_start}, {day} - 1), NULL)"
    )


def is_blank_date(text: str) -> Column:
    """Check for the registry's missing-date markers: null, an empty string or ``-1``."""
    return F.expr(f"coalesce({text} IN ('', '-1'), TRUE)")


def days_between(start: str, end: str) -> Column:
    """Return the number of days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.expr(f"datediff({end}, {start})")


def shift_days(date: str, days: int) -> Column:
    """Add ``days`` to ``date``; a negative value gives an earlier date."""
    return F.expr(f"date_add({date}, {days})")


def age_in_years(birth_date: str, as_of_date: str) -> Column:
    """Return the age in completed years on ``as_of_date``, or null if that precedes ``birth_date``.

    A 29 February birthday falls on 28 February in non-leap years.
    """
    year_diff = f"(year({as_of_date}) - year({birth_date}))"
    is_before_birthday = f"add_months({birth_date}, 12 * {year_diff}) > {as_of_date}"
    return F.expr(
        f"IF({birth_date} <= {as_of_date}, {year_diff} - int({is_before_birthday}), NULL)"
    )
