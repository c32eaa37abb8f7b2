"""Tolerant date parsers for text dates as the exports deliver them.

Every parser returns NULL for text that is not a real calendar date (for
example the 31st of a 30-day month) instead of failing the job, which is what
ANSI mode would do with ``to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted for day/month/year text once '-' and ' ' separators are
# written as '/': the month as a number, a short name or a full name.
DAY_MONTH_YEAR_FORMATS = ("d/M/yyyy", "d/MMM/yyyy", "d/MMMM/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix(c: Column | str, n: int | None) -> Column:
    """First ``n`` characters of a text column, or the whole text when n is None."""
    c = _col(c)
    return c if n is None else F.substring(c, 1, n)


def parse_compact_date(c: Column | str, n: int | None = 8) -> Column:
    """Date from the leading ``yyyyMMdd`` of a directory timestamp such as ``20220801120000.0Z``."""
    return F.try_to_date(prefix(c, n), "yyyyMMdd")


def parse_compact_month(c: Column | str) -> Column:
    """First day of the month from the leading ``yyyyMM`` of a directory timestamp."""
    return F.try_to_date(prefix(c, 6), "yyyyMM")


def parse_iso_date(c: Column | str, n: int | None = 10) -> Column:
    """Date from leading ``yyyy-MM-dd`` text."""
    return F.try_to_date(prefix(c, n), "yyyy-MM-dd")


def parse_day_month_year(c: Column | str, n: int | None = None) -> Column:
    """Day/month/year text (``27/12/2021``, ``27-12-2021``, ``27 Dec 2021``) to a date.

    ``n`` limits the parse to the first n characters, which drops a trailing
    time of day such as ``27/12/2021 17:12:28``.
    """
    text = F.translate(prefix(c, n), "- ", "//")
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DAY_MONTH_YEAR_FORMATS])


def snapshot_date_of(source: Column | str) -> Column:
    """The ``yyyy-mm-dd`` date written in a snapshot file name."""
    found = F.regexp_extract(_col(source), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(found, F.lit("")), "yyyy-MM-dd")
