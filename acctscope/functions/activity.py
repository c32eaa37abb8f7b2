"""Activity of an account against an as-of date, with unknown kept unknown."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# As-of date used when none is given: the last day covered by the extracts.
DEFAULT_AS_OF = "2022-08-31"


def as_date(value: Column | str | dt.date | None) -> Column:
    """A literal or column as-of date; None means today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def activity_cutoff(as_of: Column | str | dt.date | None, months: int) -> Column:
    """as_of minus ``months`` calendar months, the day clamped to the month end."""
    return F.add_months(as_of_col(as_of), -months)


def as_of_col(as_of: Column | str | dt.date | None) -> Column:
    return as_date(as_of)


def classify_active(
    created: Column | str,
    last_login: Column | str,
    as_of: Column | str | dt.date | None,
    months: int,
) -> Column:
    """'yes' / 'no' / NULL activity within ``months`` of as_of.

    NULL creation date gives NULL; creation on or after the cut-off gives
    'yes'; otherwise an unknown last login stays unknown (NULL), a last login
    on or after the cut-off gives 'yes' and anything else 'no'.
    """
    created = F.col(created) if isinstance(created, str) else created
    last_login = F.col(last_login) if isinstance(last_login, str) else last_login
    cutoff = activity_cutoff(as_of, months)
    unknown = F.lit(None).cast("string")
    return (
        F.when(created.isNull(), unknown)
        .when(created >= cutoff, F.lit("yes"))
        .when(last_login.isNull(), unknown)
        .when(last_login >= cutoff, F.lit("yes"))
        .otherwise(F.lit("no"))
    )
