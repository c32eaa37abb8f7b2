"""Column-level building blocks: date parsing, text rules, activity, labels."""

from acctscope.functions.dates import (
    parse_compact_date,
    parse_compact_month,
    parse_day_month_year,
    parse_iso_date,
    snapshot_date_of,
)
from acctscope.functions.text import (
    blank_to_null,
    folder_text,
    normalize_email,
    replace_first,
    table_text,
)
from acctscope.functions.activity import activity_cutoff, classify_active
from acctscope.functions.aggregates import max_strict

__all__ = [
    "activity_cutoff",
    "blank_to_null",
    "classify_active",
    "folder_text",
    "max_strict",
    "normalize_email",
    "parse_compact_date",
    "parse_compact_month",
    "parse_day_month_year",
    "parse_iso_date",
    "replace_first",
    "snapshot_date_of",
    "table_text",
]
