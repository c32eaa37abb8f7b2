"""Text rules for missing values, first-match replacement and email keys.

The exports mark missing values in three different ways, depending on the tool
that wrote them, so each source names its rule:

* ``table_text``: single-file table exports. A NULL is an empty field, so it
  becomes ``''``; only the literal text ``NA`` is missing.
* ``folder_text``: stacked folder exports. Both ``''`` and ``NA`` are missing.
* ``blank_to_null``: spreadsheet exports. Only ``''`` is missing; ``NA`` is text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def table_text(c: Column | str) -> Column:
    """NULL becomes '' and then the exact text 'NA' becomes NULL."""
    return F.nullif(F.coalesce(_col(c), F.lit("")), F.lit(MISSING_TEXT))


def folder_text(c: Column | str) -> Column:
    """'' and the exact text 'NA' become NULL; anything else is kept as is."""
    c = _col(c)
    return F.when(c.isin("", MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c: Column | str) -> Column:
    """Only the blank text '' becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def replace_first(c: Column | str, pattern: str, replacement: str) -> Column:
    """Replace only the first match of a regular expression.

    ``regexp_replace`` replaces every match; anchoring a lazy prefix makes it
    stop after the first. ``replacement`` is literal text.
    """
    escaped = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), f"^(.*?){pattern}", f"$1{escaped}")


def normalize_email(c: Column | str) -> Column:
    """Email key with white space removed at both ends and lower-cased.

    Returns NULL when nothing is left, so that an empty address matches nothing.
    """
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.nullif(F.lower(trimmed), F.lit(""))
