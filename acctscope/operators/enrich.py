"""Attach what every service extract holds for an email to each account row.

Instead of one left join per extract (one shuffle of the account table per
service), all extract rows are stacked, tagged with their source, and reduced
in a single aggregate to one *profile* row per email: for each source, the
fields of its first row in stored order (``min_by`` over the row-order key,
which runs partially on the map side, so a hot email is pre-reduced in every
task). The account table is then joined once to the profile.

The join is a left join on the email, NULL-safe so that a NULL key matches a
NULL key. The profile is unique per key, so the join never multiplies account
rows; with adaptive execution Spark broadcasts the profile when its measured
size is small, and splits the account partition of a hot email otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.sources.tables import ROW_ORDER

PROFILE_KEY = "_key"


@dataclass(frozen=True)
class Attachment:
    """One source of the profile: its rows and the fields taken from them.

    ``rows`` has an ``email`` column, the ``_row_order`` key and ``fields``.
    With ``kinds``, rows also have a ``kind`` column, and each of these kinds is
    a source of its own, named by its kind, from one scan of the rows.
    """

    name: str
    rows: DataFrame
    fields: tuple[str, ...]
    kinds: tuple[str, ...] = ()


def exact_key(email: Column) -> Column:
    return email


def email_profile(
    attachments: list[Attachment],
    key: Callable[[Column], Column] = exact_key,
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per key with a struct column per attachment (NULL when absent).

    The struct holds the attachment's fields from its first row in stored
    order, so a present struct with NULL fields still means "the email is in
    that extract".
    """
    frames = []
    for a in attachments:
        frames.append(
            a.rows.select(
                key(F.col("email")).alias(PROFILE_KEY),
                (F.col("kind") if a.kinds else F.lit(a.name)).alias("_src"),
                F.col(ROW_ORDER),
                F.struct(*[F.col(f) for f in a.fields]).alias(f"_p_{a.name}"),
            )
        )
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)
    if drop_null_keys:
        stacked = stacked.where(F.col(PROFILE_KEY).isNotNull())
    firsts = [
        F.min_by(F.col(f"_p_{a.name}"), F.when(F.col("_src") == source, F.col(ROW_ORDER))).alias(source)
        for a in attachments
        for source in a.kinds or (a.name,)
    ]
    return stacked.groupBy(PROFILE_KEY).agg(*firsts)


def attach_profile(
    accounts: DataFrame,
    profile: DataFrame,
    key: Callable[[Column], Column] = exact_key,
    null_safe: bool = True,
) -> DataFrame:
    """Left join of account rows to the profile on ``key(email)``."""
    left = accounts.withColumn("_account_key", key(F.col("email")))
    cond = (
        left["_account_key"].eqNullSafe(profile[PROFILE_KEY])
        if null_safe
        else left["_account_key"] == profile[PROFILE_KEY]
    )
    return left.join(profile, cond, "left").drop("_account_key", PROFILE_KEY)
