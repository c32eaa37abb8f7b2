"""A usage table that may leave the organisation.

Emails are replaced by pseudonyms: an HMAC-SHA256 with a secret key, which
nobody can compute from an email without the key. Accounts whose creation year,
activity and services are shared by too few people are withheld.

The key reaches the tasks as a row of data and never as a literal, so it
stands in no query plan, log or output.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF
from acctscope.plans import usage
from acctscope.plans.jobs import job_dir, publish
from acctscope.plans.services import SERVICES
from acctscope.sources.scratch import ScratchTable

SECRET_VARIABLE = "USAGE_PSEUDONYM_SECRET"
BLOCK = 64  # bytes that SHA-256 takes at a time
COMBINATION = ("created_year", "active_user", "services")
_session_secret = secrets.token_bytes(32)


def given_secret() -> bytes:
    """The secret of the environment; without one, a new secret that ends with this process."""
    return os.environ.get(SECRET_VARIABLE, "").encode() or _session_secret


def with_persons(rows: DataFrame, secret: bytes) -> DataFrame:
    """``rows`` with the column person, the keyed hash of ``email``, in place of the email."""
    if len(secret) > BLOCK:
        raise ValueError(f"the secret may have at most {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    pads = [(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))]
    keys = rows.sparkSession.createDataFrame(pads, "_inner binary, _outer binary")
    inner = F.unhex(F.sha2(F.concat("_inner", F.encode("email", "UTF-8")), 256))
    person = F.when(F.col("email").isNotNull(), F.sha2(F.concat("_outer", inner), 256))
    return rows.crossJoin(F.broadcast(keys)).withColumn("person", person).drop("_inner", "_outer", "email")  # one key row


def shareable_usage_job(
    tables: dict[str, DataFrame], output_dir: str, secret: bytes, as_of=DEFAULT_AS_OF, min_group: int = 10
) -> DataFrame:
    """Publish the shareable rows of the enriched account table, and how many rows were withheld.

    A row is released if at least ``min_group`` persons share its year,
    activity and services. The number of withheld rows is in ``withheld_rows``.
    """
    out = output_dir.rstrip("/")
    counted = F.concat_ws(",", *(F.when(F.col(s.counted).isNotNull(), s.code) for s in SERVICES))
    enriched = usage.usage_frame(tables, as_of).select(
        "email", F.year("created_month").alias("created_year"), "active_user", counted.alias("services")
    )
    rows = ScratchTable(with_persons(enriched, secret).select("person", *COMBINATION), "persons")
    groups = rows.rows.groupBy(*COMBINATION).agg(F.count_distinct("person").alias("_persons"))
    same = [rows.rows[c].eqNullSafe(groups[c]) for c in COMBINATION]
    released = rows.rows.join(groups.where(F.col("_persons") >= min_group), same, "left_semi")
    table = publish(released, f"{out}/shareable_usage")
    number = table.agg(F.count("*").alias("released_rows"))
    withheld = rows.rows.agg(F.count("*").alias("rows")).join(number, how="cross").select(  # two single rows
        "released_rows", (F.col("rows") - F.col("released_rows")).alias("withheld_rows")
    )
    publish(withheld, f"{out}/withheld_rows")
    rows.delete()
    return table


def shareable_usage_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_group: int = 10) -> DataFrame:
    """The shareable usage table of ``root``, with the secret that the environment gives."""
    out = job_dir(spark, "shareable_usage", root, as_of, min_group)
    return shareable_usage_job(usage.load_sources(spark, root), out, given_secret(), as_of, min_group)
