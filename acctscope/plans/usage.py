"""Enriched account table and the usage reports made from it.

``usage_frame`` builds the enriched table: cleaned accounts, their activity,
and one profile per email attached by a single join. Every usage report
(service totals, overlaps, single-service users, co-usage) is then read off
**one** aggregate over that table, ``usage_signatures``: rows grouped by the
flags of the services they used, combined map-side, so the whole table is
scanned once for all 150-odd counts instead of once per count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF, classify_active
from acctscope.functions.aggregates import count_when, ratio
from acctscope.functions import pandas_steps
from acctscope.functions.percent import label_value, percent_label
from acctscope.functions.text import normalize_email
from acctscope.operators.enrich import Attachment, attach_profile, email_profile, exact_key
from acctscope.plans import extracts as ex
from acctscope.plans.accounts import account_base_frame
from acctscope.plans.services import (
    BY_CODE,
    MATRIX_CODES,
    SERVICE_CODES,
    SERVICES,
    total_services,
)
from acctscope.operators.totals import small_report
from acctscope.sources.tables import read_table

USAGE_COLUMNS = [
    "email", "created_date", "created_month", "last_login_date", "active_user",
    "rates_permission", "rates_created_date", "dogs_update_type", "dogs_created_date",
    "accomm_booking_status", "accomm_created_date", "aux_customer_number",
    "aux_last_login_date", "aux_created_date", "room_booking_status", "room_booking_date",
    "venue_booking_status", "sports_created_date", "order_bc", "order_bc_date", "order_rc",
    "order_rc_date", "order_licence", "order_licence_date", "order_bwof", "order_bwof_date",
    "solicitors_created_date", "total_services",
]

# Fields each profile attachment carries into the enriched table.
_SINGLE_FIELDS = {
    "rates": ("rates_permission", "rates_created_date"),
    "dogs": ("dogs_update_type", "dogs_created_date"),
    "accommodation": ("accomm_booking_status", "accomm_created_date"),
    "aux": ("aux_customer_number", "aux_last_login_date", "aux_created_date"),
    "library_room": ("room_booking_status", "room_booking_date"),
    "venue": ("venue_booking_status",),
    "solicitors": ("solicitors_created_date",),
}


def load_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The account export and every service extract, extracts with their order key."""
    names = [
        "rates_extract", "dog_registrations", "accommodation_bookings", "aux_accounts",
        "room_bookings", "venue_hire", "sports_casual", "sports_seasonal", "form_orders",
        "solicitor_users",
    ]
    tables = {n: read_table(spark, root, n, ordered=True) for n in names}
    tables["account_export"] = read_table(spark, root, "account_export")
    return tables


def attachments(tables: dict[str, DataFrame], sports_together: bool = False) -> list[Attachment]:
    """Profile sources. Sports systems are separate attachments unless ``sports_together``."""
    rows = {
        "rates": ex.rates_rows(tables["rates_extract"]),
        "dogs": ex.dogs_rows(tables["dog_registrations"]),
        "accommodation": ex.accommodation_rows(tables["accommodation_bookings"]),
        "aux": ex.aux_rows(tables["aux_accounts"]),
        "library_room": ex.room_rows(tables["room_bookings"]),
        "venue": ex.venue_rows(tables["venue_hire"]),
        "solicitors": ex.solicitors_rows(tables["solicitor_users"]),
    }
    out = [Attachment(name, rows[name], fields) for name, fields in _SINGLE_FIELDS.items()]
    casual = ex.sports_rows(tables["sports_casual"], "casual")
    seasonal = ex.sports_rows(tables["sports_seasonal"], "seasonal")
    if sports_together:
        # Casual rows come first: a casual order key sorts before any seasonal one.
        both = casual.withColumn("_row_order", F.struct(F.lit(0).alias("system"), F.col("_row_order").alias("at")))
        both = both.unionByName(
            seasonal.withColumn("_row_order", F.struct(F.lit(1).alias("system"), F.col("_row_order").alias("at")))
        )
        out.append(Attachment("sports", both, ("sports_created_date",)))
    else:
        out.append(Attachment("sports_casual", casual, ("sports_created_date",)))
        out.append(Attachment("sports_seasonal", seasonal, ("sports_created_date",)))
    orders = ex.order_rows(tables["form_orders"]).where(F.col("class").isNotNull())
    orders = orders.withColumn("kind", F.concat(F.lit("order_"), F.col("class")))
    kinds = tuple(f"order_{code}" for code in ex.ORDER_CLASSES.values())
    out.append(Attachment("orders", orders, ("order_code", "lodged_date"), kinds))
    return out


def _same_order_key(items: list[Attachment]) -> list[Attachment]:
    """Give every attachment the same order-key type so they can be stacked."""
    out = []
    for a in items:
        key = F.col("_row_order")
        if "system" not in a.rows.schema["_row_order"].dataType.fieldNames():
            key = F.struct(F.lit(0).alias("system"), key.alias("at"))
        out.append(Attachment(a.name, a.rows.withColumn("_row_order", key), a.fields, a.kinds))
    return out


def usage_frame(
    tables: dict[str, DataFrame],
    as_of=DEFAULT_AS_OF,
    sports_together: bool = False,
    normalized: bool = False,
) -> DataFrame:
    """Enriched account rows with all usage columns plus ``_base_row``.

    ``_base_row`` is true on exactly one row per cleaned account line, so the
    account count before the sports fan-out can be read from the same table.
    """
    key = normalize_email if normalized else exact_key
    items = _same_order_key(attachments(tables, sports_together))
    profile = email_profile(items, key=key, drop_null_keys=normalized)
    base = account_base_frame(tables["account_export"]).drop("last_login")
    base = base.withColumn("active_user", classify_active("created_date", "last_login_date", as_of, 6))
    joined = attach_profile(base, profile, key=key, null_safe=not normalized)

    cols = {}
    for name, fields in _SINGLE_FIELDS.items():
        for f in fields:
            cols[f] = F.col(f"{name}.{f}")
    for code in ex.ORDER_CLASSES.values():
        cols[f"order_{code}"] = F.col(f"order_{code}.order_code")
        cols[f"order_{code}_date"] = F.col(f"order_{code}.lodged_date")
    if sports_together:
        cols["sports_created_date"] = F.col("sports.sports_created_date")
        cols["_base_row"] = F.lit(True)
        enriched = joined.withColumns(cols)
    else:
        # A person in both sports systems gives two rows, one per system.
        systems = F.filter(
            F.array(
                F.struct(F.col("sports_casual").isNotNull().alias("present"),
                         F.col("sports_casual.sports_created_date").alias("date")),
                F.struct(F.col("sports_seasonal").isNotNull().alias("present"),
                         F.col("sports_seasonal.sports_created_date").alias("date")),
            ),
            lambda s: s["present"],
        )
        enriched = joined.withColumns(cols).select(
            "*", F.posexplode_outer(systems).alias("_sports_pos", "_sports")
        )
        enriched = enriched.withColumns(
            {
                "sports_created_date": F.col("_sports.date"),
                "_base_row": F.coalesce(F.col("_sports_pos") == 0, F.lit(True)),
            }
        )
    enriched = enriched.withColumn("total_services", total_services())
    return enriched.select(*USAGE_COLUMNS, "_base_row")


def _usage(spark: SparkSession, root: str, as_of, **kw) -> DataFrame:
    return usage_frame(load_sources(spark, root), as_of, **kw)


def account_usage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enriched account table: each cleaned account row with every service's fields."""
    return _usage(spark, root, as_of).select(*USAGE_COLUMNS)


def account_usage_sports_deduped(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enriched table with one sports row per email (casual first), so no doubled rows."""
    return _usage(spark, root, as_of, sports_together=True).select(
        "email", "created_date", "active_user", "sports_created_date", "total_services"
    )


def account_usage_normalized_email(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enriched table matching emails regardless of case and surrounding white space."""
    return _usage(spark, root, as_of, normalized=True).select(
        "email", "created_date", "active_user", "rates_permission", "dogs_update_type",
        "accomm_booking_status", "venue_booking_status", "sports_created_date", "total_services",
    )


# ---------------------------------------------------------------------------
# Usage signatures: every usage count from one small aggregate.
#
# Each enriched row is reduced to three bit masks over the service registry
# (bit i = service i of ``SERVICES``) and three flags:
#
# * ``use_bits``: the service was used, by its ``use`` test;
# * ``present_bits``: the service's field is filled (the "used nothing else"
#   test looks at these);
# * ``headline_bits``: the row counts towards the service's own user total;
# * ``active``, ``aux``, ``base_row``.
#
# Grouping by these six small columns collapses the table to at most a few
# thousand rows (the distinct combinations, not the data, bound it), combined
# map-side in every task. Every report count is a sum over that table, read
# off the bits, so the enriched table is scanned once for all counts and every
# generated expression stays small.

USE_BITS, PRESENT_BITS, HEADLINE_BITS = "use_bits", "present_bits", "headline_bits"
ACTIVE, AUX, BASE_ROW = "active", "aux", "base_row"
SIGNATURE_COLUMNS = (USE_BITS, PRESENT_BITS, HEADLINE_BITS, ACTIVE, AUX, BASE_ROW)
_N = len(SERVICES)


def _mask(tests: list[Column]) -> Column:
    """Bit i set where test i holds (a NULL test counts as false)."""
    total = F.lit(0)
    for i, test in enumerate(tests):
        total = total + F.when(test, F.lit(1 << i)).otherwise(F.lit(0))
    return total.cast("int")


def _bit(mask: Column | str, index: Column) -> Column:
    mask = F.col(mask) if isinstance(mask, str) else mask
    return F.call_function("shiftright", mask, index).bitwiseAND(F.lit(1)) == 1


def usage_signatures(usage: DataFrame, *keys: Column | str) -> DataFrame:
    """Signature columns (plus optional ``keys``) with the number of rows ``n``."""
    sig = {
        USE_BITS: _mask([s.use() for s in SERVICES]),
        PRESENT_BITS: _mask([~s.absent() for s in SERVICES]),
        HEADLINE_BITS: _mask([s.headline() for s in SERVICES]),
        ACTIVE: F.coalesce(F.col("active_user") == "yes", F.lit(False)),
        AUX: F.col("aux_customer_number").isNotNull(),
        BASE_ROW: F.col("_base_row"),
    }
    return usage.groupBy(*keys, *[c.alias(name) for name, c in sig.items()]).agg(
        F.count(F.lit(1)).alias("n")
    )


def _sum_if(flag: Column) -> Column:
    return F.sum(F.when(flag, F.col("n")).otherwise(F.lit(0))).cast("bigint")


def _code_at(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in SERVICE_CODES]), index + 1)


def _per_service(signatures: DataFrame, *keys: str) -> DataFrame:
    """Headline users and active headline users per service (index ``_i``)."""
    rows = signatures.select(*keys, "n", HEADLINE_BITS, ACTIVE, F.explode(F.sequence(F.lit(0), F.lit(_N - 1))).alias("_i"))
    headline = _bit(HEADLINE_BITS, F.col("_i"))
    return rows.groupBy(*keys, "_i").agg(
        _sum_if(headline).alias("total"), _sum_if(headline & F.col(ACTIVE)).alias("active")
    )


def service_usage_frame(signatures: DataFrame) -> DataFrame:
    per = _per_service(signatures)
    return small_report(
        per.select(
            _code_at(F.col("_i")).alias("service"), "total", "active",
            ratio("active", "total").alias("percent_active"), "_i",
        ),
        "_i",
    ).drop("_i")


def overlap_long_frame(signatures: DataFrame) -> DataFrame:
    """Rows (base, other, total, percent_users) for every base and other service.

    The cells are the fixed grid of (base, other) service pairs, numbered
    base * n + other; the diagonal cell of a base holds its "nothing else"
    count. Each cell also sums the base's headline users, its denominator.
    """
    cells = signatures.select(
        "n", USE_BITS, PRESENT_BITS, HEADLINE_BITS,
        F.explode(F.sequence(F.lit(0), F.lit(_N * _N - 1))).alias("_k"),
    )
    b = F.floor(F.col("_k") / _N).cast("int")
    o = (F.col("_k") % _N).cast("int")
    others_present = F.col(PRESENT_BITS).bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1), b))) != 0
    test = _bit(USE_BITS, b) & F.when(o == b, ~others_present).otherwise(_bit(USE_BITS, o))
    counts = cells.groupBy(b.alias("_b"), o.alias("_o")).agg(
        _sum_if(test).alias("total"), _sum_if(_bit(HEADLINE_BITS, b)).alias("_headline")
    )
    none = F.col("_o") == F.col("_b")
    out = counts.select(
        _code_at(F.col("_b")).alias("base"),
        F.when(none, F.lit("none")).otherwise(_code_at(F.col("_o"))).alias("other"),
        "total",
        ratio("total", "_headline").alias("percent_users"),
        (F.col("_b") * 100 + F.when(none, F.lit(99)).otherwise(F.col("_o"))).alias("_ord"),
    )
    return small_report(out, "_ord").select("base", "other", "total", "percent_users")


def single_service_frame(overlap: DataFrame, service_totals: DataFrame) -> DataFrame:
    none = overlap.where(F.col("other") == "none").select(
        F.col("base").alias("service"), F.col("total").alias("no_others")
    )
    joined = service_totals.select("service", "total").join(none, "service", "left")
    return joined.select(
        "service", "no_others", "total", ratio("no_others", "total").alias("percent_users")
    )


def aux_activity_frame(signatures: DataFrame) -> DataFrame:
    return signatures.agg(
        _sum_if(F.col(AUX)).alias("total"), _sum_if(F.col(AUX) & F.col(ACTIVE)).alias("active")
    )


def distribution_frame(usage: DataFrame) -> DataFrame:
    """Rows per number of services used, and their share of cleaned accounts."""
    groups = usage.groupBy("total_services").agg(
        F.count(F.lit(1)).alias("count_accounts"),
        count_when(F.col("_base_row")).alias("_base_rows"),
    )
    accounts = F.sum("_base_rows").over(Window.partitionBy(F.lit(0)))
    return groups.select(
        "total_services",
        F.col("count_accounts").cast("bigint").alias("count_accounts"),
        ratio("count_accounts", accounts).alias("percent_accounts"),
    )


def co_usage_matrix_frame(overlap: DataFrame) -> DataFrame:
    """Rounded co-usage percents, one row per product and one column per base service.

    Percents are labelled per base with one accuracy for the base's column of
    shares, then read back as numbers, so cells hold 47 or 46.9, not 0.4687.
    """
    per_base = Window.partitionBy("base")
    labelled = overlap.withColumn("value", label_value(percent_label("percent_users", per_base)))
    cells = labelled.where(F.col("base").isin(*MATRIX_CODES) & F.col("other").isin(*MATRIX_CODES))
    matrix = (
        cells.groupBy(F.col("other").alias("product"))
        .pivot("base", list(MATRIX_CODES))
        .agg(F.first("value"))
    )
    return matrix.select("product", *[F.col(c).cast("double").alias(c) for c in MATRIX_CODES])


def co_usage_long_frame(matrix: DataFrame) -> DataFrame:
    return matrix.unpivot("product", list(MATRIX_CODES), "variable", "value")


def by_created_year_frame(usage: DataFrame) -> DataFrame:
    """Headline users and active users per creation year and service."""
    year = F.year("created_month").cast("int").alias("created_year")
    per = _per_service(usage_signatures(usage, year), "created_year")
    return per.where(F.col("total") > 0).select(
        "created_year", _code_at(F.col("_i")).alias("service"), "total", "active"
    )


# ---------------------------------------------------------------------------
# Report queries.

def _signatures(spark: SparkSession, root: str, as_of) -> DataFrame:
    return usage_signatures(_usage(spark, root, as_of))


def service_usage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per service: account rows that used it, how many are active, and the share."""
    return service_usage_frame(_signatures(spark, root, as_of))


def aux_account_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Account rows that also hold an auxiliary-system account, and the active ones."""
    return aux_activity_frame(_signatures(spark, root, as_of))


def service_count_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Account rows by number of services used, with their share of all accounts."""
    return distribution_frame(_usage(spark, root, as_of))


def service_overlap_long(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each base service: users who also used each other service, or nothing else."""
    return overlap_long_frame(_signatures(spark, root, as_of))


def overlap_for(spark: SparkSession, root: str, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overlap report of one base service: (other, total, percent_users), 'none' last."""
    if base not in BY_CODE:
        raise ValueError(f"unknown service {base!r}")
    long = service_overlap_long(spark, root, as_of)
    return long.where(F.col("base") == base).select("other", "total", "percent_users")


def single_service_users(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per service: users who used no other service, against its headline count."""
    sig = _signatures(spark, root, as_of)
    return single_service_frame(overlap_long_frame(sig), service_usage_frame(sig))


def co_usage_matrix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ten-by-ten rounded co-usage percents between services, for the heatmap."""
    return co_usage_matrix_frame(service_overlap_long(spark, root, as_of))


def co_usage_long(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The co-usage matrix as (product, variable, value) rows, NULL cells kept."""
    return co_usage_long_frame(co_usage_matrix(spark, root, as_of))


def service_usage_by_created_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Service users and active users per account creation year."""
    return by_created_year_frame(_usage(spark, root, as_of))


def rates_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by rates-portal users, and those who used nothing else."""
    return overlap_for(spark, root, "rates", as_of)


def dogs_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by new dog registrants, and those who used nothing else."""
    return overlap_for(spark, root, "dogs", as_of)


def venue_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by venue hirers (any status); shares of confirmed hirers."""
    return overlap_for(spark, root, "venue", as_of)


def accommodation_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by accommodation bookers, and those who used nothing else."""
    return overlap_for(spark, root, "accommodation", as_of)


def library_room_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by library room bookers, and those who used nothing else."""
    return overlap_for(spark, root, "library_room", as_of)


def sports_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by sports-field bookers, and those who used nothing else."""
    return overlap_for(spark, root, "sports", as_of)


def bc_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by building-consent orderers, and those who used nothing else."""
    return overlap_for(spark, root, "bc", as_of)


def rc_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by resource-consent orderers, and those who used nothing else."""
    return overlap_for(spark, root, "rc", as_of)


def licence_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by licence orderers, and those who used nothing else."""
    return overlap_for(spark, root, "licence", as_of)


def bwof_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by warrant-of-fitness renewal orderers, and those who used nothing else."""
    return overlap_for(spark, root, "bwof", as_of)


def solicitors_overlap(spark, root, as_of=DEFAULT_AS_OF):
    """Other services used by solicitor-service users, and those who used nothing else."""
    return overlap_for(spark, root, "solicitors", as_of)


# ---------------------------------------------------------------------------
# Heatmap ordering.

CLUSTER_ORDER_SCHEMA = "position int, service string, row_mean double, merge_height double"


def cluster_order_frame(co_long: DataFrame) -> DataFrame:
    """Services in heatmap order. The input is the long co-usage matrix, whose
    size is the square of the number of services, so it forms one small group."""
    return co_long.groupBy(F.lit(0).alias("_matrix")).applyInPandas(
        pandas_steps.order_services, CLUSTER_ORDER_SCHEMA
    )


def co_usage_cluster_order(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Services ordered by similarity of their co-usage profiles (heatmap order)."""
    return cluster_order_frame(co_usage_long(spark, root, as_of))
