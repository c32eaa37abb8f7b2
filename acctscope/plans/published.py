"""The dashboard's reports as people read them: headings, service names and percent labels."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF
from acctscope.functions.percent import format_percent, percent_label
from acctscope.plans import accounts, usage
from acctscope.plans.jobs import job_dir, publish
from acctscope.plans.services import SERVICE_CODES
from acctscope.sources.scratch import ScratchTable

# Names of the services, in the order of the reports.
SHOWN_NAMES = dict(zip(SERVICE_CODES, (
    "Rates", "Dogs", "Venue hire", "Accomm booking", "Library room booking", "Sports field booking",
    "Building consent orders", "Resource consent orders", "Licence orders", "BWOF renewals", "Solicitors rates balance",
)))
TOTAL, NONE = "Total", "none"


@dataclass(frozen=True)
class Publication:
    """How one report is shown: its rows, and the headings of its first and further columns.

    ``columns`` maps headings to columns of ``rows``; those in ``shares`` are
    shown as percent labels with one accuracy for the report.
    """

    name: str
    rows: DataFrame
    item: str
    item_heading: str
    columns: dict[str, str]
    shares: tuple[str, ...]
    whole_percents: bool = False
    only_service: str | None = None


def shown_item(report: Publication) -> tuple[Column, Column]:
    """The text of the first column, and the place of its row; totals and 'none' come last."""
    code = F.col(report.item).cast("string")
    if report.item in ("service", "other"):
        none = f"None ({SHOWN_NAMES[report.only_service]} is the only thing)" if report.only_service else NONE
        named = {**SHOWN_NAMES, NONE: none}
        text = F.create_map(*(F.lit(x) for pair in named.items() for x in pair))[code]
        return text, F.array_position(F.lit(list(named)), code)
    # Years and numbers of services.
    return code, F.when(code == TOTAL, 1 << 31).otherwise(code.try_cast("long"))


def shown_frame(report: Publication) -> DataFrame:
    """One text column for each heading, in reading order."""
    whole = Window.partitionBy(F.lit(0))  # a report of some ten rows
    cells = []
    for heading, column in report.columns.items():
        if column not in report.shares:
            value = F.col(column).cast("string")
        elif report.whole_percents:
            value = format_percent(F.col(column) * 100.0, F.lit(1.0))
        else:
            value = percent_label(column, whole)
        cells.append(value.alias(heading))
    text, place = shown_item(report)
    shown = report.rows.select(text.alias(report.item_heading), *cells, place.alias("_place"))
    return shown.coalesce(1).sortWithinPartitions("_place").drop("_place")


def publications(yearly: DataFrame, enriched: DataFrame) -> list[Publication]:
    """The fifteen reports, from accounts by year and the enriched account table."""
    signatures = usage.usage_signatures(enriched).coalesce(1)
    services, overlap = usage.service_usage_frame(signatures), usage.overlap_long_frame(signatures)
    still_active = {"Accounts still active": "active", "Percent active": "percent_active"}
    return [
        Publication("accounts_by_year_active_6m", yearly, "created_year", "Year",
                    {"Accounts created": "count", **still_active}, ("percent_active",)),
        Publication("service_usage", services, "service", "Product",
                    {"Total accounts": "total", **still_active}, ("percent_active",)),
        Publication("service_count_distribution", usage.distribution_frame(enriched), "total_services",
                    "Number of services used",
                    {"Distribution of accounts": "count_accounts", "% of all accounts": "percent_accounts"},
                    ("percent_accounts",), whole_percents=True),
        Publication("single_service_users", usage.single_service_frame(overlap, services), "service", "Product",
                    {"Accounts that do nothing else": "no_others", "Total accounts": "total",
                     "Percent of accounts": "percent_users"}, ("percent_users",)),
        *(Publication(f"{code}_overlap", overlap.where(F.col("base") == code), "other", "Product",
                      {"Accounts that also do this": "total", "Percent of accounts": "percent_users"},
                      ("percent_users",), only_service=code) for code in SERVICE_CODES),
    ]


def published_reports_job(tables: dict[str, DataFrame], output_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write each report as its own table under ``output_dir``; returns all their cells.

    Cells have the columns report, item, heading and value, all text.
    """
    out = output_dir.rstrip("/")
    base = accounts.account_base_frame(tables["account_export"])
    yearly = accounts.one_window(accounts.accounts_by_year_frame(accounts.with_activity(base, as_of)), 6)
    enriched = ScratchTable(usage.usage_frame(tables, as_of), "usage")
    cells = []
    for report in publications(yearly, enriched.rows):
        table = publish(shown_frame(report), f"{out}/{report.name}")
        cells.append(table.unpivot(report.item_heading, list(report.columns), "heading", "value").select(
            F.lit(report.name).alias("report"), F.col(f"`{report.item_heading}`").alias("item"), "heading", "value"
        ))
    enriched.delete()
    return reduce(DataFrame.unionByName, cells)


def published_reports_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fifteen published reports of ``root``, cell by cell."""
    out = job_dir(spark, "published_reports", root, as_of)
    return published_reports_job(usage.load_sources(spark, root), out, as_of)
