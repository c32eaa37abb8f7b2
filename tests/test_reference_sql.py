"""Every report with a reference SQL statement equals it, row for row.

Runs on the small and medium tables and on the odd tables (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from acctscope.plans import (
    absences,
    account_history,
    accounts,
    adoption,
    extracts,
    jobs,
    purge,
    quality,
    service_history,
    sign_ins,
    snapshots,
    usage,
)
from acctscope.plans.reference_sql import REFERENCE_SQL
from acctscope.streaming import dormant_returns, last_logins

from tests.compare import assert_same, duckdb_over, rows_of_duckdb, rows_of_spark

REPORTS = {
    "account_base": accounts.account_base,
    "account_export_rejects": accounts.account_export_rejects,
    "account_activity_detail": accounts.account_activity_detail,
    "accounts_by_year_active_6_12": accounts.accounts_by_year_active_6_12,
    "accounts_by_year_active_6m": accounts.accounts_by_year_active_6m,
    "accounts_by_year_active_12m": accounts.accounts_by_year_active_12m,
    "account_profile_run": jobs.account_profile_run,
    "login_year_by_created_year": accounts.login_year_by_created_year,
    "created_year_month": accounts.created_year_month,
    "monthly_creations": accounts.monthly_creations,
    "duplicate_email_accounts": accounts.duplicate_email_accounts,
    "email_case_collisions": accounts.email_case_collisions,
    "dormant_accounts": accounts.dormant_accounts,
    "rates_first_by_email": extracts.rates_first_by_email,
    "dogs_first_by_email": extracts.dogs_first_by_email,
    "accommodation_first_by_email": extracts.accommodation_first_by_email,
    "aux_accounts_first_by_email": extracts.aux_accounts_first_by_email,
    "room_bookings_first_by_email": extracts.room_bookings_first_by_email,
    "venue_hire_read": extracts.venue_hire_read,
    "venue_hire_first_by_email": extracts.venue_hire_first_by_email,
    "sports_first_by_email": extracts.sports_first_by_email,
    "form_orders_by_class": extracts.form_orders_by_class,
    "solicitors_first_by_email": extracts.solicitors_first_by_email,
    "account_usage": usage.account_usage,
    "cross_reference_run": jobs.cross_reference_run,
    "account_usage_sports_deduped": usage.account_usage_sports_deduped,
    "service_usage": usage.service_usage,
    "dashboard_refresh_run": jobs.dashboard_refresh_run,
    "aux_account_activity": usage.aux_account_activity,
    "service_count_distribution": usage.service_count_distribution,
    "service_overlap_long": usage.service_overlap_long,
    "rates_overlap": usage.rates_overlap,
    "dogs_overlap": usage.dogs_overlap,
    "venue_overlap": usage.venue_overlap,
    "accommodation_overlap": usage.accommodation_overlap,
    "library_room_overlap": usage.library_room_overlap,
    "sports_overlap": usage.sports_overlap,
    "bc_overlap": usage.bc_overlap,
    "rc_overlap": usage.rc_overlap,
    "licence_overlap": usage.licence_overlap,
    "bwof_overlap": usage.bwof_overlap,
    "solicitors_overlap": usage.solicitors_overlap,
    "single_service_users": usage.single_service_users,
    "service_usage_by_created_year": usage.service_usage_by_created_year,
    "snapshot_long": snapshots.snapshot_long,
    "snapshot_ingest_upsert": jobs.snapshot_ingest_upsert,
    "login_regressions": snapshots.login_regressions,
    "active_by_snapshot": snapshots.active_by_snapshot,
    "snapshot_account_churn": snapshots.snapshot_account_churn,
    "export_vs_last_snapshot": snapshots.export_vs_last_snapshot,
    "source_freshness": quality.source_freshness,
    "source_freshness_na_rm": quality.source_freshness_na_rm,
    "extract_parse_failures": quality.extract_parse_failures,
    "unmatched_extract_emails": quality.unmatched_extract_emails,
    "service_first_use_by_month": adoption.service_first_use_by_month,
    "extract_duplicate_rows": quality.extract_duplicate_rows,
    "monthly_active_series": sign_ins.monthly_active_series,
    "sign_in_retention": sign_ins.sign_in_retention,
    "last_login_audit": sign_ins.last_login_audit,
    "account_last_login_stream": last_logins.account_last_login_stream,
    "service_uses": service_history.service_uses,
    "service_next_steps": service_history.service_next_steps,
    "service_use_concentration": service_history.service_use_concentration,
    "accounts_created_for_service": service_history.accounts_created_for_service,
    "return_by_months_away": absences.return_by_months_away,
    "dormant_return_alerts_stream": dormant_returns.dormant_return_alerts_stream,
    "account_history_run": account_history.account_history_run,
    "former_email_matches": account_history.former_email_matches,
    "dormant_account_purge_run": purge.dormant_account_purge_run,
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def test_every_reference_has_a_report():
    assert set(REFERENCE_SQL) == set(REPORTS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_equals_reference(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    df = REPORTS[name](spark, root)
    columns = df.columns
    con = duckdb_over(root)
    assert_same(rows_of_spark(df, columns), rows_of_duckdb(con, REFERENCE_SQL[name], columns), f"{name}@{folder}")
