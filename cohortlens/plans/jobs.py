"""Runnable jobs: one function per report taking ``(spark, source_dir)``.

Each job reads the seven tables from ``source_dir`` (``<name>.parquet``), applies the report's
default parameters and returns the result DataFrame. Jobs that publish (exports, snapshots,
lake tables, streams) write under :func:`cohortlens.sources.lake.lake_root`, a folder in the
shared checkpoint location kept per source folder.

Defaults: the reporting date is ``cohortlens.as_of`` from the session conf, else
``DEFAULT_AS_OF``; the cohort window is ``cohortlens.window_days`` or ``DEFAULT_WINDOW_DAYS``.
The worklist jobs also take ``cohortlens.search``, ``.subject``, ``.only_contacted``,
``.min_tickets`` and ``.page``, the timeline job ``cohortlens.customer_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.model import EXPORT_HEADERS, Tables, as_date, normalize_window
from cohortlens.plans import audit_reports as audit
from cohortlens.plans import churn_features, churn_hazard
from cohortlens.plans import churn_reports as churn
from cohortlens.plans import cohort_reports as cohort
from cohortlens.plans import history_reports as history
from cohortlens.plans import journeys
from cohortlens.plans import revenue_reports as revenue
from cohortlens.plans import status_reports as status
from cohortlens.sources.lake import lake_root
from cohortlens.sources.tables import read_table, read_tables

# Reporting date of the bundled jobs: the last day of the extract's activation history.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_WINDOW_DAYS = 90
# Customer of the bundled timeline job: the account with the most follow-up tickets.
DEFAULT_TIMELINE_CUSTOMER = 500
DEFAULT_CONTACT_TARGET_PCT = 80.0
# Reporting days of the bundled backfill job.
DEFAULT_BACKFILL_DAYS = 92


def params(spark: SparkSession) -> tuple[dt.date, int]:
    as_of = spark.conf.get("cohortlens.as_of", None)
    w = spark.conf.get("cohortlens.window_days", None)
    return (as_date(as_of) if as_of else DEFAULT_AS_OF,
            normalize_window(int(w)) if w else DEFAULT_WINDOW_DAYS)


def worklist_filters(spark: SparkSession) -> dict:
    """The worklist's filters as the session conf names them; none by default."""
    def get(name: str, default: str | None = None) -> str | None:
        return spark.conf.get(f"cohortlens.{name}", default)

    return {"search": get("search"), "subject": get("subject"),
            "only_contacted": get("only_contacted", "false").lower() == "true",
            "min_tickets": int(get("min_tickets", "0"))}


def worklist_page(spark: SparkSession) -> int:
    return int(spark.conf.get("cohortlens.page", "1"))


def tables(spark: SparkSession, source_dir: str) -> Tables:
    return read_tables(spark, source_dir)


# --- Cohort reports ----------------------------------------------------------------------------

def cohort_contracts(spark, source_dir) -> DataFrame:
    return cohort.cohort_report(tables(spark, source_dir), *params(spark))


def followup_pairs(spark, source_dir) -> DataFrame:
    return cohort.followup_pairs_report(tables(spark, source_dir), *params(spark))


def contract_contact_rollup(spark, source_dir) -> DataFrame:
    return cohort.contract_contact_rollup(tables(spark, source_dir), *params(spark))


def kpi_summary(spark, source_dir) -> DataFrame:
    return cohort.kpi_summary(tables(spark, source_dir), *params(spark))


def top_contact_reasons(spark, source_dir) -> DataFrame:
    return cohort.top_contact_reasons(tables(spark, source_dir), *params(spark))


def first_contact_distribution(spark, source_dir) -> DataFrame:
    return cohort.first_contact_distribution(tables(spark, source_dir), *params(spark))


def contact_subjects(spark, source_dir) -> DataFrame:
    return cohort.contact_subjects(tables(spark, source_dir), *params(spark))


def contract_worklist_page(spark, source_dir) -> DataFrame:
    return cohort.contract_worklist_page(tables(spark, source_dir), *params(spark),
                                         **worklist_filters(spark), page=worklist_page(spark))


def worklist_count(spark, source_dir) -> DataFrame:
    return cohort.worklist_count(tables(spark, source_dir), *params(spark),
                                 **worklist_filters(spark), page=worklist_page(spark))


def customer_timeline(spark, source_dir) -> DataFrame:
    customer = spark.conf.get("cohortlens.customer_id", str(DEFAULT_TIMELINE_CUSTOMER))
    return cohort.customer_timeline(tables(spark, source_dir), *params(spark),
                                    customer_id=int(customer))


def weekly_contact_trend(spark, source_dir) -> DataFrame:
    return cohort.weekly_contact_trend(tables(spark, source_dir), *params(spark))


def technician_ranking(spark, source_dir) -> DataFrame:
    return cohort.technician_ranking(tables(spark, source_dir), *params(spark))


def resolution_time_distribution(spark, source_dir) -> DataFrame:
    return cohort.resolution_time_distribution(tables(spark, source_dir), *params(spark))


def top_neighborhoods(spark, source_dir) -> DataFrame:
    return cohort.top_neighborhoods(tables(spark, source_dir), *params(spark))


def channel_mix(spark, source_dir) -> DataFrame:
    return cohort.channel_mix(tables(spark, source_dir), *params(spark))


def uncontacted_contracts(spark, source_dir) -> DataFrame:
    return cohort.uncontacted_contracts(tables(spark, source_dir), *params(spark))


def contact_target(spark, source_dir) -> DataFrame:
    return cohort.contact_target(tables(spark, source_dir), *params(spark),
                                 target_pct=DEFAULT_CONTACT_TARGET_PCT)


def dashboard_series_payload(spark, source_dir) -> DataFrame:
    return cohort.dashboard_series_payload(tables(spark, source_dir), *params(spark))


def subject_channel_matrix(spark, source_dir) -> DataFrame:
    return cohort.subject_channel_matrix(tables(spark, source_dir), *params(spark))


def tickets_per_contract_histogram(spark, source_dir) -> DataFrame:
    return cohort.tickets_per_contract_histogram(tables(spark, source_dir), *params(spark))


def days_after_histogram(spark, source_dir) -> DataFrame:
    return cohort.days_after_histogram(tables(spark, source_dir), *params(spark))


def first_contact_channel_mix(spark, source_dir) -> DataFrame:
    return cohort.first_contact_channel_mix(tables(spark, source_dir), *params(spark))


def first_contact_subject_ranking(spark, source_dir) -> DataFrame:
    return cohort.first_contact_subject_ranking(tables(spark, source_dir), *params(spark))


def open_followup_tickets(spark, source_dir) -> DataFrame:
    return cohort.open_followup_tickets(tables(spark, source_dir), *params(spark))


def ticket_status_mix(spark, source_dir) -> DataFrame:
    return cohort.ticket_status_mix(tables(spark, source_dir), *params(spark))


def resolution_time_by_subject(spark, source_dir) -> DataFrame:
    return cohort.resolution_time_by_subject(tables(spark, source_dir), *params(spark))


def top_followup_customers(spark, source_dir) -> DataFrame:
    return cohort.top_followup_customers(tables(spark, source_dir), *params(spark))


def customer_contact_summary(spark, source_dir) -> DataFrame:
    return cohort.customer_contact_summary(tables(spark, source_dir), *params(spark))


def subject_contact_rate(spark, source_dir) -> DataFrame:
    return cohort.subject_contact_rate(tables(spark, source_dir), *params(spark))


def contact_rate_by_neighborhood(spark, source_dir) -> DataFrame:
    return cohort.contact_rate_by_neighborhood(tables(spark, source_dir), *params(spark))


def contact_rate_by_kind(spark, source_dir) -> DataFrame:
    return cohort.contact_rate_by_kind(tables(spark, source_dir), *params(spark))


def installer_scorecard(spark, source_dir) -> DataFrame:
    return cohort.installer_scorecard(tables(spark, source_dir), *params(spark))


def installer_coverage(spark, source_dir) -> DataFrame:
    return cohort.installer_coverage(tables(spark, source_dir), *params(spark))


# --- Churn -------------------------------------------------------------------------------------

def churn_by_contact(spark, source_dir) -> DataFrame:
    return churn.churn_by_contact(tables(spark, source_dir), params(spark)[0])


def churn_by_activation_month(spark, source_dir) -> DataFrame:
    return churn.churn_by_activation_month(tables(spark, source_dir), params(spark)[0])


def churn_by_neighborhood(spark, source_dir) -> DataFrame:
    return churn.churn_by_neighborhood(tables(spark, source_dir), params(spark)[0])


def churn_by_installer(spark, source_dir) -> DataFrame:
    return churn.churn_by_installer(tables(spark, source_dir), params(spark)[0])


def churn_by_ticket_count(spark, source_dir) -> DataFrame:
    return churn.churn_by_ticket_count(tables(spark, source_dir), params(spark)[0])


def churn_exclusion_audit(spark, source_dir) -> DataFrame:
    return churn.churn_exclusion_audit(tables(spark, source_dir), params(spark)[0])


def churn_by_first_contact_channel(spark, source_dir) -> DataFrame:
    return churn.churn_by_first_contact_channel(tables(spark, source_dir), params(spark)[0])


def churn_survival_by_contact(spark, source_dir) -> DataFrame:
    return churn.churn_survival_by_contact(tables(spark, source_dir), params(spark)[0])


# --- History -----------------------------------------------------------------------------------

def weekly_trend_full_history(spark, source_dir) -> DataFrame:
    return history.weekly_trend_full_history(tables(spark, source_dir), params(spark)[0])


def weekly_reason_trend(spark, source_dir) -> DataFrame:
    return history.weekly_reason_trend(tables(spark, source_dir))


def first_contact_delay_quantiles(spark, source_dir) -> DataFrame:
    return history.first_contact_delay_quantiles(tables(spark, source_dir))


def resolution_hours_quantiles(spark, source_dir) -> DataFrame:
    return history.resolution_hours_quantiles(tables(spark, source_dir))


def approx_weekly_contacted_customers(spark, source_dir) -> DataFrame:
    return history.approx_weekly_contacted_customers(tables(spark, source_dir))


def kpi_history_backfill(spark, source_dir) -> DataFrame:
    as_of, w = params(spark)
    start = as_of - dt.timedelta(days=DEFAULT_BACKFILL_DAYS - 1)
    return history.kpi_history_backfill(spark, tables(spark, source_dir), start, as_of, w)


# --- Audits ------------------------------------------------------------------------------------

def eligible_subjects(spark, source_dir) -> DataFrame:
    return audit.eligible_subjects(tables(spark, source_dir))


def ticket_current_state(spark, source_dir) -> DataFrame:
    return audit.ticket_current_state(tables(spark, source_dir))


def latest_installer_per_customer(spark, source_dir) -> DataFrame:
    return audit.latest_installer_per_customer(tables(spark, source_dir))


def test_account_audit(spark, source_dir) -> DataFrame:
    return audit.test_account_audit(tables(spark, source_dir))


def neighborhood_spellings(spark, source_dir) -> DataFrame:
    return audit.neighborhood_spellings(tables(spark, source_dir))


def ticket_version_audit(spark, source_dir) -> DataFrame:
    return audit.ticket_version_audit(tables(spark, source_dir))


def source_quality_checks(spark, source_dir) -> DataFrame:
    return audit.source_quality_checks(tables(spark, source_dir), params(spark)[0])


def ticket_quarantine(spark, source_dir) -> DataFrame:
    return audit.ticket_quarantine(tables(spark, source_dir))


# --- Status log, revenue and load ---------------------------------------------------------------

def ticket_status_history(spark, source_dir) -> DataFrame:
    """Merges the status log into the standing table of status periods and returns the table."""
    return status.refresh_status_history(spark, read_table(spark, source_dir, "ticket_status_log"),
                                         f"{lake_root(spark, source_dir)}/status_history")


def churn_feature_table(spark, source_dir) -> DataFrame:
    """Brings the standing training table for churn models up to date and returns the table."""
    return churn_features.refresh_churn_features(
        spark, tables(spark, source_dir), read_table(spark, source_dir, "ticket_status_log"), params(spark)[0],
        f"{lake_root(spark, source_dir)}/churn_features")


def reopened_tickets(spark, source_dir) -> DataFrame:
    return status.reopened_tickets(tables(spark, source_dir),
                                   read_table(spark, source_dir, "ticket_status_log"))


def daily_open_backlog(spark, source_dir) -> DataFrame:
    return status.daily_open_backlog(tables(spark, source_dir),
                                     read_table(spark, source_dir, "ticket_status_log"),
                                     params(spark)[0])


def repeat_contacts(spark, source_dir) -> DataFrame:
    return status.repeat_contacts(tables(spark, source_dir))


def monthly_revenue_bridge(spark, source_dir) -> DataFrame:
    return revenue.monthly_revenue_bridge(tables(spark, source_dir),
                                          read_table(spark, source_dir, "contract_terms"),
                                          params(spark)[0])


def churn_by_plan_and_company(spark, source_dir) -> DataFrame:
    details = [read_table(spark, source_dir, n) for n in ("contract_terms", "plans", "companies")]
    return revenue.churn_by_plan_and_company(tables(spark, source_dir), *details, params(spark)[0])


def upcoming_contact_load(spark, source_dir) -> DataFrame:
    return revenue.upcoming_contact_load(tables(spark, source_dir), params(spark)[0])


def fair_installer_comparison(spark, source_dir) -> DataFrame:
    details = [read_table(spark, source_dir, n) for n in ("contract_terms", "plans")]
    return churn.fair_installer_comparison(tables(spark, source_dir), *details, params(spark)[0])


def unusual_intake_days(spark, source_dir) -> DataFrame:
    return history.unusual_intake_days(tables(spark, source_dir))


def contact_churn_hazard(spark, source_dir) -> DataFrame:
    return churn_hazard.contact_churn_hazard(tables(spark, source_dir), params(spark)[0])


def status_flow(spark, source_dir) -> DataFrame:
    return status.status_flow(read_table(spark, source_dir, "ticket_status_log"))


def ticket_first_response(spark, source_dir) -> DataFrame:
    return status.ticket_first_response(tables(spark, source_dir),
                                        read_table(spark, source_dir, "ticket_status_log"))


def revenue_forecast(spark, source_dir) -> DataFrame:
    return revenue.revenue_forecast(tables(spark, source_dir), read_table(spark, source_dir, "contract_terms"),
                                    params(spark)[0])


def paths_to_cancellation(spark, source_dir) -> DataFrame:
    lake_root(spark, source_dir)  # makes sure a checkpoint folder is set
    return journeys.paths_to_cancellation(tables(spark, source_dir), params(spark)[0])


def duplicate_accounts(spark, source_dir) -> DataFrame:
    lake_root(spark, source_dir)
    return audit.duplicate_accounts(tables(spark, source_dir))


# --- Exports -----------------------------------------------------------------------------------

def worklist_export_csv(spark, source_dir) -> DataFrame:
    """The worklist written as spreadsheet CSV; returns its rows.

    The rows are range-partitioned in worklist order and every part file is a complete CSV
    (mark, header, rows), so the export is written in parallel and read back in part order.
    """
    from cohortlens.sources.writers import write_csv

    rows = cohort.worklist_export_rows(tables(spark, source_dir), *params(spark),
                                       **worklist_filters(spark))
    write_csv(rows, f"{lake_root(spark, source_dir)}/exports/worklist_csv",
              headers=EXPORT_HEADERS)
    return rows


def worklist_export_json(spark, source_dir) -> DataFrame:
    """The worklist written as JSON lines; returns its records."""
    from cohortlens.sources.writers import write_json

    rows = cohort.worklist_export_records(tables(spark, source_dir), *params(spark),
                                          **worklist_filters(spark))
    write_json(rows, f"{lake_root(spark, source_dir)}/exports/worklist_json")
    return rows
