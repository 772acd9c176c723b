"""Plan checks: reports stay JVM-side, never join fact tables without keys, and push filters."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from cohortlens.plans import churn_reports as churn
from cohortlens.plans import cohort_reports as R
from cohortlens.sources.tables import read_tables

AS_OF, W = "2025-12-31", 90


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("build", [
    lambda t: R.kpi_summary(t, AS_OF, W),
    lambda t: R.top_contact_reasons(t, AS_OF, W),
    lambda t: R.technician_ranking(t, AS_OF, W),
    lambda t: R.contract_worklist_page(t, AS_OF, W, search="silva"),
    lambda t: R.first_contact_channel_mix(t, AS_OF, W),
    lambda t: churn.churn_by_contact(t, AS_OF),
])
def test_no_python_and_no_keyless_joins(t, build):
    text = plan_text(build(t))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text


def test_cohort_dates_reach_the_contract_scan(t):
    text = plan_text(R.kpi_summary(t, AS_OF, W))
    assert "GreaterThanOrEqual(activation_date,2025-07-04)" in text
    assert "LessThanOrEqual(activation_date,2025-12-31)" in text


def test_merged_ticket_state_is_read_by_date(spark, t, scratch_dir):
    from cohortlens.sources.lake import TicketState
    state = TicketState(spark, scratch_dir)
    state.upsert(t.tickets)
    current = t.replace(tickets=state.read(), tickets_current=True)
    text = plan_text(R.top_contact_reasons(current, AS_OF, W))
    assert "GreaterThanOrEqual(created_at,2025-10-02T00:00)" in text
    assert "LessThan(created_at,2026-01-30T00:00)" in text


def test_ranking_reads_only_the_ticket_columns_it_counts(t):
    text = plan_text(R.top_contact_reasons(t, AS_OF, W))
    assert "ticket_id:bigint" in text
    for unused in ("protocol", "channel_id"):
        assert unused not in text
    assert "GreaterThanOrEqual(created_at,2025-10-02T00:00)" in text


def test_chart_reports_share_one_ticket_merge(t):
    payload = R.dashboard_series_payload(t, AS_OF, W)
    payload.collect()  # exchanges are shared while the query runs
    reused = re.findall(r"ReusedExchange \[Reuses operator id: \d+\]\nOutput[^\n]*ticket_id", plan_text(payload))
    assert len(reused) >= 5
