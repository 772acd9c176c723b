"""Differential tests: every report with reference SQL against DuckDB on the sample extracts.

The small extract and the odd one (NULLs, repeated rows and repeated keys) are both checked.
Row order is compared separately where a report defines one.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cohortlens.model import DETAIL_SCHEMAS, TABLE_NAMES
from cohortlens.plans import jobs, pipeline_jobs
from cohortlens.plans.reference_sql import REFERENCE_QUERIES, render

AS_OF, WINDOW = jobs.DEFAULT_AS_OF, jobs.DEFAULT_WINDOW_DAYS
ORDERED = {"top_contact_reasons", "contract_worklist_page", "customer_timeline",
           "technician_ranking", "top_neighborhoods", "top_followup_customers",
           "worklist_export_csv", "worklist_export_json", "uncontacted_contracts"}


def job(name):
    return getattr(jobs, name, None) or getattr(pipeline_jobs, name)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def extract(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    con = duckdb.connect()
    for t in (*TABLE_NAMES, *DETAIL_SCHEMAS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_report_matches_reference_sql(spark, extract, name):
    path, con = extract
    df = job(name)(spark, path)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    res = con.execute(render(name, AS_OF, WINDOW, customer_id=jobs.DEFAULT_TIMELINE_CUSTOMER,
                             target_pct=jobs.DEFAULT_CONTACT_TARGET_PCT))
    assert df.columns == [d[0] for d in res.description]
    want = [tuple(norm(v) for v in r) for r in res.fetchall()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    if name in ORDERED:
        assert got == want


def test_series_arrays_follow_report_order(spark, extract):
    path, _ = extract
    series = {r.report: r for r in jobs.dashboard_series_payload(spark, path).collect()}
    reasons = jobs.top_contact_reasons(spark, path).collect()
    assert series["top_contact_reasons"].labels == [r.subject for r in reasons]
    assert series["top_contact_reasons"].values == [r.ticket_count for r in reasons]
    assert all(not math.isnan(v) for v in series["channel_mix"].values)
