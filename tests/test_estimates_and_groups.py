"""Reports without a SQL statement: checked against brute force, exact ranks or accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import iso_year_week, round_one
from cohortlens.model import  as_date, matured_history
from cohortlens.operators.cohorts import churned
from cohortlens.plans import churn_models, churn_reports, history_reports
from cohortlens.plans.churn_reports import churn_rollup
from cohortlens.plans.cohort_reports import uncontacted_contracts
from cohortlens.plans.common import eligible
from cohortlens.plans.history_reports import followup_history_rows
from cohortlens.plans.pipeline_jobs import uncontacted_call_queue_of
from cohortlens.sources.tables import read_tables
from tests.edge_fixture import edge_tables

AS_OF = as_date("2025-12-31")


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def medium(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_round_one_matches_python(spark):
    rnd = random.Random(5)
    values = [6.25, 0.15, -0.04, 2.675, 1 / 16 * 100, 12345.65, -6.25, 0.05, 0.25]
    values += [rnd.randint(0, 1000) / rnd.randint(1, 1000) * 100 for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.y for r in df.select(round_one("x").alias("y")).collect()]
    want = [round(v, 1) + 0.0 for v in values]
    assert got == want
    assert math.copysign(1, got[2]) == 1.0  # no negative zero


def test_iso_year_week_edges(spark):
    dates = ["2024-12-30", "2021-01-03", "2020-12-31", "2026-01-01", "2027-01-03"]
    df = spark.createDataFrame([(d,) for d in dates], "d STRING").select(
        iso_year_week(F.to_date("d")).alias("w"))
    assert [r.w for r in df.collect()] == ["202501", "202053", "202053", "202601", "202653"]


def brute_households(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, mobile, phone in rows:
        parent.setdefault(cid, cid)
        for n in (mobile, phone):
            digits = "".join(ch for ch in (n or "") if ch.isdigit())
            if digits:
                owners.setdefault(digits, []).append(cid)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_call_queue_one_row_per_household(spark, small):
    q = uncontacted_call_queue_of(small, AS_OF, 90)
    assert q.groupBy("household_id").count().where("count > 1").count() == 0
    assert q.agg(F.sum("contracts")).first()[0] == \
        uncontacted_contracts(small, AS_OF, 90).count()


def exact_rank_ok(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(tol * n, 1) for r in ranks)


def test_delay_quantiles_within_rank_error(medium):
    rows = followup_history_rows(medium).where("contacted").select(
        "activation_month", "days_to_first").collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.activation_month, []).append(r.days_to_first)
    for r in history_reports.first_contact_delay_quantiles(medium).collect():
        vals = by_month[r.activation_month]
        assert r.contracts == len(vals)
        assert exact_rank_ok(vals, 0.5, r.p50_days, 0.01)
        assert exact_rank_ok(vals, 0.9, r.p90_days, 0.01)


def test_weekly_distinct_customers_within_tolerance(medium):
    exact = {r.w: r.n for r in eligible(medium)
             .groupBy(iso_year_week(F.to_date("created_at")).alias("w"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in history_reports.approx_weekly_contacted_customers(medium).collect():
        e = exact[r.year_week]
        assert abs(r.customers_approx - e) <= (0.05 * e if e >= 1000 else 50)


def test_survival_matches_kaplan_meier(small):
    r = churn_rollup(small, matured_history(AS_OF)).collect()
    curves = {}
    for contacted in (False, True):
        times = []
        for c in r:
            if c.contacted != contacted:
                continue
            cd, a = c.cancel_date, c.activation_date
            event = (cd is not None and cd.year > 1 and cd > a and cd <= AS_OF)
            times.append(((cd - a).days if event else (AS_OF - a).days, event))
        s, curve = 1.0, {}
        for day in range(1, 366):
            at_risk = sum(1 for t, _ in times if t >= day)
            events = sum(1 for t, e in times if e and t == day)
            if at_risk:
                s *= 1 - events / at_risk
            curve[day] = (at_risk, events, s)
        curves[contacted] = curve
    got = churn_reports.churn_survival_by_contact(small, AS_OF).collect()
    assert len(got) == 730
    for g in got:
        at_risk, events, s = curves[g.contacted][g.day]
        assert (g.at_risk, g.events) == (at_risk, events)
        assert abs(g.survival - s) < 1e-9


def auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_propensity_scores_rank_holdout(spark, medium):
    scores = churn_models.churn_propensity_scores(medium, AS_OF, 90)
    rows = scores.collect()
    assert all(0.0 <= r.churn_score <= 1.0 for r in rows)
    keys = [(r.contract_id, r.role) for r in rows]
    assert len(keys) == len(set(keys))
    labels = {r.contract_id: int(r.y) for r in churn_rollup(medium, matured_history(AS_OF))
              .select("contract_id", churned().cast("int").alias("y")).collect()}
    holdout = [(r.churn_score, labels[r.contract_id]) for r in rows if r.role == "holdout"]
    assert auc(holdout) >= 0.65


def test_adjusted_churn_effect_has_one_row(medium):
    r = churn_models.contact_effect_adjusted_churn(medium, AS_OF).first()
    assert r.informative_strata <= r.strata
    assert r.adjusted_difference_pp is None or -100 <= r.adjusted_difference_pp <= 100


def test_adjusted_churn_leaves_out_early_cancellations(spark):
    # Made-up contracts without tickets, cancelled on day 5, 30 and 40 and never.
    day = dt.date(2024, 6, 1)
    cancelled = [day + dt.timedelta(days=5), day + dt.timedelta(days=30), day + dt.timedelta(days=40), None]
    t = edge_tables(spark, contracts=[(i, 1, day, "I", "A", c, "Sul") for i, c in enumerate(cancelled)])
    r = churn_models.contact_effect_adjusted_churn(t, dt.date(2025, 3, 1)).first()
    assert (r.uncontacted_contracts, r.uncontacted_churned, r.contacted_contracts) == (3, 2, 0)


def test_backfill_equals_day_by_day_reports(spark, small):
    from cohortlens.plans.cohort_reports import kpi_summary
    start, end = as_date("2025-09-20"), as_date("2025-10-20")
    got = {r.as_of: r.asDict() for r in history_reports.kpi_history_backfill(
        spark, small, start, end, 30).collect()}
    assert len(got) == 31
    for day in [start, as_date("2025-10-01"), as_date("2025-10-07"), end]:
        want = kpi_summary(small, day, 30).first().asDict()
        have = dict(got[day])
        del have["as_of"]
        assert have == want, day


def test_churn_model_trains_on_stored_features(medium, monkeypatch, capsys):
    fit = churn_models.Pipeline.fit

    def shown(self, rows, *args):
        rows.explain()
        return fit(self, rows, *args)

    monkeypatch.setattr(churn_models.Pipeline, "fit", shown)
    churn_models.churn_propensity_scores(medium, AS_OF, 90)
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Join" not in plan
