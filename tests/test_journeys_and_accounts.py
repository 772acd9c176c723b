"""Frequent journeys, duplicate accounts and the revenue forecast against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest

from cohortlens.model import Period, as_date
from cohortlens.operators.cohorts import cohort_contracts
from cohortlens.plans import journeys, revenue_reports
from cohortlens.sources.tables import read_table, read_tables

AS_OF = as_date("2025-12-31")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def extract(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def small_extract(data_dir):
    """Few enough rows to compare all pairs of names and list all parts of journeys."""
    return os.path.join(data_dir, "sf0.001")


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def alike(a: str, b: str) -> bool:
    longer = max(len(a), len(b))
    return abs(len(a) - len(b)) <= 2 and edits(a, b) <= min(2, longer // 10)


def test_paths_equal_a_count_of_all_subsequences(spark, small_extract, monkeypatch):
    monkeypatch.setattr(journeys, "LEAST_CONTRACTS", 2)
    t = read_tables(spark, small_extract)
    rows = journeys.subject_journeys(t, AS_OF).collect()
    lost, held = Counter(), Counter()
    for r in rows:
        for p in {p for n in range(1, len(r.journey) + 1) for p in itertools.combinations(r.journey, n)}:
            lost[p] += r.churned
            held[p] += r.contracts
    assert all(len(r.journey) <= 12 for r in rows)
    least = max(2, -(-sum(r.churned for r in rows) // 100))
    got = {tuple(r.path): (r.churned, r.contracts) for r in journeys.paths_to_cancellation(t, AS_OF).collect()}
    assert got == {p: (n, held[p]) for p, n in lost.items() if n >= least}


def test_forecast_equals_contract_by_contract(spark, extract):
    t, terms = read_tables(spark, extract), read_table(spark, extract, "contract_terms")
    rows = cohort_contracts(t.contracts, t.customers, Period(None, AS_OF)).join(terms, "contract_id", "left").collect()
    alive, begun, ended = [], Counter(), Counter()
    for r in rows:
        end = r.cancel_date if r.cancel_date and dt.date(1, 1, 1) < r.cancel_date <= AS_OF else None
        if end and end <= r.activation_date:
            continue
        age = (AS_OF - r.activation_date).days // 30
        last = (end - r.activation_date).days // 30 if end else None
        for k in range(age):
            if last is None or last >= k:
                begun[min(k, 24)] += 1
                ended[min(k, 24)] += last == k
        if end is None:
            alive.append((age, r.monthly_price_cents or 0))
    wanted = []
    for n in range(1, 13):
        chances = []
        for age, _ in alive:
            chance = 1.0
            for k in range(age, age + n):
                chance *= 1 - (ended[min(k, 24)] / begun[min(k, 24)] if begun[min(k, 24)] else 0)
            chances.append(chance)
        wanted.append((AS_OF + dt.timedelta(30 * n), sum(chances), sum(c * p for c, (_, p) in zip(chances, alive))))
    got = [tuple(r) for r in revenue_reports.revenue_forecast(t, terms, AS_OF).collect()]
    assert [g[0] for g in got] == [w[0] for w in wanted]
    assert [x for g in got for x in g[1:]] == pytest.approx([x for w in wanted for x in w[1:]])
