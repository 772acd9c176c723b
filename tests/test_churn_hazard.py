"""The contact hazard against a plain Cox fit that goes through every contract and day.

All contracts and tickets below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest

from cohortlens.model import SCHEMAS
from cohortlens.plans.churn_hazard import TERMS, contact_churn_hazard, fit_hazard, has_single_maximum
from cohortlens.sources.tables import read_tables

AS_OF, START = dt.date(2025, 6, 30), dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def made_up(spark, data_dir):
    """Contracts as (kind, last day, cancelled, ticket days), and tables that say the same."""
    draw = random.Random(8)
    rows, contracts, tickets = [], [], []
    for i in range(300):
        kind, days = draw.choice("IIM"), sorted(draw.randrange(30) for _ in range(draw.choice((0, 0, 1, 2, 4))))
        end = draw.choice((None, draw.randrange(1, 40), draw.randrange(1, 110)))
        rows.append((kind, end or (AS_OF - START).days, end is not None, days))
        contracts.append((i, i, START, kind, "A", START + dt.timedelta(days=end) if end else None, "Centro"))
        tickets += [(1000 * i + k, i, 1, 1, dt.datetime.combine(START, dt.time(9)) + dt.timedelta(days=d), None, "F", None)
                    for k, d in enumerate(days)]
    base = read_tables(spark, os.path.join(data_dir, "sf0.001"))
    make = lambda data, name: spark.createDataFrame(data, SCHEMAS[name])
    return rows, base.replace(
        contracts=make(contracts, "contracts"), tickets=make(tickets, "tickets"), subjects=make([(1, "Sem conexão")], "subjects"),
        customers=make([(i, "Ana", None, None) for i in range(300)], "customers"), work_orders=make([], "work_orders"))


def test_hazard_equals_a_plain_fit(made_up):
    rows, t = made_up
    def flags(kind, days, day):
        before = sum(d < day for d in days)
        return np.array([before > 0, before > 1, kind == "M"], float)
    found = {r["term"]: r for r in contact_churn_hazard(t, AS_OF).collect()}
    b = np.array([found[term]["coefficient"] for term in TERMS])
    slope, information = np.zeros(3), np.zeros((3, 3))
    for day in sorted({last for _, last, cancelled, _ in rows if cancelled}):
        x = np.array([flags(kind, days, day) for kind, last, _, days in rows if last >= day])
        w = np.exp(x @ b) / np.exp(x @ b).sum()
        gone = [flags(kind, days, day) for kind, last, cancelled, days in rows if cancelled and last == day]
        slope += sum(gone) - len(gone) * (w @ x)
        information += len(gone) * ((x * w[:, None]).T @ x - np.outer(w @ x, w @ x))
    assert np.abs(slope).max() < 1e-6  # the likelihood is flat there
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert np.allclose([found[term]["standard_error"] for term in TERMS], errors)
    assert np.allclose([found[term]["hazard_ratio"] for term in TERMS], np.exp(b))


def test_unsettled_figures_are_null(made_up):
    _, t = made_up
    quiet = t.replace(tickets=t.tickets.where("false"))
    for tables in (quiet, t.replace(contracts=t.contracts.where("false")), t.replace(contracts=t.contracts.where("kind = 'I'"))):
        assert sorted(map(tuple, contact_churn_hazard(tables, AS_OF).collect())) == [(term, None, None, None) for term in TERMS]


def test_single_maximum_is_told_from_a_search_over_directions():
    draw = np.random.default_rng(2)
    flags = np.array([(c > 0, c > 1, m) for c in range(3) for m in (0, 1)], float)
    ways = np.array([w for w in itertools.product(range(-2, 3), repeat=3) if any(w)], float)
    seen = set()
    for _ in range(300):
        events = (draw.random((2, 6)) < 0.25).astype(float)
        at_risk = events + (draw.random((2, 6)) < 0.4)
        apart = [flags[e] - flags[r] for d in range(2) for e in range(6) for r in range(6) if events[d, e] and at_risk[d, r]]
        open_end = not apart or (np.array(apart) @ ways.T >= 0).all(0).any()
        assert has_single_maximum(events, at_risk, flags) == (not open_end)
        assert (fit_hazard(events, at_risk, flags) is None) == open_end
        seen.add(open_end)
    assert seen == {True, False}
