"""Golden tests: reports over the hand-built edge extract against hand-derived results."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortlens.model import EXPORT_HEADERS
from cohortlens.plans import churn_reports as churn
from cohortlens.plans import cohort_reports as R
from cohortlens.sources.writers import write_csv, write_json
from tests.edge_fixture import AS_OF, WINDOW, edge_tables, empty_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpi_summary(t):
    r = R.kpi_summary(t, AS_OF, WINDOW).first().asDict()
    assert r == {
        "activations": 5, "installs": 4, "moves": 1, "contacted": 2, "uncontacted": 3,
        "contact_pct": 40.0, "ticket_count": 6, "avg_days_to_first": 10.3, "window_days": 30,
        "delta_activations_pct": 150.0, "delta_contact_pp": -10.0, "delta_tickets_pct": 500.0,
        "prev_activations": 2, "prev_contact_pct": 50.0,
    }


def test_invalid_window_means_thirty(t):
    assert R.kpi_summary(t, AS_OF, 45).first().window_days == 30


def test_top_contact_reasons(t):
    assert rows(R.top_contact_reasons(t, AS_OF, WINDOW)) == [("LENTIDÃO", 3), ("SEM CONEXÃO", 3)]


def test_first_contact_distribution(t):
    assert rows(R.first_contact_distribution(t, AS_OF, WINDOW)) == [
        (1, "Dia 0", 1), (2, "1–3 dias", 1), (6, "22–30 dias", 1)]


def test_contact_subjects(t):
    assert rows(R.contact_subjects(t, AS_OF, WINDOW)) == [("LENTIDÃO",), ("SEM CONEXÃO",)]


def test_worklist_page_order_and_zero_ticket_contracts(t):
    got = [(r.contract_id, r.ticket_count, r.days_to_first)
           for r in R.contract_worklist_page(t, AS_OF, WINDOW).collect()]
    assert got == [(101, 2, 0), (113, 2, 0), (102, 1, 2), (103, 1, 29), (104, 0, None)]
    assert R.contract_worklist_page(t, AS_OF, WINDOW, page=2).count() == 0


@pytest.mark.parametrize("kwargs,total", [
    ({}, 5), ({"only_contacted": True}, 4), ({"min_tickets": 2}, 2),
    ({"search": "joao"}, 1), ({"search": "  "}, 5), ({"subject": "LENTIDÃO"}, 5),
    ({"subject": "lentidao ", "only_contacted": True}, 3),
    ({"min_tickets": 2, "only_contacted": True}, 2), ({"search": "a_a"}, 3),
])
def test_worklist_count_filters(t, kwargs, total):
    r = R.worklist_count(t, AS_OF, WINDOW, **kwargs).first()
    assert (r.total, r.page, r.pages) == (total, 1, 1)


def test_customer_timeline_keeps_repeated_pairs(t):
    got = [(r.ticket_id, r.days_after, r.status_label)
           for r in R.customer_timeline(t, AS_OF, WINDOW, customer_id=1).collect()]
    assert got == [(1, 0, "Finalizado"), (1, 0, "Finalizado"), (2, 2, "Finalizado"),
                   (2, 11, "Finalizado"), (2, 11, "Finalizado")]
    assert R.customer_timeline(t, AS_OF, WINDOW, customer_id=999).count() == 0


def test_weekly_contact_trend_iso_year(t):
    assert rows(R.weekly_contact_trend(t, AS_OF, WINDOW)) == [
        ("202501", dt.date(2024, 12, 30), 2, 0, 0.0),
        ("202505", dt.date(2025, 1, 29), 2, 2, 100.0)]


def test_churn_by_contact(t):
    assert rows(churn.churn_by_contact(t, AS_OF)) == [(2, 1, 3, 1, 50.0, 33.3)]


def test_technician_ranking_merges_namesakes(t):
    assert rows(R.technician_ranking(t, AS_OF, WINDOW)) == [("Lia", 6, 2)]


def test_resolution_time_distribution(t):
    assert rows(R.resolution_time_distribution(t, AS_OF, WINDOW)) == [
        (1, "≤ 4h", 3), (2, "4–24h", 3)]


def test_top_neighborhoods_fold_spellings(t):
    assert rows(R.top_neighborhoods(t, AS_OF, WINDOW)) == [("CENTRO", 3), ("SAO JOSE", 3)]


def test_channel_mix(t):
    assert rows(R.channel_mix(t, AS_OF, WINDOW)) == [
        ("Chat", 3), ("Telefone", 2), ("Não informado", 1)]


def test_uncontacted_contracts(t):
    assert [r.contract_id for r in R.uncontacted_contracts(t, AS_OF, WINDOW).collect()] == [104]


def test_contact_target(t):
    assert rows(R.contact_target(t, AS_OF, WINDOW, 45.0)) == [(40.0, 45.0, -5.0, False)]


def test_worklist_csv_bytes(t, scratch_dir):
    out = os.path.join(scratch_dir, "csv")
    write_csv(R.worklist_export_rows(t, AS_OF, WINDOW), out, headers=EXPORT_HEADERS,
              single_file=True)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    data = open(os.path.join(out, part), "rb").read()
    lines = data.decode("utf-8").split("\r\n")
    assert data.startswith("﻿".encode("utf-8") + "ID Contrato;".encode())
    assert lines[0] == "﻿" + ";".join(EXPORT_HEADERS)
    assert lines[4] == '103;2;"João; Filho";302;2025-01-30;Instalação;1;2025-02-28 23:59:59;29'
    assert lines[5] == "104;3;Carla;;2025-03-01;Instalação;0;;"
    assert len([x for x in lines if x]) == 6


def test_worklist_json_keeps_nulls(t, scratch_dir):
    out = os.path.join(scratch_dir, "json")
    write_json(R.worklist_export_records(t, AS_OF, WINDOW), out, single_file=True)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in os.listdir(out) if f.startswith("part-"))
    assert '"first_contact_at":null' in text and '"days_to_first":null' in text
    assert '"first_contact_at":"2025-02-28 23:59:59"' in text


def test_dashboard_series_payload(t):
    got = {r.report: (r.labels, r.values, r.extra)
           for r in R.dashboard_series_payload(t, AS_OF, WINDOW).collect()}
    assert got["channel_mix"] == (["Chat", "Telefone", "Não informado"], [3, 2, 1], None)
    assert got["technician_ranking"] == (["Lia"], [6], [2])
    assert got["first_contact_distribution"][0] == ["Dia 0", "1–3 dias", "22–30 dias"]


def test_sums_agree_across_reports(t):
    total = R.kpi_summary(t, AS_OF, WINDOW).first().ticket_count
    assert sum(r.ticket_count for r in R.channel_mix(t, AS_OF, WINDOW).collect()) == total
    assert sum(r.ticket_count for r in R.top_contact_reasons(t, AS_OF, WINDOW, k=100)
               .collect()) == total
    assert sum(r.ticket_count for r in R.subject_channel_matrix(t, AS_OF, WINDOW)
               .collect()) == total
    hist = R.tickets_per_contract_histogram(t, AS_OF, WINDOW).collect()
    assert sum(r.ticket_count * r.contracts for r in hist) == total
    assert sum(r.contracts for r in hist) == 5


def test_empty_tables(spark):
    e = empty_tables(spark)
    k = R.kpi_summary(e, AS_OF, WINDOW).first().asDict()
    assert k["activations"] == 0 and k["window_days"] == 30 and k["contact_pct"] == 0.0
    assert k["delta_activations_pct"] is None and k["delta_contact_pp"] is None
    assert k["delta_tickets_pct"] is None and k["avg_days_to_first"] == 0.0
    assert rows(R.worklist_count(e, AS_OF, WINDOW)) == [(0, 1, 1)]
    assert rows(churn.churn_by_contact(e, AS_OF)) == [(0, 0, 0, 0, 0.0, 0.0)]
    assert R.top_contact_reasons(e, AS_OF, WINDOW).count() == 0
    series = R.dashboard_series_payload(e, AS_OF, WINDOW).collect()
    assert all(r.labels == [] and r.values == [] for r in series)
