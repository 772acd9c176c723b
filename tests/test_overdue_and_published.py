"""The overdue ticket stream, bucketed tables, shared snapshots and the anonymous dataset.

All tickets, changes and contracts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.model import DETAIL_SCHEMAS, SCHEMAS, TABLE_NAMES, WINDOWS
from cohortlens.operators.tickets import current_tickets
from cohortlens.plans import cohort_reports, pipeline_jobs
from cohortlens.plans.anonymous import anonymous_contracts
from cohortlens.plans.history_reports import followup_history_rows
from cohortlens.sources import lake
from cohortlens.sources.lake import TicketState
from cohortlens.sources.tables import id_range_query, read_tables
from cohortlens.streaming.overdue_stream import OverdueSinks, apply_log_batch, run_overdue_stream, status_log_stream

START = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def changes(*rows):
    """(change, ticket, hours after the start, status) as rows of the status log."""
    return [(i, ticket, START + dt.timedelta(hours=h), status) for i, ticket, h, status in rows]


def test_alerts_follow_log_time_and_late_rows(spark, scratch_dir):
    schema = DETAIL_SCHEMAS["ticket_status_log"]
    names = schema.fieldNames()
    assert names == ["change_id", "ticket_id", "changed_at", "status"]
    sinks = OverdueSinks.at(spark, scratch_dir, ids_per_bucket=10)
    batches = [
        changes((1, 1, 0, "T"), (2, 2, 0, "T"), (3, 3, 2, "T"), (4, 3, 26, "F"), (5, 12, 0, "T")),  # 3 closes just in time
        changes((6, 25, 40, "T")),                        # only the clock moves on
        changes((7, 1, 20, "C"), (8, 2, 30, "F"), (9, 12, -5, "T"), (10, 3, 50, "T")),  # late rows; 3 opens again
        changes((7, 1, 20, "C")),                         # a repeated row
    ]
    wanted = [{(1, "raised"), (2, "raised"), (12, "raised")}, set(),
              {(1, "withdrawn"), (2, "corrected"), (12, "corrected")}, set()]
    for v, (batch, events) in enumerate(zip(batches, wanted)):
        df = spark.createDataFrame(batch, schema)
        for _ in range(2):  # a batch that is replayed after a stop writes the same alerts
            apply_log_batch(df, v, sinks)
            assert {(r.ticket_id, r.event) for r in sinks.alerts.read().collect()} == events
    hour = lambda h: START + dt.timedelta(hours=h)
    assert rows_of(sinks.overdue()) == [(12, hour(-5), hour(19), None), (2, hour(0), hour(24), hour(30))]


def test_overdue_stream_restarts_without_loss_or_double_alerts(spark, scratch_dir):
    draw = random.Random(4)
    log = changes(*[(i, draw.randrange(60), draw.randrange(200), draw.choice("TXFC")) for i in range(400)])
    folder, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "sinks")
    schema = DETAIL_SCHEMAS["ticket_status_log"]
    for part in (log[:150], log[150:]):
        spark.createDataFrame(part, schema).coalesce(2).write.mode("append").parquet(folder)
        run_overdue_stream(spark, status_log_stream(spark, folder, 1), root, ids_per_bucket=25).awaitTermination()
    last = max(r[2] for r in log)
    wanted = []
    for ticket in {r[1] for r in log}:
        opened = min(r[2] for r in log if r[1] == ticket)
        closed = min((r[2] for r in log if r[1] == ticket and r[3] in "FC"), default=None)
        due = opened + dt.timedelta(hours=24)
        if (closed or last) > due:
            wanted.append((ticket, opened, due, closed))
    sinks = OverdueSinks.at(spark, root, ids_per_bucket=25)
    assert rows_of(sinks.overdue()) == sorted(wanted, key=repr)
    standing = Counter()
    for v in range(sinks.alerts.next_version()):
        for r in sinks.alerts.read(before=v + 1).collect():
            standing[r.ticket_id] += {"raised": 1, "withdrawn": -1, "corrected": 0}[r.event]
            assert standing[r.ticket_id] in (0, 1)
    assert {k for k, n in standing.items() if n} == {w[0] for w in wanted}


def test_upserts_rewrite_only_buckets_with_changed_tickets(spark, small, scratch_dir):
    state = TicketState(spark, scratch_dir, ids_per_bucket=1000)
    tickets = small.tickets
    state.upsert(tickets)
    every = state.log().where("version = 0").first().buckets
    assert len(every) > 2
    state.upsert(tickets)
    one = tickets.where("ticket_id between 101000 and 101999").limit(1)
    newer = one.withColumn("updated_at", F.lit("2031-01-01").cast("timestamp_ntz"))
    state.upsert(newer.unionByName(tickets.where("ticket_id >= 102000")))
    assert [r.buckets for r in state.log().orderBy("version").collect()] == [every, [], [101]]
    assert rows_of(state.read()) == rows_of(current_tickets(tickets.unionByName(newer)))
    assert rows_of(state.read(before=2)) == rows_of(current_tickets(tickets))


def test_snapshots_of_one_merge_equal_the_single_reports(spark, small, scratch_dir):
    day = dt.date(2025, 6, 30)
    pipeline_jobs.write_report_snapshots(spark, small, day, scratch_dir)
    for name in ("kpi_summary", "top_contact_reasons", "first_contact_distribution"):
        table = spark.read.parquet(f"{scratch_dir}/snapshots/{name}").where(F.col("as_of") == F.lit(day))
        for w in WINDOWS:
            single = getattr(cohort_reports, name)(small, day, w)
            assert rows_of(table.where(f"window_days = {w}").select(*single.columns)) == rows_of(single), (name, w)
    none = dt.date(2001, 1, 1)
    assert pipeline_jobs.write_report_snapshots(spark, small, none, scratch_dir).count() == len(WINDOWS)


def test_groups_below_k_lose_their_neighbourhood_and_then_leave(spark, small):
    contracts, spec = [], [("I", "Centro", 5), ("I", "Sul", 4), ("I", " ", 1), ("M", "Centro", 4), ("M", "SUL ", 3), ("M", None, 1)]
    for kind, place, n in spec:
        contracts += [(len(contracts) + i, 1, dt.date(2025, 2, 3), kind, "A", None, place) for i in range(n)]
    contracts.append((99, 1, dt.date(2025, 7, 1), "I", "A", dt.date(2025, 8, 1), "Centro"))  # alone in its quarter
    t = small.replace(contracts=spark.createDataFrame(contracts, SCHEMAS["contracts"]),
                      customers=spark.createDataFrame([(1, "Ana", None, None)], SCHEMAS["customers"]))
    found = anonymous_contracts(t, k=5)
    assert found.columns == ["activation_quarter", "kind", "neighborhood", "ticket_count", "days_to_first", "churned"]
    quarter = dt.date(2025, 1, 1)
    assert Counter((r[0], r[1], r[2]) for r in found.collect()) == {
        (quarter, "I", "CENTRO"): 5, (quarter, "I", None): 5, (quarter, "M", None): 8}
    assert rows_of(anonymous_contracts(t, k=9)) == [r for r in rows_of(anonymous_contracts(t, k=9)) if r[2] is None]


def test_id_ranges_are_asked_for_in_one_row():
    assert id_range_query("tickets", "id") == "(SELECT MIN(id) AS low, MAX(id) AS high FROM tickets) id_range"


def test_stream_tables_follow_changed_contracts(spark, small, scratch_dir):
    for name in TABLE_NAMES:
        getattr(small, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    first = pipeline_jobs.contact_counts_stream(spark, scratch_dir).agg(F.sum("contracts")).first()[0]
    twins = small.contracts.withColumn("contract_id", F.col("contract_id") + 10_000_000)
    twins.write.mode("append").parquet(f"{scratch_dir}/contracts.parquet")
    counts = pipeline_jobs.contact_counts_stream(spark, scratch_dir)
    history = followup_history_rows(read_tables(spark, scratch_dir)).groupBy("activation_date").agg(
        F.count("*"), F.count_if("contacted"), F.sum("ticket_count"))
    assert rows_of(counts) == rows_of(history)
    assert counts.agg(F.sum("contracts")).first()[0] == 2 * first


def test_tasks_that_keep_ticket_clocks_hold_a_bounded_range_of_ids(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(lake, "IDS_PER_TASK", 100)
    sinks = OverdueSinks.at(spark, scratch_dir, ids_per_bucket=1000)
    log = changes(*[(i, i * 7 % 1000, i % 50, "T") for i in range(2000)])
    apply_log_batch(spark.createDataFrame(log, DETAIL_SCHEMAS["ticket_status_log"]), 0, sinks)
    spans = (sinks.clocks.read().groupBy(F.input_file_name())
             .agg((F.max("ticket_id") - F.min("ticket_id")).alias("ids")).collect())
    assert len(spans) > 5 and max(r.ids for r in spans) < 300
