"""Streams, versioned lake tables, incremental refreshes and resumable runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.model import SCHEMAS, TABLE_NAMES
from cohortlens.operators.tickets import current_tickets
from cohortlens.operators.followup import followup_pairs
from cohortlens.plans import cohort_reports, common, jobs, pipeline_jobs
from cohortlens.plans.common import cohort_frames
from cohortlens.plans.history_reports import followup_history_rows
from cohortlens.sources import lake
from cohortlens.sources.lake import (
    BucketedTable,
    TicketState,
    changed_rows,
    land_tables,
    pull_ticket_changes,
)
from cohortlens.sources.tables import read_tables
from cohortlens.sources.writers import write_partitioned
from cohortlens.streaming.followup_stream import (
    FollowupSinks,
    apply_batch,
    channel_mix_of,
    daily_intake_of,
    run_followup_stream,
    ticket_stream,
)

TICKET_COLS = SCHEMAS["tickets"].fieldNames()


def same(a, b):
    ra = sorted((tuple(r) for r in a.collect()), key=repr)
    rb = sorted((tuple(r) for r in b.collect()), key=repr)
    return ra == rb


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


def test_ticket_state_upsert_is_idempotent_and_order_free(spark, small, scratch_dir):
    state = TicketState(spark, scratch_dir)
    tickets = small.tickets
    newest_first = tickets.orderBy(F.desc_nulls_last("updated_at"))
    state.upsert(newest_first.limit(2000))
    state.upsert(tickets)
    state.upsert(tickets)
    # Older versions arriving after newer ones change nothing.
    state.upsert(tickets.where(F.col("updated_at").isNull()))
    assert same(state.read(), current_tickets(tickets))
    assert state.read().groupBy("ticket_id").count().where("count > 1").count() == 0


def test_change_extract_two_runs_equal_full_merge(spark, small, scratch_dir):
    tickets = small.tickets
    mark = dt.datetime(2024, 6, 1)
    later = changed_rows(tickets, mark)
    earlier = tickets.distinct().exceptAll(later)
    state = TicketState(spark, scratch_dir)
    rows, m1 = pull_ticket_changes(spark, earlier, state, since=None)
    assert m1 is not None and rows.count() == earlier.count()
    # A stop before recording the mark is re-run from the old mark: same state.
    rows2, m2 = pull_ticket_changes(spark, tickets, state, use_recorded_mark=True)
    assert m2 >= m1
    assert rows2.where(F.greatest("updated_at", "created_at") <= F.lit(m1)).count() == 0
    pull_ticket_changes(spark, tickets, state, since=m1)
    assert same(state.read(), current_tickets(tickets))
    assert state.high_water_mark() == m2


def _split_extract(spark, tickets, folder, parts, seed):
    tagged = tickets.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        (tagged.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(folder))


def test_followup_stream_restart_equals_batch(spark, small, scratch_dir):
    src = os.path.join(scratch_dir, "extract")
    root = os.path.join(scratch_dir, "stream")
    _split_extract(spark, small.tickets, src, 2, seed=1)
    stream = ticket_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    run_followup_stream(spark, stream, small, root).awaitTermination()
    # New files arrive while the stream is stopped, including repeats of old rows.
    _split_extract(spark, small.tickets.orderBy(F.rand(3)).limit(1500), src, 2, seed=2)
    _split_extract(spark, small.tickets, src, 1, seed=4)
    stream = ticket_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    run_followup_stream(spark, stream, small, root).awaitTermination()

    sinks = FollowupSinks.at(spark, root)
    cur = current_tickets(small.tickets)
    t = small.replace(tickets=cur, tickets_current=True)
    frames = cohort_frames(t, None)
    assert same(sinks.state.read(), cur)
    want_pairs = frames.pairs.select("contract_id", "ticket_id", "created_at", "updated_at",
                                     "status", "days_after")
    got_pairs = sinks.pairs.read().select(*want_pairs.columns)
    assert same(got_pairs, want_pairs)
    want_counts = (frames.rollup.groupBy("activation_date")
                   .agg(F.count("*").alias("contracts"),
                        F.count_if("contacted").alias("contacted"),
                        F.sum("ticket_count").cast("long").alias("ticket_count")))
    assert same(sinks.counts.read(), want_counts)
    assert same(sinks.channels.read(), channel_mix_of(frames.pairs, small.channels))
    assert same(sinks.intake.read(), daily_intake_of(cur, small.subjects))

    # Replaying the last batch (as after a crash before its offsets were committed) changes
    # nothing.
    last = sinks.state.last_commit().version
    before = sinks.pairs.read().count()
    apply_batch(spark.read.parquet(src).limit(100), last, small, sinks)
    assert sinks.state.read().count() == cur.count()
    assert before == sinks.pairs.read().count()


def test_followup_history_incremental_equals_rebuild(spark, small, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    state = TicketState(spark, os.path.join(scratch_dir, "state"))
    first = small.tickets.where(F.col("created_at") < F.lit("2025-06-01").cast("timestamp_ntz"))
    pipeline_jobs.refresh_followup_history(spark, small.replace(tickets=first), path, state)
    got = pipeline_jobs.refresh_followup_history(spark, small, path, state)
    assert same(got, followup_history_rows(small))


def test_followup_history_follows_contracts_and_rewrites_only_their_months(
        spark, small, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "history")
    state = TicketState(spark, os.path.join(scratch_dir, "state"))
    written = []

    def noted(df, *args, **kwargs):
        written.append({r[0] for r in df.select("activation_month").distinct().collect()})
        write_partitioned(df, *args, **kwargs)

    monkeypatch.setattr(pipeline_jobs, "write_partitioned", noted)
    rows = pipeline_jobs.refresh_followup_history(spark, small, path, state)
    last, one = (rows.orderBy(order, "contract_id").first()
                 for order in (F.desc("activation_month"), "activation_month"))
    changed = small.replace(contracts=small.contracts.withColumn("cancel_date", F.when(
        F.col("contract_id") == one.contract_id, F.lit(dt.date(2025, 12, 30))).otherwise(F.col("cancel_date"))))
    got = pipeline_jobs.refresh_followup_history(spark, changed, path, state)
    assert written[1:] == [{one.activation_month}]
    assert same(got, followup_history_rows(changed))
    fewer = changed.replace(contracts=changed.contracts.where(
        F.col("activation_date") < F.lit(last.activation_month)))
    assert same(pipeline_jobs.refresh_followup_history(spark, fewer, path, state), followup_history_rows(fewer))


def test_change_extract_from_the_recorded_mark(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    everything = pipeline_jobs.ticket_change_extract(spark, source).count()
    spark.conf.set("cohortlens.changes_since", "last")
    try:
        assert everything > 0 == pipeline_jobs.ticket_change_extract(spark, source).count()
    finally:
        spark.conf.unset("cohortlens.changes_since")


def test_report_snapshots_replace_only_their_date(spark, small, scratch_dir):
    a, b = dt.date(2025, 12, 31), dt.date(2025, 6, 30)
    pipeline_jobs.write_report_snapshots(spark, small, a, scratch_dir)
    pipeline_jobs.write_report_snapshots(spark, small, b, scratch_dir)
    again = pipeline_jobs.write_report_snapshots(spark, small, a, scratch_dir)
    assert again.count() == 3
    snap = spark.read.parquet(os.path.join(scratch_dir, "snapshots", "kpi_summary"))
    assert snap.groupBy("as_of").count().where("count = 3").count() == 2


def test_daily_refresh_resumes_without_redoing(spark, small, scratch_dir):
    as_of = dt.date(2025, 12, 31)
    stopped = pipeline_jobs.daily_refresh(spark, small, scratch_dir, as_of, 30, stop_after=4)
    assert stopped.count() == 2  # the load and the ticket merge are steps, not reports
    resumed = pipeline_jobs.daily_refresh(spark, small, scratch_dir, as_of, 30)
    other = os.path.join(scratch_dir, "uninterrupted")
    straight = pipeline_jobs.daily_refresh(spark, small, other, as_of, 30)
    assert resumed.count() == 13
    assert same(resumed, straight)


def test_daily_refresh_matches_contracts_with_tickets_once(spark, small, scratch_dir, monkeypatch):
    as_of, matched = dt.date(2025, 12, 31), []

    def noted(*args, **kwargs):
        matched.append(args)
        return followup_pairs(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(common, "followup_pairs", noted)
        pipeline_jobs.daily_refresh(spark, small, scratch_dir, as_of, 90)
    assert len(matched) == 2  # for the cohort reports and for churn, which has a cohort of its own
    run = os.path.join(scratch_dir, "refresh", "as_of=2025-12-31", "window_days=90")
    for report in (cohort_reports.kpi_summary, cohort_reports.weekly_contact_trend, cohort_reports.channel_mix,
                   cohort_reports.uncontacted_contracts):
        want = report(small, as_of, 90)
        assert same(spark.read.schema(want.schema).json(os.path.join(run, report.__name__)), want)


def test_land_tables_counts_and_rerun(spark, small, scratch_dir):
    first = land_tables(spark, small, scratch_dir)
    second = land_tables(spark, small, scratch_dir)
    rows = {r.table: (r.rows_read, r.rows_written) for r in second.collect()}
    assert all(a == b for a, b in rows.values())
    assert rows["tickets"][0] == small.tickets.count()
    assert same(first, second)


def _extract_folder(small, folder, tickets):
    for name in TABLE_NAMES:
        table = tickets if name == "tickets" else getattr(small, name)
        table.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_stream_reads_a_folder_of_part_files_and_its_replacement(spark, small, scratch_dir):
    folder = os.path.join(scratch_dir, "extract")
    old = small.tickets.where("ticket_id % 3 != 0").repartition(3)
    for tickets in (old, small.tickets.repartition(2)):
        _extract_folder(small, folder, tickets)
        state = pipeline_jobs.ticket_state_stream_upsert(spark, folder)
        assert same(state, current_tickets(tickets))


def test_load_fails_on_a_renamed_column(spark, small, scratch_dir):
    folder = os.path.join(scratch_dir, "extract")
    _extract_folder(small, folder, small.tickets.withColumnRenamed("status", "state"))
    with pytest.raises(ValueError, match="tickets has no column status"):
        pipeline_jobs.load_source_tables(spark, folder)


def test_interrupted_history_refresh_is_repeated(spark, small, scratch_dir, monkeypatch):
    path, state = os.path.join(scratch_dir, "history"), TicketState(spark, os.path.join(scratch_dir, "state"))

    def stop(*_, **__):
        raise RuntimeError("stopped")

    first = small.replace(tickets=small.tickets.where("ticket_id % 2 = 0"))
    for tables in (first, small):  # both the first build and a refresh are stopped once
        with monkeypatch.context() as m:
            m.setattr(pipeline_jobs, "write_partitioned", stop)
            with pytest.raises(RuntimeError):
                pipeline_jobs.refresh_followup_history(spark, tables, path, state)
        got = pipeline_jobs.refresh_followup_history(spark, tables, path, state)
    assert same(got, followup_history_rows(small))


def test_upsert_without_a_mark_keeps_the_last_one(spark, small, scratch_dir):
    state, mark = TicketState(spark, scratch_dir), dt.datetime(2025, 1, 2, 3, 4, 5)
    state.upsert(small.tickets.limit(5), high_water_mark=mark)
    state.upsert(small.tickets.limit(9))
    assert state.high_water_mark() == mark


def test_backfill_and_quality_report_are_written(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    days = pipeline_jobs.kpi_history_backfill(spark, source)
    assert days.count() == days.select("as_of").distinct().count() == 92
    assert days.inputFiles() and pipeline_jobs.source_quality_checks(spark, source).inputFiles()


def test_filtered_page_count_and_export_agree(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    spark.conf.set("cohortlens.min_tickets", "2")
    try:
        total = jobs.worklist_count(spark, source).first().total
        page = jobs.contract_worklist_page(spark, source).count()
        export = jobs.worklist_export_json(spark, source).count()
    finally:
        spark.conf.unset("cohortlens.min_tickets")
    assert 0 < total == export < jobs.worklist_count(spark, source).first().total
    assert page == min(total, 25)


def test_a_first_upsert_merges_its_rows_once(spark, tmp_path):
    merges = []

    def largest(rows):
        merges.append(rows)
        return rows.groupBy("id").agg(F.max("n").alias("n"))

    rows = spark.createDataFrame([(1, 5), (1, 7), (12, 3), (12, 3)], "id long, n long")
    table = BucketedTable(spark, str(tmp_path / "table"), rows.schema, "id", "n", largest, ids_per_bucket=10)
    table.upsert(rows)
    assert len(merges) == 1
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 7), (12, 3)]
    table.upsert(spark.createDataFrame([(1, 6), (13, 1)], rows.schema))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 7), (12, 3), (13, 1)]


def test_changes_reach_the_ticket_state_without_a_shuffle_of_their_own(spark, small, capsys):
    class Shown:
        def upsert(self, rows, **commit):
            rows.explain()

    pull_ticket_changes(spark, small.tickets, Shown())
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Exchange" not in plan


def test_each_task_of_an_upsert_holds_its_own_range_of_ids(spark, small, scratch_dir, monkeypatch):
    monkeypatch.setattr(lake, "IDS_PER_TASK", 500)
    state = TicketState(spark, scratch_dir, ids_per_bucket=5000)
    state.upsert(small.tickets)
    assert same(state.read(), current_tickets(small.tickets))
    files = state.read().groupBy(F.input_file_name().alias("file")).agg(F.min("ticket_id").alias("low"), F.max("ticket_id").alias("high"))
    ranges = sorted((r.low, r.high) for r in files.collect())
    assert len(ranges) > 2 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_first_history_build_leaves_unused_ticket_columns_alone(spark, small, scratch_dir, monkeypatch):
    def merged(*_):
        raise AssertionError("all columns of the tickets are merged")

    monkeypatch.setattr(TicketState, "merged", merged)
    got = pipeline_jobs.refresh_followup_history(
        spark, small, os.path.join(scratch_dir, "history"), TicketState(spark, os.path.join(scratch_dir, "state")))
    assert same(got, followup_history_rows(small))
