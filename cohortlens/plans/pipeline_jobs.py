"""Jobs that publish: landing, ticket state, lake tables, snapshots, the nightly refresh, the
streams, households and churn models. Each takes ``(spark, source_dir)``.

Everything is written under :func:`lake_root` (a folder of the shared checkpoint location kept
per source folder), and every job can be re-run: outputs are replaced or versioned, never
appended twice.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.model import (
    EXPORT_HEADERS,
    FOLLOWUP_DAYS,
    SCHEMAS,
    WINDOWS,
    Period,
    StoredFollowup,
    Tables,
    current_period,
    normalize_window,
    previous_period,
    trend_period,
)
from cohortlens.operators.cohorts import activation_in
from cohortlens.operators.followup import contract_rollup
from cohortlens.operators.households import connected_households
from cohortlens.plans import audit_reports as audit
from cohortlens.plans import churn_models
from cohortlens.plans import churn_reports as churn
from cohortlens.plans import cohort_reports as cohort
from cohortlens.plans import jobs
from cohortlens.plans.anonymous import anonymous_contracts
from cohortlens.plans.common import cohort_frames
from cohortlens.plans.history_reports import HISTORY_COLUMNS, followup_history_rows
from cohortlens.plans.jobs import params, tables
from cohortlens.sources.lake import (
    TicketState,
    lake_root,
    land_tables,
    pull_ticket_changes,
    read_landed,
)
from cohortlens.sources.tables import check_columns
from cohortlens.sources.writers import write_csv, write_json, write_partitioned
from cohortlens.streaming.overdue_stream import OverdueSinks, run_overdue_stream, status_log_stream
from cohortlens.streaming.followup_stream import (
    FollowupSinks,
    run_followup_stream,
    ticket_stream,
)

# A pattern, so that the table may be one file or a folder of part files.
TICKETS_PATTERN = "tickets.parque[t]"


def load_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the seven tables unchanged as typed lake tables; rows read and written per table.

    Fails before writing anything if a table lacks a declared column.
    """
    check_columns(spark, source_dir)
    return land_tables(spark, tables(spark, source_dir), lake_root(spark, source_dir))


def source_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts rule violations of the extract and writes them beside the landed tables."""
    path = f"{lake_root(spark, source_dir)}/quality_report"
    report = audit.source_quality_checks(tables(spark, source_dir), params(spark)[0])
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def kpi_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputes the headline figures per day and replaces the snapshots of those days."""
    path = f"{lake_root(spark, source_dir)}/kpi_history"
    days = jobs.kpi_history_backfill(spark, source_dir)
    as_of, _ = params(spark)
    write_partitioned(days, path, ["as_of"])
    first = as_of - dt.timedelta(days=jobs.DEFAULT_BACKFILL_DAYS - 1)
    return (spark.read.schema(days.schema).parquet(path).select(*days.columns)
            .where(F.col("as_of").between(first, as_of)))


def ticket_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upserts the ticket extract into the ticket state table and returns the state."""
    state = TicketState(spark, f"{lake_root(spark, source_dir)}/batch")
    state.upsert(tables(spark, source_dir).tickets, note="extract")
    return state.read()


def ticket_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the clean and the quarantined current tickets; returns the quarantine."""
    t = tables(spark, source_dir)
    root = lake_root(spark, source_dir)
    split = audit.ticket_quarantine_split(t)
    split.write.mode("overwrite").partitionBy("reason").parquet(f"{root}/tickets_split")
    written = spark.read.parquet(f"{root}/tickets_split")
    cols = SCHEMAS["tickets"].fieldNames()
    written.where("reason IS NULL").select(*cols).write.mode("overwrite").parquet(
        f"{root}/tickets_clean")
    written.where("reason IS NOT NULL").select(*cols, "reason").write.mode("overwrite").parquet(
        f"{root}/tickets_quarantine")
    return spark.read.parquet(f"{root}/tickets_quarantine").select(*cols, "reason")


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures, also published as one JSON object with NULL fields kept."""
    df = cohort.kpi_summary(tables(spark, source_dir), *params(spark))
    path = f"{lake_root(spark, source_dir)}/reports/kpi_summary"
    write_json(df, path, single_file=True)
    return spark.read.schema(df.schema).json(path)


# --- Full-history fact table -------------------------------------------------------------------

def _stored_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def refresh_followup_history(spark: SparkSession, t: Tables, path: str,
                             state: TicketState) -> DataFrame:
    """Builds or refreshes the follow-up history table, partitioned by activation month.

    Recomputed and overwritten are the activation months of contracts that were added, changed or
    dropped (also through their customer) and of contracts whose follow-up period holds a ticket
    that differs from ``state``. The table then equals a full rebuild, which only a change of the
    subjects' texts needs. The first run builds every month.
    """
    rows = followup_history_rows(t)
    if state.last_commit() is None:
        write_partitioned(rows, path, ["activation_month"], whole_table=True)
        state.upsert(t.tickets, note="history refresh")
        return _stored_history(spark, path, rows.schema)
    stored = _stored_history(spark, path, rows.schema)
    cols = ["contract_id", "customer_id", "activation_date", "activation_month", "kind",
            "cancel_date", "neighborhood"]
    before, now = stored.select(*cols), rows.select(*cols)
    touched = now.exceptAll(before).unionByName(before.exceptAll(now)).select("activation_month")
    old, new = (x.select(*SCHEMAS["tickets"].fieldNames()) for x in (state.read(), state.merged(t.tickets)))
    days = (new.exceptAll(old).unionByName(old.exceptAll(new))
            .select(F.col("customer_id").alias("_customer"), F.to_date("created_at").alias("_created")).distinct())
    reached = ((F.col("customer_id") == F.col("_customer"))
               & F.col("_created").between(F.col("activation_date"), F.date_add("activation_date", FOLLOWUP_DAYS - 1)))
    touched = touched.unionByName(now.join(days, reached, "left_semi").select("activation_month"))
    months = [r.activation_month for r in touched.distinct().collect()]
    # A month without contracts has no rows that could replace its old ones.
    emptied = before.select("activation_month").distinct().join(
        now.select("activation_month").distinct(), "activation_month", "left_anti")
    rebuild = emptied.limit(1).count() > 0
    if months or rebuild:
        merged = t.replace(tickets=state.merged(t.tickets), tickets_current=True)
        write_partitioned(followup_history_rows(merged, None if rebuild else months), path,
                          ["activation_month"], whole_table=rebuild)
    # Recorded last: a run that stops before this point is repeated from the same difference.
    state.upsert(t.tickets, note="history refresh")
    return _stored_history(spark, path, rows.schema)


def followup_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    root = lake_root(spark, source_dir)
    return refresh_followup_history(spark, tables(spark, source_dir),
                                    f"{root}/followup_history",
                                    TicketState(spark, f"{root}/history"))


# --- Snapshots and the nightly refresh ---------------------------------------------------------

def write_report_snapshots(spark: SparkSession, t: Tables, as_of: dt.date, root: str
                           ) -> DataFrame:
    """Headline, reasons and first-contact reports of every window for one reporting date,
    replacing only that date's partitions.

    Tickets are merged and matched once, for the widest window and the cohort before it. The pairs and
    the contracts with their contact figures are stored for the date, and every report is a filter on
    activation dates over these two small tables.
    """
    widest = Period(previous_period(as_of, max(WINDOWS)).start, as_of)
    frames = cohort_frames(t, widest)
    day = F.lit(as_of).alias("as_of")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` stored as this date's partition, even if there are none, and read again."""
        path = f"{root}/snapshots/{name}/as_of={as_of.isoformat()}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    pairs = kept(frames.pairs.select("contract_id", "customer_id", "activation_date", "ticket_id", "subject",
                                     "created_at"), "followup_pairs")
    contracts = frames.cohort.select("contract_id", "customer_id", "activation_date", "kind")
    rollup = kept(contract_rollup(contracts, pairs), "contract_contacts")
    kpis = reasons = dist = None
    for w in WINDOWS:
        tag = [day, F.lit(w).cast("long").alias("window_days")]
        now = current_period(as_of, w)
        both = activation_in(Period(previous_period(as_of, w).start, as_of))
        k = cohort.kpi_of_window(rollup.where(both), now, w).drop("window_days").select(*tag, "*")
        r = cohort.top_reasons_of(pairs.where(activation_in(now))).select(*tag, "*")
        d = cohort.first_contact_delays_of(pairs.where(activation_in(now))).select(*tag, "*")
        kpis = k if kpis is None else kpis.unionByName(k)
        reasons = r if reasons is None else reasons.unionByName(r)
        dist = d if dist is None else dist.unionByName(d)
    write_partitioned(kpis, f"{root}/snapshots/kpi_summary", ["as_of", "window_days"])
    write_partitioned(reasons, f"{root}/snapshots/top_contact_reasons", ["as_of", "window_days"])
    write_partitioned(dist, f"{root}/snapshots/first_contact_distribution",
                      ["as_of", "window_days"])
    snap = spark.read.parquet(f"{root}/snapshots/kpi_summary")
    return (snap.where(F.col("as_of") == F.lit(as_of))
            .select("as_of", F.col("window_days").cast("long").alias("window_days"),
                    *[c for c in cohort.KPI_COLUMNS if c != "window_days"]))


def report_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    as_of, _ = params(spark)
    return write_report_snapshots(spark, tables(spark, source_dir), as_of,
                                  lake_root(spark, source_dir))


DONE_SCHEMA = T.StructType([T.StructField("report", T.StringType()),
                            T.StructField("row_count", T.LongType())])


def stored_followup(spark: SparkSession, t: Tables, period: Period, root: str, write: bool = True
                    ) -> StoredFollowup:
    """The follow-up pairs and contract rollup of ``period``, written under ``root`` and read again.

    Without ``write`` they are those that were written before.
    """
    def kept(rows: DataFrame, name: str) -> DataFrame:
        path = f"{root}/followup/{name}"
        if write:
            rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    frames = cohort_frames(t, period)
    pairs = kept(frames.pairs, "pairs")
    return StoredFollowup(period, pairs, kept(contract_rollup(frames.cohort, pairs), "contracts"))


def daily_refresh(spark: SparkSession, t: Tables, root: str, as_of: dt.date, window_days: int,
                  stop_after: int | None = None) -> DataFrame:
    """Nightly run: land, merge tickets, rebuild and publish every report for one date.

    Completion is recorded per report (one JSON line each) in the run's folder; a restarted
    run skips the reports already recorded and produces the same outputs. ``stop_after`` ends
    the run after that many newly finished reports, to rehearse a stop. Contracts are matched with
    tickets once, for all activation dates that the reports on the cohort look at.
    """
    run = f"{root}/refresh/as_of={as_of.isoformat()}/window_days={window_days}"
    done_path = f"{run}/_done"

    def finished() -> set[str]:
        try:
            return {r.report for r in spark.read.schema(DONE_SCHEMA).json(done_path)
                    .select("report").distinct().collect()}
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return set()
            raise

    def record(name: str, rows: int) -> None:
        (spark.createDataFrame([(name, int(rows))], DONE_SCHEMA).coalesce(1)
         .write.mode("append").json(done_path))

    steps: list[tuple[str, object]] = []
    lake = f"{run}/lake"
    steps.append(("load_source_tables", lambda: land_tables(spark, t, lake)))
    state = TicketState(spark, lake)

    def merge() -> DataFrame:
        landed = read_landed(spark, lake)
        state.upsert(landed.tickets, note="nightly")
        return state.read()

    steps.append(("ticket_current_state", merge))

    @functools.cache
    def landed_tables() -> Tables:
        landed = read_landed(spark, lake).replace(tickets=state.read(), tickets_current=True)
        starts = (previous_period(as_of, normalize_window(window_days)).start, trend_period(as_of, window_days).start)
        stored = "followup" in done
        followup = stored_followup(spark, landed, Period(min(starts), as_of), lake, write=not stored)
        if not stored:
            record("followup", followup.pairs.count())
        return landed.replace(followup=followup)

    def report(fn):
        return lambda: fn(landed_tables())

    w = window_days
    reports = {
        "kpi_summary": lambda x: cohort.kpi_summary(x, as_of, w),
        "top_contact_reasons": lambda x: cohort.top_contact_reasons(x, as_of, w),
        "first_contact_distribution": lambda x: cohort.first_contact_distribution(x, as_of, w),
        "contact_subjects": lambda x: cohort.contact_subjects(x, as_of, w),
        "weekly_contact_trend": lambda x: cohort.weekly_contact_trend(x, as_of, w),
        "churn_by_contact": lambda x: churn.churn_by_contact(x, as_of),
        "technician_ranking": lambda x: cohort.technician_ranking(x, as_of, w),
        "resolution_time_distribution":
            lambda x: cohort.resolution_time_distribution(x, as_of, w),
        "top_neighborhoods": lambda x: cohort.top_neighborhoods(x, as_of, w),
        "channel_mix": lambda x: cohort.channel_mix(x, as_of, w),
        "uncontacted_contracts": lambda x: cohort.uncontacted_contracts(x, as_of, w),
        "worklist_export_csv": lambda x: cohort.worklist_export_rows(x, as_of, w),
        "worklist_export_json": lambda x: cohort.worklist_export_records(x, as_of, w),
    }
    for name, fn in reports.items():
        steps.append((name, report(fn)))

    done = finished()
    newly = 0
    for name, step in steps:
        if name in done:
            continue
        if stop_after is not None and newly >= stop_after:
            break
        out = step()
        path = f"{run}/{name}"
        if name == "worklist_export_csv":
            write_csv(out, path, headers=EXPORT_HEADERS)
            rows = (spark.read.option("header", "true").option("sep", ";").option("multiLine", "true")
                    .option("escape", '"').csv(path).count())
        elif name == "worklist_export_json":
            write_json(out, path)
            rows = spark.read.json(path).count()
        elif name in ("load_source_tables", "ticket_current_state"):
            out.write.mode("overwrite").parquet(path)
            rows = spark.read.parquet(path).count()
        else:
            write_json(out, path)
            rows = spark.read.json(path).count()
        record(name, rows)
        newly += 1
    finished_steps = spark.read.schema(DONE_SCHEMA).json(done_path).dropDuplicates(["report"])
    return finished_steps.where(F.col("report").isin(*reports))


def daily_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    as_of, w = params(spark)
    return daily_refresh(spark, tables(spark, source_dir), lake_root(spark, source_dir), as_of, w)


# --- Incremental extract -----------------------------------------------------------------------

def ticket_change_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket rows changed since a high-water mark, merged into the standing ticket state.

    ``cohortlens.changes_since`` in the session conf is the mark: a timestamp, or ``last`` for the
    one that the run before recorded. Without it every distinct row is extracted.
    """
    since = spark.conf.get("cohortlens.changes_since", None)
    state = TicketState(spark, f"{lake_root(spark, source_dir)}/change_extract")
    rows, _ = pull_ticket_changes(
        spark, tables(spark, source_dir).tickets, state, use_recorded_mark=since == "last",
        since=dt.datetime.fromisoformat(since) if since and since != "last" else None)
    return rows


# --- Streams -----------------------------------------------------------------------------------

def _stream_root(spark: SparkSession, source_dir: str, name: str, patterns: list[str]) -> str:
    """Folder of a stream's tables and progress for the files of ``patterns`` as they are now.

    A stream never reads a file name twice, so an extract that was replaced under the same names
    gets a folder of its own.
    """
    files = spark.read.format("binaryFile").load(patterns).select("modificationTime", "length")
    newest, size = files.agg(F.max(F.unix_micros("modificationTime")), F.sum("length")).first()
    return f"{lake_root(spark, source_dir)}/{name}/extract={newest}-{size}"


def _stream_sinks(spark: SparkSession, source_dir: str) -> FollowupSinks:
    """Runs (or resumes) the follow-up stream over the ticket extract until it is consumed.

    Changed contracts, customers or lookups start it anew, as they decide which pairs earlier
    tickets form.
    """
    pattern = f"{source_dir.rstrip('/')}/{TICKETS_PATTERN}"
    others = [f"{source_dir.rstrip('/')}/{name}.parque[t]" for name in ("contracts", "customers", "subjects", "channels")]
    root = _stream_root(spark, source_dir, "stream", [pattern, *others])
    t = tables(spark, source_dir)
    query = run_followup_stream(spark, ticket_stream(spark, pattern), t, root)
    query.awaitTermination()
    return FollowupSinks.at(spark, root)


def ticket_state_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_sinks(spark, source_dir).state.read()


def followup_pairs_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_sinks(spark, source_dir).pairs.read().select(
        "contract_id", "ticket_id", "created_at", "updated_at", "status", "days_after")


def contact_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_sinks(spark, source_dir).counts.read()


def channel_mix_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_sinks(spark, source_dir).channels.read()


def daily_ticket_intake_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_sinks(spark, source_dir).intake.read()


def overdue_ticket_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets that nobody closed within a day, after the whole status log has streamed in."""
    pattern = f"{source_dir.rstrip('/')}/ticket_status_log.parque[t]"
    root = _stream_root(spark, source_dir, "overdue_tickets", [pattern])
    log = status_log_stream(spark, pattern)
    run_overdue_stream(spark, log, root).awaitTermination()
    return OverdueSinks.at(spark, root).overdue()


# --- Data for others ---------------------------------------------------------------------------

def anonymous_contract_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The contract history without anything that points to a customer, written for publication."""
    path = f"{lake_root(spark, source_dir)}/published/contract_history"
    rows = anonymous_contracts(tables(spark, source_dir))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# --- Households and models ---------------------------------------------------------------------

def shared_phone_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_root(spark, source_dir)  # makes sure a checkpoint folder is set
    return connected_households(tables(spark, source_dir).customers)


def uncontacted_call_queue_of(t: Tables, as_of, window_days) -> DataFrame:
    """Uncontacted cohort contracts merged per household (shared phone numbers)."""
    open_ = (cohort.uncontacted_contracts(t, as_of, window_days)
             .select("contract_id", "customer_id", "activation_date", "preferred_phone"))
    groups = connected_households(t.customers).select("customer_id", "group_id")
    rows = (open_.join(groups, "customer_id", "left")
            .withColumn("household_id", F.coalesce("group_id", "customer_id")))
    first = F.min_by(F.struct("contract_id", "activation_date", "preferred_phone"),
                     F.struct("activation_date", "contract_id"))
    return (rows.groupBy("household_id")
            .agg(F.count("*").alias("contracts"), first.alias("f"))
            .select("household_id", "contracts", F.col("f.contract_id").alias("first_contract_id"),
                    F.col("f.activation_date").alias("activation_date"),
                    F.col("f.preferred_phone").alias("preferred_phone")))


def uncontacted_call_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    lake_root(spark, source_dir)
    return uncontacted_call_queue_of(tables(spark, source_dir), *params(spark))


def churn_propensity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_models.churn_propensity_scores(tables(spark, source_dir), *params(spark))


def contact_effect_adjusted_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_models.contact_effect_adjusted_churn(tables(spark, source_dir),
                                                      params(spark)[0])
