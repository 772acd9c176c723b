"""Training table for churn models: what was known of every contract at the start of each month.

A contract's history depends only on its customer and its activation date. Tickets, open tickets and
repairs are first reduced to changes per customer, day and the first snapshot that knows of them. The
figures of a snapshot are then running sums over at most one row a month, so neither a busy customer
nor a long history repeats single tickets.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import month_start, no_date
from cohortlens.model import INTERNAL_ACTIVATION_SUBJECT, Tables, as_date, matured_history
from cohortlens.operators.cohorts import churn_cohort, churned
from cohortlens.operators.tickets import classify_subjects
from cohortlens.plans.common import eligible
from cohortlens.plans.status_reports import CANCELLED, FINISHED, status_periods
from cohortlens.sources.lake import VersionedTable
from cohortlens.sources.writers import write_partitioned

HORIZON_DAYS = 30
CONTRACTS_PER_TASK = 150_000  # each has a row for every month
COUNTS = ["tickets", "tickets_30d", "open_tickets", "repairs"]
CONTRACT_COLUMNS = ["contract_id", "customer_id", "activation_date", "cancel_date"]
FEATURE_COLUMNS = ["contract_id", "snapshot_date", "age_days", "tickets", "tickets_30d", "open_tickets",
                   "days_since_ticket", "repairs", "churned_30d"]


def next_month(time: Column | str) -> Column:
    """The first of a month that follows ``time``: the first snapshot that knows of it."""
    return F.add_months(month_start(time), 1)


def training_contracts(t: Tables, as_of: dt.date) -> DataFrame:
    """Matured contracts of the churn reports without those cancelled by their activation day."""
    rows = churn_cohort(t.contracts, t.customers, t.work_orders, matured_history(as_of))
    never = F.col("cancel_date").isNull() | (F.col("cancel_date") == no_date())
    return rows.where(never | churned()).select(*CONTRACT_COLUMNS)


def support_changes(t: Tables, log: DataFrame) -> DataFrame:
    """How each customer's counts change from snapshot to snapshot, by the day that a ticket or a repair was
    opened: (customer_id, day, snapshot_date) and COUNTS."""
    day = F.to_date("created_at")
    tickets = eligible(t).select("ticket_id", "customer_id", day.alias("day"))

    def change(at: Column, **counts: int) -> Column:
        return F.struct(at.alias("snapshot_date"), *[F.lit(counts.get(c, 0)).cast("long").alias(c) for c in COUNTS])

    def changes(rows: DataFrame, *steps: Column) -> DataFrame:
        return rows.select("customer_id", "day", F.inline(F.array(*steps)))

    created = changes(tickets, change(next_month("day"), tickets=1, tickets_30d=1),
                      change(next_month(F.date_add("day", HORIZON_DAYS)), tickets_30d=-1))
    is_open = ~F.coalesce(F.col("status").isin(FINISHED, CANCELLED), F.lit(False))
    begin = F.greatest(next_month("valid_from"), next_month("day"))
    end = F.coalesce(next_month("valid_to"), F.lit(dt.date(9999, 12, 1)))
    waiting = (status_periods(log).where(is_open).join(tickets, "ticket_id")
               .withColumn("begin", begin).withColumn("end", end).where("begin < end"))
    opened = changes(waiting, change(F.col("begin"), open_tickets=1), change(F.col("end"), open_tickets=-1))
    installations = classify_subjects(t.subjects).where("installation").select("subject_id")
    orders = (t.work_orders.where(F.col("subject_id") != INTERNAL_ACTIVATION_SUBJECT)
              .join(installations, "subject_id", "left_anti")
              .select("customer_id", F.to_date("opened_at").alias("day")))
    repairs = changes(orders, change(next_month("day"), repairs=1))
    return (created.unionByName(opened).unionByName(repairs).groupBy("customer_id", "day", "snapshot_date")
            .agg(*[F.sum(c).alias(c) for c in COUNTS]))


def features_of(contracts: DataFrame, changes: DataFrame, as_of: dt.date, since: dt.date | None = None,
                tasks: int | None = None) -> DataFrame:
    """One row per contract and snapshot: every first of a month after activation, up to 30 days before
    ``as_of`` and up to the cancellation. ``since`` leaves out earlier snapshots.
    ``tasks`` is the number of tasks that share the contracts; by default Spark decides.

    Only tickets and repairs from the activation day on count, and nothing that happened on the snapshot's
    day or later. ``days_since_ticket`` is NULL before the first ticket.
    """
    last = F.lit(as_of - dt.timedelta(days=HORIZON_DAYS))
    span = ["customer_id", "activation_date"]
    spans = contracts.select(*span).distinct()
    known = (spans.join(changes, "customer_id")
             .where((F.col("day") >= F.col("activation_date")) & (F.col("snapshot_date") <= last))
             .select(*span, "snapshot_date", *COUNTS, F.when(F.col("tickets") > 0, F.col("day")).alias("latest")))
    first = next_month("activation_date")
    start = spans.where(first <= last).select(*span, first.alias("snapshot_date"), *[F.lit(0).cast("long").alias(c) for c in COUNTS],
                                              F.lit(None).cast("date").alias("latest"))
    # Figures only change at some snapshots. They meet the contracts as such and are repeated for the months
    # until the next change afterwards, so that no month has to be shuffled.
    so_far = Window.partitionBy(*span).orderBy("snapshot_date")
    following = F.lead("snapshot_date").over(so_far)
    dealt = (lambda rows: rows.repartition(tasks, *span)) if tasks else (lambda rows: rows)
    steps = (dealt(start.unionByName(known)).groupBy(*span, "snapshot_date")
             .agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("latest").alias("latest"))
             .select(*span, F.col("snapshot_date").alias("_from"), F.coalesce(F.add_months(following, -1), last).alias("_to"),
                     *[F.sum(c).over(so_far).alias(c) for c in COUNTS], F.max("latest").over(so_far).alias("latest")))
    months = F.explode(F.sequence("_from", "_to", F.expr("interval 1 month")))
    rows = (dealt(contracts).join(steps, span).withColumn("snapshot_date", months)
            .where(~churned() | (F.col("snapshot_date") <= F.col("cancel_date"))))
    if since is not None:
        rows = rows.where(F.col("snapshot_date") >= F.lit(since))
    days = lambda later, earlier: F.datediff(later, earlier).cast("long")
    return rows.select(
        "contract_id", "snapshot_date", days("snapshot_date", "activation_date").alias("age_days"),
        "tickets", "tickets_30d", "open_tickets", days("snapshot_date", "latest").alias("days_since_ticket"), "repairs",
        (churned() & (F.datediff("cancel_date", "snapshot_date") < HORIZON_DAYS)).alias("churned_30d"))


def churn_feature_table(t: Tables, log: DataFrame, as_of) -> DataFrame:
    """The whole training table, computed from the tables as they are."""
    d = as_date(as_of)
    return features_of(training_contracts(t, d), support_changes(t, log), d)


def _differing(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.exceptAll(new).unionByName(new.exceptAll(old))


def _first_changed(contracts: DataFrame, changes: DataFrame) -> dt.date | None:
    """The earliest snapshot that differing contracts or counts can alter.

    A contract whose cancellation changed keeps its rows up to 30 days before the earlier date.
    """
    dated = F.when(F.col("cancel_date") != no_date(), F.col("cancel_date"))
    moved = (contracts.groupBy("contract_id", "customer_id", "activation_date")
             .agg(F.count("*").alias("n"), F.min(dated).alias("cancelled"))
             .select(F.when(F.col("n") > 1, F.greatest("activation_date", F.date_sub("cancelled", HORIZON_DAYS)))
                     .otherwise(F.col("activation_date")).alias("day")))
    return (moved.select(month_start("day").alias("at")).unionByName(changes.select(F.col("snapshot_date").alias("at")))
            .agg(F.min("at")).first()[0])


def refresh_churn_features(spark: SparkSession, t: Tables, log: DataFrame, as_of, root: str) -> DataFrame:
    """Bring the training table under ``root``, partitioned by ``snapshot_date``, up to date and return it.

    The contracts and counts of every run are kept beside it. Snapshots from the first one that a difference
    to the run before can alter are replaced, so a back-dated ticket rewrites the months that should have
    known of it, and the table always equals a full rebuild. A run is recorded last: one that stops early is
    repeated from the same difference.
    """
    d = as_date(as_of)
    last_day = d - dt.timedelta(days=HORIZON_DAYS)
    path = f"{root}/features"
    runs = VersionedTable(spark, f"{root}/runs", T.StructType([T.StructField("last_day", T.DateType())]))
    done, version = runs.last_commit(), runs.next_version()

    def kept(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """``rows`` of the last finished run and of this one, both stored."""
        table = VersionedTable(spark, f"{root}/{name}", rows.schema)
        table.write(rows, version, note="churn features")
        return table.read(version), table.read(version + 1)

    old_contracts, contracts = kept(training_contracts(t, d), "contracts")
    old_changes, changes = kept(support_changes(t, log), "support_changes")
    since = None
    if done is not None:
        unseen = runs.read().first().last_day + dt.timedelta(days=1)
        changed = _first_changed(_differing(old_contracts, contracts), _differing(old_changes, changes))
        since = min(unseen, changed or unseen)
    tasks = max(1, math.ceil(contracts.count() / CONTRACTS_PER_TASK))
    rows = features_of(contracts, changes, d, since, tasks)
    if since is not None:
        stored = spark.read.schema(rows.schema).parquet(path).where(F.col("snapshot_date") >= F.lit(since))
        # A snapshot that lost all its rows has none that could replace them.
        if stored.select("snapshot_date").distinct().join(rows, "snapshot_date", "left_anti").limit(1).count():
            rows, since = features_of(contracts, changes, d, tasks=tasks), None
    write_partitioned(rows, path, ["snapshot_date"], whole_table=since is None)
    runs.write(spark.createDataFrame([(last_day,)], runs.schema), version)
    return spark.read.schema(rows.schema).parquet(path).select(*FEATURE_COLUMNS)
