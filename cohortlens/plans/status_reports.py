"""Reports over the status log: how tickets moved between statuses, reopenings and the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import code_label, elapsed_hours, fold, safe_rate
from cohortlens.model import DETAIL_SCHEMAS, STATUS_LABELS, Tables, as_date
from cohortlens.plans.cohort_reports import channel_label
from cohortlens.plans.common import eligible
from cohortlens.plans.history_reports import followup_history
from cohortlens.sources.writers import write_partitioned

FINISHED, CANCELLED = "F", "C"
PERIOD_COLUMNS = ["ticket_id", "step", "status", "valid_from", "valid_to"]
# Parts of the status history that are rewritten on their own.
HISTORY_BUCKETS = 64


def status_periods(log: DataFrame) -> DataFrame:
    """Every ticket's statuses over time, without gaps or overlaps; the last one is open-ended.

    Of changes at the same second the one with the highest ``change_id`` counts, and a change to the
    status that the ticket already has is no new period. All steps share one shuffle by ticket.
    """
    ticket = Window.partitionBy("ticket_id")
    following = F.lead("changed_at").over(ticket.orderBy("changed_at", "change_id"))
    last_of_second = log.withColumn("_next", following).where(
        F.col("_next").isNull() | (F.col("_next") != F.col("changed_at")))
    in_time = ticket.orderBy("changed_at")
    status = F.struct("status")
    changes = last_of_second.withColumn("_before", F.lag(status).over(in_time)).where(
        ~status.eqNullSafe(F.col("_before")))
    return changes.select(
        "ticket_id", F.row_number().over(in_time).cast("long").alias("step"), "status",
        F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(in_time).alias("valid_to"))


def refresh_status_history(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Bring the table of status periods under ``root`` up to date with ``log`` and return it.

    The rows seen so far are kept beside the table, because a late change can give meaning to one
    that made no period before. Only buckets of tickets with new rows are computed and replaced. The
    new rows are recorded last, so a run that stops early is repeated, and a row that is applied
    again changes nothing.
    """
    schema = DETAIL_SCHEMAS["ticket_status_log"]
    seen_path, periods_path = f"{root}/status_log", f"{root}/status_periods"
    bucket = F.pmod(F.xxhash64("ticket_id"), F.lit(HISTORY_BUCKETS)).cast("int").alias("bucket")
    rows = log.select(*schema.names, bucket)
    for path in (seen_path, periods_path):  # nothing happens to a folder that is there
        rows.limit(0).write.mode("ignore").partitionBy("bucket").parquet(path)
    seen = spark.read.schema(rows.schema).parquet(seen_path)
    new = rows.join(seen.select("change_id"), "change_id", "left_anti").select(*rows.columns)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]  # at most HISTORY_BUCKETS
    if touched:
        known = seen.where(F.col("bucket").isin(touched)).unionByName(new)
        write_partitioned(status_periods(known).select(*PERIOD_COLUMNS, bucket), periods_path, ["bucket"])
        new.write.mode("append").partitionBy("bucket").parquet(seen_path)
    table = status_periods(log).select(*PERIOD_COLUMNS, bucket).schema
    return spark.read.schema(table).parquet(periods_path).select(*PERIOD_COLUMNS)


def reopened_tickets(t: Tables, log: DataFrame) -> DataFrame:
    """Per subject: follow-up tickets of the whole history, those finished, and those opened again.

    A reopening is a finished period directly followed by one that isn't a cancellation.
    """
    after = F.lead("status").over(Window.partitionBy("ticket_id").orderBy("step"))
    finished = F.col("status") == FINISHED
    per_ticket = (status_periods(log).withColumn("_after", after).groupBy("ticket_id")
                  .agg(F.count_if(finished).alias("_finished"),
                       F.count_if(finished & (F.col("_after") != CANCELLED)).alias("_reopenings")))
    tickets = followup_history(t).pairs.select("ticket_id", "subject").distinct()
    rows = tickets.join(per_ticket, "ticket_id", "left")
    return (rows.groupBy(fold("subject").alias("_key"))
            .agg(F.min("subject").alias("subject"), F.count("*").alias("tickets"),
                 F.count_if(F.col("_finished") > 0).alias("finished"),
                 F.count_if(F.col("_reopenings") > 0).alias("reopened"),
                 F.coalesce(F.sum("_reopenings"), F.lit(0)).cast("long").alias("reopenings"))
            .select("subject", "tickets", "finished", "reopened", "reopenings",
                    safe_rate("reopened", "finished").alias("reopened_pct")))


def daily_open_backlog(t: Tables, log: DataFrame, as_of) -> DataFrame:
    """Support tickets opened, closed and still open at the end of every day up to ``as_of``.

    A ticket is open while its status is neither finished nor cancelled. The running total goes over
    one row a day.
    """
    last = as_date(as_of)
    periods = status_periods(log).join(eligible(t).select("ticket_id"), "ticket_id", "left_semi")
    is_open = ~F.coalesce(F.col("status").isin(FINISHED, CANCELLED), F.lit(False))
    before = F.lag("_open", 1, False).over(Window.partitionBy("ticket_id").orderBy("step"))
    per_day = (periods.withColumn("_open", is_open).withColumn("_before", before)
               .groupBy(F.to_date("valid_from").alias("day"))
               .agg(F.count_if(F.col("_open") & ~F.col("_before")).alias("opened"),
                    F.count_if(~F.col("_open") & F.col("_before")).alias("closed")))
    calendar = (per_day.agg(F.min("day").alias("first")).where(F.col("first") <= F.lit(last))
                .select(F.explode(F.sequence("first", F.lit(last))).alias("day")))
    daily = calendar.join(per_day, "day", "left").fillna(0)
    total = F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("day"))
    return daily.select("day", "opened", "closed", total.alias("open_at_end")).orderBy("day")


def repeat_contacts(t: Tables, days: int = 7) -> DataFrame:
    """Per subject: tickets that the same customer followed with another within ``days`` days.

    Tickets are counted per customer, subject and stretch of ``days`` days. All but the last of a
    stretch are followed in time for certain, and the last one is if the next stretch begins soon
    enough, so no ordering of single tickets is needed, however many a customer has.
    """
    stretch = F.floor(F.datediff(F.to_date("created_at"), F.lit("1970-01-01").cast("date")) / days)
    counted = (eligible(t).groupBy("customer_id", fold("subject").alias("_key"), stretch.alias("_stretch"))
               .agg(F.count("*").alias("n"), F.min("subject").alias("subject"),
                    F.min("created_at").alias("_first"), F.max("created_at").alias("_last")))
    following = F.lead("_first").over(Window.partitionBy("customer_id", "_key").orderBy("_stretch"))
    soon = F.coalesce(following <= F.col("_last") + F.make_dt_interval(F.lit(days)), F.lit(False))
    per_customer = (counted.withColumn("_soon", soon.cast("long")).groupBy("customer_id", "_key")
                    .agg(F.sum("n").alias("n"), F.min("subject").alias("subject"),
                         F.sum(F.col("n") - 1 + F.col("_soon")).alias("repeated")))
    return (per_customer.groupBy("_key")
            .agg(F.min("subject").alias("subject"), F.sum("n").alias("tickets"),
                 F.sum("repeated").alias("repeated"),
                 F.count_if(F.col("repeated") > 0).alias("customers"))
            .select("subject", "tickets", "repeated", "customers",
                    safe_rate("repeated", "tickets").alias("repeat_pct")))


def _hours_summary(hours: str = "hours") -> list:
    """Mean and lower median of whole hours, both NULL without any."""
    median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {hours})")
    return [F.avg(hours).alias("mean_hours"), median.cast("long").alias("median_hours")]


def status_flow(log: DataFrame) -> DataFrame:
    """How often tickets go from one status to the next, and how long they wait before it.

    The last period of a ticket has no next status and no waiting time. Tickets are counted by the
    first of their periods in each group, so the one shuffle by ticket serves all steps.
    """
    step = Window.partitionBy("ticket_id").orderBy("step")
    periods = status_periods(log).withColumn("next_status", F.lead("status").over(step))
    again = F.row_number().over(Window.partitionBy("ticket_id", "status", "next_status").orderBy("step"))
    waited = F.when(F.col("next_status").isNotNull(), elapsed_hours("valid_from", "valid_to"))
    return (periods.withColumn("_nth", again).withColumn("hours", waited).groupBy("status", "next_status")
            .agg(F.count("*").alias("periods"), F.count_if(F.col("_nth") == 1).alias("tickets"), *_hours_summary())
            .select("status", "next_status", code_label("status", STATUS_LABELS).alias("status_label"),
                    "periods", "tickets", "mean_hours", "median_hours"))


def ticket_first_response(t: Tables, log: DataFrame) -> DataFrame:
    """Hours from a ticket's creation to its first status change after it, per subject and channel."""
    tickets = eligible(t).select("ticket_id", "created_at", "subject", "channel_id")
    changes = tickets.select("ticket_id", "created_at").join(status_periods(log), "ticket_id").where("valid_from > created_at")
    responses = changes.groupBy("ticket_id").agg(F.min("valid_from").alias("response"))
    rows = (channel_label(tickets, t.channels).join(responses, "ticket_id", "left")
            .withColumn("hours", elapsed_hours("created_at", "response")))
    keys = {"_subject": "subject", "_channel": "channel"}
    counted = rows.groupBy(*[fold(c).alias(k) for k, c in keys.items()]).agg(
        *[F.min(c).alias(c) for c in keys.values()], F.count("*").alias("tickets"),
        F.count("hours").alias("answered"), *_hours_summary())
    # A text is shown alike in all its groups; these are few.
    for key, column in keys.items():
        counted = counted.withColumn(column, F.min(column).over(Window.partitionBy(key)))
    return counted.drop(*keys).select("subject", "channel", "tickets", "answered", "mean_hours", "median_hours")
