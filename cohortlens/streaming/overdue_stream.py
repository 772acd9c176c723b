"""Alerts for tickets that nobody closed within a time limit, from the stream of status changes.

The log arrives in any order. Per ticket only its earliest change and its earliest closing matter, and
both are minima, so late and repeated rows merge in any order and are never dropped (no watermark). They
stand in a bucketed table, of which a micro-batch rewrites the buckets of changed tickets. The latest
change seen in the whole log is the clock: a ticket becomes overdue when that passes its due time, without
a further row of its own.

Every batch also writes the alerts that it raised, corrected or withdrew. All tables are numbered by the
stream's batch id and computed from the versions before it, so a batch replayed after a stop writes the
same alerts again instead of new ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.model import DETAIL_SCHEMAS
from cohortlens.sources.lake import BucketedTable, VersionedTable

LIMIT_HOURS = 24
CLOSING = ("F", "C")
CLOCKS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
])
OVERDUE_COLUMNS = ["ticket_id", "opened_at", "due_at", "closed_at"]
ALERTS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("due_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("event", T.StringType()),
])


def earliest(rows: DataFrame) -> DataFrame:
    """One row per ticket with its earliest opening and closing."""
    return rows.groupBy("ticket_id").agg(F.min("opened_at").alias("opened_at"), F.min("closed_at").alias("closed_at"))


def overdue_tickets(clocks: DataFrame, log_time: dt.datetime | None, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """Tickets closed after their due time, or still open when the log had passed it."""
    now = F.lit(None if log_time is None else log_time.isoformat(sep=" ")).cast("timestamp_ntz")
    late = F.coalesce(F.col("closed_at") > F.col("due_at"), F.col("due_at") < now)
    due = F.col("opened_at") + F.make_dt_interval(hours=F.lit(limit_hours))
    return clocks.withColumn("due_at", due).where(late).select(*OVERDUE_COLUMNS)


@dataclass
class OverdueSinks:
    """The tables that one overdue stream keeps, under one folder."""

    clocks: BucketedTable
    alerts: VersionedTable  # each version holds the alerts of one batch
    limit_hours: int

    @classmethod
    def at(cls, spark: SparkSession, root: str, limit_hours: int = LIMIT_HOURS, **buckets) -> "OverdueSinks":
        r = root.rstrip("/")
        clocks = BucketedTable(spark, f"{r}/ticket_clocks", CLOCKS_SCHEMA, "ticket_id", "opened_at", earliest, **buckets)
        return cls(clocks, VersionedTable(spark, f"{r}/alerts", ALERTS_SCHEMA), limit_hours)

    def overdue(self, before: int | None = None) -> DataFrame:
        """All tickets that are overdue as of the latest batch (below ``before`` if given)."""
        return overdue_tickets(self.clocks.read(before), self.clocks.high_water_mark(before), self.limit_hours)


def apply_log_batch(batch: DataFrame, batch_id: int, sinks: OverdueSinks) -> None:
    """Merge one micro-batch of log rows and write the alerts that it changes."""
    v, clocks = int(batch_id), sinks.clocks
    closing = F.when(F.col("status").isin(*CLOSING), F.col("changed_at"))
    changes = batch.select("ticket_id", F.col("changed_at").alias("opened_at"), closing.alias("closed_at"))
    seen = clocks.high_water_mark(before=v)
    latest = max((x for x in (seen, batch.agg(F.max("changed_at")).first()[0]) if x is not None), default=None)
    clocks.upsert(changes, v, latest, note="stream")

    after, before = sinks.overdue(before=v + 1), sinks.overdue(before=v)
    if seen is None:  # no row came before, so every alert is new
        sinks.alerts.write(after.withColumn("event", F.lit("raised")), v, latest, note="stream")
        return
    # Only tickets of this batch and those whose due time the clock has just passed can change.
    passed = after.where(F.col("due_at") >= F.lit(seen.isoformat(sep=" ")).cast("timestamp_ntz"))
    concerned = changes.select("ticket_id").unionByName(passed.select("ticket_id")).distinct()
    now, was = (x.join(concerned, "ticket_id", "left_semi").select("ticket_id", F.struct(*OVERDUE_COLUMNS[1:]).alias(name))
                for x, name in ((after, "now"), (before, "was")))
    event = (F.when(F.col("was").isNull(), "raised").when(F.col("now").isNull(), "withdrawn").otherwise("corrected"))
    alerts = (now.join(was, "ticket_id", "full").where(~F.col("now").eqNullSafe(F.col("was")))
              .select("ticket_id", F.coalesce("now", "was").alias("ticket"), event.alias("event"))
              .select("ticket_id", "ticket.*", "event"))
    sinks.alerts.write(alerts, v, latest, note="stream")


def status_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of status changes under ``folder`` as a stream."""
    reader = spark.readStream.schema(DETAIL_SCHEMAS["ticket_status_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_overdue_stream(spark: SparkSession, log: DataFrame, root: str, limit_hours: int = LIMIT_HOURS,
                       available_now: bool = True, **buckets):
    """Start or resume the stream; its progress is kept under ``root``. Returns the started query."""
    sinks = OverdueSinks.at(spark, root, limit_hours, **buckets)
    writer = (log.writeStream.foreachBatch(lambda df, batch_id: apply_log_batch(df, batch_id, sinks))
              .option("checkpointLocation", f"{root.rstrip('/')}/_stream_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
