"""Keeping ticket state, follow-up pairs and their counts current as ticket changes stream in.

The ticket extract is read as an unbounded file stream in any order and batch split. Each
micro-batch (``foreachBatch``) is applied to a set of versioned lake tables:

* ticket state: merged by the latest-version rule, so late rows, older versions arriving after
  newer ones and repeats are applied correctly and never dropped (no watermark);
* history pairs: the pairs of the tickets touched by the batch are recomputed against the
  history cohort and replace that ticket's previous pairs (an upsert keyed by contract and
  ticket);
* contact counts per activation date and daily intake per creation date: only the dates the
  batch touched are recomputed;
* channel mix: re-aggregated from the pairs table (a handful of rows).

Every table version is numbered by the stream's batch id and computed from the versions
committed before it, so a batch replayed after a failure rewrites the same versions: nothing is
lost or applied twice. Progress is the stream's own checkpoint in the shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import fold
from cohortlens.model import SCHEMAS, UNKNOWN_CHANNEL, Tables
from cohortlens.operators.cohorts import cohort_contracts
from cohortlens.operators.followup import followup_pairs
from cohortlens.operators.tickets import eligible_tickets
from cohortlens.sources.lake import TicketState, VersionedTable

PAIRS_SCHEMA = T.StructType([
    T.StructField("contract_id", T.LongType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("activation_date", T.DateType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("days_after", T.LongType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("activation_date", T.DateType()),
    T.StructField("contracts", T.LongType()),
    T.StructField("contacted", T.LongType()),
    T.StructField("ticket_count", T.LongType()),
])
CHANNEL_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("ticket_count", T.LongType()),
])
INTAKE_SCHEMA = T.StructType([
    T.StructField("created_date", T.DateType()),
    T.StructField("tickets", T.LongType()),
    T.StructField("customers", T.LongType()),
    T.StructField("hot_share", T.DoubleType()),
])


@dataclass
class FollowupSinks:
    """The versioned tables one follow-up stream maintains, under one folder."""

    state: TicketState
    pairs: VersionedTable
    counts: VersionedTable
    channels: VersionedTable
    intake: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "FollowupSinks":
        r = root.rstrip("/")
        return cls(TicketState(spark, r),
                   VersionedTable(spark, f"{r}/history_pairs", PAIRS_SCHEMA),
                   VersionedTable(spark, f"{r}/contact_counts", COUNTS_SCHEMA),
                   VersionedTable(spark, f"{r}/channel_mix", CHANNEL_SCHEMA),
                   VersionedTable(spark, f"{r}/daily_intake", INTAKE_SCHEMA))


def history_cohort(t: Tables) -> DataFrame:
    """Contracts passing the cohort rules at any activation date."""
    return cohort_contracts(t.contracts, t.customers, None)


def _pairs_of(tickets: DataFrame, t: Tables, cohort: DataFrame) -> DataFrame:
    eligible = eligible_tickets(tickets, t.subjects)
    pairs = followup_pairs(cohort, eligible, None,
                           contract_columns=["contract_id", "customer_id", "activation_date"])
    return pairs.select(*PAIRS_SCHEMA.fieldNames())


def _contact_counts(cohort: DataFrame, pairs: DataFrame) -> DataFrame:
    per_contract = pairs.groupBy("contract_id").agg(F.count("*").alias("n"))
    return (cohort.select("contract_id", "activation_date")
            .join(per_contract, "contract_id", "left")
            .groupBy("activation_date")
            .agg(F.count("*").alias("contracts"),
                 F.count_if(F.col("n") > 0).alias("contacted"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("ticket_count")))


def channel_mix_of(pairs: DataFrame, channels: DataFrame) -> DataFrame:
    per_id = pairs.groupBy("channel_id").agg(F.count("*").alias("n"))
    labelled = (per_id.join(channels, "channel_id", "left")
                .withColumn("channel", F.coalesce("channel", F.lit(UNKNOWN_CHANNEL))))
    return (labelled.groupBy(fold("channel").alias("_key"))
            .agg(F.min("channel").alias("channel"), F.sum("n").cast("long").alias("ticket_count"))
            .drop("_key"))


def daily_intake_of(state: DataFrame, subjects: DataFrame) -> DataFrame:
    """Eligible current tickets per creation day, distinct customers and the busiest share."""
    eligible = eligible_tickets(state, subjects).withColumn("created_date",
                                                            F.to_date("created_at"))
    per_customer = eligible.groupBy("created_date", "customer_id").agg(F.count("*").alias("n"))
    return (per_customer.groupBy("created_date")
            .agg(F.sum("n").cast("long").alias("tickets"), F.count("*").alias("customers"),
                 F.max("n").alias("top"))
            .select("created_date", "tickets", "customers",
                    (F.col("top") / F.col("tickets")).alias("hot_share")))


def apply_batch(batch: DataFrame, batch_id: int, t: Tables, sinks: FollowupSinks) -> None:
    """Applies one micro-batch of ticket rows to every sink table as version ``batch_id``."""
    v = int(batch_id)
    cohort = history_cohort(t)
    first = sinks.pairs.last_commit(before=v) is None
    prev_state, prev_pairs = sinks.state.read(before=v), sinks.pairs.read(before=v)
    sinks.state.upsert(batch, v, note="stream")
    new_state = sinks.state.read(before=v + 1)
    touched = batch.select("ticket_id")

    def of_touched(rows: DataFrame) -> DataFrame:
        return rows.join(touched, "ticket_id", "left_semi")

    # Everything in the tables is from the first batch, so nothing has to be looked up for it.
    if first:
        new_pairs = _pairs_of(new_state, t, cohort)
    else:
        new_pairs = prev_pairs.join(touched, "ticket_id", "left_anti").unionByName(
            _pairs_of(of_touched(new_state), t, cohort))
    sinks.pairs.write(new_pairs, v, note="stream")
    new_pairs = sinks.pairs.read(before=v + 1)

    if first:
        counts = _contact_counts(cohort, new_pairs)
    else:
        dates = of_touched(prev_pairs).unionByName(of_touched(new_pairs)).select("activation_date").distinct()
        recount = _contact_counts(cohort.join(dates, "activation_date", "left_semi"),
                                  new_pairs.join(dates, "activation_date", "left_semi"))
        counts = (sinks.counts.read(before=v).join(dates, "activation_date", "left_anti")
                  .unionByName(recount))
    sinks.counts.write(counts, v, note="stream")

    sinks.channels.write(channel_mix_of(new_pairs, t.channels), v, note="stream")

    if first:
        intake = daily_intake_of(new_state, t.subjects)
    else:
        days = (of_touched(prev_state).unionByName(of_touched(new_state))
                .select(F.to_date("created_at").alias("created_date")).distinct())
        recount = daily_intake_of(
            new_state.join(days.withColumnRenamed("created_date", "_d"),
                           F.to_date("created_at") == F.col("_d"), "left_semi"), t.subjects)
        intake = (sinks.intake.read(before=v).join(days, "created_date", "left_anti")
                  .unionByName(recount))
    sinks.intake.write(intake, v, note="stream")


def ticket_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticket extract files under ``folder`` (optionally matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(SCHEMAS["tickets"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_followup_stream(spark: SparkSession, stream: DataFrame, t: Tables, root: str,
                        available_now: bool = True):
    """Starts (or resumes) the follow-up stream; returns the started query.

    With ``available_now`` the query consumes what is there and stops; otherwise it keeps
    running on new files. Its progress checkpoint lives under ``root``.
    """
    sinks = FollowupSinks.at(spark, root)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, t, sinks))
              .option("checkpointLocation", f"{root.rstrip('/')}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
