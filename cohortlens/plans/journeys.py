"""What new contracts go through before they are cancelled: frequent sequences of support subjects."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import fold, safe_rate
from cohortlens.model import Tables, as_date, matured_history
from cohortlens.operators.cohorts import churn_cohort, churned
from cohortlens.plans.common import cohort_frames

LEAST_CONTRACTS = 10
LEAST_PERCENT = 1
PATH_SCHEMA = "path array<string>, churned long"


def subject_journeys(t: Tables, as_of) -> DataFrame:
    """(journey, churned, contracts): equal journeys of matured contracts, counted.

    A journey is the subjects of a contract's follow-up tickets in order of time, for cancelled
    contracts those before the day of cancellation. Contracts without tickets have an empty one.
    """
    period = matured_history(as_date(as_of))
    cohort = churn_cohort(t.contracts, t.customers, t.work_orders, period).withColumn("churned", churned())
    pairs = cohort_frames(t, period, cohort=cohort,
                          contract_columns=["contract_id", "customer_id", "activation_date", "cancel_date", "churned"]).pairs
    labels = (t.subjects.where("subject IS NOT NULL").groupBy(fold("subject").alias("_key"))
              .agg(F.min("subject").alias("label")))
    in_time = ~F.col("churned") | (F.col("created_at") < F.col("cancel_date").cast("timestamp_ntz"))
    steps = pairs.where(in_time).withColumn("_key", fold("subject")).join(labels, "_key")
    in_order = F.array_sort(F.collect_list(F.struct("created_at", "ticket_id", "label")))
    journeys = steps.groupBy("contract_id").agg(in_order["label"].alias("journey"))
    nothing = F.array().cast("array<string>")
    return (cohort.select("contract_id", "churned").join(journeys, "contract_id", "left")
            .groupBy(F.coalesce("journey", nothing).alias("journey"))
            .agg(F.count_if("churned").alias("churned"), F.count("*").alias("contracts")))


def contains_path(journey: str = "journey", path: str = "path"):
    """Whether the subjects of ``path`` occur in ``journey`` in this order, with or without others between."""
    steps = F.col(path)
    met = F.aggregate(journey, F.lit(0), lambda n, subject: n + F.when(F.get(steps, n) == subject, 1).otherwise(0))
    return met == F.size(steps)


def paths_to_cancellation(t: Tables, as_of) -> DataFrame:
    """Sequences of subjects that many cancelled contracts went through, and how often each ends so.

    A path counts if at least ``LEAST_CONTRACTS`` cancelled contracts and ``LEAST_PERCENT`` percent of
    them contain it. Frequent paths are mined from the cancelled contracts alone; then each is looked
    for in the different journeys of all contracts that have its first subject.
    """
    spark = t.contracts.sparkSession
    journeys = subject_journeys(t, as_of).checkpoint()
    some = F.size("journey") > 0
    all_churned, usable = journeys.agg(
        F.coalesce(F.sum("churned"), F.lit(0)), F.coalesce(F.sum(F.when(some, F.col("churned"))), F.lit(0))).first()
    least = max(LEAST_CONTRACTS, -(-all_churned * LEAST_PERCENT // 100))
    if usable < least:
        paths = spark.createDataFrame([], PATH_SCHEMA)
    else:
        lived = journeys.where(some & (F.col("churned") > 0)).select(
            F.transform("journey", lambda s: F.array(s)).alias("sequence"),
            F.explode(F.sequence(F.lit(1).cast("long"), "churned")))
        # Half a contract less than the limit, so that rounding can't raise it.
        miner = PrefixSpan(minSupport=(least - 0.5) / usable, maxPatternLength=2**31 - 1)
        paths = miner.findFrequentSequentialPatterns(lived.select("sequence")).select(
            F.flatten("sequence").alias("path"), F.col("freq").alias("churned")).checkpoint()
    begun = journeys.where(some).select("journey", "contracts", F.explode(F.array_distinct("journey")).alias("first"))
    found = begun.join(paths.withColumn("first", F.get("path", F.lit(0))), "first").where(contains_path())
    return (found.groupBy("path").agg(F.first("churned").alias("churned"), F.sum("contracts").alias("contracts"))
            .withColumn("churn_pct", safe_rate("churned", "contracts")))
