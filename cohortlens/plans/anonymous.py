"""Contract history for analysis outside the company, in which no customer can be told apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import fold
from cohortlens.model import Tables
from cohortlens.operators.cohorts import churned
from cohortlens.plans.common import folded_neighborhood
from cohortlens.plans.history_reports import followup_history_rows

SMALLEST_GROUP = 5
MOST_TICKETS = 5


def anonymous_contracts(t: Tables, k: int = SMALLEST_GROUP) -> DataFrame:
    """Contracts by quarter, kind and neighbourhood, each combination with at least ``k`` rows.

    Where fewer contracts share the three, their neighbourhood is withheld. Contracts without one are
    then counted again, and left out where they are still fewer than ``k``. Ticket counts stop at
    MOST_TICKETS. What happens to a combination is decided on its count alone, so a neighbourhood with
    a third of all contracts never meets in one task.
    """
    rows = (followup_history_rows(t)
            .withColumn("label", folded_neighborhood()).withColumn("place", fold("label"))
            .withColumn("activation_quarter", F.trunc("activation_date", "quarter"))
            .select("activation_quarter", "kind", "place", "label",
                    F.least("ticket_count", F.lit(MOST_TICKETS)).cast("long").alias("ticket_count"),
                    F.col("days_to_first").cast("long").alias("days_to_first"), churned().alias("churned")))
    groups = (rows.groupBy("activation_quarter", "kind", "place")
              .agg(F.count("*").alias("n"), F.min("label").alias("label")))
    shown = F.col("place").isNotNull() & (F.col("n") >= k)
    withheld = F.sum(F.when(~shown, F.col("n"))).over(Window.partitionBy("activation_quarter", "kind"))
    fate = (groups.withColumn("label", F.min("label").over(Window.partitionBy("place")))
            .withColumn("withheld", withheld).where(shown | (F.col("withheld") >= k))
            .select(F.col("activation_quarter").alias("_quarter"), F.col("kind").alias("_kind"),
                    F.col("place").alias("_place"), F.when(shown, F.col("label")).alias("neighborhood")))
    same = ((F.col("activation_quarter") == F.col("_quarter")) & (F.col("kind") == F.col("_kind"))
            & F.col("place").eqNullSafe(F.col("_place")))
    return rows.join(fate, same).select("activation_quarter", "kind", "neighborhood", "ticket_count",
                                        "days_to_first", "churned")
