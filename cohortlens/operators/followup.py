"""Matching contracts with the tickets their customer opened in the follow-up period.

A pair is a cohort contract and an eligible current ticket of the same customer created in the
30 days from the activation date (activation taken at midnight). Tickets and contracts meet only
through the customer, so both are many-to-many: a ticket inside two contracts' periods forms two
pairs, and every ticket count of the reports counts pairs.

Scale notes. The join is an interval join; Spark has no native one, so it is an equi-join on
``(customer_id, day bin)`` with the exact date band as a residual condition. Each ticket falls in
one bin of ``bin_days`` days, each contract is repeated for the (at most ``ceil(30 / bin_days) +
1``) bins its follow-up period touches, so every pair is produced exactly once. The bin in the key
spreads one very busy customer (a building administration holding a tenth of all tickets) over
many shuffle partitions instead of one, and adaptive execution splits what is still skewed. The
ticket side is also cut to the dates the cohort can reach before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import days_between
from cohortlens.model import FOLLOWUP_DAYS, Period

EPOCH = dt.date(1970, 1, 1)
DEFAULT_BIN_DAYS = 10

# Contract columns carried into each pair.
PAIR_CONTRACT_COLUMNS = ["contract_id", "customer_id", "activation_date", "kind", "neighborhood"]
PAIR_TICKET_COLUMNS = ["ticket_id", "subject_id", "subject", "channel_id", "created_at",
                       "updated_at", "status", "protocol"]
PAIR_COLUMNS = PAIR_CONTRACT_COLUMNS + PAIR_TICKET_COLUMNS + ["days_after"]


def _epoch_day(c):
    return F.datediff(c, F.lit(EPOCH))


def created_within_reach(period: Period, followup_days: int = FOLLOWUP_DAYS):
    """Tickets that contracts activated in ``period`` can have, as a condition on the raw time."""
    end = period.end + dt.timedelta(days=followup_days)
    cond = F.col("created_at") < F.lit(end.isoformat()).cast("timestamp_ntz")
    if period.start is not None:
        cond = cond & (F.col("created_at") >= F.lit(period.start.isoformat()).cast("timestamp_ntz"))
    return cond


def followup_pairs(cohort: DataFrame, tickets: DataFrame, period: Period | None = None,
                   contract_columns: list[str] | None = None,
                   followup_days: int = FOLLOWUP_DAYS,
                   bin_days: int | None = None) -> DataFrame:
    """Every (contract, ticket) pair of the follow-up join, with ``days_after`` (0..29).

    ``cohort`` holds contracts; ``tickets`` eligible current tickets with their subject text.
    ``period`` is the cohort's activation range, used only to bound the ticket scan. Without one the
    history is long enough to spread a busy customer over wider bins, which repeat contracts less.
    """
    if bin_days is None:
        bin_days = followup_days if period is None else DEFAULT_BIN_DAYS
    cols = contract_columns or PAIR_CONTRACT_COLUMNS
    a = F.col("activation_date")
    contracts = cohort.select(*cols).withColumn(
        "_bin",
        F.explode(F.sequence(F.floor(_epoch_day(a) / bin_days),
                             F.floor((_epoch_day(a) + (followup_days - 1)) / bin_days))))

    t = tickets
    if period is not None:
        # Bounds on the raw timestamp, so a scan of a merged ticket state (clustered by
        # creation time) skips row groups outside the dates the cohort can reach.
        t = t.where(created_within_reach(period, followup_days))
    created = F.to_date("created_at")
    t = t.withColumn("_bin", F.floor(_epoch_day(created) / bin_days))

    band = (created >= a) & (created <= F.date_add(a, followup_days - 1))
    ticket_cols = [c for c in PAIR_TICKET_COLUMNS if c in t.columns]
    return (contracts.join(t, ["customer_id", "_bin"], "inner").where(band)
            .select(*cols, *ticket_cols,
                    days_between("activation_date", created).alias("days_after")))


def contract_rollup(cohort: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per cohort contract, contracts without pairs included.

    Adds ``ticket_count`` (pairs, 0 if none), ``first_contact_at`` (earliest pair), its day
    offset ``days_to_first`` and ``contacted``. The pairs are reduced to one row per contract
    (map-side first) before they meet the cohort again, so the join is cohort-sized.
    """
    per_contract = pairs.groupBy("contract_id").agg(
        F.count("*").alias("ticket_count"), F.min("created_at").alias("first_contact_at"))
    out = cohort.join(per_contract, "contract_id", "left")
    n = F.coalesce(F.col("ticket_count"), F.lit(0).cast("long"))
    return (out.withColumn("ticket_count", n)
            .withColumn("days_to_first", days_between("activation_date", "first_contact_at"))
            .withColumn("contacted", n > 0))


def first_pairs(pairs: DataFrame) -> DataFrame:
    """Each contacted contract's first pair: earliest ``created_at``, then smallest ticket id.

    An aggregate (``min_by`` over a struct key) rather than a window, so it combines map-side.
    """
    others = [c for c in pairs.columns if c != "contract_id"]
    first = F.min_by(F.struct(*others), F.struct("created_at", "ticket_id"))
    return (pairs.groupBy("contract_id").agg(first.alias("p"))
            .select("contract_id", *[F.col("p." + c).alias(c) for c in others]))
