"""Cancellation of matured contracts, with and without follow-up contact.

The churn cohort ignores the dashboard window: activations between ``as_of - 365`` and
``as_of - 30`` days (so the follow-up period is over), pending and NULL-status contracts
included, minus contracts whose customer had an internal activation work order on the activation
day. A contract churned when its cancellation date is a real date strictly after activation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import fold, month_start, no_date, safe_rate
from cohortlens.model import (
    CHURN_LOOKBACK_DAYS,
    UNKNOWN_CHANNEL,
    Period,
    Tables,
    as_date,
    churn_period,
    matured_history,
)
from cohortlens.operators.cohorts import (
    churn_cohort,
    churned,
    cohort_contracts,
    internal_activation_orders,
)
from cohortlens.operators.followup import first_pairs
from cohortlens.operators.installers import latest_installer
from cohortlens.plans.cohort_reports import channel_label
from cohortlens.plans.common import cohort_frames, folded_neighborhood


def churn_rollup(t: Tables, period: Period) -> DataFrame:
    """Churn cohort contracts with ``ticket_count``, ``contacted`` and ``churned``."""
    cohort = churn_cohort(t.contracts, t.customers, t.work_orders, period)
    return cohort_frames(t, period, cohort=cohort).rollup.withColumn("churned", churned())


def _rates(df: DataFrame, total: str, part: str, out: str) -> DataFrame:
    return df.withColumn(out, safe_rate(part, total))


def churn_by_contact(t: Tables, as_of) -> DataFrame:
    """Past-year churn rate of contacted and uncontacted contracts, in one row."""
    r = churn_rollup(t, churn_period(as_date(as_of)))
    c, ch = F.col("contacted"), F.col("churned")
    out = r.agg(F.count_if(c).alias("contacted_total"),
                F.count_if(c & ch).alias("contacted_churned"),
                F.count_if(~c).alias("uncontacted_total"),
                F.count_if(~c & ch).alias("uncontacted_churned"))
    return (out.withColumn("contacted_churn_pct",
                           safe_rate("contacted_churned", "contacted_total"))
            .withColumn("uncontacted_churn_pct",
                        safe_rate("uncontacted_churned", "uncontacted_total")))


def churn_by_activation_month(t: Tables, as_of) -> DataFrame:
    """Churn per activation month and contact flag over the whole matured history."""
    r = churn_rollup(t, matured_history(as_date(as_of)))
    return _rates(
        r.groupBy(month_start("activation_date").alias("activation_month"), "contacted")
        .agg(F.count("*").alias("contracts"), F.count_if("churned").alias("churned")),
        "contracts", "churned", "churn_pct").orderBy("activation_month", "contacted")


def churn_by_neighborhood(t: Tables, as_of) -> DataFrame:
    """Past-year churn per neighbourhood group (NULL or blank neighbourhoods form one group)."""
    r = churn_rollup(t, churn_period(as_date(as_of))).withColumn("label", folded_neighborhood())
    out = (r.groupBy(fold("label").alias("_key"))
           .agg(F.min("label").alias("neighborhood"), F.count("*").alias("contracts"),
                F.count_if("contacted").alias("contacted"),
                F.count_if("churned").alias("churned"),
                F.count_if(F.col("contacted") & F.col("churned")).alias("contacted_churned"))
           .drop("_key"))
    return _rates(out, "contracts", "churned", "churn_pct")


def churn_by_installer(t: Tables, as_of) -> DataFrame:
    """Past-year churn per installer; customers without a known installer form one group."""
    r = churn_rollup(t, churn_period(as_date(as_of)))
    installer = latest_installer(t.work_orders, t.subjects, t.employees).where("known")
    rows = r.join(installer.select("customer_id", "technician"), "customer_id", "left")
    out = (rows.groupBy(fold("technician").alias("_key"))
           .agg(F.min("technician").alias("technician"), F.count("*").alias("contracts"),
                F.count_if("contacted").alias("contacted"),
                F.count_if("churned").alias("churned"))
           .drop("_key"))
    return _rates(out, "contracts", "churned", "churn_pct")


def churn_by_ticket_count(t: Tables, as_of) -> DataFrame:
    """Past-year churn by the number of follow-up pairs a contract received (0 included)."""
    r = churn_rollup(t, churn_period(as_date(as_of)))
    out = r.groupBy("ticket_count").agg(F.count("*").alias("contracts"),
                                        F.count_if("churned").alias("churned"))
    return _rates(out, "contracts", "churned", "churn_pct").orderBy("ticket_count")


def churn_exclusion_audit(t: Tables, as_of) -> DataFrame:
    """Contracts the churn reports drop for a same-day internal activation order."""
    base = cohort_contracts(t.contracts, t.customers, churn_period(as_date(as_of)),
                            check_status=False)
    return (base.join(internal_activation_orders(t.work_orders),
                      ["customer_id", "activation_date"], "inner")
            .select("contract_id", "customer_id", "activation_date", "orders"))


def churn_survival_by_contact(t: Tables, as_of, horizon_days: int = CHURN_LOOKBACK_DAYS
                              ) -> DataFrame:
    """Kaplan-Meier retention of contacted and uncontacted contracts for days 1..horizon.

    A contract is an event at the day of a real cancellation after activation and not after
    ``as_of``; otherwise it is censored at ``as_of``. Contracts are first reduced to counts per
    (contact flag, day), so the curve itself is computed over at most two short series.
    """
    d = as_date(as_of)
    r = churn_rollup(t, matured_history(d))
    c, a = F.col("cancel_date"), F.col("activation_date")
    is_event = c.isNotNull() & (c != no_date()) & (c > a) & (c <= F.lit(d))
    timed = r.select(
        "contacted",
        F.when(is_event, F.datediff(c, a)).otherwise(F.datediff(F.lit(d), a)).alias("t"),
        is_event.alias("event"))
    per_day = timed.groupBy("contacted", "t").agg(
        F.count("*").alias("leaving"), F.count_if("event").alias("events"))
    totals = timed.groupBy("contacted").agg(F.count("*").alias("n"))
    grid = totals.select("contacted", "n",
                         F.explode(F.sequence(F.lit(1), F.lit(int(horizon_days)))).alias("day"))
    rows = (grid.join(per_day.withColumnRenamed("t", "day"), ["contacted", "day"], "left")
            .fillna(0, ["leaving", "events"]))
    before = Window.partitionBy("contacted").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    upto = Window.partitionBy("contacted").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    # Contracts leave the risk set after their own day; censored times are at least 30 days
    # and event times at least one, so every earlier departure lies inside the grid.
    at_risk = F.col("n") - F.coalesce(F.sum("leaving").over(before), F.lit(0))
    rows = rows.withColumn("at_risk", at_risk.cast("long"))
    factor = F.when(F.col("at_risk") > 0, 1.0 - F.col("events") / F.col("at_risk")) \
        .otherwise(F.lit(1.0))
    return (rows.withColumn("survival", F.product(factor).over(upto))
            .select("contacted", F.col("day").cast("long").alias("day"), "at_risk",
                    F.col("events").cast("long").alias("events"), "survival")
            .orderBy("contacted", "day"))


def churn_by_first_contact_channel(t: Tables, as_of) -> DataFrame:
    """Past-year churn of contacted contracts by the channel of their first follow-up ticket.

    The first pair is the earliest ticket (then the smallest ticket id); its channel text is
    grouped by fold with unknown channels as 'Não informado'. Shows whether cancellations follow
    contacts that start through some channels more than others.
    """
    period = churn_period(as_date(as_of))
    cohort = churn_cohort(t.contracts, t.customers, t.work_orders, period)
    frames = cohort_frames(t, period, cohort=cohort)
    firsts = first_pairs(frames.pairs.select("contract_id", "created_at", "ticket_id",
                                             "channel_id"))
    flagged = (firsts.join(cohort.select("contract_id", "activation_date", "cancel_date"),
                           "contract_id")
               .withColumn("churned", churned()))
    per_id = flagged.groupBy("channel_id").agg(F.count("*").alias("n"),
                                               F.count_if("churned").alias("c"))
    out = (channel_label(per_id, t.channels).groupBy(fold("channel").alias("_key"))
           .agg(F.min("channel").alias("channel"), F.sum("n").cast("long").alias("contracts"),
                F.sum("c").cast("long").alias("churned"))
           .drop("_key"))
    return _rates(out, "contracts", "churned", "churn_pct").orderBy(F.desc("contracts"),
                                                                    "channel")


def fair_installer_comparison(t: Tables, terms: DataFrame, plans: DataFrame, as_of, weight: float = 10
                              ) -> DataFrame:
    """Each installer's past-year cancellations against what their contracts' plans lead one to expect.

    ``adjusted_ratio`` is 1 for an average installer and higher for a worse one; ``weight`` pulls those
    with few contracts towards 1. Contracts are first added up per plan and installer.
    """
    cohort = churn_cohort(t.contracts, t.customers, t.work_orders, churn_period(as_date(as_of)))
    installer = latest_installer(t.work_orders, t.subjects, t.employees).where("known")
    rows = (cohort.withColumn("churned", churned()).join(terms.select("contract_id", "plan_id"), "contract_id", "left")
            .join(plans, "plan_id", "left").join(installer.select("customer_id", "technician"), "customer_id", "left"))
    counted = (rows.groupBy(fold(F.coalesce("plan", F.lit(UNKNOWN_CHANNEL))).alias("_plan"), "technician")
               .agg(F.count("*").alias("contracts"), F.count_if("churned").alias("churned")))
    rates = counted.groupBy("_plan").agg((F.sum("churned") / F.sum("contracts")).alias("_rate"))
    out = (counted.where("technician is not null").join(rates, "_plan").groupBy(fold("technician").alias("_key"))
           .agg(F.min("technician").alias("technician"), F.sum("contracts").alias("contracts"),
                F.sum("churned").alias("churned"), F.sum(F.col("contracts") * F.col("_rate")).alias("expected")))
    return out.select("technician", "contracts", "churned", "expected",
                      ((F.col("churned") + weight) / (F.col("expected") + weight)).alias("adjusted_ratio"))
