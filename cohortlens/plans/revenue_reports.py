"""Reports on plans and prices of contracts, and the contact load that new contracts will bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import fold, month_start, no_date, safe_rate
from cohortlens.model import FOLLOWUP_DAYS, UNKNOWN_CHANNEL, Period, Tables, as_date, churn_period
from cohortlens.operators.cohorts import cohort_contracts
from cohortlens.plans.churn_reports import churn_rollup
from cohortlens.plans.common import cohort_frames

# Ages of contracts are counted in steps of this many days, and from OLD_STEP on they are alike.
STEP_DAYS = 30
OLD_STEP = 24
_PRICE = "coalesce(monthly_price_cents, 0L)"


def monthly_revenue_bridge(t: Tables, terms: DataFrame, as_of) -> DataFrame:
    """Monthly recurring revenue in cents: opening, new, lost and closing, for every month up to
    ``as_of``, with the part lost from contracts that never had follow-up contact.

    A contract counts from its activation to its cancellation; one cancelled on or before its
    activation day never counts. The running total goes over one row a month.
    """
    last = as_date(as_of)
    rollup = cohort_frames(t, Period(None, last)).rollup
    cancel = F.col("cancel_date")
    ended = F.when((cancel != no_date()) & (cancel <= F.lit(last)), cancel)
    priced = (rollup.withColumn("_ended", ended)
              .where(F.col("_ended").isNull() | (F.col("_ended") > F.col("activation_date")))
              .join(terms.select("contract_id", "monthly_price_cents"), "contract_id", "left")
              .withColumn("_price", F.expr(_PRICE)))
    zero = F.lit(0).cast("long")
    events = priced.select(F.explode(F.array(
        F.struct(month_start("activation_date").alias("month"), F.col("_price").alias("new"),
                 zero.alias("lost"), zero.alias("quiet")),
        F.struct(month_start("_ended").alias("month"), zero.alias("new"), F.col("_price").alias("lost"),
                 F.when(F.col("contacted"), zero).otherwise(F.col("_price")).alias("quiet")),
    )).alias("e")).select("e.*").where("month IS NOT NULL")
    per_month = events.groupBy("month").agg(
        F.sum("new").alias("new_cents"), F.sum("lost").alias("lost_cents"),
        F.sum("quiet").alias("lost_uncontacted_cents"))
    calendar = (per_month.agg(F.min("month").alias("first")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", F.lit(last.replace(day=1)),
                                             F.expr("INTERVAL 1 MONTH"))).alias("month")))
    monthly = calendar.join(per_month, "month", "left").fillna(0)
    change = F.col("new_cents") - F.col("lost_cents")
    closing = F.sum(change).over(Window.orderBy("month"))
    return (monthly.withColumn("closing_cents", closing)
            .select("month", (F.col("closing_cents") - change).alias("opening_cents"), "new_cents",
                    "lost_cents", "lost_uncontacted_cents", "closing_cents").orderBy("month"))


def churn_by_plan_and_company(t: Tables, terms: DataFrame, plans: DataFrame, companies: DataFrame,
                              as_of) -> DataFrame:
    """Past-year churn, contact and lost monthly revenue per plan and installation company, with
    subtotals per plan, per company and over all.

    Contracts are first added up by the raw texts, so labels and subtotals only touch a table whose
    size depends on the lookups.
    """
    unknown = F.lit(UNKNOWN_CHANNEL)
    rows = (churn_rollup(t, churn_period(as_date(as_of))).join(terms, "contract_id", "left")
            .join(plans, "plan_id", "left").join(companies, "company_id", "left"))
    lost = F.when(F.col("churned"), F.expr(_PRICE)).otherwise(0)
    counted = (rows.groupBy(F.coalesce("plan", unknown).alias("plan"),
                            F.coalesce("company", unknown).alias("company"))
               .agg(F.count("*").alias("contracts"), F.count_if("contacted").alias("contacted"),
                    F.sum("ticket_count").alias("ticket_count"), F.count_if("churned").alias("churned"),
                    F.sum(lost).alias("lost_monthly_cents")))
    for name in ("plan", "company"):
        counted = counted.withColumn(name, F.min(name).over(Window.partitionBy(fold(name))))
    sums = ["contracts", "contacted", "ticket_count", "churned", "lost_monthly_cents"]
    levels = F.array(*map(F.lit, ("plan_company", "plan", "company", "total")))
    return (counted.cube("plan", "company")
            .agg(F.grouping_id().cast("int").alias("_level"), *[F.sum(c).cast("long").alias(c) for c in sums])
            .select(F.element_at(levels, F.col("_level") + 1).alias("level"), "plan", "company",
                    "contracts", "contacted", "ticket_count", "churned",
                    safe_rate("churned", "contracts").alias("churn_pct"), "lost_monthly_cents"))


def upcoming_contact_load(t: Tables, as_of) -> DataFrame:
    """Follow-up tickets to expect on each of the next 29 days from contracts already activated.

    Past contracts tell how many tickets come on each day after activation; contracts that are
    still in their follow-up period are counted per activation day and weighed with that.
    """
    today = as_date(as_of)
    ahead = FOLLOWUP_DAYS - 1
    past = cohort_frames(t, churn_period(today))
    total = past.cohort.agg(F.count("*").alias("_past"))
    by_offset = past.pairs.groupBy(F.col("days_after").alias("_offset")).agg(F.count("*").alias("_pairs"))
    recent = (cohort_contracts(t.contracts, t.customers, Period(today - dt.timedelta(days=ahead - 1), today))
              .groupBy("activation_date").agg(F.count("*").alias("_contracts")))
    a = F.col("activation_date")
    coming = (recent.select("_contracts", a, F.explode(F.sequence(
        F.date_add(F.lit(today), 1), F.date_add(a, ahead))).alias("day"))
        .withColumn("_offset", F.datediff("day", a).cast("long")).join(by_offset, "_offset", "left")
        .groupBy("day").agg(F.sum("_contracts").alias("contracts"),
                            F.sum(F.col("_contracts") * F.coalesce("_pairs", F.lit(0))).alias("_load")))
    days = t.contracts.sparkSession.range(1, ahead + 1).select(
        F.date_add(F.lit(today), F.col("id").cast("int")).alias("day"))
    # total is a single-row aggregate, so this join adds one column, not rows.
    return (days.join(coming, "day", "left").fillna(0).crossJoin(F.broadcast(total))
            .select("day", "contracts", F.try_divide(F.col("_load").cast("double"), "_past")
                    .alias("expected_tickets")).orderBy("day"))


def revenue_forecast(t: Tables, terms: DataFrame, as_of, steps: int = 12) -> DataFrame:
    """Contracts and monthly revenue that today's contracts still bring after each of ``steps`` times 30 days.

    They are taken to cancel as earlier contracts did at the same age, in steps of 30 days; from
    ``OLD_STEP`` on all ages share one rate. Contracts are first counted by age and age at the end, so
    everything after that works on a table of a few thousand rows at most.
    """
    last = as_date(as_of)
    cancel = F.col("cancel_date")
    ended = F.when((cancel != no_date()) & (cancel <= F.lit(last)), cancel)
    in_steps = lambda day: F.floor(F.datediff(day, "activation_date") / STEP_DAYS).cast("int")
    counted = (cohort_contracts(t.contracts, t.customers, Period(None, last)).withColumn("_ended", ended)
               .where(F.col("_ended").isNull() | (F.col("_ended") > F.col("activation_date")))
               .join(terms.select("contract_id", "monthly_price_cents"), "contract_id", "left")
               .groupBy(in_steps(F.lit(last)).alias("age"), in_steps(F.col("_ended")).alias("ended"))
               .agg(F.count("*").alias("contracts"), F.sum(F.expr(_PRICE)).alias("cents")))
    # A contract is at risk in every whole step that it began, up to the one in which it ended.
    reached = F.least(F.col("age") - 1, F.coalesce("ended", F.col("age")))
    at_risk = counted.where(reached >= 0).select("*", F.explode(F.sequence(F.lit(0), reached)).alias("step"))
    losses = (at_risk.groupBy(F.least("step", F.lit(OLD_STEP)).alias("step"))
              .agg((F.sum(F.when(F.col("ended") == F.col("step"), F.col("contracts")).otherwise(0))
                    / F.sum("contracts")).alias("loss"))
              .agg(F.map_from_entries(F.collect_list(F.struct("step", "loss"))).alias("losses")))  # one row

    def stays(chance, ahead):
        step = F.least(F.col("age") + ahead, F.lit(OLD_STEP))
        return chance * (1 - F.coalesce(F.try_element_at("losses", step), F.lit(0.0)))

    spark = t.contracts.sparkSession
    days = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("n"))
    ahead = (counted.where("ended IS NULL").crossJoin(losses)
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("n"))
             .withColumn("chance", F.aggregate(F.sequence(F.lit(0), F.col("n") - 1), F.lit(1.0), stays))
             .groupBy("n").agg(F.sum(F.col("contracts") * F.col("chance")).alias("expected_contracts"),
                               F.sum(F.col("cents") * F.col("chance")).alias("expected_cents")))
    return (days.join(ahead, "n", "left").fillna(0.0).orderBy("n")
            .select(F.date_add(F.lit(last), F.col("n") * STEP_DAYS).alias("day"), "expected_contracts", "expected_cents"))
