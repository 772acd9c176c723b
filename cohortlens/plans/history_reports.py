"""Reports over the whole history of contracts rather than one dashboard window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import days_between, fold, iso_year_week, month_start
from cohortlens.model import (
    Period,
    Tables,
    as_date,
    matured_history,
    normalize_window,
)
from cohortlens.plans.cohort_reports import (
    KPI_COLUMNS,
    kpi_figures,
    resolved_pairs,
    weekly_rollup,
)
from cohortlens.plans.common import cohort_frames, eligible

# Rank error allowed for approximate quantiles (1 / accuracy of the total count).
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-customer estimate.
DISTINCT_RSD = 0.01
# Weeks that a day's tickets are compared with.
EARLIER_WEEKS = 26

HISTORY_COLUMNS = ["contract_id", "customer_id", "activation_date", "activation_month", "kind",
                   "cancel_date", "neighborhood", "ticket_count", "first_contact_at",
                   "days_to_first", "contacted"]


def followup_history(t: Tables, months: list[dt.date] | None = None):
    """Cohort frames of every activation date (cohort rules without the date range).

    ``months`` optionally restricts to contracts activated in those months (first days).
    """
    frames = cohort_frames(t, None)
    if months:
        keep = month_start("activation_date").isin(*months)
        cohort = frames.cohort.where(keep)
        frames = cohort_frames(t, None, cohort=cohort)
    return frames


def followup_history_rows(t: Tables, months: list[dt.date] | None = None) -> DataFrame:
    """One row per history contract with its follow-up figures and activation month."""
    return (followup_history(t, months).rollup
            .withColumn("activation_month", month_start("activation_date"))
            .select(*HISTORY_COLUMNS))


def weekly_trend_full_history(t: Tables, as_of) -> DataFrame:
    """Contact rate per ISO activation week over every matured activation."""
    return weekly_rollup(cohort_frames(t, matured_history(as_date(as_of))).rollup)


def weekly_reason_trend(t: Tables) -> DataFrame:
    """History pairs per ISO week of ticket creation and folded subject.

    The subject shown is the smallest spelling over all history pairs, so one subject keeps
    one label in every week.
    """
    pairs = followup_history(t).pairs
    per_week = (pairs.groupBy(iso_year_week(F.to_date("created_at")).alias("year_week"),
                              fold("subject").alias("_key"))
                .agg(F.count("*").alias("ticket_count"), F.min("subject").alias("_label")))
    labels = per_week.groupBy("_key").agg(F.min("_label").alias("subject"))
    return (per_week.join(labels, "_key").select("year_week", "subject", "ticket_count")
            .orderBy("year_week", "subject"))


def first_contact_delay_quantiles(t: Tables) -> DataFrame:
    """Approximate median and 90th percentile of days to first contact per activation month."""
    rows = followup_history_rows(t).where("contacted")
    q = F.percentile_approx("days_to_first", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("activation_month")
            .agg(F.count("*").alias("contracts"), q.alias("_q"))
            .select("activation_month", "contracts",
                    F.col("_q")[0].cast("long").alias("p50_days"),
                    F.col("_q")[1].cast("long").alias("p90_days"))
            .orderBy("activation_month"))


def resolution_hours_quantiles(t: Tables) -> DataFrame:
    """Approximate median and 90th percentile of hours to last update per folded subject."""
    rows = resolved_pairs(followup_history(t).pairs)
    q = F.percentile_approx("h", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy(fold("subject").alias("_key"))
            .agg(F.min("subject").alias("subject"), F.count("*").alias("n"), q.alias("_q"))
            .select("subject", "n", F.col("_q")[0].cast("long").alias("p50_hours"),
                    F.col("_q")[1].cast("long").alias("p90_hours")))


def approx_weekly_contacted_customers(t: Tables) -> DataFrame:
    """Eligible current tickets per ISO week of creation, with a sketch of distinct customers.

    The customer count is a HyperLogLog++ estimate, so its state per week is a few kilobytes
    however many tickets the week holds.
    """
    tickets = eligible(t)
    return (tickets.groupBy(iso_year_week(F.to_date("created_at")).alias("year_week"))
            .agg(F.count("*").alias("tickets"),
                 F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers_approx"))
            .orderBy("year_week"))


def kpi_history_backfill(spark: SparkSession, t: Tables, start, end, window_days) -> DataFrame:
    """Headline figures for every reporting day from ``start`` to ``end`` (inclusive).

    Contracts are joined with tickets once for the whole span. Additive figures (contracts,
    kinds, pairs, delays) are summed per activation day and turned into per-reporting-day
    totals with rolling sums over a calendar of the span (one row per day). The distinct count
    of contacted customers is not additive: each customer's contacted activation days are
    turned into non-overlapping coverage intervals (a day is covered by the customer's latest
    contacted activation at most W days before it), and +1/-1 events at the interval ends give
    the count of covered customers per day by a running sum. The work grows with the number of
    contracts plus the number of days, never with their product; the per-customer ordering
    holds at most one row per calendar day for any customer, however busy.
    """
    s, e, w = as_date(start), as_date(end), normalize_window(window_days)
    first = s - dt.timedelta(days=2 * w)
    rollup = cohort_frames(t, Period(first, e)).rollup
    groups = (rollup.groupBy("customer_id", "activation_date")
              .agg(F.count("*").alias("contracts"),
                   F.count_if(F.col("kind") == "I").alias("installs"),
                   F.count_if(F.col("kind") == "M").alias("moves"),
                   F.sum("ticket_count").alias("pairs"),
                   F.min("first_contact_at").alias("first_contact_at"))
              .withColumn("delay", days_between("activation_date", "first_contact_at")))
    per_day = groups.groupBy(F.col("activation_date").alias("day")).agg(
        F.sum("contracts").alias("contracts"), F.sum("installs").alias("installs"),
        F.sum("moves").alias("moves"), F.sum("pairs").alias("pairs"),
        F.sum("delay").alias("delay_sum"), F.count("delay").alias("delay_n"))

    a = F.col("activation_date")
    nxt = F.lead(a).over(Window.partitionBy("customer_id").orderBy(a))
    contacted = (groups.where(F.col("pairs") > 0).select("customer_id", "activation_date")
                 .withColumn("next", nxt))
    far = F.lit(dt.date(9999, 12, 31))
    cur_end = F.least(F.date_add(a, w), F.coalesce(F.date_sub("next", 1), far))
    prev_end = F.least(F.date_add(a, 2 * w), F.coalesce(F.date_add("next", w), far))
    events = contacted.select(F.explode(F.array(
        F.struct(a.alias("day"), F.lit(1).alias("cur"), F.lit(0).alias("prev")),
        F.struct(F.date_add(cur_end, 1).alias("day"), F.lit(-1).alias("cur"),
                 F.lit(0).alias("prev")),
        F.struct(F.date_add(a, w + 1).alias("day"), F.lit(0).alias("cur"),
                 F.lit(1).alias("prev")),
        F.struct(F.date_add(prev_end, 1).alias("day"), F.lit(0).alias("cur"),
                 F.lit(-1).alias("prev")),
    )).alias("ev")).select("ev.*")
    # An empty previous piece (next day right after) yields a +1 and -1 on the same day.
    deltas = (events.where(F.col("day") <= F.lit(e))
              .groupBy("day").agg(F.sum("cur").alias("d_cur"), F.sum("prev").alias("d_prev")))

    # The calendar spans the reporting days plus the 2W days before them: a bounded,
    # parameter-sized series, so ordering it in one partition is cheap.
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(e))).alias("day"))
    daily = (calendar.join(per_day, "day", "left").join(deltas, "day", "left").fillna(0))
    order = Window.orderBy("day")

    def roll(c: str, lo: int, hi: int):
        return F.coalesce(F.sum(c).over(order.rowsBetween(lo, hi)), F.lit(0)).cast("long")

    totals = daily.select(
        F.col("day").alias("as_of"),
        roll("contracts", -w, 0).alias("activations"),
        roll("installs", -w, 0).alias("installs"),
        roll("moves", -w, 0).alias("moves"),
        roll("d_cur", Window.unboundedPreceding, 0).alias("contacted"),
        roll("pairs", -w, 0).alias("ticket_count"),
        roll("delay_sum", -w, 0).alias("delay_sum"),
        roll("delay_n", -w, 0).alias("delay_n"),
        roll("contracts", -2 * w, -w - 1).alias("prev_activations"),
        roll("d_prev", Window.unboundedPreceding, 0).alias("prev_contacted"),
        roll("pairs", -2 * w, -w - 1).alias("prev_tickets"),
    ).where(F.col("as_of") >= F.lit(s))
    return (kpi_figures(totals, w, ["as_of"])
            .select("as_of", "window_days",
                    *[c for c in KPI_COLUMNS if c != "window_days"])
            .orderBy("as_of"))


def _median(values: Column) -> Column:
    """Median of an array of EARLIER_WEEKS numbers: the mean of the two middle ones."""
    middle = F.slice(F.array_sort(values), EARLIER_WEEKS // 2, 2)
    return (middle[0] + middle[1]) / 2


def unusual_intake_days(t: Tables, least_spread: float = 1, most_spreads: float = 6) -> DataFrame:
    """Tickets per day, for each subject and for all (subject NULL), against the same weekday before.

    A day is unusual if it lies more than ``most_spreads`` spreads above the median of the EARLIER_WEEKS
    weeks before it; the spread is their median distance from that median. Medians keep earlier peaks
    from hiding later ones. Tickets are counted first, so the calendar only meets one row per subject.
    """
    per_day = (eligible(t).groupBy(F.to_date("created_at").alias("day"), fold("subject").alias("_key"))
               .agg(F.count("*").alias("tickets"), F.min("subject").alias("subject")))
    every = per_day.groupBy("day").agg(F.sum("tickets").alias("tickets"))
    counts = per_day.unionByName(every, allowMissingColumns=True)
    groups = counts.groupBy("_key").agg(F.min("subject").alias("subject"))
    # The span is a single row, so this join adds columns, not rows.
    span = counts.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    grid = (groups.crossJoin(F.broadcast(span)).where("_first is not null")
            .select("_key", "subject", F.explode(F.sequence("_first", "_last")).alias("day")))
    other = counts.select(F.col("_key").alias("_other"), F.col("day").alias("_day"), "tickets")
    daily = (grid.join(other, (F.col("day") == F.col("_day")) & F.col("_key").eqNullSafe(F.col("_other")), "left")
             .fillna(0, ["tickets"]))
    earlier = (Window.partitionBy("_key", F.dayofweek("day")).orderBy("day").rowsBetween(-EARLIER_WEEKS, -1))
    rows = (daily.withColumn("_past", F.collect_list("tickets").over(earlier))
            .where(F.size("_past") == EARLIER_WEEKS).withColumn("expected", _median(F.col("_past"))))
    apart = F.transform("_past", lambda n: F.abs(n - F.col("expected")))
    return (rows.withColumn("spread", F.greatest(_median(apart), F.lit(float(least_spread))))
            .select("day", "subject", "tickets", "expected", "spread",
                    (F.col("tickets") > F.col("expected") + most_spreads * F.col("spread")).alias("unusual")))
