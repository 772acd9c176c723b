"""Reports over the current activation cohort and its follow-up tickets.

Each function takes the table bundle, the reporting date ``as_of`` and the cohort window ``W``
(30, 60 or 90 days; other values mean 30) and returns a lazy DataFrame. Ticket counts count
pairs (a ticket inside two contracts' follow-up periods counts twice).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import (
    code_label,
    days_between,
    elapsed_hours,
    fold,
    iso_year_week,
    page_count,
    preferred_phone,
    relative_change,
    round_one,
    safe_rate,
    search_pattern,
)
from cohortlens.model import (
    DELAY_BUCKETS,
    DURATION_BUCKETS,
    KIND_LABELS,
    PAGE_SIZE,
    STATUS_LABELS,
    UNKNOWN_CHANNEL,
    Period,
    Tables,
    as_date,
    current_period,
    normalize_window,
    previous_period,
    trend_period,
)
from cohortlens.operators.cohorts import cohort_contracts
from cohortlens.operators.followup import PAIR_COLUMNS, first_pairs
from cohortlens.operators.installers import latest_installer
from cohortlens.operators.shaping import (
    bucket_histogram,
    count_by_label,
    paginate,
    to_series,
    top_k,
)
from cohortlens.plans.common import cohort_frames, folded_neighborhood, merged_once


def _period(as_of, window_days) -> tuple[dt.date, int, Period]:
    d, w = as_date(as_of), normalize_window(window_days)
    return d, w, current_period(d, w)


# --- Cohort, pairs and rollup ------------------------------------------------------------------

def cohort_report(t: Tables, as_of, window_days) -> DataFrame:
    """Contracts of the activation cohort with the customer's name and phones."""
    _, _, p = _period(as_of, window_days)
    return cohort_contracts(t.contracts, t.customers, p)


def followup_pairs_report(t: Tables, as_of, window_days) -> DataFrame:
    """Every (cohort contract, eligible follow-up ticket) pair with its day offset."""
    _, _, p = _period(as_of, window_days)
    return cohort_frames(t, p).pairs.select(*PAIR_COLUMNS)


def contract_contact_rollup(t: Tables, as_of, window_days) -> DataFrame:
    """Per cohort contract: follow-up tickets, first contact and its day offset."""
    _, _, p = _period(as_of, window_days)
    return cohort_frames(t, p).rollup.select(
        "contract_id", "customer_id", "activation_date", "kind", "ticket_count",
        "first_contact_at", "days_to_first", "contacted")


# --- Headline figures --------------------------------------------------------------------------

KPI_COLUMNS = ["activations", "installs", "moves", "contacted", "uncontacted", "contact_pct",
               "ticket_count", "avg_days_to_first", "window_days", "delta_activations_pct",
               "delta_contact_pp", "delta_tickets_pct", "prev_activations", "prev_contact_pct"]


def kpi_from_rollup(rollup: DataFrame, window_days: int, keys: list[str] | None = None
                    ) -> DataFrame:
    """Headline figures from a contract rollup tagged with ``is_current`` (else previous).

    Three small aggregations at shrinking grains: (customer, activation day) for the delay to
    first contact, customer for the contacted-customer count, then the period totals, computed
    as conditional sums in one pass so no distinct count needs an Expand. ``keys`` adds
    grouping columns (one result row per key, e.g. per reporting date).
    """
    k = list(keys or [])
    g1 = (rollup.groupBy(*k, "is_current", "customer_id", "activation_date")
          .agg(F.count("*").alias("contracts"),
               F.count_if(F.col("kind") == "I").alias("installs"),
               F.count_if(F.col("kind") == "M").alias("moves"),
               F.sum("ticket_count").alias("pairs"),
               F.min("first_contact_at").alias("first_contact_at"))
          .withColumn("delay", days_between("activation_date", "first_contact_at")))
    g2 = (g1.groupBy(*k, "is_current", "customer_id")
          .agg(F.sum("contracts").alias("contracts"), F.sum("installs").alias("installs"),
               F.sum("moves").alias("moves"), F.sum("pairs").alias("pairs"),
               F.sum("delay").alias("delay_sum"), F.count("delay").alias("delay_n")))
    cur, prev = F.col("is_current"), ~F.col("is_current")

    def s(cond: Column, c: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("long")

    g3 = g2.groupBy(*k).agg(
        s(cur, "contracts").alias("activations"),
        s(cur, "installs").alias("installs"),
        s(cur, "moves").alias("moves"),
        F.count_if(cur & (F.col("pairs") > 0)).alias("contacted"),
        s(cur, "pairs").alias("ticket_count"),
        s(cur, "delay_sum").alias("delay_sum"),
        s(cur, "delay_n").alias("delay_n"),
        s(prev, "contracts").alias("prev_activations"),
        F.count_if(prev & (F.col("pairs") > 0)).alias("prev_contacted"),
        s(prev, "pairs").alias("prev_tickets"),
    )
    return kpi_figures(g3, window_days, k)


def kpi_figures(totals: DataFrame, window_days: int, keys: list[str] | None = None
                ) -> DataFrame:
    """Rates and changes from period totals (see :func:`kpi_from_rollup`)."""
    k = list(keys or [])
    # Mean delay as an exact decimal rounded half-up to four places, then to one decimal.
    mean4 = F.try_divide(F.col("delay_sum").cast("decimal(30,0)"),
                         F.col("delay_n").cast("decimal(20,0)")).cast("decimal(24,4)")
    pct = safe_rate("contacted", "activations")
    prev_pct = safe_rate("prev_contacted", "prev_activations")
    return totals.select(
        *k,
        "activations", "installs", "moves", "contacted",
        (F.col("activations") - F.col("contacted")).alias("uncontacted"),
        pct.alias("contact_pct"),
        "ticket_count",
        F.coalesce(round_one(mean4.cast("double")), F.lit(0.0)).alias("avg_days_to_first"),
        F.lit(window_days).cast("long").alias("window_days"),
        relative_change("activations", "prev_activations").alias("delta_activations_pct"),
        F.when(F.col("prev_activations") > 0, round_one(pct - prev_pct))
        .alias("delta_contact_pp"),
        relative_change("ticket_count", "prev_tickets").alias("delta_tickets_pct"),
        "prev_activations",
        prev_pct.alias("prev_contact_pct"),
    )


def kpi_summary(t: Tables, as_of, window_days) -> DataFrame:
    """Activations, contact rate, follow-up tickets, days to first contact and the change
    against the previous cohort, in one row.

    Both cohorts are read and joined with tickets in one plan: the activation range
    ``[as_of - 2W, as_of]`` is tagged current or previous after the join.
    """
    d, w, cur = _period(as_of, window_days)
    both = Period(previous_period(d, w).start, cur.end)
    return kpi_of_window(cohort_frames(t, both).rollup, cur, w)


def kpi_of_window(rollup: DataFrame, current: Period, window_days: int) -> DataFrame:
    """Headline figures from a rollup of exactly the current cohort and the one before it."""
    return kpi_from_rollup(
        rollup.withColumn("is_current", F.col("activation_date") >= F.lit(current.start)), window_days)


def contact_target(t: Tables, as_of, window_days, target_pct: float) -> DataFrame:
    """Cohort contact rate (contacted customers over cohort contracts) against a target."""
    _, w, p = _period(as_of, window_days)
    rollup = cohort_frames(t, p).rollup.withColumn("is_current", F.lit(True))
    kpi = kpi_from_rollup(rollup, w)
    target = F.lit(float(target_pct)).cast("double")
    return kpi.select(
        "contact_pct",
        target.alias("target_pct"),
        round_one(F.col("contact_pct") - target).alias("gap_pp"),
        (F.col("contact_pct") >= target).alias("reached"),
    )


# --- Rankings and histograms -------------------------------------------------------------------

def top_contact_reasons(t: Tables, as_of, window_days, k: int = 12) -> DataFrame:
    """The ``k`` subjects (folded) with the most follow-up tickets."""
    _, _, p = _period(as_of, window_days)
    return top_reasons_of(cohort_frames(t, p).pairs, k)


def top_reasons_of(pairs: DataFrame, k: int = 12) -> DataFrame:
    counts = count_by_label(pairs, "subject")
    return top_k(counts, k, [F.desc("ticket_count"), F.asc("subject")])


def first_contact_distribution(t: Tables, as_of, window_days) -> DataFrame:
    """Customers' activation days by days to first contact, in six buckets."""
    _, _, p = _period(as_of, window_days)
    return first_contact_delays_of(cohort_frames(t, p).pairs)


def first_contact_delays_of(pairs: DataFrame) -> DataFrame:
    groups = (pairs.groupBy("customer_id", "activation_date")
              .agg(F.min("created_at").alias("first_contact_at"))
              .select(days_between("activation_date", "first_contact_at").alias("days")))
    return bucket_histogram(groups, "days", DELAY_BUCKETS)


def contact_subjects(t: Tables, as_of, window_days) -> DataFrame:
    """Distinct folded subjects among the follow-up tickets, for a filter menu."""
    _, _, p = _period(as_of, window_days)
    return (cohort_frames(t, p).pairs.groupBy(fold("subject").alias("_key"))
            .agg(F.min("subject").alias("subject")).orderBy("_key").select("subject"))


def resolved_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose ticket is finished, with whole hours ``h`` to its last update (h >= 0)."""
    return (pairs.where((F.col("status") == "F") & F.col("updated_at").isNotNull())
            .withColumn("h", elapsed_hours("created_at", "updated_at"))
            .where(F.col("h") >= 0))


def resolution_time_distribution(t: Tables, as_of, window_days) -> DataFrame:
    """Finished follow-up tickets by whole hours to last update, in five buckets."""
    _, _, p = _period(as_of, window_days)
    return bucket_histogram(resolved_pairs(cohort_frames(t, p).pairs), "h", DURATION_BUCKETS)


def top_neighborhoods(t: Tables, as_of, window_days, k: int = 10) -> DataFrame:
    """The ``k`` neighbourhoods (upper-cased, trimmed, folded) with the most follow-up tickets."""
    _, _, p = _period(as_of, window_days)
    pairs = cohort_frames(t, p).pairs
    labelled = (pairs.groupBy("neighborhood").agg(F.count("*").alias("n"))
                .select(folded_neighborhood().alias("label"), "n").where("label IS NOT NULL"))
    counts = (labelled.groupBy(fold("label").alias("_key"))
              .agg(F.min("label").alias("neighborhood"),
                   F.sum("n").cast("long").alias("ticket_count")).drop("_key"))
    return top_k(counts, k, [F.desc("ticket_count"), F.asc("neighborhood")])


def channel_label(pairs_by_channel: DataFrame, channels: DataFrame) -> DataFrame:
    """Adds the channel text; NULL, unknown or textless channels become 'Não informado'."""
    return (pairs_by_channel.join(channels, "channel_id", "left")
            .withColumn("channel", F.coalesce(F.col("channel"), F.lit(UNKNOWN_CHANNEL))))


def channel_mix(t: Tables, as_of, window_days) -> DataFrame:
    """Follow-up tickets per contact channel, with an unknown-channel bucket; no limit."""
    _, _, p = _period(as_of, window_days)
    per_id = cohort_frames(t, p).pairs.groupBy("channel_id").agg(F.count("*").alias("n"))
    labelled = channel_label(per_id, t.channels)
    return (labelled.groupBy(fold("channel").alias("_key"))
            .agg(F.min("channel").alias("channel"),
                 F.sum("n").cast("long").alias("ticket_count"))
            .drop("_key").orderBy(F.desc("ticket_count"), F.asc("channel")))


def technician_ranking(t: Tables, as_of, window_days, k: int = 10) -> DataFrame:
    """The ``k`` installers whose customers raised the most follow-up tickets.

    Pairs are reduced to one row per customer before meeting the installer table, so a customer
    holding a large share of all tickets is a single row in that join.
    """
    _, _, p = _period(as_of, window_days)
    per_customer = (cohort_frames(t, p).pairs.groupBy("customer_id")
                    .agg(F.count("*").alias("n")))
    installer = latest_installer(t.work_orders, t.subjects, t.employees).where("known")
    ranked = (per_customer.join(installer.select("customer_id", "technician"), "customer_id")
              .groupBy(fold("technician").alias("_key"))
              .agg(F.min("technician").alias("technician"),
                   F.sum("n").cast("long").alias("ticket_count"),
                   F.count("*").alias("customers"))
              .drop("_key"))
    return top_k(ranked, k, [F.desc("ticket_count"), F.asc_nulls_last("technician")])


# --- Worklist ----------------------------------------------------------------------------------

def worklist_order() -> list[Column]:
    """Busiest first, then latest activation, then contract id."""
    return [F.desc("ticket_count"), F.desc("activation_date"), F.asc("contract_id")]


WORKLIST_COLUMNS = ["contract_id", "customer_id", "name", "mobile_phone", "phone",
                    "activation_date", "kind", "ticket_count", "first_contact_at",
                    "days_to_first"]


def worklist(t: Tables, as_of, window_days, search: str | None = None,
             subject: str | None = None, only_contacted: bool = False,
             min_tickets: int = 0) -> DataFrame:
    """Cohort contracts with ticket counts and first contact, filtered; not yet ordered.

    ``search`` keeps names containing the text (folded; ``%`` and ``_`` are wildcards).
    ``subject`` lets only tickets of that folded subject pair; other contracts stay with 0.
    ``min_tickets > 0`` keeps contracts with at least that many pairs, else ``only_contacted``
    keeps contracts with any. Empty or blank ``search`` and ``subject`` are ignored.
    """
    _, _, p = _period(as_of, window_days)
    search = (search or "").strip()
    subject = (subject or "").strip()
    min_tickets = max(0, int(min_tickets or 0))
    cohort = None
    if search:
        cohort = cohort_contracts(t.contracts, t.customers, p).where(fold("name").like(search_pattern(search)))
    rollup = cohort_frames(t, p, cohort=cohort, subject=subject or None).rollup
    if min_tickets > 0:
        rollup = rollup.where(F.col("ticket_count") >= min_tickets)
    elif only_contacted:
        rollup = rollup.where(F.col("ticket_count") > 0)
    return rollup.select(*WORKLIST_COLUMNS)


def contract_worklist_page(t: Tables, as_of, window_days, search=None, subject=None,
                           only_contacted=False, min_tickets=0, page: int = 1) -> DataFrame:
    """One 25-row page of the worklist, busiest first (a bounded top-k, no full sort)."""
    wl = worklist(t, as_of, window_days, search, subject, only_contacted, min_tickets)
    return paginate(wl, worklist_order(), page, PAGE_SIZE)


def worklist_count(t: Tables, as_of, window_days, search=None, subject=None,
                   only_contacted=False, min_tickets=0, page: int = 1) -> DataFrame:
    """Number of matching worklist contracts and of 25-row pages."""
    wl = worklist(t, as_of, window_days, search, subject, only_contacted, min_tickets)
    return wl.agg(F.count("*").alias("total")).select(
        "total", F.lit(max(1, int(page))).cast("long").alias("page"),
        page_count("total", PAGE_SIZE).alias("pages"))


def worklist_export_rows(t: Tables, as_of, window_days, search=None, subject=None,
                         only_contacted=False, min_tickets=0) -> DataFrame:
    """The whole filtered worklist as the nine display columns of the spreadsheet export."""
    wl = worklist(t, as_of, window_days, search, subject, only_contacted, min_tickets)
    return wl.orderBy(*worklist_order()).select(
        "contract_id", "customer_id", "name",
        preferred_phone("mobile_phone", "phone").alias("phone"),
        F.date_format("activation_date", "yyyy-MM-dd").alias("activation_date"),
        code_label("kind", KIND_LABELS).alias("kind_label"),
        "ticket_count",
        F.coalesce(F.date_format("first_contact_at", "yyyy-MM-dd HH:mm:ss"), F.lit(""))
        .alias("first_contact"),
        F.coalesce(F.col("days_to_first").cast("string"), F.lit("")).alias("days_to_first"),
    )


def worklist_export_records(t: Tables, as_of, window_days, search=None, subject=None,
                            only_contacted=False, min_tickets=0) -> DataFrame:
    """The whole filtered worklist as JSON-ready records: dates as text, NULLs kept."""
    wl = worklist(t, as_of, window_days, search, subject, only_contacted, min_tickets)
    return wl.orderBy(*worklist_order()).select(
        "contract_id", "customer_id", "name", "mobile_phone", "phone",
        F.date_format("activation_date", "yyyy-MM-dd").alias("activation_date"),
        "kind", "ticket_count",
        F.date_format("first_contact_at", "yyyy-MM-dd HH:mm:ss").alias("first_contact_at"),
        "days_to_first",
    )


def uncontacted_contracts(t: Tables, as_of, window_days) -> DataFrame:
    """Cohort contracts without any follow-up pair, oldest first, with a phone to call."""
    _, _, p = _period(as_of, window_days)
    return (cohort_frames(t, p).rollup.where(~F.col("contacted"))
            .select("contract_id", "customer_id", "name",
                    preferred_phone("mobile_phone", "phone").alias("preferred_phone"),
                    "activation_date", "kind", "neighborhood")
            .orderBy("activation_date", "contract_id"))


def customer_timeline(t: Tables, as_of, window_days, customer_id: int) -> DataFrame:
    """One customer's follow-up pairs in time order with status labels and day offsets."""
    _, _, p = _period(as_of, window_days)
    cohort = (cohort_contracts(t.contracts, t.customers, p)
              .where(F.col("customer_id") == F.lit(int(customer_id))))
    pairs = cohort_frames(t, p, cohort=cohort).pairs
    return (pairs.select("ticket_id", "created_at", "status", "protocol", "subject",
                         "days_after", code_label("status", STATUS_LABELS).alias("status_label"))
            .orderBy("created_at", "ticket_id", "days_after"))


# --- Trend -------------------------------------------------------------------------------------

def weekly_rollup(rollup: DataFrame) -> DataFrame:
    """Per ISO activation week: first activation, contracts, contacted contracts and rate."""
    return (rollup.groupBy(iso_year_week("activation_date").alias("year_week"))
            .agg(F.min("activation_date").alias("first_activation"),
                 F.count("*").alias("activations"),
                 F.count_if("contacted").alias("contacted"))
            .withColumn("contact_pct", safe_rate("contacted", "activations"))
            .orderBy("year_week"))


def weekly_contact_trend(t: Tables, as_of, window_days) -> DataFrame:
    """Contact rate per ISO week of matured activations over the recent 13, 20 or 26 weeks."""
    d, w, _ = _period(as_of, window_days)
    return weekly_rollup(cohort_frames(t, trend_period(d, w)).rollup)


# --- Breakdowns --------------------------------------------------------------------------------

def subject_channel_matrix(t: Tables, as_of, window_days) -> DataFrame:
    """Follow-up tickets per (folded subject, folded channel)."""
    _, _, p = _period(as_of, window_days)
    per_ids = (cohort_frames(t, p).pairs.groupBy("subject_id", "subject", "channel_id")
               .agg(F.count("*").alias("n")))
    labelled = channel_label(per_ids, t.channels)
    return (labelled.groupBy(fold("subject").alias("_s"), fold("channel").alias("_c"))
            .agg(F.min("subject").alias("subject"), F.min("channel").alias("channel"),
                 F.sum("n").cast("long").alias("ticket_count"))
            .drop("_s", "_c"))


def tickets_per_contract_histogram(t: Tables, as_of, window_days) -> DataFrame:
    """Cohort contracts by their exact number of follow-up pairs (0 included)."""
    _, _, p = _period(as_of, window_days)
    return (cohort_frames(t, p).rollup.groupBy("ticket_count")
            .agg(F.count("*").alias("contracts")).orderBy("ticket_count"))


def days_after_histogram(t: Tables, as_of, window_days) -> DataFrame:
    """Follow-up pairs and distinct contracts by day after activation (0..29)."""
    _, _, p = _period(as_of, window_days)
    return (cohort_frames(t, p).pairs.groupBy("days_after")
            .agg(F.count("*").alias("ticket_count"),
                 F.count_distinct("contract_id").alias("contracts"))
            .orderBy("days_after"))


def first_contact_channel_mix(t: Tables, as_of, window_days) -> DataFrame:
    """Contracts by the channel of their first follow-up pair."""
    _, _, p = _period(as_of, window_days)
    firsts = first_pairs(cohort_frames(t, p).pairs.select("contract_id", "created_at",
                                                           "ticket_id", "channel_id"))
    per_id = firsts.groupBy("channel_id").agg(F.count("*").alias("n"))
    return (channel_label(per_id, t.channels).groupBy(fold("channel").alias("_key"))
            .agg(F.min("channel").alias("channel"), F.sum("n").cast("long").alias("contracts"))
            .drop("_key").orderBy(F.desc("contracts"), F.asc("channel")))


def first_contact_subject_ranking(t: Tables, as_of, window_days) -> DataFrame:
    """Contracts by the subject of their first follow-up pair, with their share."""
    _, _, p = _period(as_of, window_days)
    firsts = first_pairs(cohort_frames(t, p).pairs.select("contract_id", "created_at",
                                                           "ticket_id", "subject"))
    counts = count_by_label(firsts, "subject", measure="contracts")
    # The counts are one row per subject group (a fixed-size lookup), so a global window
    # over them is cheap.
    total = F.sum("contracts").over(Window.partitionBy())
    return (counts.withColumn("share_pct", safe_rate(F.col("contracts"), total))
            .orderBy(F.desc("contracts"), F.asc("subject")))


def open_followup_tickets(t: Tables, as_of, window_days) -> DataFrame:
    """Follow-up pairs whose ticket is neither finished nor cancelled, oldest first."""
    d, _, p = _period(as_of, window_days)
    return (cohort_frames(t, p).pairs.where(~F.col("status").isin("F", "C"))
            .select("contract_id", "customer_id", "ticket_id", "subject", "status",
                    code_label("status", STATUS_LABELS).alias("status_label"), "created_at",
                    F.datediff(F.lit(d), F.to_date("created_at")).cast("long")
                    .alias("age_days"))
            .orderBy(F.desc("age_days"), "ticket_id", "contract_id"))


def ticket_status_mix(t: Tables, as_of, window_days) -> DataFrame:
    """Follow-up pairs per current ticket status, labelled."""
    _, _, p = _period(as_of, window_days)
    return (cohort_frames(t, p).pairs.groupBy("status").agg(F.count("*").alias("ticket_count"))
            .select("status", code_label("status", STATUS_LABELS).alias("status_label"),
                    "ticket_count")
            .orderBy(F.desc("ticket_count"), "status"))


def resolution_time_by_subject(t: Tables, as_of, window_days) -> DataFrame:
    """Per folded subject: finished pairs, mean and largest hours, and those within 4 h."""
    _, _, p = _period(as_of, window_days)
    return count_by_label(
        resolved_pairs(cohort_frames(t, p).pairs), "subject", measure="n",
        extra=[F.avg("h").alias("mean_hours"), F.max("h").alias("max_hours"),
               F.count_if(F.col("h") <= 4).alias("within_4h")])


def top_followup_customers(t: Tables, as_of, window_days, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most follow-up pairs.

    The distinct counts are planned as a two-level aggregation keyed by (customer, contract or
    ticket) first, which spreads a customer with a large share of all pairs over many tasks.
    """
    _, _, p = _period(as_of, window_days)
    pairs = cohort_frames(t, p, contract_columns=["contract_id", "customer_id", "name",
                                                  "activation_date"]).pairs
    per_customer = pairs.groupBy("customer_id").agg(
        F.min("name").alias("name"),
        F.count_distinct("contract_id").alias("contracts"),
        F.count("*").alias("ticket_count"),
        F.count_distinct("ticket_id").alias("tickets"))
    return top_k(per_customer, k, [F.desc("ticket_count"), F.asc("customer_id")])


def customer_contact_summary(t: Tables, as_of, window_days) -> DataFrame:
    """Per cohort customer: contracts, contacted contracts, pairs, tickets, first contact."""
    _, _, p = _period(as_of, window_days)
    frames = cohort_frames(t, p)
    per_customer = frames.rollup.groupBy("customer_id").agg(
        F.min("name").alias("name"),
        F.count("*").alias("contracts"),
        F.count_if("contacted").alias("contacted_contracts"),
        F.sum("ticket_count").cast("long").alias("ticket_count"),
        F.min("first_contact_at").alias("first_contact_at"))
    tickets = frames.pairs.groupBy("customer_id").agg(
        F.count_distinct("ticket_id").alias("tickets"))
    return (per_customer.join(tickets, "customer_id", "left")
            .select("customer_id", "name", "contracts", "contacted_contracts", "ticket_count",
                    F.coalesce("tickets", F.lit(0).cast("long")).alias("tickets"),
                    "first_contact_at", (F.col("ticket_count") > 0).alias("contacted")))


def subject_contact_rate(t: Tables, as_of, window_days) -> DataFrame:
    """Per folded subject: contracts that raised it, pairs, and share of the cohort."""
    _, _, p = _period(as_of, window_days)
    frames = cohort_frames(t, p)
    per_subject = (frames.pairs.groupBy(fold("subject").alias("_key"))
                   .agg(F.min("subject").alias("subject"),
                        F.count_distinct("contract_id").alias("contracts"),
                        F.count("*").alias("ticket_count")).drop("_key"))
    cohort_size = frames.cohort.agg(F.count("*").alias("_cohort"))
    # cohort_size is a single-row aggregate, so this join adds one column, not rows.
    return (per_subject.crossJoin(F.broadcast(cohort_size))
            .withColumn("contract_pct", safe_rate("contracts", "_cohort"))
            .drop("_cohort").orderBy(F.desc("contracts"), "subject"))


def contact_rate_by_neighborhood(t: Tables, as_of, window_days) -> DataFrame:
    """Per neighbourhood group: contracts, contacted contracts, rate and pairs."""
    _, _, p = _period(as_of, window_days)
    rollup = cohort_frames(t, p).rollup.withColumn("label", folded_neighborhood())
    return (rollup.groupBy(fold("label").alias("_key"))
            .agg(F.min("label").alias("neighborhood"), F.count("*").alias("contracts"),
                 F.count_if("contacted").alias("contacted"),
                 F.sum("ticket_count").cast("long").alias("ticket_count"))
            .select("neighborhood", "contracts", "contacted",
                    safe_rate("contacted", "contracts").alias("contact_pct"), "ticket_count"))


def contact_rate_by_kind(t: Tables, as_of, window_days) -> DataFrame:
    """New installations against address moves: contracts, contact rate, pairs, delay."""
    _, _, p = _period(as_of, window_days)
    return (cohort_frames(t, p).rollup.groupBy("kind")
            .agg(F.count("*").alias("contracts"), F.count_if("contacted").alias("contacted"),
                 F.sum("ticket_count").cast("long").alias("ticket_count"),
                 F.avg("days_to_first").alias("_avg"))
            .select("kind", "contracts", "contacted",
                    safe_rate("contacted", "contracts").alias("contact_pct"), "ticket_count",
                    round_one("_avg").alias("avg_days_to_first"))
            .orderBy("kind"))


def installer_scorecard(t: Tables, as_of, window_days) -> DataFrame:
    """Every installer's cohort contracts, contact share and pairs (no top-k cut)."""
    _, _, p = _period(as_of, window_days)
    installer = latest_installer(t.work_orders, t.subjects, t.employees).where("known")
    rows = cohort_frames(t, p).rollup.join(installer.select("customer_id", "technician"),
                                           "customer_id")
    return (rows.groupBy(fold("technician").alias("_key"))
            .agg(F.min("technician").alias("technician"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count("*").alias("contracts"), F.count_if("contacted").alias("contacted"),
                 F.sum("ticket_count").cast("long").alias("ticket_count"))
            .select("technician", "customers", "contracts", "contacted",
                    safe_rate("contacted", "contracts").alias("contact_pct"), "ticket_count"))


def installer_coverage(t: Tables, as_of, window_days) -> DataFrame:
    """How much of the cohort has a known installer, in contracts and in pairs."""
    _, _, p = _period(as_of, window_days)
    installer = latest_installer(t.work_orders, t.subjects, t.employees)
    rows = cohort_frames(t, p).rollup.join(
        installer.select("customer_id", F.col("known").alias("_known")), "customer_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return rows.agg(
        F.count("*").alias("contracts"),
        F.count_if(known).alias("with_installer"),
        F.count_if(F.col("_known") == F.lit(False)).alias("unknown_installer"),
        F.count_if(F.col("_known").isNull()).alias("no_installer"),
        F.coalesce(F.sum(F.when(known, F.col("ticket_count"))), F.lit(0)).cast("long")
        .alias("pairs_covered"),
        F.coalesce(F.sum("ticket_count"), F.lit(0)).cast("long").alias("pairs_total"))


# --- Chart payload -----------------------------------------------------------------------------

def dashboard_series_payload(t: Tables, as_of, window_days) -> DataFrame:
    """Each small ranking and histogram packed into ordered label and value arrays."""
    t = merged_once(t)

    def desc_count(c: str, lab: str) -> list[Column]:
        return [-F.col(c), F.col(lab)]

    parts = [
        ("top_contact_reasons", top_contact_reasons(t, as_of, window_days),
         desc_count("ticket_count", "subject"), "subject", "ticket_count", None),
        ("first_contact_distribution", first_contact_distribution(t, as_of, window_days),
         [F.col("bucket_order")], "bucket", "n", None),
        ("resolution_time_distribution", resolution_time_distribution(t, as_of, window_days),
         [F.col("bucket_order")], "bucket", "n", None),
        ("technician_ranking", technician_ranking(t, as_of, window_days),
         [-F.col("ticket_count"), F.col("technician").isNull(), F.col("technician")],
         "technician", "ticket_count", "customers"),
        ("top_neighborhoods", top_neighborhoods(t, as_of, window_days),
         desc_count("ticket_count", "neighborhood"), "neighborhood", "ticket_count", None),
        ("channel_mix", channel_mix(t, as_of, window_days),
         desc_count("ticket_count", "channel"), "channel", "ticket_count", None),
    ]
    out = None
    for name, df, order, label, value, extra in parts:
        s = to_series(df, order, label, value, extra).select(
            F.lit(name).alias("report"), "labels", "values", "extra")
        out = s if out is None else out.unionByName(s)
    return out
