"""How the daily risk of cancelling changes once a contract has had follow-up contact.

Cox regression over days since activation, in which a contract counts as contacted only from the day after
its first ticket. Contracts differ in three flags alone, so all that the likelihood needs is how many of
each flag pattern were at risk and cancelled on each day. Spark reduces the contracts to that table, which
has a few rows for each day of the history however many contracts there are; the fit is then immediate.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import no_date
from cohortlens.model import Tables, as_date, matured_history
from cohortlens.operators.cohorts import churn_cohort
from cohortlens.plans.common import cohort_frames

TERMS = ("contacted", "contacted_again", "move")
RESULT = "term string, coefficient double, standard_error double, hazard_ratio double"


def risk_changes(t: Tables, as_of) -> DataFrame:
    """(again + contacted as ``contacts``, ``move``, ``day``, ``joined``, ``cancelled``): how many more
    contracts of a pattern are at risk from that day on, and how many of them cancel on it."""
    today = as_date(as_of)
    period = matured_history(today)
    cohort = churn_cohort(t.contracts, t.customers, t.work_orders, period)
    per_day = cohort_frames(t, period, cohort=cohort).pairs.groupBy("contract_id", "days_after").agg(F.count("*").alias("n"))
    # At most one entry for each day of the follow-up period.
    days = F.array_sort(F.collect_list(F.struct("days_after", "n")))
    first = F.element_at("days", 1)
    contacts = per_day.groupBy("contract_id").agg(days.alias("days")).select(
        "contract_id", first["days_after"].alias("first"),
        F.when(first["n"] > 1, first["days_after"]).otherwise(F.try_element_at("days", F.lit(2))["days_after"]).alias("second"))

    c, a = F.col("cancel_date"), F.col("activation_date")
    event = F.coalesce((c != no_date()) & (c > a) & (c <= F.lit(today)), F.lit(False))
    last = F.when(event, F.datediff(c, a)).otherwise(F.datediff(F.lit(today), a))
    rows = cohort.join(contacts, "contract_id", "left").select(
        (F.col("kind") == "M").alias("move"), event.alias("event"), last.cast("long").alias("last"), "first", "second")

    def stretch(level: int, start, end) -> object:
        """Days start..end at one level of contact, cut at the contract's last day."""
        end = F.least(F.coalesce(end, F.col("last")), F.col("last"))
        return F.struct(F.lit(level).alias("contacts"), F.coalesce(start, F.col("last") + 1).cast("long").alias("start"),
                        end.cast("long").alias("end"))

    stretches = F.array(stretch(0, F.lit(1), F.col("first")), stretch(1, F.col("first") + 1, F.col("second")),
                        stretch(2, F.col("second") + 1, F.lit(None)))
    spans = (rows.select("move", "event", "last", F.explode(stretches).alias("s")).select("move", "event", "last", "s.*")
             .where(F.col("start") <= F.col("end")))
    ends_here = (F.col("event") & (F.col("end") == F.col("last"))).cast("long")
    steps = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("joined"), F.lit(0).cast("long").alias("cancelled")),
                    F.struct(F.col("end").alias("day"), F.lit(0).alias("joined"), ends_here.alias("cancelled")),
                    F.struct((F.col("end") + 1).alias("day"), F.lit(-1).alias("joined"), F.lit(0).cast("long").alias("cancelled")))
    return (spans.select("contacts", "move", F.explode(steps).alias("step")).groupBy("contacts", "move", "step.day")
            .agg(F.sum("step.joined").alias("joined"), F.sum("step.cancelled").alias("cancelled")))


def has_single_maximum(events: np.ndarray, at_risk: np.ndarray, flags: np.ndarray) -> bool:
    """Whether the partial likelihood peaks at one finite point.

    It doesn't if in some direction no cancelled contract ever scores below another one at risk that day.
    If there is such a direction, one is at right angles to two of the flag differences.
    """
    apart = {tuple(flags[e] - flags[r]) for e, r in itertools.product(range(len(flags)), repeat=2)
             if ((events[:, e] > 0) & (at_risk[:, r] > 0)).any()} - {(0.0,) * flags.shape[1]}
    apart = np.array(sorted(apart)).reshape(-1, flags.shape[1])
    if len(apart) < flags.shape[1] or np.linalg.matrix_rank(apart) < flags.shape[1]:
        return False
    ways = np.array([sign * np.cross(a, b) for a, b in itertools.combinations(apart, 2) for sign in (1, -1)])
    ways = ways[np.abs(ways).sum(1) > 0]
    return not (ways @ apart.T >= 0).all(1).any()


def fit_hazard(events: np.ndarray, at_risk: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors by Newton's method with ties after Breslow; None without a single
    finite maximum. ``events`` and ``at_risk`` have a row per day and a column per row of ``flags``."""
    some = events.sum(1) > 0
    events, at_risk = events[some].astype(float), at_risk[some].astype(float)
    if not has_single_maximum(events, at_risk, flags):
        return None

    def likelihood(b: np.ndarray) -> float:
        return float((events @ (flags @ b)).sum() - events.sum(1) @ np.log(at_risk @ np.exp(flags @ b)))

    b = np.zeros(flags.shape[1])
    for _ in range(100):
        weight = at_risk * np.exp(flags @ b)
        weight /= weight.sum(1, keepdims=True)
        mean, died = weight @ flags, events.sum(1)
        slope = events.sum(0) @ flags - died @ mean
        information = np.einsum("d,dp,pi,pj->ij", died, weight, flags, flags) - np.einsum("d,di,dj->ij", died, mean, mean)
        step = np.linalg.solve(information, slope)
        while likelihood(b + step) < likelihood(b) - 1e-9 and np.abs(step).max() > 1e-12:
            step /= 2
        b = b + step
        if np.abs(step).max() < 1e-10:
            break
    return b, np.sqrt(np.diag(np.linalg.inv(information)))


def contact_churn_hazard(t: Tables, as_of) -> DataFrame:
    """Hazard ratios of contact, repeated contact and address moves, one row each.

    All figures are NULL if the data don't settle them, as when no contract of a kind was ever cancelled.
    """
    spark = t.contracts.sparkSession
    rows = risk_changes(t, as_of).toPandas()  # at most six rows a day
    flags = np.array([(c > 0, c > 1, m) for c in range(3) for m in (0, 1)], float)
    days = int(rows["day"].max()) + 1 if len(rows) else 1
    joined, cancelled = np.zeros((days, 6)), np.zeros((days, 6))
    place = rows["day"].to_numpy(int), (rows["contacts"] * 2 + rows["move"].astype(int)).to_numpy(int)
    np.add.at(joined, place, rows["joined"].to_numpy(float))
    np.add.at(cancelled, place, rows["cancelled"].to_numpy(float))
    fitted = fit_hazard(cancelled, np.cumsum(joined, 0), flags)
    if fitted is None:
        return spark.createDataFrame([(term, None, None, None) for term in TERMS], RESULT)
    return spark.createDataFrame([(term, float(b), float(e), float(np.exp(b))) for term, b, e in zip(TERMS, *fitted)], RESULT)
