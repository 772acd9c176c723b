"""Pieces every report plan starts from: current tickets, eligible tickets, pairs, rollups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.model import Period, Tables
from cohortlens.operators.cohorts import COHORT_COLUMNS, activation_in, cohort_contracts
from cohortlens.operators.followup import contract_rollup, created_within_reach, followup_pairs
from cohortlens.operators.tickets import current_tickets, eligible_tickets, latest_versions


def current(t: Tables) -> DataFrame:
    """Current tickets: the table itself when it is a merged state, else the merge of it."""
    return t.tickets if t.tickets_current else current_tickets(t.tickets)


def merged_once(t: Tables) -> Tables:
    """The bundle with its tickets merged with all columns, so that several reports in one query
    share a single merge instead of each merging the columns that it uses."""
    return t.replace(tickets=current(t), tickets_current=True)


def eligible(t: Tables, subject: str | None = None, period: Period | None = None) -> DataFrame:
    """Current tickets that count as contact; ``period`` is the activation range whose follow-up
    tickets are wanted, and others may be missing."""
    if t.tickets_current:
        return eligible_tickets(t.tickets, t.subjects, subject)
    bounded = period is not None and period.start is not None
    latest = latest_versions(t.tickets, created_within_reach(period) if bounded else None)
    return eligible_tickets(latest, t.subjects, subject)


@dataclass(frozen=True)
class CohortFrames:
    """A cohort, its follow-up pairs and its contract rollup, sharing one plan."""

    cohort: DataFrame
    pairs: DataFrame
    rollup: DataFrame


def cohort_frames(t: Tables, period: Period | None, *, cohort: DataFrame | None = None,
                  subject: str | None = None, contract_columns: list[str] | None = None,
                  check_status: bool = True) -> CohortFrames:
    """Cohort of ``period`` (or the given one), its pairs and rollup.

    They are taken from the bundle's stored follow-up if that holds the whole period.
    """
    plain = cohort is None and subject is None and contract_columns is None and check_status
    if plain and t.followup is not None and t.followup.covers(period):
        rollup = t.followup.rollup.where(activation_in(period))
        return CohortFrames(rollup.select(*COHORT_COLUMNS), t.followup.pairs.where(activation_in(period)), rollup)
    c = cohort if cohort is not None else cohort_contracts(t.contracts, t.customers, period,
                                                           check_status=check_status)
    pairs = followup_pairs(c, eligible(t, subject, period), period, contract_columns=contract_columns)
    return CohortFrames(c, pairs, contract_rollup(c, pairs))


def folded_neighborhood(col: str = "neighborhood"):
    """Reported neighbourhood label: upper-cased and trimmed; NULL when missing or blank."""
    label = F.upper(F.trim(F.col(col)))
    return F.when(label != F.lit(""), label)
