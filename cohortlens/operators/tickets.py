"""Ticket state and subject classification.

The ticket extract holds earlier versions of some tickets and exact repeated rows. Every report
counts a ticket once, with its latest version: the row with the greatest ``updated_at``, where a
NULL ``updated_at`` ranks below any value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import fold, like_any
from cohortlens.model import (
    EXCLUDED_SUBJECT_PATTERNS,
    INSTALLATION_SUBJECT_PATTERN,
    SCHEMAS,
)

TICKET_COLUMNS = SCHEMAS["tickets"].fieldNames()


def version_rank(updated_at: Column | str = "updated_at") -> Column:
    """Ordering key of ticket versions: any timestamp beats NULL, later beats earlier."""
    c = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    return F.struct(c.isNotNull().alias("known"), c.alias("at"))


def current_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ``ticket_id``: its latest version, all eight columns unchanged.

    A single hash aggregation keyed by ``ticket_id`` with map-side partial aggregation, so
    repeated rows collapse before the shuffle. Rows with the same id and ``updated_at`` are
    identical, so the pick is deterministic. The merge is idempotent and order-independent,
    which is what lets batch, incremental and streaming loads share it.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in TICKET_COLUMNS]), version_rank())
    return (tickets.groupBy("ticket_id").agg(latest.alias("t"))
            .select(*[F.col("t." + c).alias(c) for c in TICKET_COLUMNS]))


def latest_versions(tickets: DataFrame, created: Column | None = None) -> DataFrame:
    """Current tickets for a single report, which pays only for the columns that it uses.

    The same rows as :func:`current_tickets`, but every column is picked by an aggregate of its own,
    so Spark leaves unused ones out of the scan and the shuffle, and hashes instead of sorting while
    only ids and times are left. ``created`` is a condition on ``created_at``: only tickets with a
    version that meets it are merged, with all their versions, so the caller still has to filter
    the result (a later version may have moved the date).
    """
    if created is not None:
        tickets = tickets.join(tickets.where(created).select("ticket_id"), "ticket_id", "left_semi")
    before_all = F.lit("-9999-01-01 00:00:00").cast("timestamp_ntz")
    at = F.coalesce(F.col("updated_at"), before_all)
    others = [c for c in TICKET_COLUMNS if c != "ticket_id"]
    return (tickets.groupBy("ticket_id").agg(*[F.max_by(c, at).alias(c) for c in others])
            .select(*TICKET_COLUMNS))


def classify_subjects(subjects: DataFrame) -> DataFrame:
    """Every subject with ``eligible`` (counts as a customer contact) and ``installation``.

    Eligible: text present and its folded form matches none of the internal scheduling and
    delay patterns. Installation: folded text matches the internet installation pattern.
    """
    folded = fold("subject")
    return subjects.select(
        "subject_id",
        "subject",
        (F.col("subject").isNotNull()
         & ~like_any(folded, EXCLUDED_SUBJECT_PATTERNS)).alias("eligible"),
        F.coalesce(folded.like(INSTALLATION_SUBJECT_PATTERN), F.lit(False)).alias("installation"),
    )


def eligible_tickets(current: DataFrame, subjects: DataFrame, subject: str | None = None
                     ) -> DataFrame:
    """Current tickets whose subject counts as contact, with the subject text attached.

    ``subject`` optionally keeps one subject, compared on the folded text. The subject lookup is
    a fixed-size table, which Spark broadcasts on its own size estimate.
    """
    from cohortlens.functions import fold_literal

    subj = classify_subjects(subjects).where("eligible")
    if subject:
        subj = subj.where(fold("subject") == F.lit(fold_literal(subject)))
    return current.join(subj.select("subject_id", "subject"), "subject_id", "inner")
