"""Ticket versions under a date bound, and the standing table of status periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.model import DETAIL_SCHEMAS, SCHEMAS
from cohortlens.operators.tickets import current_tickets, latest_versions
from cohortlens.plans.status_reports import refresh_status_history, status_periods


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_later_versions_move_tickets_across_the_date_bound(spark):
    tickets = spark.createDataFrame([
        (1, 7, 1, 1, at(5), at(6), "T", "a"),    # moved out of the range
        (1, 7, 1, 1, at(20), at(21), "F", "b"),
        (2, 7, 1, 1, at(20), None, "T", None),   # moved into the range, first version undated
        (2, 7, 1, 2, at(5), at(5), "F", None),
        (3, 7, None, None, at(6), None, "T", "c"),
        (3, 7, None, None, at(6), None, "T", "c"),
        (4, 8, 1, 1, at(25), at(26), "T", "d"),
    ], SCHEMAS["tickets"])
    in_range = F.col("created_at") < F.lit(at(10)).cast("timestamp_ntz")
    found = latest_versions(tickets, in_range).where(in_range)
    assert rows(found) == rows(current_tickets(tickets).where(in_range))
    assert sorted(r.ticket_id for r in found.collect()) == [2, 3]
    assert rows(latest_versions(tickets)) == rows(current_tickets(tickets))


def test_status_history_refresh_equals_rebuild(spark, scratch_dir):
    schema = DETAIL_SCHEMAS["ticket_status_log"]
    first = [(1, 1, at(1), "T"), (2, 1, at(3), "T"), (3, 2, at(1), "T"), (4, 2, at(1), "F")]
    late = [(5, 1, at(2), "F"), (6, 3, at(4), "T")]  # gives change 2 a period of its own
    log = lambda part: spark.createDataFrame(part, schema)
    assert rows(refresh_status_history(spark, log([]), scratch_dir)) == []
    assert rows(refresh_status_history(spark, log(first), scratch_dir)) == [
        (1, 1, "T", at(1), None), (2, 1, "F", at(1), None)]
    want = [(1, 1, "T", at(1), at(2)), (1, 2, "F", at(2), at(3)), (1, 3, "T", at(3), None),
            (2, 1, "F", at(1), None), (3, 1, "T", at(4), None)]
    for part in (late, first + late, late):
        assert rows(refresh_status_history(spark, log(part), scratch_dir)) == sorted(want, key=repr)
    assert rows(status_periods(log(first + late))) == sorted(want, key=repr)
