"""The churn training table: refreshes after late, changed and withdrawn rows equal a full rebuild.

All contracts, tickets and changes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cohortlens.model import DETAIL_SCHEMAS
from cohortlens.plans.churn_features import churn_feature_table, refresh_churn_features
from tests.edge_fixture import AS_OF, CONTRACTS, TICKETS, WORK_ORDERS, d, edge_tables, empty_tables, ts


def tickets(*rows):
    return [(a, b, c, e, ts(f), ts(g), h, i) for a, b, c, e, f, g, h, i in rows]


def contracts(*rows):
    return [(a, b, d(c), k, s, d(x), n) for a, b, c, k, s, x, n in rows]


def status_log(spark, *rows):
    return spark.createDataFrame([(i, t, ts(at), s) for i, t, at, s in rows], DETAIL_SCHEMAS["ticket_status_log"])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


OLD = (201, 3, "2024-10-15", "I", "A", "2025-01-20", "Sul")
SEEN = (50, 3, 1, 1, "2024-11-30 23:59:59", None, "T", "P50")


def test_features_know_only_the_past(spark):
    t = edge_tables(spark, contracts=contracts(OLD), tickets=tickets(
        SEEN, (51, 3, 1, 1, "2024-12-01 00:00:00", None, "T", "P51"), (52, 3, 1, 1, "2024-10-14 23:00:00", None, "T", "P52")),
        work_orders=[(9, 3, 999, None, ts("2024-12-31 10:00:00")), (10, 3, 31, None, ts("2024-12-31 10:00:00"))])
    log = status_log(spark, (1, 50, "2024-11-30 23:59:59", "T"), (2, 50, "2025-01-01 00:00:00", "F"))
    assert rows_of(churn_feature_table(t, log, AS_OF)) == [
        (201, dt.date(2024, 11, 1), 17, 0, 0, 0, None, 0, False),
        (201, dt.date(2024, 12, 1), 47, 1, 1, 1, 1, 0, False),
        # Closed at midnight of the snapshot: it doesn't know that yet. The ticket of 1 December is 31 days old.
        (201, dt.date(2025, 1, 1), 78, 2, 0, 1, 31, 1, True)]


def test_refresh_equals_rebuild(spark, scratch_dir):
    base = contracts(*CONTRACTS, OLD)
    log = [(1, 50, "2024-11-30 23:59:59", "T"), (2, 1, "2025-02-01 00:00:00", "T")]
    orders = [(a, b, c, e, ts(f)) for a, b, c, e, f in WORK_ORDERS]
    late = (60, 7, 1, 1, "2024-06-03 10:00:00", None, "T", "P60")
    states = [
        (AS_OF, base, (*TICKETS, SEEN), log, orders),
        (AS_OF, base, (*TICKETS, SEEN), log, orders),                                        # nothing new
        (AS_OF, base, (*TICKETS, SEEN, late), [*log, (3, 50, "2024-12-05 10:00:00", "C")], orders),  # back-dated
        (dt.date(2025, 5, 10), base, (*TICKETS, SEEN, late), log, orders),                   # time moves on
        (dt.date(2025, 5, 10), contracts(*CONTRACTS[:-1], (*CONTRACTS[-1][:5], "2025-03-20", "Norte"), OLD),
         (*TICKETS, SEEN, late), log, [*orders, (8, 7, 40, 1, ts("2025-01-05 09:00:00"))]),  # a cancellation
        (dt.date(2025, 2, 1), contracts(OLD), (SEEN,), log, []),                             # months without rows
    ]
    for as_of, some, seen, changes, work in states:
        t = edge_tables(spark, contracts=some, tickets=tickets(*seen), **({"work_orders": work} if work else {}))
        changes = status_log(spark, *changes)
        stored = refresh_churn_features(spark, t, changes, as_of, scratch_dir)
        wanted = rows_of(churn_feature_table(t, changes, as_of))
        assert wanted and rows_of(stored) == wanted


def test_no_rows_without_contracts(spark, scratch_dir):
    log = spark.createDataFrame([], DETAIL_SCHEMAS["ticket_status_log"])
    for _ in range(2):
        assert refresh_churn_features(spark, empty_tables(spark), log, AS_OF, scratch_dir).count() == 0


def test_months_are_not_shuffled_one_by_one(spark, capsys):
    t = edge_tables(spark, contracts=contracts(OLD), tickets=tickets(SEEN))
    churn_feature_table(t, status_log(spark, (1, 50, "2024-11-30 23:59:59", "T")), AS_OF).explain()
    above = capsys.readouterr().out.split("sequence(", 1)[0]
    assert "Generate explode" in above and "Exchange" not in above  # plans begin with the last step
