"""Selecting the contracts a report looks at.

A cohort is the set of installation and address-move contracts of real customers activated in a
range of dates. Date bounds are plain literals, so Spark pushes them into the contracts scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import fold, no_date
from cohortlens.model import (
    COHORT_KINDS,
    EXCLUDED_STATUS,
    INTERNAL_ACTIVATION_SUBJECT,
    TEST_ACCOUNT_MARK,
    Period,
)

COHORT_COLUMNS = ["contract_id", "customer_id", "name", "mobile_phone", "phone",
                  "activation_date", "kind", "status", "cancel_date", "neighborhood"]


def activation_in(period: Period):
    """Activation date present and inside the period (both ends inclusive)."""
    c = F.col("activation_date")
    cond = c.isNotNull() & (c <= F.lit(period.end))
    if period.start is not None:
        cond = cond & (c >= F.lit(period.start))
    return cond


def real_customers(customers: DataFrame) -> DataFrame:
    """Customers with a name that, folded, does not contain the test-account mark."""
    return customers.where(F.col("name").isNotNull()
                           & ~fold("name").contains(TEST_ACCOUNT_MARK))


def cohort_contracts(contracts: DataFrame, customers: DataFrame, period: Period | None,
                     check_status: bool = True) -> DataFrame:
    """Contracts of kind I or M, not pending, activated in ``period``, of real customers.

    ``period=None`` keeps every activation date (still not NULL). ``check_status=False`` keeps
    pending and NULL-status contracts, as the churn reports do. Kind and status codes are
    compared exactly as stored. Orphan contracts drop out in the inner join with customers.
    """
    cond = F.col("kind").isin(*COHORT_KINDS)
    cond = cond & (activation_in(period) if period is not None
                   else F.col("activation_date").isNotNull())
    if check_status:
        cond = cond & F.col("status").isNotNull() & (F.col("status") != F.lit(EXCLUDED_STATUS))
    return (contracts.where(cond)
            .join(real_customers(customers), "customer_id", "inner")
            .select(*COHORT_COLUMNS))


def internal_activation_orders(work_orders: DataFrame) -> DataFrame:
    """(customer_id, order_date, orders) of internal activation work orders per day."""
    return (work_orders.where(F.col("subject_id") == F.lit(INTERNAL_ACTIVATION_SUBJECT))
            .groupBy("customer_id", F.to_date("opened_at").alias("activation_date"))
            .agg(F.count("*").alias("orders")))


def exclude_same_day_activation_orders(cohort: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Drops contracts whose customer had an internal activation order on the activation day.

    An anti-join on (customer, day); the day in the key spreads a busy customer's orders.
    """
    orders = internal_activation_orders(work_orders).select("customer_id", "activation_date")
    return cohort.join(orders, ["customer_id", "activation_date"], "left_anti")


def churn_cohort(contracts: DataFrame, customers: DataFrame, work_orders: DataFrame,
                 period: Period) -> DataFrame:
    """Matured contracts for churn: cohort rules without the status check, activation in
    ``period``, minus same-day internal activation orders."""
    base = cohort_contracts(contracts, customers, period, check_status=False)
    return exclude_same_day_activation_orders(base, work_orders)


def churned(cancel_date: str = "cancel_date", activation_date: str = "activation_date"):
    """Cancelled strictly after activation; NULL and the no-date sentinel are not churn."""
    c, a = F.col(cancel_date), F.col(activation_date)
    return F.coalesce((c != no_date()) & (c > a), F.lit(False))
