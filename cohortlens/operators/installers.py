"""Who installed each customer's service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import fold
from cohortlens.operators.tickets import classify_subjects


def latest_installer(work_orders: DataFrame, subjects: DataFrame,
                     employees: DataFrame) -> DataFrame:
    """Per customer: the internet installation order with the highest id and its technician.

    Orders without a technician (NULL or 0) are removed before choosing, and the highest id wins
    even when a re-entered order has an earlier date. ``technician`` is the employee name, NULL
    when the id is not in ``employees`` (``known`` tells the two NULLs apart). One aggregation
    per customer, combined map-side; the employee lookup is a fixed-size table.
    """
    installs = classify_subjects(subjects).where("installation").select("subject_id")
    orders = (work_orders.where(F.col("technician_id") > 0)
              .join(installs, "subject_id", "left_semi"))
    latest = (orders.groupBy("customer_id")
              .agg(F.max_by(F.struct("work_order_id", "technician_id", "opened_at"),
                            F.col("work_order_id")).alias("o"))
              .select("customer_id", "o.work_order_id", "o.technician_id", "o.opened_at"))
    staff = employees.select(F.col("employee_id").alias("technician_id"),
                             F.col("name").alias("technician"), F.lit(True).alias("known"))
    return (latest.join(staff, "technician_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False)))
            .select("customer_id", "work_order_id", "technician_id", "technician", "opened_at",
                    "known"))


def technician_group() -> list:
    """Grouping key and display label of a technician: namesakes merge under the folded name."""
    return [fold("technician").alias("_tech_key")]
