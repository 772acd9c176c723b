"""Post-activation cohort analytics on Spark.

From contracts, customers, support tickets and work orders this package builds activation
cohorts, matches each contract with the tickets its customer opened in the first 30 days, and
reports contact rates, time to first contact, trends, resolution times, churn and rankings, as
DataFrame transformations built from Spark's own functions.
"""

__version__ = "0.1.0"
