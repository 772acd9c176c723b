"""Churn scoring and the contact effect on churn, adjusted for the contract's context.

Both work on the churn cohort of the whole matured history (activations up to ``as_of - 30``
days, churn rules of the churn reports) with one row of features per contract, built from the
contract, its customer, its follow-up pairs and its customer's work orders; the cancellation
date is only ever the label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import fold, month_start, safe_rate
from cohortlens.model import (
    FOLLOWUP_DAYS,
    MATURITY_DAYS,
    Tables,
    as_date,
    churn_period,
    current_period,
    matured_history,
    normalize_window,
)
from cohortlens.operators.cohorts import churn_cohort, churned, cohort_contracts
from cohortlens.operators.followup import followup_pairs
from cohortlens.operators.installers import latest_installer
from cohortlens.plans.common import eligible, folded_neighborhood
from cohortlens.sources.lake import checkpoint_dir

TRAIN_GAP_DAYS = 120
HASHED_FEATURES = 1 << 14


def contract_features(t: Tables, contracts: DataFrame) -> DataFrame:
    """One feature row per contract: follow-up contact pattern, kind, area, installer, orders."""
    pairs = followup_pairs(contracts, eligible(t), None,
                           contract_columns=["contract_id", "customer_id", "activation_date"])
    per_contract = pairs.groupBy("contract_id").agg(
        F.count("*").alias("tickets"),
        F.count_distinct("subject_id").alias("subjects"),
        F.count_if(F.col("days_after") <= 2).alias("early_tickets"),
        F.count_if(~F.col("status").isin("F", "C")).alias("open_tickets"),
        F.min("days_after").alias("first_day"))
    orders = t.work_orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    installer = latest_installer(t.work_orders, t.subjects, t.employees).select(
        "customer_id", F.coalesce(fold("technician"), F.lit("?")).alias("installer"))
    per_customer = t.contracts.groupBy("customer_id").agg(F.count("*").alias("customer_contracts"))
    return (contracts.join(per_contract, "contract_id", "left")
            .join(orders, "customer_id", "left")
            .join(installer, "customer_id", "left")
            .join(per_customer, "customer_id", "left")
            .select(
                "contract_id", "customer_id", "activation_date", "cancel_date", "kind",
                F.coalesce(fold(folded_neighborhood()), F.lit("?")).alias("area"),
                F.coalesce("installer", F.lit("?")).alias("installer"),
                F.coalesce("tickets", F.lit(0)).cast("double").alias("tickets"),
                (F.coalesce("tickets", F.lit(0)) > 0).cast("double").alias("contacted"),
                F.coalesce("subjects", F.lit(0)).cast("double").alias("subjects"),
                F.coalesce("early_tickets", F.lit(0)).cast("double").alias("early_tickets"),
                F.coalesce("open_tickets", F.lit(0)).cast("double").alias("open_tickets"),
                F.coalesce("first_day", F.lit(30)).cast("double").alias("first_day"),
                F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
                F.coalesce("customer_contracts", F.lit(1)).cast("double")
                .alias("customer_contracts"),
                month_start("activation_date").alias("activation_month"),
            ))


NUMERIC = ["tickets", "contacted", "subjects", "early_tickets", "open_tickets", "first_day",
           "orders", "customer_contracts"]
CATEGORICAL = ["kind", "area", "installer"]


def churn_propensity_scores(t: Tables, as_of, window_days) -> DataFrame:
    """Cancellation scores for held-out matured contracts and for the current cohort.

    A logistic regression (Spark ML, trained on the executors) is fitted on churn-cohort
    contracts activated before ``as_of - 120`` days. Rows: role 'holdout' for labelled contracts
    activated from ``as_of - 119`` to ``as_of - 30`` days, role 'cohort' for the current cohort.
    """
    d, w = as_date(as_of), normalize_window(window_days)
    labelled = churn_cohort(t.contracts, t.customers, t.work_orders, matured_history(d))
    checkpoint_dir(t.contracts.sparkSession)  # makes sure a checkpoint folder is set
    # Training reads its rows several times, and each time would match all contracts and tickets anew.
    feats = contract_features(t, labelled).withColumn("label", churned().cast("double")).checkpoint()
    cut = d - dt.timedelta(days=TRAIN_GAP_DAYS)
    train = feats.where(F.col("activation_date") < F.lit(cut))
    holdout = feats.where((F.col("activation_date") > F.lit(cut))
                          & (F.col("activation_date") <= F.lit(d - dt.timedelta(
                              days=MATURITY_DAYS))))
    cohort = contract_features(t, cohort_contracts(t.contracts, t.customers,
                                                   current_period(d, w)))
    # Hashing needs no list of the areas and installers, which are free text and grow with the data.
    hashed = FeatureHasher(inputCols=NUMERIC + CATEGORICAL, categoricalCols=CATEGORICAL,
                           outputCol="features", numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                    regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[hashed, regression]).fit(train)

    def score(df: DataFrame, role: str) -> DataFrame:
        return (model.transform(df)
                .select("contract_id", F.lit(role).alias("role"),
                        vector_to_array("probability")[1].alias("churn_score")))

    return score(holdout, "holdout").unionByName(score(cohort, "cohort"))


def contact_effect_adjusted_churn(t: Tables, as_of) -> DataFrame:
    """Past-year churn difference between contacted and uncontacted contracts, crude and
    adjusted (Mantel-Haenszel) over strata of neighbourhood, kind, installer and month.

    Only contracts that outlived their follow-up period are compared. One that is cancelled in its first
    days had little time to make contact, which would make contact look protective.

    Contracts are reduced to counts per stratum first (a grouped aggregation), so the estimate
    itself works on one row per stratum whatever the number of contracts.
    """
    d = as_date(as_of)
    outlived = F.col("cancel_date") >= F.date_add("activation_date", FOLLOWUP_DAYS)
    base = (churn_cohort(t.contracts, t.customers, t.work_orders, churn_period(d))
            .where(~churned() | outlived))
    feats = contract_features(t, base).withColumn("churned", churned())
    c, ch = F.col("contacted") > 0, F.col("churned")
    strata = feats.groupBy("area", "kind", "installer", "activation_month").agg(
        F.count_if(c).alias("n1"), F.count_if(c & ch).alias("e1"),
        F.count_if(~c).alias("n0"), F.count_if(~c & ch).alias("e0"))
    n = F.col("n1") + F.col("n0")
    informative = (F.col("n1") > 0) & (F.col("n0") > 0)
    out = strata.agg(
        F.sum("n1").alias("contacted_contracts"), F.sum("e1").alias("contacted_churned"),
        F.sum("n0").alias("uncontacted_contracts"), F.sum("e0").alias("uncontacted_churned"),
        F.count("*").alias("strata"), F.count_if(informative).alias("informative_strata"),
        # Mantel-Haenszel risk difference: sum((e1*n0 - e0*n1)/n) / sum(n1*n0/n).
        F.sum(F.when(informative, (F.col("e1") * F.col("n0") - F.col("e0") * F.col("n1")) / n))
        .alias("_rd_num"),
        F.sum(F.when(informative, F.col("n1") * F.col("n0") / n)).alias("_rd_den"),
        # Mantel-Haenszel risk ratio: sum(e1*n0/n) / sum(e0*n1/n).
        F.sum(F.when(informative, F.col("e1") * F.col("n0") / n)).alias("_rr_num"),
        F.sum(F.when(informative, F.col("e0") * F.col("n1") / n)).alias("_rr_den"))
    p1 = safe_rate("contacted_churned", "contacted_contracts")
    p0 = safe_rate("uncontacted_churned", "uncontacted_contracts")
    return out.select(
        "contacted_contracts", "contacted_churned", "uncontacted_contracts",
        "uncontacted_churned", p1.alias("contacted_churn_pct"),
        p0.alias("uncontacted_churn_pct"),
        (p1 - p0).alias("crude_difference_pp"),
        (F.try_divide("_rd_num", "_rd_den") * 100).alias("adjusted_difference_pp"),
        F.try_divide("_rr_num", "_rr_den").alias("adjusted_risk_ratio"),
        "strata", "informative_strata")
