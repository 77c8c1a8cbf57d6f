"""Churn prediction for recently active customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.times import day_literal
from reeltally.models.learning import (
    fit_logistic_regression,
    quality_table,
    evaluate_roc_auc,
    result_table,
)
from reeltally.plans.lookups import customer_days
from reeltally.sources.scratch import Target, materialize, resolve_target_folder
from reeltally.sources.shop import Source, open_shop

RECENT_DAYS = 180
HORIZON_DAYS = 90


def customer_churn_model(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cut_off: date = date(2024, 10, 1),
) -> DataFrame:
    """Predict the churn probability of customers active in the 180 days before ``cut_off``.

    Churn means no rentals in the next 90 days. The model trains on a snapshot from 90 days earlier,
    whose labels are fully observed by the cut-off. Features use only each customer's rental dates.
    """
    shop = open_shop(spark, source)
    folder = resolve_target_folder(spark, target) / "churn_model"
    cut_off_day = day_literal(cut_off)
    age_days = F.datediff("asked_on", "rental_day")
    feature_aggs = {
        "idle_days": F.min(F.when(age_days > 0, age_days)),
        "tenure_days": F.max(age_days),
        "all_visits": F.count_if(age_days > 0),
        "recent_visits": F.count_if(age_days.between(1, RECENT_DAYS)),
        "latest_visits": F.count_if(age_days.between(1, RECENT_DAYS // 3)),
    }
    snapshots = materialize(
        customer_days(shop)
        .withColumn(
            "asked_on", F.explode(F.array(cut_off_day - HORIZON_DAYS, cut_off_day))
        )
        .groupBy("customer_id", "asked_on")
        .agg(
            *(expr.alias(name) for name, expr in feature_aggs.items()),
            (F.count_if(age_days.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
        )
        .where("recent_visits > 0")
    )
    features = [F.log1p(name) for name in feature_aggs]
    probability = fit_logistic_regression(
        snapshots.where(F.col("asked_on") < cut_off_day), features, "churned"
    )

    holdout = snapshots.where(F.col("asked_on") == cut_off_day)
    predictions = result_table(folder).replace(
        holdout.select("customer_id", "churned", probability.alias("churn_probability"))
    )
    quality_table(folder).replace(
        evaluate_roc_auc(predictions, "churned", "churn_probability")
    )
    return predictions
