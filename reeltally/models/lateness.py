"""Late return prediction for rentals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero
from reeltally.functions.times import start_of_day
from reeltally.models.learning import (
    fit_logistic_regression,
    quality_table,
    evaluate_roc_auc,
    result_table,
)
from reeltally.operators.frames import join_null_safe
from reeltally.plans.lookups import film_rentals
from reeltally.plans.returns import is_late
from reeltally.sources.scratch import Target, materialize, resolve_target_folder
from reeltally.sources.shop import Source, open_shop


def late_return_model(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cut_off: date = date(2024, 10, 1),
) -> DataFrame:
    """Train on returns before ``cut_off`` and score returned rentals that started on or after it.

    The features are the customer's return history, the film's rental duration and the weekday.
    Each training rental is excluded from its own customer's history (leave-one-out).
    """
    folder = resolve_target_folder(spark, target) / "late_return_model"
    rentals = film_rentals(open_shop(spark, source)).withColumn("is_late", is_late())
    labelled = rentals.where(F.isnotnull("is_late"))
    is_training = F.greatest("rental_date", "return_date") < start_of_day(cut_off)
    return_counts = (
        labelled.where(is_training & F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count_if("is_late").alias("late"),
            F.count_if(~F.col("is_late")).alias("punctual"),
        )
    )
    examples = join_null_safe(labelled, materialize(return_counts), ["customer_id"])

    other_late = coalesce_zero("late") - (is_training & F.col("is_late")).cast("int")
    other_on_time = coalesce_zero("punctual") - (is_training & ~F.col("is_late")).cast(
        "int"
    )
    allowed_days = F.greatest("rental_duration", F.lit(0))
    features = [
        F.log1p(F.greatest(other_late, F.lit(0)))
        - F.log(F.greatest(other_on_time, F.lit(0)) + 3),
        F.log1p(allowed_days),
        allowed_days == 0,
        *(F.weekday("rental_date") == day for day in range(1, 7)),
    ]
    probability = fit_logistic_regression(
        examples.where(is_training), features, "is_late"
    )

    holdout = examples.where(F.col("rental_date") >= start_of_day(cut_off))
    predictions = result_table(folder).replace(
        holdout.select("rental_id", "is_late", probability.alias("late_probability"))
    )
    quality_table(folder).replace(
        evaluate_roc_auc(predictions, "is_late", "late_probability")
    )
    return predictions
