"""Estimate salaries for all postings with a model trained on those that advertise a range in euros."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, exp, greatest, least, lit, log, when

from boardtrail.learning.features import ModelDataset, categorical_token, items, words
from boardtrail.reports.market import with_salary


def estimate_salaries(postings: DataFrame) -> DataFrame:
    """Return the midpoint of each posting's stated EUR range and an estimate that uses no body text features.

    Seniority, role and location have multiplicative effects on pay, so a ridge regression is fitted to the
    log salary. Estimates are clipped to the range of the training salaries.
    """
    midpoint_eur = when(
        col("currency") == "EUR", col("salary_min") / 2 + col("salary_max") / 2
    )
    dataset = ModelDataset.of(
        with_salary(postings).withColumn("stated_eur", midpoint_eur),
        "stated_eur",
        words("title", "title"),
        items("department", "departments"),
        words("place", array_join("location", ";")),
        categorical_token("employment", "employment"),
        categorical_token("company", "company_slug"),
    )

    log_salary = log(greatest("stated_eur", lit(1.0)))
    min_log_salary, max_log_salary = dataset.training.agg(
        F.min(log_salary), F.max(log_salary)
    ).first()
    if min_log_salary == max_log_salary:
        scored = dataset.rows.withColumn(
            "prediction", lit(min_log_salary).cast("double")
        )
    else:
        scored = dataset.predict(
            LinearRegression(regParam=0.0003, standardization=False, solver="l-bfgs"),
            log_salary,
        )
    estimate = exp(
        greatest(lit(min_log_salary), least("prediction", lit(max_log_salary)))
    )
    return scored.select(
        "job_id", "stated_eur", "is_holdout", estimate.alias("estimated_eur")
    )
