"""Predict whether a posting will close early, using features from its first sighting."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, floor, least, lit, log2, size, when

from boardtrail.functions.instants import days_between, parse_instant, utc_date
from boardtrail.functions.postings import split_locations
from boardtrail.learning.features import ModelDataset, categorical_token, items, words
from boardtrail.operators.lifecycle import exclude_preexisting_postings
from boardtrail.operators.relational import first_per_key, scalar_aggregate
from boardtrail.operators.staging import explode_jobs

HORIZON_DAYS = 14

_FEATURE_COLUMNS = (
    "title",
    "departments",
    "location",
    "employment",
    "language",
    "first_published",
)


def build_closure_labels(lifecycle: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Label whether each posting closed within the horizon (null if not yet known), excluding preexisting postings."""
    observed_days = days_between("first_seen", scalar_aggregate(snapshots, F.max("dt")))
    exceeds_horizon = days_between("first_seen", "last_seen") + 1 > HORIZON_DAYS
    label = (
        when(observed_days < HORIZON_DAYS, None)
        .when(exceeds_horizon, False)
        .when(col("is_closed"), True)
    )
    return exclude_preexisting_postings(lifecycle, snapshots).select(
        "job_id", label.alias("label")
    )


def predict_early_closure(lifecycle: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return ``build_closure_labels`` with a logistic regression ``probability`` based only on first sightings."""
    oldest_first = [
        asc(name)
        for name in ("dt", "extracted_at", "run_id", "company_slug", "job_index")
    ]
    first_sightings = first_per_key(
        explode_jobs(snapshots, _FEATURE_COLUMNS), ["job_id"], oldest_first
    )
    age_days = days_between(utc_date(parse_instant("first_published")), "dt")
    dataset = ModelDataset.of(
        build_closure_labels(lifecycle, snapshots).join(first_sightings, "job_id"),
        "label",
        words("title", "title"),
        items("department", "departments"),
        words("location", "location"),
        categorical_token("places", least(size(split_locations("location")), lit(2))),
        categorical_token("employment", "employment"),
        categorical_token("language", "language"),
        categorical_token("company", "company_slug"),
        categorical_token("age", floor(log2(age_days))),
    )

    base_rate = dataset.training.agg(avg(col("label").cast("double"))).first()[0]
    if base_rate is not None and 0 < base_rate < 1:
        estimator = LogisticRegression(
            regParam=0.003, maxIter=25, standardization=False
        )
        scored = dataset.predict(estimator, col("label").cast("double"))
        probability = vector_to_array(col("probability"))[1]
    else:
        scored = dataset.rows
        probability = lit(0.5 if base_rate is None else base_rate)
    return scored.select(
        "job_id", "label", "is_holdout", probability.alias("probability")
    )
