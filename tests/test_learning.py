"""Tests that models are accurate on holdout postings and that holdout data never leaks into training."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split

from boardtrail.learning.closure import predict_early_closure
from boardtrail.learning.descent import OptimizerState, minimize
from boardtrail.learning.features import ModelDataset
from boardtrail.learning.forecast import forecast_last_week
from boardtrail.learning.new_terms import propose_terms
from boardtrail.learning.roles import classify_roles
from boardtrail.learning.salaries import estimate_salaries
from boardtrail.learning.themes import compute_theme_weights
from boardtrail.operators.history import get_version_date_ranges
from boardtrail.operators.lifecycle import build_lifecycle
from boardtrail.operators.staging import explode_jobs, stage_log
from boardtrail.plans.dataset import Dataset
from boardtrail.queries import predictions
from tests.support import (
    day,
    make_raw_df,
    job,
    make_log_record,
    collect_records,
    make_snapshot,
    sql,
    run_sql_statement,
    collect_sorted_tuples,
    write_tables,
)

POSTING_SCHEMA = "job_id bigint, title string, content_text string"


def postings(spark, rows):
    return spark.createDataFrame(rows, POSTING_SCHEMA).selectExpr(
        "*",
        "string(job_id) AS absolute_url",
        "string(job_id % 7) AS company_slug",
        "CAST(NULL AS array<string>) AS departments",
        "CAST(array() AS array<string>) AS location",
        "string(NULL) AS employment",
    )


def held_out(rows, label_col):
    return [row for row in rows if row["is_holdout"] and row[label_col] is not None]


@pytest.fixture
def fitted(monkeypatch):
    """Record the models fitted by ``Predictor.fit`` during a test."""
    models, original_fit = [], Predictor.fit

    def fit_and_record(estimator, rows):
        models.append(original_fit(estimator, rows))
        return models[-1]

    monkeypatch.setattr(Predictor, "fit", fit_and_record)
    return models


def test_pruning_unused_features_preserves_predictions(spark, fitted):
    rows = [
        (1, 3.0, "a a b"),
        (2, 1.0, "b c"),
        (3, 2.0, "c"),
        (4, 5.0, "a"),
        (5, 9.0, "a unseen"),
        (6, None, "new"),
    ]
    dataset = ModelDataset.of(
        spark.createDataFrame(rows, ["job_id", "pay", "text"]),
        "pay",
        split("text", " "),
    )
    ridge = LinearRegression(
        regParam=0.1, standardization=False, solver="l-bfgs", labelCol="pay"
    )
    hashing_tf = HashingTF(numFeatures=4096, inputCol="tokens", outputCol="features")
    expected_df = ridge.fit(hashing_tf.transform(dataset.training)).transform(
        hashing_tf.transform(dataset.rows)
    )
    actual = dict(
        collect_sorted_tuples(
            dataset.predict(ridge, col("pay")), "job_id", "prediction"
        )
    )
    assert actual == pytest.approx(
        dict(collect_sorted_tuples(expected_df, "job_id", "prediction")), rel=1e-9
    )
    assert [model.numFeatures for model in fitted] == [4096, 3]


@pytest.mark.parametrize(
    ("kind", "options", "targets", "classes"),
    [
        (LogisticRegression, {"family": "multinomial"}, 3, 3),
        (LogisticRegression, {}, 2, 1),
        (LinearRegression, {"solver": "l-bfgs"}, 9, 1),
    ],
)
def test_model_sharding_preserves_scores(
    spark, fitted, monkeypatch, kind, options, targets, classes
):
    rng = Random(3)
    texts = [
        ["always", *(f"w{rng.randrange(60)}" for _ in range(i % 9))] for i in range(120)
    ]
    rows = [
        (job_id, float(rng.randrange(targets)), text)
        for job_id, text in enumerate(texts)
    ]
    input_df = spark.createDataFrame(
        [*rows, (121, None, []), (122, None, ["unseen"])], ["job_id", "goal", "text"]
    )
    dataset = ModelDataset.of(input_df, "goal", col("text"))

    def compute_scores():
        estimator = kind(regParam=0.01, maxIter=15, standardization=False, **options)
        scored_rows = (
            dataset.predict(estimator, col("goal"), classes).orderBy("job_id").collect()
        )
        return np.array(
            [
                [row.prediction, *row.asDict().get("probability", [])]
                for row in scored_rows
            ]
        )

    expected = compute_scores()
    monkeypatch.setattr("boardtrail.learning.features.SHARD_WEIGHTS", 25)
    assert compute_scores() == pytest.approx(expected, rel=1e-9)
    assert len(fitted) == 1


@pytest.mark.parametrize("start", [(-1.2, 1.0), (40.0, -30.0)])
def test_minimize_converges_on_rosenbrock_function(start):
    def make_state(position, step=None, basis=None):
        x, y = position
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)])
        vectors = np.array(
            [gradient]
            if step is None
            else [gradient, step, gradient - basis[0], *basis[1:19]]
        )
        return OptimizerState(
            (position, vectors),
            (x - 1) ** 2 + 100 * (y - x**2) ** 2,
            vectors @ vectors.T,
        )

    def apply_step(state, coefficients):
        position = state.shards[0]
        basis = state.shards[1][: len(coefficients)]
        return make_state(position + coefficients @ basis, coefficients @ basis, basis)

    assert minimize(
        make_state(np.array(start)), apply_step, steps=500, tolerance=0
    ).shards[0] == pytest.approx([1, 1])


def test_role_accuracy(spark, sample_dir):
    rows = collect_records(predictions.role_classifier(spark, sample_dir))
    families_by_url = defaultdict(set)
    for label in sql(
        sample_dir, "FROM role_labels WHERE role_family IS NOT NULL"
    ).to_pylist():
        families_by_url[label["absolute_url"]].add(label["role_family"])
    families_by_job = {
        row["job_id"]: families_by_url[row["absolute_url"]]
        for row in run_sql_statement(sample_dir, "postings")
    }
    expected_labels = {
        job_id: min(families) if len(families) == 1 else None
        for job_id, families in families_by_job.items()
    }
    assert {row["job_id"]: row["label"] for row in rows} == expected_labels
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    assert (
        np.mean(
            [row["predicted_family"] == row["label"] for row in held_out(rows, "label")]
        )
        >= 0.75
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ({5: "secret"}, [None] * 6),
        ({1: "data", 2: "data", 5: "secret"}, ["data"] * 6),
        (
            {1: "data", 2: "data", 3: "sales", 4: "sales", 5: "secret", 6: "data"},
            ["data", "data", "sales", "sales", "sales", "data"],
        ),
    ],
)
def test_role_classifier_uses_only_training_labels(spark, labels, expected):
    rows = [
        (1, "SQL", "a"),
        (2, "SQL", "a"),
        (3, "Deals", "b"),
        (4, "Deals", "b"),
        (5, "Deals", "b"),
        (6, None, None),
    ]
    labels_df = make_raw_df(
        spark,
        "role_labels",
        [
            {"absolute_url": str(job_id), "role_family": labels[job_id]}
            for job_id in labels
        ],
    )
    result_df = classify_roles(postings(spark, rows), labels_df)
    assert [
        family
        for _, family in collect_sorted_tuples(result_df, "job_id", "predicted_family")
    ] == expected


@pytest.mark.parametrize(
    ("titles", "features"),
    [(["SQL", "Big deals", "Unseen"], 3), ([None, None, "Unseen"], 1)],
)
def test_role_features_include_only_training_tokens(spark, fitted, titles, features):
    rows = [
        (job_id, title, None) for job_id, title in zip((1, 2, 5), titles, strict=True)
    ]
    labels = [
        {"absolute_url": "1", "role_family": "data"},
        {"absolute_url": "2", "role_family": "sales"},
    ]
    result = collect_records(
        classify_roles(postings(spark, rows), make_raw_df(spark, "role_labels", labels))
    )
    assert [row["predicted_family"] in ("data", "sales") for row in result] == [
        True
    ] * 3
    assert [model.numFeatures for model in fitted] == [features]


def test_rare_token_affects_prediction_with_large_vocabulary(spark):
    filler = " ".join(f"w{i}" for i in range(41_000))
    rows = [
        (1, None, filler),
        (2, None, filler),
        (3, None, "aardvark"),
        (4, None, "zyzzyva"),
        (5, None, "zyzzyva"),
    ]
    labels = [
        {"absolute_url": str(job_id), "role_family": "rare" if job_id == 4 else "usual"}
        for job_id in range(1, 5)
    ]
    result_df = classify_roles(
        postings(spark, [*rows, (10, None, "aardvark")]),
        make_raw_df(spark, "role_labels", labels),
    )
    assert collect_sorted_tuples(
        result_df.filter("is_holdout"), "job_id", "predicted_family"
    ) == [(10, "usual"), (5, "rare")]


def test_large_vocabulary_uses_sharded_training(spark, fitted):
    filler = " ".join(f"w{i}" for i in range(70_000))
    rows = [
        (1, None, filler),
        (2, None, "aardvark"),
        (3, None, "zyzzyva"),
        (4, None, None),
        (5, None, "zyzzyva"),
    ]
    labels = [
        {"absolute_url": str(job_id), "role_family": "rare" if job_id == 3 else "usual"}
        for job_id in range(1, 5)
    ]
    result_df = classify_roles(
        postings(spark, [*rows, (10, None, "aardvark")]),
        make_raw_df(spark, "role_labels", labels),
    )
    assert collect_sorted_tuples(
        result_df.filter("is_holdout"), "job_id", "predicted_family"
    ) == [(10, "usual"), (5, "rare")]
    assert not fitted


def test_early_closure_labels(spark, awkward_dir):
    date_range_query = "SELECT company, min(dt) AS first, max(dt) AS last FROM board_snapshots GROUP BY company"
    date_ranges = sql(awkward_dir, date_range_query).to_pylist()
    first_snapshot_dates = {row["company"]: row["first"] for row in date_ranges}
    latest_date = max(row["last"] for row in date_ranges)

    def get_expected_label(row):
        if (latest_date - row["first_seen"]).days < 14:
            return None
        return False if row["days_observed"] > 14 else row["is_closed"] or None

    all_postings = run_sql_statement(awkward_dir, "postings")
    eligible_postings = [
        row
        for row in all_postings
        if row["first_seen"] > first_snapshot_dates[row["company_slug"]]
    ]
    rows = collect_records(predictions.early_closure_model(spark, awkward_dir))
    assert {row["job_id"]: row["label"] for row in rows} == {
        row["job_id"]: get_expected_label(row) for row in eligible_postings
    }
    assert all(
        0 <= row["probability"] <= 1 and row["is_holdout"] == (row["job_id"] % 5 == 0)
        for row in rows
    )


def test_early_closure_holdout_auc(spark, large_dir):
    rows = held_out(
        collect_records(predictions.early_closure_model(spark, large_dir)), "label"
    )
    positive_scores = np.array([row["probability"] for row in rows if row["label"]])
    negative_scores = np.array([row["probability"] for row in rows if not row["label"]])
    assert (
        np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5 >= 0.65
    )


def test_closure_features_include_only_training_tokens(spark, fitted):
    jobs = [job(1, title="Lasting"), job(2, title="Fleeting"), job(5, title="Unseen")]
    snapshots = [
        make_snapshot(1, "acme", []),
        make_snapshot(2, "acme", jobs),
        make_snapshot(30, "acme", jobs[:1]),
    ]
    snapshots_df = make_raw_df(spark, "board_snapshots", snapshots)
    lifecycle_df = build_lifecycle(
        explode_jobs(snapshots_df),
        stage_log(make_raw_df(spark, "run_log", [make_log_record(30, "acme")])),
    )
    probabilities = dict(
        collect_sorted_tuples(
            predict_early_closure(lifecycle_df, snapshots_df), "job_id", "probability"
        )
    )
    assert probabilities[1] < probabilities[5] < probabilities[2]
    title_token_count, shared_token_count = 2, 7
    assert [model.numFeatures for model in fitted] == [
        title_token_count + shared_token_count
    ]


def test_later_sightings_do_not_leak_into_closure_features(spark):
    initial_jobs = [job(job_id, title="Same") for job_id in range(20)]
    remaining_jobs = [job(job_id, title="Survivor") for job_id in range(10)]
    snapshots = [
        make_snapshot(1, "acme", []),
        make_snapshot(2, "acme", initial_jobs),
        make_snapshot(30, "acme", remaining_jobs),
    ]
    snapshots_df = make_raw_df(spark, "board_snapshots", snapshots)
    lifecycle_df = build_lifecycle(
        explode_jobs(snapshots_df),
        stage_log(make_raw_df(spark, "run_log", [make_log_record(30, "acme")])),
    )
    rows = collect_records(predict_early_closure(lifecycle_df, snapshots_df))
    assert {row["label"] for row in rows} == {True, False} and len(
        {row["probability"] for row in rows}
    ) == 1


def test_salary_mae_beats_mean_baseline(spark, large_dir):
    rows = collect_records(predictions.salary_estimate(spark, large_dir))
    training_mean = np.mean(
        [
            row["stated_eur"]
            for row in rows
            if row["stated_eur"] and not row["is_holdout"]
        ]
    )
    holdout_rows = held_out(rows, "stated_eur")
    stated_salaries, estimates = np.array(
        [(row["stated_eur"], row["estimated_eur"]) for row in holdout_rows]
    ).T
    assert all(0 < row["estimated_eur"] < np.inf for row in rows)
    assert (
        np.abs(stated_salaries - estimates).mean()
        <= 0.7 * np.abs(stated_salaries - training_mean).mean()
    )


@pytest.mark.parametrize(
    ("text", "estimate"), [("$40k-$60k", None), ("€40k to €60k", pytest.approx(50_000))]
)
def test_holdout_salaries_do_not_leak_into_estimates(spark, text, estimate):
    result_df = estimate_salaries(
        postings(spark, [(1, "a", text), (2, None, None), (5, "a", "€900k-€901k")])
    )
    assert [row["estimated_eur"] for row in collect_records(result_df)] == [
        estimate
    ] * 3
    assert collect_sorted_tuples(result_df.filter("is_holdout"), "stated_eur") == [
        (900_500,)
    ]


def test_salary_estimate_uses_all_locations_regardless_of_order(spark):
    locations_by_job = {
        1: ["Oslo"],
        2: ["Graz"],
        5: ["Oslo", "Graz"],
        10: ["Graz", "Oslo"],
    }
    salary_texts = {1: "€90k-€90k", 2: "€40k-€40k"}
    locations_df = spark.createDataFrame(
        list(locations_by_job.items()), "job_id bigint, location array<string>"
    )
    rows = (
        postings(
            spark,
            [(job_id, "a", salary_texts.get(job_id)) for job_id in locations_by_job],
        )
        .drop("location")
        .join(locations_df, "job_id")
    )
    estimates = dict(
        collect_sorted_tuples(
            estimate_salaries(rows.withColumn("company_slug", lit("a"))),
            "job_id",
            "estimated_eur",
        )
    )
    assert estimates[2] < estimates[5] == estimates[10] < estimates[1]


def test_forecast_rows_match_weekly_demand(spark, awkward_dir):
    demand = run_sql_statement(awkward_dir, "skill_demand_weekly")
    shares = {
        (row["job_role"], row["skill_id"], row["week_start"]): row["share"]
        for row in demand
    }
    last_week = max(week for *_, week in shares)
    expected = {
        (
            role,
            skill,
            shares.get((role, skill, last_week - timedelta(7)), 0),
            shares.get((role, skill, last_week), 0),
        )
        for role, skill, week in shares
        if week < last_week
    }
    forecast_df = predictions.skill_demand_forecast(spark, awkward_dir)
    assert sorted(collect_sorted_tuples(forecast_df.drop("forecast_share"))) == sorted(
        expected
    )


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, large_dir):
    rows = collect_records(predictions.skill_demand_forecast(spark, large_dir))
    forecast_error = sum(
        abs(row["forecast_share"] - row["actual_share"]) for row in rows
    )
    naive_error = sum(abs(row["previous_share"] - row["actual_share"]) for row in rows)
    assert all(0 <= row["forecast_share"] <= 1 for row in rows)
    assert forecast_error <= 1.25 * naive_error


def test_forecast_follows_trend_and_ignores_holdout_week(spark):
    def get_forecast_share(holdout_share):
        rows = [
            ("role", 1, day(1 + 7 * week), share)
            for week, share in enumerate([0.1, 0.2, 0.3, 0.4, holdout_share])
        ]
        demand_df = spark.createDataFrame(
            rows, "job_role string, skill_id bigint, week_start date, share double"
        )
        return forecast_last_week(demand_df).first().forecast_share

    assert 0.4 < get_forecast_share(0.01) == get_forecast_share(0.99) <= 0.5


@pytest.mark.parametrize("partitions", [1, 4, 8])
def test_synthetic_themes_are_recovered_and_tracked_by_week(spark, partitions):
    topics = [
        {"kafka", "flink", "event streams", "brokers"},
        {"charts", "metrics", "slides", "reports"},
        {"ledgers", "invoices", "audits", "taxes"},
    ]
    rng, rows = Random(4), []
    for i in range(180):
        topic, week = i % 3, day(8 if i % 3 == 0 else 1)
        requirement = " and ".join(rng.sample(sorted(topics[topic]), 3))
        rows.append(
            (
                "Data Engineer",
                week,
                week,
                f"Tasks\n\n- Work with {requirement}\n\nWe offer\n\n- snacks{topic}",
            )
        )
        rows.append(("Gardener", week, week, "- Work with roses and hedges"))
    rows += [
        ("Data Engineer", day(1), day(9), None),
        (None, day(1), day(9), "No bullets"),
    ]
    schema = "title string, first_seen date, last_seen date, content_text string"
    texts_df = spark.createDataFrame(rows, schema).repartition(partitions)
    weights = collect_records(compute_theme_weights(texts_df, themes=3, terms_shown=4))
    assert {frozenset(row["top_terms"].split(", ")) for row in weights} == set(
        map(frozenset, topics)
    )
    streaming_weights = {
        row["week_start"]: row["weight"]
        for row in weights
        if "kafka" in row["top_terms"]
    }
    assert streaming_weights[day(1)] < 0.2 < 0.7 < streaming_weights[day(8)]


def test_edit_changes_theme_weights_only_from_edit_week_onward(spark, tmp_path):
    def make_board_snapshot(day_number, edited_count):
        descriptions = [
            "We use charts with slides.",
            "You will • tune kafka • tune flink",
        ]
        data_jobs = [
            job(job_id, content=descriptions[job_id >= 20 - edited_count])
            for job_id in range(40)
        ]
        clerk_jobs = [
            job(job_id, "Clerk", content="We will use, tune with you.")
            for job_id in range(40, 80)
        ]
        return make_snapshot(day_number, "acme", data_jobs + clerk_jobs)

    input_dir = write_tables(
        tmp_path,
        board_snapshots=[
            make_board_snapshot(1, 0),
            make_board_snapshot(8, 0),
            make_board_snapshot(10, 10),
            make_board_snapshot(15, 10),
        ],
    )
    weights_df = predictions.requirement_themes(spark, input_dir).filter(
        "top_terms = 'flink, kafka'"
    )
    assert sorted(collect_sorted_tuples(weights_df, "week_start", "weight")) == [
        (day(1), 0.5),
        (day(8), 0.75),
        (day(15), 0.75),
    ]


def test_theme_weights_sum_to_one_per_week(spark, sample_dir):
    weekly_totals_df = (
        predictions.requirement_themes(spark, sample_dir)
        .groupBy("week_start")
        .agg(F.sum("weight"))
    )
    assert [
        total for _, total in collect_sorted_tuples(weekly_totals_df)
    ] == pytest.approx([1] * 6)


def test_skills_held_out_of_catalog_are_proposed(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    mentions = [
        row["skill_id"] for row in run_sql_statement(sample_dir, "posting_skills")
    ]
    common_skills = [
        row
        for row in collect_records(dataset.catalog)
        if mentions.count(row["skill_id"]) >= 20
    ]
    holdout_skills = [row for row in common_skills if " " not in row["skill_name"]][::5]
    catalog_df = dataset.catalog.filter(
        ~col("skill_id").isin([row["skill_id"] for row in holdout_skills])
    )
    proposals = collect_records(
        propose_terms(get_version_date_ranges(dataset.version_texts), catalog_df)
    )

    proposed_terms = {
        row["term"] for row in proposals if row["evidence"] == "used like a skill"
    }
    holdout_term_sets = [
        {term.lower() for term in row["terms"]} for row in holdout_skills
    ]
    assert len(holdout_skills) >= 5 and all(
        terms & proposed_terms for terms in holdout_term_sets
    )
    assert len(proposed_terms & set().union(*holdout_term_sets)) >= 0.8 * len(
        proposed_terms
    )


def test_only_terms_with_growing_share_are_emerging(spark):
    earlier_mentions = [
        (day(1), tool) for tool in ("Alpha", "Beta", "Gamma", "Steady") * 10
    ]
    recent_mentions = [
        (day(30), tool) for tool in ("Alpha", "Fresh Tool", "Fresh Tool", "Steady") * 10
    ]
    template = "- Experience with {}\n\nBenefits\n\n- GymPass"
    rows = [
        (job_id, str(job_id), first_seen, template.format(tool))
        for job_id, (first_seen, tool) in enumerate(earlier_mentions + recent_mentions)
    ]
    texts_df = spark.createDataFrame(
        rows, "job_id bigint, company_slug string, first_seen date, content_text string"
    )
    catalog_df = make_raw_df(
        spark, "skill_catalog", [{"skill_id": 1, "terms": ["alpha", "beta", "gamma"]}]
    )
    proposals_df = propose_terms(
        texts_df.withColumns({"title": lit("Clerk"), "last_seen": col("first_seen")}),
        catalog_df,
    )
    assert collect_sorted_tuples(proposals_df, "term", "is_emerging") == [
        ("fresh tool", True),
        ("steady", False),
    ]


def test_term_specific_to_data_roles_is_proposed(spark):
    texts = {
        "Data Engineer": "- Look after event streams, Acme DB",
        "Clerk": "- Look after the post",
        None: None,
    }
    rows = [
        (job_id, str(job_id), day(1), *posting)
        for job_id, posting in enumerate([*texts.items()] * 8)
    ]
    schema = "job_id bigint, company_slug string, first_seen date, title string, content_text string"
    catalog_df = make_raw_df(
        spark, "skill_catalog", [{"skill_id": 1, "terms": ["Acme DB"]}]
    )
    texts = spark.createDataFrame(rows, schema).withColumn(
        "last_seen", col("first_seen")
    )
    proposals = collect_sorted_tuples(
        propose_terms(texts, catalog_df), "term", "evidence", "postings"
    )
    assert proposals == [("event streams", "typical of data roles", 8)]


def test_terms_are_extracted_from_prose_and_bullet_lists(spark):
    texts = [f"- Experience with {tool}" for tool in ("Alpha", "Beta", "Gamma")] + [
        "We are small. You bring experience with Quill. Apply now.",
        "Needs • Experience with Alpha Relay • Patience",
        "What you offer\n\n- Experience with Very Long Tool Name Indeed, or none",
    ]
    rows = [
        (job_id, str(job_id), "Clerk", day(1), day(1), text)
        for job_id, text in enumerate(texts * 2)
    ]
    schema = "job_id bigint, company_slug string, title string, first_seen date, last_seen date, content_text string"
    catalog_df = make_raw_df(
        spark, "skill_catalog", [{"skill_id": 1, "terms": ["alpha", "beta", "gamma"]}]
    )
    proposals = collect_sorted_tuples(
        propose_terms(spark.createDataFrame(rows, schema), catalog_df), "term"
    )
    assert proposals == [("alpha relay",), ("quill",), ("very long tool name indeed",)]


def test_term_added_to_open_postings_is_first_seen_on_edit_date(spark, tmp_path):
    def make_board_snapshot(day_number, job_id, extra_html=""):
        content = f"<li>Experience with {['Alpha', 'Beta', 'Gamma'][job_id % 3]}</li>{extra_html}"
        return make_snapshot(
            day_number, f"board-{job_id}", [job(job_id, content=content)]
        )

    snapshots = [make_board_snapshot(1, job_id) for job_id in range(30)] + [
        make_board_snapshot(30, job_id, "<li>Experience with Fresh")
        for job_id in range(60)
    ]
    catalog = [{"skill_id": 1, "terms": ["alpha", "beta", "gamma"]}]
    input_dir = write_tables(tmp_path, board_snapshots=snapshots, skill_catalog=catalog)
    terms_df = predictions.emerging_skill_terms(spark, input_dir)
    trend = collect_sorted_tuples(
        terms_df, "term", "first_seen", "earlier_share", "recent_share", "is_emerging"
    )
    assert trend == [("fresh", day(30), 0, 1, True)]
