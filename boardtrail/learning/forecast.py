"""Forecast each skill's share of a role's postings one week ahead."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from boardtrail.operators.relational import first_per_key, scalar_aggregate
from boardtrail.session import checkpoint

# Candidate smoothing weights for level and trend. Weights of 1 and 0 give a naive forecast (the previous week's value).
LEVEL_WEIGHTS = (1.0, 0.8, 0.6)
TREND_WEIGHTS = (0.0, 0.2, 0.5)
TREND_DAMPING = 0.8


def forecast_last_week(demand: DataFrame) -> DataFrame:
    """Hold out the last week of the ``compute_weekly_demand`` output and forecast it from the preceding weeks.

    The model is exponential smoothing with a damped trend. A single series is too short to tune the weights,
    so each role uses those with the lowest one-week-ahead absolute error across all its skills.
    """
    demand = checkpoint(demand.select("job_role", "skill_id", "week_start", "share"))
    with_age = demand.withColumn(
        "age", datediff(scalar_aggregate(demand, F.max("week_start")), "week_start")
    )
    training_ages = collect_set(when(col("age") > 0, col("age"))).over(
        Window.partitionBy("job_role")
    )
    series = (
        with_age.withColumn("ages", sort_array(training_ages, asc=False))
        .groupBy("job_role", "skill_id", "ages")
        .agg(
            map_from_entries(collect_list(struct("age", "share"))).alias("shares"),
            F.max("age").alias("oldest"),
        )
        .filter("oldest > 0")
    )

    param_grid = [list(pair) for pair in product(LEVEL_WEIGHTS, TREND_WEIGHTS)]
    candidates = series.withColumn("weights", explode(lit(param_grid)))
    fitted = candidates.withColumn(
        "fit",
        _apply_exponential_smoothing(transform("ages", _lagged_share), col("weights")),
    )
    role_error = F.sum("fit.error").over(Window.partitionBy("job_role", "weights"))
    scored = fitted.withColumn("role_error", F.round(role_error, 9))
    simplest_first = [col("weights")[1].asc(), col("weights")[0].desc()]
    best_fits = first_per_key(
        scored, ["job_role", "skill_id"], [asc("role_error"), *simplest_first]
    )
    return best_fits.select(
        "job_role",
        "skill_id",
        _lagged_share(lit(7)).alias("previous_share"),
        _lagged_share(lit(0)).alias("actual_share"),
        greatest(lit(0.0), least(lit(1.0), _forecast_next_value(col("fit")))).alias(
            "forecast_share"
        ),
    )


def _lagged_share(age: Column) -> Column:
    return coalesce(try_element_at("shares", age), lit(0.0))


def _forecast_next_value(state: Column) -> Column:
    return state["level"] + TREND_DAMPING * state["trend"]


def _apply_exponential_smoothing(values: Column, weights: Column) -> Column:
    """Smooth a series and return its final level, final trend and total absolute forecast error."""

    def build_state(level: Column, trend: Column, error: Column) -> Column:
        return struct(level.alias("level"), trend.alias("trend"), error.alias("error"))

    def update_state(state: Column, value: Column) -> Column:
        residual = value - _forecast_next_value(state)
        return build_state(
            _forecast_next_value(state) + weights[0] * residual,
            TREND_DAMPING * state["trend"] + weights[1] * residual,
            state["error"] + F.abs(residual),
        )

    return aggregate(
        values, build_state(get(values, 0), lit(0.0), lit(0.0)), update_state
    )
