"""General-purpose join and top-N helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    last,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)


def union_with_schema_drift(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns and nested fields with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
    copies: int = 8,
) -> DataFrame:
    """Join a large ``facts`` table to a narrow ``lookup``, splitting each join key across ``copies`` salt buckets.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Right and full joins
    would duplicate lookup rows and are not supported.
    """
    salted = facts.withColumn("_salt", pmod(F.hash(spread_by), lit(copies)))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(copies - 1))))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def adaptive_skew_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a ``lookup`` too large to replicate, letting adaptive query execution (AQE) split skewed partitions.

    AQE cannot split a join when one side comes directly from an aggregation on the join key. Adding a
    single-valued salt changes the join key, which forces a separate shuffle on each side.
    """
    return salted_join(facts, lookup, on, spread_by=on[0], how=how, copies=1)


def asof_join(
    facts: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str],
    fact_date: str,
    calendar_date: str,
    after: bool,
) -> DataFrame:
    """As-of left join each fact to its key's nearest ``calendar`` row strictly after, or before, its ``fact_date``.

    ``calendar`` must have at most one row per key and date. The search runs over each key's distinct dates
    rather than its fact rows, so a window partition holds at most two rows per calendar day.
    """
    value_columns = [name for name in calendar.columns if name not in keys]
    probe_rows = facts.select(*keys, fact_date).distinct()
    candidates = calendar.select(
        *keys,
        col(calendar_date).alias(fact_date),
        struct(*value_columns).alias("_answer")
    )
    is_candidate = col("_answer").isNotNull()
    asof_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(fact_date) if after else asc(fact_date), is_candidate)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = (
        union_with_schema_drift(probe_rows, candidates)
        .withColumn("_nearest", last("_answer", ignorenulls=True).over(asof_window))
        .filter(~is_candidate & col("_nearest").isNotNull())
        .select(*keys, fact_date, "_nearest.*")
    )
    return salted_join(
        facts, nearest, [*keys, fact_date], spread_by=struct(*facts.columns)
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, usable in any other DataFrame."""
    return df.select(aggregate).scalar()


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as parsed JSON or cleaned text, without predicate pushdown.

    Spark pushes a regular filter below the projection that computes those columns, so they are evaluated twice
    for matching rows. Filtering with an explode avoids this because Spark does not push it down.
    """
    return df.withColumn("_passed", explode(when(condition, array(lit(True))))).drop(
        "_passed"
    )
