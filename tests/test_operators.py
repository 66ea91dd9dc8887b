"""Tests for generic operators against brute-force results on small random inputs."""

from collections import Counter
from itertools import combinations_with_replacement, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from boardtrail.operators.graphs import find_ancestors, connected_components, find_roots
from boardtrail.operators.relational import (
    asof_join,
    salted_join,
    union_with_schema_drift,
)
from boardtrail.operators.sets import SETS_PER_BLOCK, count_co_occurrences
from boardtrail.operators.skills import tag_skills
from boardtrail.plans.dataset import Dataset
from tests.support import configured, day, collect_sorted_tuples


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    expected = (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([*range(301, 400), 999], 300)
        | {501: 500}
    )
    components = collect_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "node int, neighbour int"))
    )
    assert sorted(components) == sorted(expected.items())


def test_find_roots_handles_deep_trees(spark):
    edges = [(node, node - 1) for node in range(1, 70)] + [
        (100, 5),
        (101, 5),
        (201, 200),
    ]
    expected = [(node, 0, node) for node in range(1, 70)] + [
        (100, 0, 6),
        (101, 0, 6),
        (201, 200, 1),
    ]
    assert (
        sorted(
            collect_sorted_tuples(
                find_roots(spark.createDataFrame(edges, "node int, parent int"))
            )
        )
        == expected
    )


def test_find_ancestors_handles_chain_ending_in_cycle(spark):
    edges = [(node, node + 1) for node in range(11)] + [(11, 10), (50, None)]
    expected = {
        (node, ancestor)
        for node, ancestor in combinations_with_replacement(range(12), 2)
    } | {(11, 10), (50, 50)}
    assert sorted(
        collect_sorted_tuples(
            find_ancestors(spark.createDataFrame(edges, "node int, parent int"))
        )
    ) == sorted(expected)


@pytest.mark.parametrize("after", [True, False])
def test_asof_join_finds_nearest_date_per_key_excluding_exact_matches(spark, after):
    rng = Random(1)
    facts = [
        (row_id, rng.choice("aab") if row_id else None, day(rng.randrange(12)))
        for row_id in range(40)
    ]
    calendar = [("a", day(day_number)) for day_number in (2, 3, 9)]

    def find_nearest_date(key, fact_date):
        candidates = [
            dt
            for calendar_key, dt in calendar
            if calendar_key == key and (dt > fact_date if after else dt < fact_date)
        ]
        return (min if after else max)(candidates, default=None)

    facts_df = spark.createDataFrame(facts, "row int, key string, asked date")
    calendar_df = spark.createDataFrame(calendar, ["key", "known"])
    joined_df = asof_join(facts_df, calendar_df, ["key"], "asked", "known", after)
    assert sorted(collect_sorted_tuples(joined_df, "row", "known")) == [
        (row_id, find_nearest_date(key, fact_date)) for row_id, key, fact_date in facts
    ]


def test_salted_join_matches_plain_join_and_reduces_skew(spark):
    facts_df = spark.range(300_000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 0 WHEN id > 0 THEN id % 7 END AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS value").hint("merge")
    salted_df = salted_join(facts_df, lookup_df, ["key"], spread_by="id")
    assert (
        salted_df.count() == 300_000
        and salted_df.exceptAll(facts_df.join(lookup_df, "key", "left")).isEmpty()
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            salted_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 150_000
        )


def test_union_with_schema_drift_aligns_columns_by_name(spark):
    old_df = spark.sql("SELECT 1 AS id, struct('a' AS x) AS job")
    new_df = spark.sql("SELECT struct(2 AS y) AS job, 2 AS id")
    assert collect_sorted_tuples(union_with_schema_drift(old_df, new_df)) == [
        (1, {"x": "a", "y": None}),
        (2, {"x": None, "y": 2}),
    ]


def test_co_occurrences_are_counted_across_blocks(spark):
    rng = Random(2)
    itemsets = [
        sorted(rng.sample(range(-3, 9), rng.randrange(5)))
        for _ in range(2 * SETS_PER_BLOCK + 7)
    ]
    expected = Counter(
        pair for items in itemsets for pair in combinations_with_replacement(items, 2)
    )
    itemsets_df = spark.createDataFrame(
        [(items,) for items in itemsets], "items array<bigint>"
    ).coalesce(1)
    assert {
        (a, b): count
        for a, b, count in collect_sorted_tuples(
            count_co_occurrences(itemsets_df, "items")
        )
    } == expected


@pytest.mark.parametrize("broadcast_terms", [1_000, 0])
def test_tag_skills_matches_whole_terms_with_or_without_broadcast(
    spark, awkward_dir, broadcast_terms
):
    cases = {
        "SQL, NoSQL": [3],
        "NoSQL sql2 \U00010428sql": [],
        "Q++!": [4],
        "a ++ b": [5],
        "x.vex": [],
        "(.Vex)": [5],
        "STAR SCHEMA": [6, 8],
        "star  schema": [8],
        "y": [6, 7],
        "prospera": [],
        "a \\e b": [11],
        "": [],
        None: [],
    }
    texts_df = spark.createDataFrame(
        [(text, text) for text in cases], "name string, content_text string"
    )
    assert (
        dict(
            collect_sorted_tuples(
                tag_skills(
                    texts_df,
                    Dataset(spark, awkward_dir).catalog,
                    ["name"],
                    broadcast_terms,
                )
            )
        )
        == cases
    )
