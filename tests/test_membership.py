"""Tests for semi and anti joins that use a Bloom filter to prefilter rows."""

import pytest

from boardtrail.operators import membership
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("words", [1, membership.FILTER_WORDS])
def test_bloom_joins_are_exact_even_when_filter_is_saturated(spark, monkeypatch, words):
    monkeypatch.setattr(membership, "FILTER_WORDS", words)
    df = spark.range(3000).selectExpr("nullif(id % 1500, 7) AS key", "id")
    keys_df = df.filter("id % 3 = 1").select("key")
    assert collect_sorted_tuples(
        membership.bloom_semi_join(df, keys_df, ["key"])
    ) == collect_sorted_tuples(df.join(keys_df, "key", "left_semi"))
    assert collect_sorted_tuples(
        membership.bloom_anti_join(df, keys_df, ["key"])
    ) == collect_sorted_tuples(df.join(keys_df, "key", "left_anti"))
    assert membership.apply_bloom_filter(df, keys_df, ["key"]).count() == (
        3000 if words == 1 else 1000
    )
