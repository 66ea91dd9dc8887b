"""Detect recurring themes in the duties and requirements of data-role postings.

A theme is a cluster of phrases that co-occur more often than expected by chance. Clusters are seeded with frequent
phrases that rarely co-occur. Each iteration then reassigns all other phrases to their most strongly associated theme,
until modularity stops improving. The algorithm uses no randomness and only integer aggregates, so the result does not
depend on the machine or on the partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_min,
    asc,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    when,
)

from boardtrail.functions.instants import week_start
from boardtrail.learning.sentences import Sentences
from boardtrail.operators.relational import first_per_key, salted_join, top_per_key
from boardtrail.session import materialize, create_small_df

_THEMES_SCHEMA = (
    "week_start date, theme_id int, top_terms string, postings bigint, weight double"
)
_FIXED_POINT_SCALE = 1_000_000
_MIN_GAIN = 1e-3
_MAX_DOCUMENT_FREQUENCY = 0.9


def compute_theme_weights(
    texts: DataFrame, themes: int = 6, terms_shown: int = 8
) -> DataFrame:
    """Return, per week and theme, its ``top_terms``, mean ``weight`` and the number of listed data roles it dominates.

    Each row of ``texts`` has a ``title`` and ``content_text``, and counts towards every week from ``first_seen`` to
    ``last_seen``. Each week's weights sum to 1. Fewer than ``themes`` themes are returned if no remaining phrase
    co-occurs less often than expected with every existing seed.
    """
    spark = texts.sparkSession
    sentences = Sentences.of(texts)
    by_text = sentences.mentions(sentences.role_phrases()).groupBy(
        "text_id", "first_seen", "last_seen"
    )
    term_sets = _drop_boilerplate_terms(
        materialize(by_text.agg(collect_set("term").alias("terms")))
    )
    mentions = term_sets.select(
        "text_id", "first_seen", "last_seen", explode("terms").alias("term")
    )
    seeds = _select_seed_terms(term_sets, themes)
    if not seeds:
        return create_small_df(spark, [], _THEMES_SCHEMA)
    labelled = materialize(
        _with_themes(mentions, _cluster_terms(mentions, seeds), len(seeds)).filter(
            "theme_id IS NOT NULL"
        )
    )

    term_counts = labelled.groupBy("theme_id", "term").count()
    top_terms = top_per_key(
        term_counts, ["theme_id"], [desc("count"), asc("term")], terms_shown, "place"
    )
    rows = sorted(top_terms.select("place", "theme_id", "term").collect())
    labels = lit(
        [
            ", ".join(row.term for row in rows if row.theme_id == theme)
            for theme in range(len(seeds))
        ]
    )

    weeks = sequence(
        week_start("first_seen"), week_start("last_seen"), expr("INTERVAL 7 DAYS")
    )
    share = expr(
        f"terms * {_FIXED_POINT_SCALE} DIV aggregate(mix, 0L, (total, part) -> total + part)"
    )
    return (
        labelled.drop("term", "theme_id")
        .distinct()
        .select("mix", explode(weeks).alias("week_start"))
        .select("*", posexplode("mix").alias("theme_id", "terms"))
        .groupBy(
            "week_start", "theme_id", get(labels, col("theme_id")).alias("top_terms")
        )
        .agg(
            count_if(col("terms") == array_max("mix")).alias("postings"),
            (F.sum(share) / count("*") / _FIXED_POINT_SCALE).alias("weight"),
        )
    )


def _drop_boilerplate_terms(term_sets: DataFrame) -> DataFrame:
    """Drop terms that appear in nearly every text, such as headings, because they do not distinguish themes.

    Their number is bounded by the length of a single text, so they are safe to collect to the driver.
    """
    counts = term_sets.select(explode("terms").alias("term")).groupBy("term").count()
    boilerplate = (
        counts.filter(col("count") > _MAX_DOCUMENT_FREQUENCY * term_sets.count())
        .agg(collect_list("term"))
        .first()[0]
    )
    return term_sets.withColumn(
        "terms", array_except("terms", lit(boilerplate).cast("array<string>"))
    )


def _select_seed_terms(term_sets: DataFrame, themes: int) -> list[str]:
    """Select the most frequent term, then repeatedly add the term that is farthest from its nearest seed.

    Distance is the expected minus the observed co-occurrence count.
    """
    total, seeds = term_sets.count(), {}
    by_term = term_sets.select("terms", explode("terms").alias("term")).groupBy("term")
    while len(seeds) < themes:
        doc_freq = count("*")
        gaps = [
            doc_freq * (freq / total) - count_if(array_contains("terms", seed))
            for seed, freq in seeds.items()
        ]
        scored = by_term.agg(
            doc_freq.alias("texts"), array_min(array(doc_freq, *gaps)).alias("gap")
        )
        best = scored.filter("gap > 0").orderBy(desc("gap"), "term").first()
        if best is None:
            break
        seeds[best.term] = best.texts
    return list(seeds)


def _cluster_terms(mentions: DataFrame, seeds: list[str]) -> DataFrame:
    """Assign a ``theme_id`` to each term that is connected to a seed in the co-occurrence graph.

    ``links`` counts a term's co-occurrences with the other terms of a theme. ``gain`` is that count minus the count
    expected if terms co-occurred at random.
    """
    assignments = create_small_df(
        mentions.sparkSession, enumerate(seeds), "theme_id int, term string"
    )
    best_assignments = assignments
    prev_n_assigned = 0
    prev_modularity = 0
    while True:
        exploded = _with_themes(mentions, assignments, len(seeds)).select(
            "*", posexplode("mix").alias("to", "terms")
        )
        is_member = col("to").eqNullSafe(col("theme_id"))
        cooccurrences = F.sum(col("terms") - is_member.cast("int")).alias("links")
        links = exploded.groupBy("term", "theme_id", "to").agg(cooccurrences)
        links = materialize(
            links.withColumn("degree", F.sum("links").over(Window.partitionBy("term")))
        )
        member_aggs = [
            F.sum(when(is_member, col(name)).otherwise(0)).alias(name)
            for name in ("links", "degree")
        ]
        size_aggs = F.sum("links").alias("volume"), count_if(is_member).alias("members")
        themes = sorted(links.groupBy("to").agg(*size_aggs, *member_aggs).collect())
        total, n_assigned = sum(theme.volume for theme in themes) or 1, sum(
            theme.members for theme in themes
        )
        modularity = (
            sum(theme.links - theme.degree * theme.volume / total for theme in themes)
            / total
        )
        if n_assigned <= prev_n_assigned and modularity < prev_modularity + _MIN_GAIN:
            return best_assignments
        best_assignments = assignments
        prev_n_assigned = n_assigned
        prev_modularity = modularity

        gain = col("links") - col("degree") * get(
            lit([theme.volume / total for theme in themes]), col("to")
        )
        eligible = links.filter(
            when(col("term").isin(seeds), is_member).otherwise(
                is_member | (col("links") > 0)
            )
        )
        assignments = first_per_key(
            eligible, ["term"], [gain.desc(), asc("to")]
        ).selectExpr("`to` AS theme_id", "term")


def _with_themes(mentions: DataFrame, assignments: DataFrame, themes: int) -> DataFrame:
    """Add each term's ``theme_id`` and a ``mix`` array holding its text's term count per theme."""
    labelled = salted_join(mentions, assignments, ["term"], spread_by="text_id")
    counts = [
        count_if(col("theme_id") == theme).over(Window.partitionBy("text_id"))
        for theme in range(themes)
    ]
    return labelled.withColumn("mix", array(*counts))
