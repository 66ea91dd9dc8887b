"""Match catalog skills against posting texts.

A text matches a skill if it contains one of the skill's terms as a case-insensitive literal, with no letter or
digit directly before or after. Every match includes the term's longest word (its anchor) as a whole token, so
texts are tokenized and joined to the terms on the anchor. Only terms that differ from their anchor then need a
regex search. The cost per text does not grow with the catalog size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from boardtrail.functions.strings import WORD, WORD_CHARACTERS, WORD_END, WORD_START

MAX_BROADCAST_TERMS = 100_000


def build_skill_terms(catalog: DataFrame) -> DataFrame:
    """Return one row per skill and non-empty lowercase ``term``. ``anchor`` is its longest word, or empty if none."""
    terms = catalog.select("skill_id", explode("terms").alias("term")).withColumn(
        "term", lower("term")
    )
    words = regexp_extract_all("term", lit(WORD), 0)
    longest_word = aggregate(
        words, lit(""), lambda acc, x: when(length(x) > length(acc), x).otherwise(acc)
    )
    return terms.filter("term != ''").withColumn("anchor", longest_word)


def tag_skills(
    texts: DataFrame,
    catalog: DataFrame,
    keys: Sequence[str],
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return the sorted, possibly empty ``skill_ids`` matched in ``content_text``, grouped by ``keys``.

    Catalogs with at most ``max_broadcast_terms`` terms are broadcast to avoid shuffling the texts.
    """
    terms = build_skill_terms(catalog)
    documents = texts.select(
        struct(*keys).alias("key"), lower("content_text").alias("text")
    )
    # The empty token is the join key for punctuation-only terms and preserves a row for texts with no words.
    tokens = explode(
        array_distinct(split(concat_ws(" ", lit(""), "text"), f"[^{WORD_CHARACTERS}]+"))
    )
    if terms.count() <= max_broadcast_terms:
        joined = documents.withColumn("anchor", tokens).join(
            broadcast(terms), "anchor", "left"
        )
        candidates = joined.filter("term IS NOT NULL OR anchor = ''")
    else:
        anchor_matches = documents.select("key", tokens.alias("anchor")).join(
            terms, "anchor"
        )
        candidates = documents.join(anchor_matches, "key", "left")
    mentions = candidates.select(
        "key", when(_text_contains_term(), col("skill_id")).alias("skill_id")
    )
    tagged = mentions.groupBy("key").agg(
        sort_array(collect_set("skill_id")).alias("skill_ids")
    )
    return tagged.select("key.*", "skill_ids")


def with_skill_names(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``skill_name`` directly after the ``skill_id`` column."""
    columns = rows.columns
    columns.insert(columns.index("skill_id") + 1, "skill_name")
    return rows.join(catalog.select("skill_id", "skill_name"), "skill_id").select(
        columns
    )


def _text_contains_term() -> Column:
    escaped_term = regexp_replace("term", r"\p{Punct}", r"\\$0")
    is_whole_word_match = regexp_like(
        "text", concat(lit(WORD_START), escaped_term, lit(WORD_END))
    )
    return (col("term") == col("anchor")) | (
        contains("text", "term") & is_whole_word_match
    )
