"""Data quality reports and full-text search for posting texts."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    log,
    md5,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from boardtrail.functions.html import decode_entities
from boardtrail.functions.strings import WORD, WORD_END, WORD_START, ascii_lower
from boardtrail.operators.relational import filter_without_pushdown
from boardtrail.session import checkpoint

ENTITY_PATTERN = "&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);"

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def decode_markup(jobs: DataFrame) -> DataFrame:
    """Decode both layers of HTML escaping in each distinct raw body, keyed by the raw body's MD5."""
    bodies = jobs.select("content").dropna().distinct()
    return bodies.select(
        md5("content").alias("body_md5"),
        decode_entities("content", layers=2).alias("html"),
    )


def leftover_entities(texts: DataFrame) -> DataFrame:
    """Return the HTML entities left in the cleaned texts, with their counts and first-seen dates."""
    entity = explode(regexp_extract_all("content_text", lit(ENTITY_PATTERN), 0)).alias(
        "entity"
    )
    return (
        texts.select("content_hash", "first_seen_dt", entity)
        .groupBy("entity")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("content_hash").alias("bodies"),
            F.min("first_seen_dt").alias("first_seen_dt"),
        )
    )


def find_stub_postings(postings: DataFrame, min_words: int = 30) -> DataFrame:
    """Return postings under ``min_words`` words, with a ``reason`` of ``missing``, ``blank`` or ``short``."""
    stubs = filter_without_pushdown(
        postings, zeroifnull("content_word_count") < min_words
    )
    has_words = col("content_text").rlike("[^ \n]")
    reason = (
        when(isnull("content_text"), "missing")
        .when(has_words, "short")
        .otherwise("blank")
    )
    return stubs.withColumn("reason", reason).drop("content_text")


def search(postings: DataFrame, terms: Sequence[str], max_hits: int = 50) -> DataFrame:
    """Return the top ``max_hits`` open postings for the single-word ``terms``, ranked by BM25 over title and text.

    Each text is reduced map-side to its length and term frequencies, which avoids shuffling tokens.
    """
    terms = list(
        dict.fromkeys(
            re.sub("[A-Z]", lambda match: match[0].lower(), term) for term in terms
        )
    )
    if not terms or not all(term.isalnum() for term in terms):
        raise ValueError("Search terms must be single words")

    term_pattern = f"{WORD_START}(?i:{'|'.join(terms)}){WORD_END}"
    documents = postings.filter("NOT is_closed").withColumn(
        "document", concat_ws(" ", "title", "content_text")
    )
    term_matches = regexp_extract_all("document", lit(term_pattern), 0)
    with_matches = documents.withColumn("found", transform(term_matches, ascii_lower))
    term_counts = array(
        *(size("found") - size(array_remove("found", term)) for term in terms)
    )
    doc_length = regexp_count("document", lit(WORD))
    stat_cols = doc_length.alias("length"), term_counts.alias("counts")
    doc_stats = checkpoint(
        with_matches.select("job_id", "company_slug", "title", *stat_cols)
    )

    term_freqs = [col("counts")[i] for i in range(len(terms))]
    corpus_stats = doc_stats.agg(
        count("*"), avg("length"), *(count_if(tf > 0) for tf in term_freqs)
    )
    num_docs, avg_doc_length, *doc_freqs = corpus_stats.first()
    score = sum(
        _bm25(tf, doc_freq, num_docs, avg_doc_length)
        for tf, doc_freq in zip(term_freqs, doc_freqs, strict=True)
    )
    scored = doc_stats.filter(array_max("counts") > 0).select(
        "job_id", "company_slug", "title", score.alias("score")
    )

    # Round scores to nine decimals so that floating-point summation order cannot break a tie.
    with_sort_key = scored.select(
        struct((-F.round("score", 9)).alias("order"), "*").alias("hit")
    )
    top_hits = (
        with_sort_key.orderBy("hit")
        .limit(max_hits)
        .agg(sort_array(collect_list("hit")).alias("hits"))
    )
    ranked = top_hits.select(posexplode("hits").alias("place", "hit"))
    return ranked.selectExpr("place + 1 AS hit_rank", "hit.*").drop("order")


def _bm25(
    term_freq: Column, doc_freq: int, num_docs: int, avg_doc_length: float | None
) -> Column:
    idf = log(lit(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)))
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * try_divide("length", lit(avg_doc_length))
    )
    return idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
