"""Discover tools and skills that appear in postings but are missing from the catalogue.

There are three kinds of evidence, strongest first:

- *Used like a skill*: the phrase appears in the same context as catalogued skills, such as between "experience with"
  and the end of the line. Contexts are learned from catalogue matches, so this works in any language.
- *Spelled like a product*: the word has internal capital letters.
- *Typical of data roles*: the phrase's words are far more frequent in data roles than in other postings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    datediff,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from boardtrail.learning.sentences import Sentences
from boardtrail.operators.relational import salted_join
from boardtrail.operators.skills import build_skill_terms, tag_skills
from boardtrail.session import materialize

EVIDENCE_LABELS = [
    "used like a skill",
    "spelled like a product",
    "typical of data roles",
]

# Tokens that always end a phrase: the end-of-sentence marker, punctuation, and "and" or "or" in four languages.
DELIMITERS = [
    "$",
    ",",
    ":",
    ";",
    "(",
    ")",
    "and",
    "or",
    "und",
    "oder",
    "et",
    "ou",
    "a",
    "nebo",
]

_TOKEN = r"\.?[\p{L}\p{Nd}](?:[\p{L}\p{Nd}./_-]*[\p{L}\p{Nd}])?[+#]*|[,:;()]"
_CAPITALISED = r"\A\.?[\p{Lu}\p{Nd}]"
_PRODUCT_NAME = r"\A\p{L}[\p{Ll}\p{Nd}]*\p{Lu}[\p{L}\p{Nd}]*\z"


def propose_terms(
    versions: DataFrame,
    catalog: DataFrame,
    recent_days: int = 14,
    min_companies: int = 2,
) -> DataFrame:
    """Return evidence and trend metrics for each uncatalogued ``term`` used by at least ``min_companies`` companies.

    ``versions`` has one row per version of a posting's text, valid from ``first_seen`` to ``last_seen``, so a term
    added in an edit dates from that edit. Shares are fractions of posting-days, computed for the last ``recent_days``
    and for the period before. ``growth_score`` is the z-score of their difference, and ``is_emerging`` is true for
    scores of 2 or more.
    """
    sentences = Sentences.of(versions)
    last_day = lit(sentences.texts.agg(F.max("last_seen")).first()[0])
    days_listed = datediff("last_seen", "first_seen") + 1
    days_in_window = greatest(
        least(days_listed, recent_days - datediff(last_day, "last_seen")), lit(0)
    )
    period_days = {"earlier": days_listed - days_in_window, "recent": days_in_window}
    totals = sentences.texts.agg(
        *(F.sum(days).alias(f"{period}_days") for period, days in period_days.items()),
        *(
            count_distinct(when(days > 0, col("job_id"))).alias(period)
            for period, days in period_days.items()
        ),
    ).first()

    mentions = sentences.mentions(_candidates(sentences, catalog))
    per_text = mentions.groupBy(
        "term", "text_id", "job_id", "company_slug", "first_seen", "last_seen"
    )
    shares = {
        period: try_divide(F.sum(days), lit(totals[f"{period}_days"]))
        for period, days in period_days.items()
    }
    terms = (
        per_text.agg(F.min("kind").alias("kind"))
        .groupBy("term")
        .agg(
            get(lit(EVIDENCE_LABELS), F.min("kind")).alias("evidence"),
            count_distinct("job_id").alias("postings"),
            count_distinct("company_slug").alias("companies"),
            F.min("first_seen").alias("first_seen"),
            *(share.alias(f"{period}_share") for period, share in shares.items()),
        )
    )
    n_earlier = max(totals.earlier, 1)
    n_recent = max(totals.recent, 1)
    pooled_share = (
        col("earlier_share") * n_earlier + col("recent_share") * n_recent
    ) / (n_earlier + n_recent)
    std_error = sqrt(pooled_share * (1 - pooled_share) * (1 / n_earlier + 1 / n_recent))
    scored = terms.withColumn(
        "growth_score",
        try_divide(col("recent_share") - col("earlier_share"), std_error),
    )
    common_terms = scored.filter(col("companies") >= min_companies)
    return common_terms.withColumn("is_emerging", zeroifnull("growth_score") >= 2)


def _candidates(sentences: Sentences, catalog: DataFrame) -> DataFrame:
    """Return the ``sentence_id``, ``term`` and evidence ``kind`` of each candidate term.

    A phrase found in a skill context is excluded only if it exactly matches a catalogued term. Candidates with weaker
    evidence are also excluded if they contain a catalogued term or are one of its words, like "DB" in "Acme DB".
    """
    known_terms = (
        build_skill_terms(catalog)
        .select("term", lit(True).alias("is_known"))
        .distinct()
    )
    tokens = concat(
        lit(["^", "^"]), regexp_extract_all("sentence", lit(_TOKEN), 0), lit(["$"])
    )
    tokenized = sentences.distinct.select(
        "sentence_id", "texts", tokens.alias("tokens")
    )
    by_context = _find_skill_context_phrases(tokenized, known_terms).withColumn(
        "kind", lit(0)
    )

    product_names = transform(
        F.filter("tokens", lambda token: token.rlike(_PRODUCT_NAME)), lambda x: lower(x)
    )
    by_spelling = tokenized.select(
        "sentence_id", explode(product_names).alias("term"), lit(1).alias("kind")
    )
    weak_matches = materialize(
        by_spelling.union(sentences.role_phrases().withColumn("kind", lit(2)))
    )
    known_words = known_terms.select(explode(split("term", "[ .]")).alias("term"))
    unknown_terms = (
        weak_matches.select("term").distinct().join(known_words, "term", "left_anti")
    )
    tagged = tag_skills(
        unknown_terms.withColumn("content_text", col("term")), catalog, ["term"]
    )
    new_terms = tagged.filter(size("skill_ids") == 0).select("term")
    return by_context.unionByName(
        salted_join(
            weak_matches, new_terms, ["term"], spread_by="sentence_id", how="inner"
        )
    )


def _find_skill_context_phrases(
    tokenized: DataFrame, known_terms: DataFrame
) -> DataFrame:
    """Find uncatalogued phrases of any length that appear in the same contexts as catalogued terms.

    A context is an (``opener``, ``closer``) pair. A phrase extends from an opener to the first delimiter, or to a token
    that follows at least three catalogued terms after that opener. A context counts as a skill context if at least
    three distinct catalogued terms appear in it and account for at least 20% of its occurrences.
    """

    def flag_known_terms(phrases: DataFrame) -> DataFrame:
        return salted_join(phrases, known_terms, ["term"], spread_by="sentence_id")

    def token_at(offset: Column | int) -> Column:
        return element_at("tokens", col("start") + offset)

    def closer_at(offset: Column | int) -> Column:
        return when(token_at(offset).isin(DELIMITERS), "$").otherwise(token_at(offset))

    # An opener is the two preceding tokens. Before a capitalised token a delimiter is enough, to capture list items.
    long_opener = when(
        col("start") > 3, lower(concat_ws(" ", token_at(-2), token_at(-1)))
    )
    short_opener = when(
        token_at(-1).isin("^", *DELIMITERS) & token_at(0).rlike(_CAPITALISED),
        token_at(-1),
    )
    openers = array_compact(array(long_opener, short_opener))
    starts = tokenized.withColumn("start", explode(sequence(lit(3), size("tokens"))))
    unigrams = starts.filter(
        token_at(0).rlike(r"\A\.?\p{L}") & ~token_at(0).isin(DELIMITERS)
    ).select(
        "sentence_id",
        "start",
        explode(openers).alias("opener"),
        lower(token_at(0)).alias("term"),
        closer_at(1).alias("closer"),
    )
    matches = flag_known_terms(unigrams).filter(
        col("is_known") & ~col("closer").rlike(_CAPITALISED)
    )
    common_pairs = (
        matches.groupBy("opener", "closer")
        .agg(count_distinct("term").alias("terms"))
        .filter("terms >= 3")
    )
    closers = common_pairs.groupBy("opener").agg(collect_set("closer").alias("closers"))

    anchors = salted_join(
        unigrams.drop("term", "closer"),
        closers,
        ["opener"],
        spread_by="sentence_id",
        how="inner",
    )
    remaining_tokens = F.slice("tokens", col("start"), size("tokens"))
    is_end = transform(
        remaining_tokens,
        lambda token: token.isin(DELIMITERS) | array_contains("closers", token),
    )
    spans = anchors.join(tokenized, "sentence_id").withColumn(
        "length", array_position(is_end, True).cast("int") - 1
    )
    phrase_tokens = F.slice("tokens", col("start"), col("length"))
    is_plausible = col("opener").contains(" ") | forall(
        phrase_tokens, lambda token: token.rlike(_CAPITALISED)
    )
    phrase_cols = {
        "term": lower(array_join(phrase_tokens, " ")),
        "closer": closer_at(col("length")),
    }
    phrases = (
        spans.filter(is_plausible)
        .withColumns(phrase_cols)
        .select("sentence_id", "texts", "opener", *phrase_cols)
    )
    phrases = materialize(flag_known_terms(phrases))

    context_stats = phrases.groupBy("opener", "closer").agg(
        count_distinct(when(col("is_known"), col("term"))).alias("known_terms"),
        (F.sum(when(col("is_known"), col("texts"))) / F.sum("texts")).alias(
            "known_share"
        ),
    )
    skill_contexts = context_stats.filter("known_terms >= 3 AND known_share >= 0.2")
    terms = salted_join(
        phrases.filter("is_known IS NULL"),
        skill_contexts,
        ["opener", "closer"],
        "sentence_id",
        "inner",
    )
    return terms.select("sentence_id", "term")
