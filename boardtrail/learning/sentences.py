"""Split job descriptions into sentences and extract phrases that are distinctive of data roles.

Most sentences repeat across postings, so they are deduplicated and processed once, keyed by ``sentence_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
)

from boardtrail.functions.postings import is_data_role
from boardtrail.operators.relational import salted_join
from boardtrail.session import materialize

# Minimum ratio of a distinctive word's document frequency in data roles to that in other postings.
MIN_LIFT = 1.5
# Allow for multiple comparisons: with hundreds of words tested, several would pass the usual threshold of 2 by chance.
MIN_Z_SCORE = 3.5

# Patterns matching the full heading of a benefits list, in English, German, French and Czech.
BENEFIT_HEADINGS = (
    "(?:what )?we offer|(?:our )?benefits|perks",
    "was wir bieten|wir bieten|vorteile",
    "(?:ce que )?nous offrons|avantages",
    "(?:co )?nabízíme|výhody",
)

_BENEFITS = rf"(?imud)^(?:{'|'.join(BENEFIT_HEADINGS)}):?(?:\n++[-•][^\n]*+)++"
_UNDECODED_ENTITY = r"&#?\w+;"
_SENTENCE_BOUNDARY = r"(?md) ?[\n•] ?|^- |(?<=[.!?]) (?=\p{Lu})"
_WORD = r"\p{L}[\p{L}\p{Nd}+#-]*"


@dataclass(frozen=True)
class Sentences:
    """Posting texts split into sentences, with a deduplicated sentence table.

    ``texts`` holds the input rows with a ``text_id``, an ``is_data_role`` flag and their distinct ``sentences``.
    ``distinct`` has one row per ``sentence``, with its count of ``texts`` and whether any of them ``is_data_role``.
    """

    texts: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, postings: DataFrame) -> Sentences:
        """Split the lists and prose in ``content_text`` into sentences, skipping lists under a benefits heading."""
        text = regexp_replace(
            coalesce("content_text", lit("")), f"{_BENEFITS}|{_UNDECODED_ENTITY}", ""
        )
        segments = split(text, _SENTENCE_BOUNDARY)
        derived_cols = {
            "text_id": monotonically_increasing_id(),
            "is_data_role": is_data_role(),
            "sentences": array_remove(array_distinct(segments), ""),
        }
        texts = materialize(postings.withColumns(derived_cols).drop("content_text"))
        exploded = texts.select("is_data_role", explode("sentences").alias("sentence"))
        distinct = exploded.groupBy("sentence").agg(
            F.count("*"), bool_or("is_data_role")
        )
        with_ids = distinct.toDF("sentence", "texts", "is_data_role").withColumn(
            "sentence_id", md5("sentence")
        )
        return cls(texts, materialize(with_ids))

    def mentions(self, matches: DataFrame) -> DataFrame:
        """Explode ``texts`` to one row per sentence and inner-join it to ``matches`` on ``sentence_id``."""
        exploded = self.texts.withColumn(
            "sentence_id", explode(transform("sentences", lambda x: md5(x)))
        )
        return salted_join(
            exploded.drop("sentences"),
            matches,
            ["sentence_id"],
            spread_by="text_id",
            how="inner",
        )

    def role_phrases(self) -> DataFrame:
        """Return the ``sentence_id`` and ``term`` of each run of consecutive distinctive words in data-role sentences.

        Other postings serve as the background corpus, which filters out generic job advertisement wording.
        """
        indexed_words = posexplode(_tokenize("sentence")).alias("place", "word")
        words = self.distinct.filter("is_data_role").select(
            "sentence_id", indexed_words
        )
        matched = salted_join(
            words,
            self._distinctive_words(),
            ["word"],
            spread_by="sentence_id",
            how="inner",
        )
        run_id = col("place") - row_number().over(
            Window.partitionBy("sentence_id").orderBy("place")
        )
        term = array_join(
            sort_array(collect_list(struct("place", "word")))["word"], " "
        )
        return (
            matched.withColumn("run", run_id)
            .groupBy("sentence_id", "run")
            .agg(term.alias("term"))
            .drop("run")
        )

    def _distinctive_words(self) -> DataFrame:
        """Return words that are significantly more frequent in data roles, with a lift of at least ``MIN_LIFT``.

        Add-one (Laplace) smoothing of both groups prevents false positives from a very small background corpus.
        """
        counts = count_if("is_data_role").alias("in_roles"), count_if(
            ~col("is_data_role")
        ).alias("in_others")
        n_roles, n_others = (count + 2 for count in self.texts.agg(*counts).first())
        word = explode(array_distinct(_tokenize(array_join("sentences", " ")))).alias(
            "word"
        )
        word_counts = (
            self.texts.select("is_data_role", word).groupBy("word").agg(*counts)
        )

        role_share = (col("in_roles") + 1) / n_roles
        other_share = (col("in_others") + 1) / n_others
        std_error = sqrt(
            role_share * (1 - role_share) / n_roles
            + other_share * (1 - other_share) / n_others
        )
        is_distinctive = (role_share >= MIN_LIFT * other_share) & (
            role_share - other_share >= MIN_Z_SCORE * std_error
        )
        return word_counts.filter(is_distinctive & col("word").rlike(_WORD)).select(
            "word"
        )


def _tokenize(text: Column | str) -> Column:
    """Split text into lowercase words. Other non-whitespace characters are kept as tokens, so they end a phrase."""
    return regexp_extract_all(lower(text), lit(rf"{_WORD}|\S"), 0)
