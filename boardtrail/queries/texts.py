"""Queries that decode, clean, validate and search text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boardtrail.functions import html
from boardtrail.plans.dataset import DataDir, Dataset, open_dataset
from boardtrail.reports import texts


def decode_entities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decode each distinct double-escaped body to HTML, for consumers that need the markup."""
    return texts.decode_markup(Dataset(spark, data_dir).jobs("content"))


def html_to_text(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract plain text from each web page, using the same rules as for posting bodies."""
    return (
        Dataset(spark, data_dir)
        .table("pages")
        .select("page_id", html.html_to_text("html").alias("text"))
    )


def leftover_entities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find HTML entities left undecoded after cleaning, as candidates to add to the decoder."""
    return texts.leftover_entities(open_dataset(spark, data_dir).texts)


def stub_postings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find postings whose body is missing or too short to be meaningful."""
    data = open_dataset(spark, data_dir)
    return texts.find_stub_postings(
        data.postings("title", "is_closed", "content_word_count", "content_text")
    )


def posting_search(
    spark: SparkSession,
    data_dir: DataDir,
    terms: Sequence[str] = ("senior", "data", "engineer", "sql", "streams"),
) -> DataFrame:
    """Return the open postings that best match the search terms."""
    return texts.search(
        open_dataset(spark, data_dir).postings("title", "is_closed", "content_text"),
        terms,
    )
