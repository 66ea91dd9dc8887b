"""Helpers for building small synthetic corpora with edge-case rows."""

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from boardtrail.session import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key size start score label part chunk draw speaker digest place version bytes anchor shard leaking row weight "
    "epoch block member class_id rank query_id quality item_id count rows"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, num_words: int, syllables: str = "ta ne ri so lu ka mi dö pé ve"
) -> str:
    """Generate synthetic text with a highly skewed word frequency distribution."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    )


def generate_edge_case_texts(rng: Random) -> list[str | None]:
    short_texts = [
        None,
        "",
        " \n\t ",
        "x",
        "\x00\x00 \x00",
        "naïve 😀 日本語\u00a0Ǆ",
        "12 34 !!",
    ]
    return [*short_texts, "a" * 3000, generate_text(rng, 120_000)]


def documents(
    spark, rows, schema: str = "doc_id bigint, text string", partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``rows``, adding columns that collide with the operators' internal names."""
    df = create_small_df(spark, rows, schema).repartition(partitions)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
