"""Convert raw documents to token files: filter by quality, deduplicate, decontaminate, mix and encode.

Each stage consumes the previous stage's output. All but the last return the ``documents`` columns and ignore any
others. See the underlying operators for how each stage handles nulls, duplicate rows and empty input.

Run it with ``spark-submit corpus_pipeline.py TABLES DESTINATION``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from boardtrail.llm import queries
from boardtrail.llm.decontamination import drop_contaminated, find_leaks
from boardtrail.llm.jaccard_join import drop_near_duplicates, jaccard_join
from boardtrail.llm.mixing import mix_sources
from boardtrail.session import build_session, materialize, apply_default_conf
from boardtrail.sources import folders

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table in ``sf_dir``."""
    docs = _load_documents(spark, docs)
    return docs.filter(
        queries.train_quality_classifier(docs, sf_dir).score("text")
        >= queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    docs = _load_documents(spark, docs)
    return drop_near_duplicates(docs, jaccard_join(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table in ``sf_dir``."""
    docs = _load_documents(spark, docs)
    return drop_contaminated(
        docs, find_leaks(docs, queries.read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per epoch, with the words selected for it."""
    mixed = mix_sources(
        _load_documents(spark, docs), queries.repeating_weights
    ).documents(carry=["lang"])
    return mixed.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's position, length and checksum."""
    return queries.round_trip_token_store(_load_documents(spark, docs), destination)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    The token store is written to ``destination``, which must not exist, or to the shared folder by default.
    """
    if destination and folders.exists(spark, destination):
        raise FileExistsError(destination)
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"destination": destination} if stage is encode else {}
        docs = materialize(stage(spark, docs, sf_dir, **options))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the number of documents and tokens written."""
    parser = ArgumentParser(description="Turn raw documents into a token store.")
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("destination", help="a new folder for the token store")
    args = parser.parse_args()
    result = run(build_session("corpus-pipeline"), args.tables, args.destination)
    document_count, token_count = result.agg(count("*"), F.sum("n_tokens")).first()
    print(
        f"Wrote {document_count} documents and {token_count or 0} tokens to {args.destination}"
    )


def _load_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_default_conf(spark)
    return docs.select(COLUMNS)


if __name__ == "__main__":
    main()
