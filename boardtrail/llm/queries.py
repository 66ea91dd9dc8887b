"""Entry points that run the operators on a directory's ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each query returns a compact per-row result that can be stored, compared between runs or joined back on its id.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from boardtrail.llm.decontamination import find_leaks, flag_contaminated
from boardtrail.llm.jaccard_join import jaccard_join
from boardtrail.llm.language_id import fit_language_identifier
from boardtrail.llm.language_model import fit_interpolated_model
from boardtrail.llm.mixing import Weights, mix_sources
from boardtrail.llm.neighbours import build_index
from boardtrail.llm.quality import QualityClassifier, fit_quality_classifier
from boardtrail.llm.repeats import remove_repeats
from boardtrail.llm.token_counts import WordPieceCounter
from boardtrail.llm.token_encoding import resolve_tokenizer_path
from boardtrail.llm.token_store import TokenStore
from boardtrail.session import apply_default_conf, new_work_folder

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return apply_default_conf(spark).read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a holdout fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def repeating_weights(sources: list[str | None]) -> Weights:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labels in ``data_dir``, holding out fold 0."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_classifier(docs, labels.filter(assign_fold(QUALITY_FOLDS) != 0))


def round_trip_token_store(
    docs: DataFrame, destination: str | None = None
) -> DataFrame:
    """Write ``docs`` to a new token store, read it back, and return each document's offset, length and checksum.

    The store is created at ``destination``, or in the shared work folder by default.
    """
    store = TokenStore(
        docs.sparkSession, destination or new_work_folder(docs.sparkSession, "tokens")
    )
    store.write(docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return store.read().selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), repeating_weights
    ).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (assign_fold(3) == 1).alias("held_out")
    )
    prediction = fit_language_identifier(docs.filter("NOT held_out")).predict("text")
    return docs.withColumn("guess", prediction).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    return fit_interpolated_model(
        read_table(spark, data_dir, "documents"), is_training=assign_fold(10) != 0
    ).scores()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``QUALITY_THRESHOLD``."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_classifier(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id",
        (assign_fold(QUALITY_FOLDS) == 0).alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each repeated 400-byte substring and summarize the result per document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), length=400, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to binary files and summarize what is read back."""
    return round_trip_token_store(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), neighbours=20)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    counts = WordPieceCounter.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    ).count("text")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
