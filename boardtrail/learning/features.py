"""Build bag-of-tokens features from postings and fit linear models on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    transform,
    unwrap_udt,
    zip_with,
)

from boardtrail.functions.postings import distinct_names
from boardtrail.learning.sharded import predict_sharded
from boardtrail.session import materialize

# Feature hashing keeps every token regardless of vocabulary size. Allocating this many weights per token keeps
# collisions rare, and the total is capped at a size that tasks can still aggregate quickly.
_WEIGHTS_PER_TOKEN = 32
_MAX_WEIGHTS = 1 << 23
# An estimator collects the full gradient on each iteration, so larger models are fitted in shards of this size.
SHARD_WEIGHTS = 1 << 17


def is_holdout() -> Column:
    """Return whether a posting is in the 20% holdout set, used to measure accuracy on unseen rows."""
    return col("job_id") % 5 == 0


def items(field: str, values: Column | str) -> Column:
    """Convert the distinct elements of an array to tokens such as ``department=Sales``."""
    return transform(
        distinct_names(values), lambda value: concat(lit(f"{field}="), value)
    )


def categorical_token(field: str, value: Column | str) -> Column:
    """Encode a single value as a token, treating null as its own category."""
    return array(concat_ws("=", lit(field), value))


def words(field: str, text: Column | str) -> Column:
    """Tokenize text into its distinct lowercase words."""
    return items(field, regexp_extract_all(lower(text), lit(r"\p{L}[\p{L}\p{Nd}]*"), 0))


def upweight_tokens(tokens: Column, times: int) -> Column:
    """Repeat tokens to reduce the effect of regularization on their weights."""
    return flatten(array_repeat(tokens, times))


@dataclass(frozen=True)
class ModelDataset:
    """All ``rows`` to score and their ``training`` subset: the labeled rows outside the holdout set."""

    rows: DataFrame
    training: DataFrame

    @classmethod
    def of(cls, postings: DataFrame, target: str, *tokens: Column) -> ModelDataset:
        """Materialize each posting's target and tokens, since fitting reads them several times."""
        tokenized = postings.withColumns(
            {"is_holdout": is_holdout(), "tokens": concat(*tokens)}
        )
        rows = materialize(tokenized.select("job_id", target, "is_holdout", "tokens"))
        return cls(rows, rows.filter(isnotnull(target) & ~col("is_holdout")))

    def predict(
        self, estimator: Estimator, target: Column, classes: int = 1
    ) -> DataFrame:
        """Fit ``estimator`` to ``target`` and score all rows. ``classes`` is the number of weight vectors it fits.

        Each iteration transfers all weights, so only hash buckets that contain a training token are assigned any.
        The other weights would stay zero. A large model's weights stay on the executors during training, which
        affects the scores only through rounding.
        """
        vocab_size = self.training.select(explode("tokens")).distinct().count()
        num_buckets = min(
            (vocab_size + 100) * max(_WEIGHTS_PER_TOKEN // classes, 2),
            _MAX_WEIGHTS // classes,
        )
        num_shards = -(-min(vocab_size, num_buckets) * classes // SHARD_WEIGHTS)
        if num_shards > 1:
            hasher = HashingTF(
                numFeatures=num_buckets, inputCol="tokens", outputCol="features"
            )
            training = hasher.transform(self.training).withColumn("target", target)
            return predict_sharded(
                estimator,
                training,
                hasher.transform(self.rows),
                num_buckets,
                classes,
                num_shards,
            )
        training = _add_hash_buckets(self.training, num_buckets)
        rows = _add_hash_buckets(self.rows, num_buckets)
        if vocab_size:
            vectorizer = CountVectorizer(
                vocabSize=num_buckets, inputCol="buckets", outputCol="features"
            ).fit(training)
        else:
            # An estimator needs at least one feature, even if it is always zero.
            vectorizer = HashingTF(
                numFeatures=1, inputCol="buckets", outputCol="features"
            )
        model = estimator.setLabelCol("target").fit(
            vectorizer.transform(training).withColumn("target", target)
        )
        return model.transform(vectorizer.transform(rows)).drop("buckets")


def _add_hash_buckets(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Add a ``buckets`` column containing each token's hash bucket index as a string."""
    hashed = HashingTF(
        numFeatures=num_buckets, inputCol="tokens", outputCol="buckets"
    ).transform(rows)
    counts = unwrap_udt("buckets")
    repeated_indices = zip_with(
        counts["indices"],
        counts["values"],
        lambda idx, count: array_repeat(idx.cast("string"), count.cast("int")),
    )
    return hashed.withColumn("buckets", flatten(repeated_indices))
