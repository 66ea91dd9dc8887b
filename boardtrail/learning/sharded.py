"""Distributed training of linear models whose weights are too large to collect on every iteration.

Training rows are packed into *blocks*, and weights are range-partitioned by feature bucket into *shards*. Both stay on
the executors. On each iteration, a shard sends every block the weights that its rows use and receives their gradient.
Only the loss and a few inner products are collected to the driver until training ends.

Weights are optimised for centred and standardised features to improve convergence, but are regularised at their
original scale. The intercept is the weight of an extra bucket that has a value of 1 in every row.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    avg,
    col,
    size,
    stddev,
    unwrap_udt,
)

from boardtrail.learning.descent import LBFGS_HISTORY_SIZE, OptimizerState, minimize
from boardtrail.session import get_shared_folder

_BLOCK_TOKENS = 1 << 21
# Each evaluation depends on the previous one, so checkpoint at this interval to truncate the lineage.
_CHECKPOINT_INTERVAL = 15
_INTERCEPT = -1

_Arrays = dict[str, np.ndarray]
# Maps (margins, targets) to the total loss and its derivative with respect to each margin.
_Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def predict_sharded(
    estimator: Estimator,
    training: DataFrame,
    rows: DataFrame,
    n_features: int,
    n_classes: int,
    n_shards: int,
) -> DataFrame:
    """Fit ``estimator`` on ``training`` and add ``prediction`` to ``rows``, plus ``probability`` for a classifier.

    Both DataFrames need sparse ``features`` of size ``n_features``. ``training`` also needs a ``job_id`` and a
    non-constant ``target``. ``n_classes`` is 1 for linear or binomial logistic regression, and greater for multinomial.
    """
    if (
        estimator.getElasticNetParam()
        or estimator.getStandardization()
        or not estimator.getFitIntercept()
    ):
        raise ValueError(
            "Only models with an intercept and an unstandardised ridge penalty can be fitted in shards"
        )
    target = col("target")
    penalty = estimator.getRegParam()
    limits = (estimator.getMaxIter(), estimator.getTol())

    if isinstance(estimator, LinearRegression):
        mean, std = training.agg(avg(target), stddev(target)).first()
        scaled = training.withColumn("target", target / std)
        trainer = _ShardedTrainer(
            scaled,
            n_features,
            n_shards,
            _squared_loss,
            np.array([mean / std]),
            penalty / std,
        )
        return rows.withColumn(
            "prediction",
            _score_rows(rows, trainer.weights(*limits), lambda margins: margins * std)[
                0
            ],
        )

    counts = np.array(
        [count for _, count in sorted(training.groupBy(target).count().collect())]
    )
    log_odds = (
        np.log1p(counts) - np.log1p(counts).mean()
        if n_classes > 1
        else np.diff(np.log(counts))
    )
    trainer = _ShardedTrainer(
        training, n_features, n_shards, _log_loss, log_odds, penalty
    )
    probabilities = _score_rows(
        rows, trainer.weights(*limits), lambda margins: np.exp(_log_softmax(margins))
    )
    prediction = array_position(probabilities, array_max(probabilities)) - 1
    return rows.withColumns(
        {
            "probability": array_to_vector(probabilities),
            "prediction": prediction.cast("double"),
        }
    )


class _ShardedTrainer:
    """Trains one model, caching its training blocks and the weight shards that the optimiser still needs."""

    def __init__(
        self,
        training: DataFrame,
        n_features: int,
        n_shards: int,
        loss: _Loss,
        intercepts: np.ndarray,
        penalty: float,
    ):
        spark = training.sparkSession
        get_shared_folder(spark)
        examples = training.select("job_id", "target", *_sparse_features())
        self._rows, n_tokens = examples.agg(
            F.count("*"), F.sum(size("buckets") + len(intercepts))
        ).first()
        self._n_blocks = max(
            -(-n_tokens // _BLOCK_TOKENS), spark.sparkContext.defaultParallelism
        )
        self._n_shards = n_shards
        self._shape = (n_features + 1, len(intercepts))
        self._loss = loss
        self._evaluations = 0

        edges = np.linspace(0, n_features, self._n_shards + 1)
        partitioned = (
            examples.repartition(self._n_blocks, "job_id")
            .sortWithinPartitions("job_id")
            .drop("job_id")
        )
        blocks = partitioned.rdd.mapPartitionsWithIndex(
            partial(_build_sparse_block, edges=edges)
        )
        self._blocks = blocks.partitionBy(self._n_blocks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        bucket_stats = self._blocks.flatMap(_emit_bucket_stats).groupByKey(
            self._n_shards
        )
        shards = bucket_stats.mapValues(
            partial(
                _init_shard, rows=self._rows, intercepts=intercepts, penalty=penalty
            )
        )
        self._held = [shards.persist(StorageLevel.MEMORY_AND_DISK)]

    def weights(self, max_iter: int, tolerance: float) -> np.ndarray:
        """Run the optimiser and return weights at the original scale, one row per bucket, with the intercepts last."""
        try:
            initial = self._evaluate(self._held[0], np.zeros(0))
            final = minimize(
                initial,
                lambda state, step: self._evaluate(state.shards, step),
                max_iter,
                tolerance,
            )
            parts = final.shards.values().map(
                lambda shard: (shard["buckets"], *_unscale_weights(shard, np.zeros(0)))
            )
            weights = np.zeros(self._shape)
            for buckets, values, offset in parts.collect():
                weights[buckets] += values
                weights[_INTERCEPT] += offset
            return weights
        finally:
            for cached in (self._blocks, *self._held):
                cached.unpersist()

    def _evaluate(self, base_shards: RDD, step: np.ndarray) -> OptimizerState:
        weights = base_shards.flatMap(partial(_send_weights, step=step)).partitionBy(
            self._n_blocks
        )
        gradients = self._blocks.cogroup(weights, self._n_blocks).flatMap(
            partial(_send_gradients, loss=self._loss)
        )
        grouped = base_shards.cogroup(
            gradients.partitionBy(self._n_shards), self._n_shards
        )
        shards = grouped.mapValues(
            partial(_update_shard, step=step, rows=self._rows)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(shards)
        self._evaluations += 1
        if self._evaluations % _CHECKPOINT_INTERVAL == 0:
            shards.checkpoint()
        totals = (
            shards.values()
            .map(lambda shard: (shard["loss"], shard["basis"] @ shard["basis"].T))
            .collect()
        )
        for stale in set(self._held) - {base_shards, shards}:
            stale.unpersist()
        self._held = [base_shards, shards]
        return OptimizerState(shards, *map(sum, zip(*totals, strict=True)))


def _sparse_features() -> tuple[Column, Column]:
    features = unwrap_udt("features")
    return features["indices"].alias("buckets"), features["values"].alias("counts")


def _build_sparse_block(
    number: int, rows: Iterable, edges: np.ndarray
) -> Iterator[tuple[int, _Arrays]]:
    """Convert a partition to a sparse matrix.

    ``columns`` holds indices into the block's distinct ``buckets``, and ``cuts`` marks their shard boundaries.
    """
    arrays = [
        (target, np.array([*buckets, _INTERCEPT]), np.array([*counts, 1.0]))
        for target, buckets, counts in rows
    ]
    if arrays:
        targets, buckets, counts = zip(*arrays, strict=True)
        distinct, columns = np.unique(np.concatenate(buckets), return_inverse=True)
        matrix = {"columns": columns.astype(np.int32), "counts": np.concatenate(counts)}
        row_data = {
            "targets": np.array(targets),
            "sizes": np.array([len(row) for row in buckets]),
        }
        yield number, matrix | row_data | {
            "buckets": distinct,
            "cuts": np.searchsorted(distinct, edges[1:-1]),
        }


def _emit_bucket_stats(numbered: tuple[int, _Arrays]) -> Iterator[tuple]:
    """Emit the buckets that a block uses, with the sums of their counts and squared counts, keyed by shard."""
    block_id, block = numbered
    sums = (np.bincount(block["columns"], block["counts"] ** power) for power in (1, 2))
    parts = (np.split(values, block["cuts"]) for values in (block["buckets"], *sums))
    return (
        (shard_id, (block_id, part))
        for shard_id, part in enumerate(zip(*parts, strict=True))
    )


def _sort_and_unzip_messages(messages: Iterable[tuple[int, tuple]]) -> tuple:
    """Return the sender IDs and one tuple per payload field, sorted by sender to be independent of shuffle order."""
    sender_ids, payloads = zip(
        *sorted(messages, key=lambda message: message[0]), strict=True
    )
    return sender_ids, *zip(*payloads, strict=True)


def _init_shard(
    tallies: Iterable, rows: int, intercepts: np.ndarray, penalty: float
) -> dict:
    """Build a shard's initial state. ``routes`` maps each block ID to the indices of the buckets that block uses."""
    block_ids, block_buckets, *sums = _sort_and_unzip_messages(tallies)
    buckets, indices = np.unique(np.concatenate(block_buckets), return_inverse=True)
    total, sum_squares = (
        np.bincount(indices, np.concatenate(parts), len(buckets)) for parts in sums
    )
    std = np.sqrt(np.maximum(rows * sum_squares - total**2, 0) / (rows * (rows - 1)))
    scale = np.divide(1, std, out=np.zeros(len(buckets)), where=std > 0)
    is_intercept = buckets == _INTERCEPT
    return {
        "buckets": buckets,
        "routes": {
            block: np.searchsorted(buckets, used)
            for block, used in zip(block_ids, block_buckets, strict=True)
        },
        "mean": np.where(is_intercept, 0, total / rows),
        "scale": np.where(is_intercept, 1, scale)[:, None],
        "penalty": penalty * scale[:, None] ** 2,
        "weights": np.outer(is_intercept, intercepts),
        "basis": np.zeros((0, len(buckets) * len(intercepts))),
    }


def _compute_weight_delta(shard: dict, step: np.ndarray) -> np.ndarray:
    return (step @ shard["basis"][: len(step)]).reshape(shard["weights"].shape)


def _unscale_weights(shard: dict, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's original-scale weights after ``step``, and the margin offset from centring its features."""
    weights = (shard["weights"] + _compute_weight_delta(shard, step)) * shard["scale"]
    return weights, -shard["mean"] @ weights


def _send_weights(numbered: tuple[int, dict], step: np.ndarray) -> Iterator[tuple]:
    shard_id, shard = numbered
    weights, offset = _unscale_weights(shard, step)
    return (
        (block_id, (shard_id, (weights[indices], offset)))
        for block_id, indices in shard["routes"].items()
    )


def _send_gradients(grouped: tuple, loss: _Loss) -> Iterator[tuple]:
    """Send each shard its slice of a block's gradient, the sum of the residuals, and an equal share of the loss."""
    block_id, ((block,), messages) = grouped
    shard_ids, weights, offsets = _sort_and_unzip_messages(messages)
    total_loss, residuals = loss(
        _compute_margins(block, np.concatenate(weights)) + sum(offsets),
        block["targets"],
    )
    terms = (
        np.repeat(residual, block["sizes"]) * block["counts"]
        for residual in residuals.T
    )
    gradient = np.column_stack([np.bincount(block["columns"], term) for term in terms])
    for shard_id, shard_gradient in zip(
        shard_ids, np.split(gradient, block["cuts"]), strict=True
    ):
        yield shard_id, (
            block_id,
            (shard_gradient, residuals.sum(axis=0), total_loss / len(shard_ids)),
        )


def _update_shard(grouped: tuple, step: np.ndarray, rows: int) -> dict:
    """Return the shard after applying ``step``, with its share of the new loss and the basis for the next step."""
    (shard,), messages = grouped
    block_ids, block_gradients, residuals, losses = _sort_and_unzip_messages(messages)
    gradient_sum = -np.outer(shard["mean"], sum(residuals))
    for block_id, block_gradient in zip(block_ids, block_gradients, strict=True):
        gradient_sum[shard["routes"][block_id]] += block_gradient
    delta = _compute_weight_delta(shard, step)
    weights = shard["weights"] + delta
    prev_basis = shard["basis"][: min(len(step), 2 * LBFGS_HISTORY_SIZE - 1)]
    gradient = (
        gradient_sum * shard["scale"] / rows + shard["penalty"] * weights
    ).ravel()
    history = (
        [delta.ravel(), gradient - prev_basis[0], *prev_basis[1:]] if len(step) else []
    )
    loss = sum(losses) / rows + np.sum(shard["penalty"] * weights**2) / 2
    return shard | {
        "weights": weights,
        "basis": np.array([gradient, *history]),
        "loss": loss,
    }


def _compute_margins(matrix: _Arrays, weights: np.ndarray) -> np.ndarray:
    n_rows = len(matrix["sizes"])
    row_ids = np.repeat(np.arange(n_rows), matrix["sizes"])
    return np.column_stack(
        [
            np.bincount(row_ids, w[matrix["columns"]] * matrix["counts"], n_rows)
            for w in weights.T
        ]
    )


def _squared_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    residuals = margins - targets[:, None]
    return np.sum(residuals**2) / 2, residuals


def _log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    log_probs = _log_softmax(margins)
    is_target = np.arange(log_probs.shape[1]) == targets[:, None]
    return (
        -log_probs[is_target].sum(),
        (np.exp(log_probs) - is_target)[:, -margins.shape[1] :],
    )


def _log_softmax(margins: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-softmax. A single margin is treated as the positive-class logit of a binary model."""
    if margins.shape[1] == 1:
        margins = np.column_stack([np.zeros(len(margins)), margins])
    shifted = margins - margins.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _score_rows(
    rows: DataFrame,
    weights: np.ndarray,
    inverse_link: Callable[[np.ndarray], np.ndarray],
) -> Column:
    """Return a column that computes each row's margins from ``weights`` and applies ``inverse_link``."""
    bc_weights = rows.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("array<double>")
    def score(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        arrays = {
            "sizes": buckets.value_lengths(),
            "columns": buckets.flatten(),
            "counts": counts.flatten(),
        }
        matrix = {name: values.to_numpy() for name, values in arrays.items()}
        scores = inverse_link(
            _compute_margins(matrix, bc_weights.value) + bc_weights.value[_INTERCEPT]
        )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return score(*_sparse_features())
