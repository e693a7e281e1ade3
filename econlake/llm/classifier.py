"""Quality classifier: logistic regression on hashed word n-grams, trained with Follow the Regularized Leader (FTRL).

Updates use FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013). Tasks train in parallel
and their parameters are averaged after each epoch (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from econlake.llm.frames import (
    broadcast_if_small,
    checkpoint_to_scratch,
    pack_rows,
    unpack_rows,
)
from econlake.llm.ngrams import TEXT_BATCH_SIZE, hash_ngrams, hash_words
from econlake.operators.ranking import first_per_group
from econlake.session import materialize

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramFeatureHasher:
    """Hashes word n-grams of up to `max_words` words into 2^`hash_bits` buckets.

    A bucket's value is the square root of its relative frequency, which normalizes for text length.
    The buckets are followed by a bias term and, for each n-gram length, the fraction of duplicate
    n-grams. Bucket weights alone cannot capture repetition of words not seen in training.
    """

    max_words: int = 2
    hash_bits: int = 18

    @property
    def size(self) -> int:
        """The number of weights in a model."""
        return 2**self.hash_bits + 1 + self.max_words

    def vectors(self, texts: pa.Array) -> Iterator[SparseVector]:
        """Yield a sparse feature vector (unique indices, values) for each text, without truncation."""
        return starmap(self.vector, self.hashed(texts))

    def hashed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, list[float]]]:
        """Yield each text's n-gram buckets and repetition ratios, the compact form of its feature vector."""
        for word_hashes in hash_words(texts):
            ngram_hashes = [
                np.sort(hash_ngrams(word_hashes, width))
                for width in range(1, self.max_words + 1)
            ]
            repeat_ratios = [
                np.count_nonzero(hashes[1:] == hashes[:-1]) / (len(hashes) or 1)
                for hashes in ngram_hashes
            ]
            yield (
                np.concatenate(ngram_hashes) >> np.uint64(64 - self.hash_bits)
            ).astype(np.int32), repeat_ratios

    def vector(self, buckets: np.ndarray, repeat_ratios: list[float]) -> SparseVector:
        """Build the sparse feature vector (unique indices, values) for one hashed text."""
        indices, counts = np.unique(buckets, return_counts=True)
        extra_indices = np.arange(2**self.hash_bits, self.size)
        return np.concatenate((indices, extra_indices)), np.concatenate(
            (np.sqrt(counts / len(buckets)), [1.0], repeat_ratios)
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with learning rate `alpha / (beta + sqrt(n))` and `l1` and `l2` regularization.

    The state has two rows: `z`, the adjusted sum of each weight's gradients, and `n`, the sum of squared gradients.
    """

    alpha: float = 10.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, examples: Iterable[tuple[SparseVector, int]]
    ) -> np.ndarray:
        """Apply one update per example and return the new state."""
        z, n = state = state.copy()
        for (indices, values), label in examples:
            n_old = n[indices]
            weights = self.weights(z[indices], n_old)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
        return state


@dataclass(frozen=True)
class QualityModel:
    """A trained logistic regression model with one weight per feature."""

    features: NgramFeatureHasher
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        model_row = spark.read.parquet(path).first()
        return cls(
            NgramFeatureHasher(**model_row["features"].asDict()),
            np.array(model_row["weights"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table, so that later corpora can be scored consistently."""
        model_table = pa.table(
            {"features": [asdict(self.features)], "weights": [self.weights]}
        )
        spark.createDataFrame(model_table).write.parquet(path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, from a sparse dot product over the full `text` only.

        A null or empty text is scored by the bias term alone. Rows are scored independently, without a
        shuffle, so duplicate rows get identical scores and empty input gives empty output. An existing
        `score` column is replaced.
        """
        features = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = (
                broadcast_weights.value[indices] @ values
                for indices, values in features.vectors(texts)
            )
            return pa.array(_sigmoid(np.fromiter(margins, np.float64, len(texts))))

        return unpack_rows(
            pack_rows(docs, score=arrow_udf(score_batch, "double")("text")), "score"
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramFeatureHasher = NgramFeatureHasher(),
    ftrl: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = 4,
    learners: int = 8,
    max_examples: int = 50_000,
) -> QualityModel:
    """Train a model to predict `label` (0 or 1) from `text`, joining `labels` to `docs` on `doc_id`.

    At most `max_examples` labels are sampled by a hash of their ids and partitioned across
    `learners` tasks. Only the fixed-size model is collected to the driver.

    Null labels and null ids are ignored. Multiple labels for an id are averaged, and multiple texts
    for an id are deduplicated to one. With no training examples, every text scores 0.5.
    """
    examples = _prepare_examples(docs, labels, features, learners, max_examples)
    state = np.zeros((2, features.size))
    for _ in range(epochs):
        state = _train_epoch(examples, state, features, ftrl, learners)
    return QualityModel(features, ftrl.weights(*state))


def _prepare_examples(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramFeatureHasher,
    learners: int,
    max_examples: int,
) -> DataFrame:
    """Sample the training texts and hash them once for all epochs, with one partition per learner."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(TEXT_BATCH_SIZE):
                buckets, repeat_ratios = zip(*features.hashed(chunk["text"]))
                feature_columns = {
                    "buckets": [text_buckets.tobytes() for text_buckets in buckets],
                    "repeats": list(repeat_ratios),
                }
                yield pa.record_batch(
                    {"learner": chunk["learner"], "label": chunk["label"]}
                    | feature_columns
                )

    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    mean_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    sampled_labels = materialize(
        mean_labels.orderBy("draw", "doc_id").limit(max_examples), "training-labels"
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    assigned_docs = labeled_docs.withColumn(
        "learner", pmod("draw", lit(learners)).cast("int")
    )
    sort_keys = ["learner", "draw", "doc_id"]
    deduplicated_docs = first_per_group(
        assigned_docs.repartitionById(learners, "learner"),
        sort_keys,
        [xxhash64("text")],
    )
    schema = "learner int, label double, buckets binary, repeats array<double>"
    return checkpoint_to_scratch(
        deduplicated_docs.sortWithinPartitions(sort_keys).mapInArrow(hash_texts, schema)
    )


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    features: NgramFeatureHasher,
    ftrl: FtrlOptimizer,
    learners: int,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                learner.as_py(),
                features.vector(
                    np.frombuffer(buckets.as_py(), np.int32), repeat_ratios.as_py()
                ),
                label.as_py(),
            )
            for batch in batches
            for learner, label, buckets, repeat_ratios in zip(*batch.columns)
        )
        for _, learner_rows in groupby(rows, key=lambda row: row[0]):
            z_delta, n_delta = (
                ftrl.learn(broadcast_state.value, (row[1:] for row in learner_rows))
                - broadcast_state.value
            )
            updated_indices = np.flatnonzero(z_delta)
            yield pa.record_batch(
                {
                    "feature": updated_indices,
                    "z": z_delta[updated_indices],
                    "n": n_delta[updated_indices],
                }
            )

    # Decimal sums are exact, so the model does not depend on the order in which tasks finish.
    mean_exprs = [
        (F.sum(col(name).cast("decimal(28,14)")).cast("double") / learners).alias(name)
        for name in "zn"
    ]
    deltas = (
        examples.mapInArrow(train_partition, "feature long, z double, n double")
        .groupBy("feature")
        .agg(*mean_exprs)
        .toArrow()
    )
    broadcast_state.unpersist()
    state = state.copy()
    state[:, deltas["feature"].to_numpy()] += [
        deltas["z"].to_numpy(),
        deltas["n"].to_numpy(),
    ]
    return state


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
