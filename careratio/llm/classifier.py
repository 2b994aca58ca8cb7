"""A fastText-style text classifier using averaged subword embeddings.

See Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text Classification" (2017).
Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to label probabilities.

The model is trained with stochastic gradient descent (SGD) in a single task, on a sample of
untruncated labelled texts capped by `TrainingConfig.max_rows` and `TrainingConfig.max_bytes`.
Scoring uses the full text of every document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careratio.llm.texts import decoded, map_texts, to_utf8
from careratio.sources.scratch import checkpoint

CHARACTER_NGRAMS = (2, 3, 4)

_WORD_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Fixed embedding indices for two special features: end of text and a repeated-word bigram.
_END, _DOUBLED_WORD = 0, 1


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training sample limits and SGD hyperparameters."""

    hash_bits: int = 18
    dimensions: int = 8
    max_rows: int = 8000
    max_bytes: int = 24 * 2**20
    min_epochs: int = 5
    min_steps: int = 20_000
    learning_rate: float = 1.0
    seed: int = 0


def features(data: bytes, hash_bits: int) -> Iterator[np.ndarray]:
    """Yield a text's embedding indices, including duplicates, in batches of bounded size."""

    def to_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _HASH_MULTIPLIER >> np.uint64(64 - hash_bits)).view(np.int64)

    words = data.split()
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    bigrams = np.where(
        hashes[:-1] == hashes[1:],
        _DOUBLED_WORD,
        to_indices(hashes[:-1] * _HASH_MULTIPLIER + hashes[1:]),
    )
    yield np.concatenate([[_END], to_indices(hashes), bigrams])
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        # Spaces mark word boundaries. An n-gram may start or end with one, but not span it.
        padded = f" {decoded(b' '.join(words[start : start + _WORD_BATCH_SIZE]))} "
        ngrams = code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        in_word = np.ones(len(code_points), bool)
        for size in range(2, max(CHARACTER_NGRAMS) + 1):
            ngrams = ngrams[:-1] * _HASH_MULTIPLIER + code_points[size - 1 :]
            in_word = in_word[:-1] & (
                size == 2 or code_points[size - 2 : -1] != ord(" ")
            )
            if size in CHARACTER_NGRAMS:
                yield to_indices(ngrams[in_word])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


@dataclass(frozen=True)
class Model:
    """Classifier weights: an embedding per hashed feature and an output vector per label (0, 1)."""

    embeddings: np.ndarray
    output: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a two-row Parquet table. `path` must not already exist."""
        layers = {"embeddings": self.embeddings, "output": self.output}
        rows = [
            (name, layer.shape[1], layer.tobytes()) for name, layer in layers.items()
        ]
        weights_df = spark.createDataFrame(
            rows, "layer string, dimensions int, weights binary"
        )
        weights_df.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a saved model from `path`."""
        layers = {
            row.layer: np.frombuffer(row.weights, np.float32).reshape(
                -1, row.dimensions
            )
            for row in spark.read.parquet(path).take(2)
        }
        return cls(**layers)


def fit_sgd(texts: list[bytes], labels: list[int], config: TrainingConfig) -> Model:
    """Fit a model with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.hash_bits, config.dimensions), np.float32)
    output = rng.normal(size=(2, config.dimensions)).astype(np.float32)
    sparse_features = []
    for text in texts:
        all_indices = np.concatenate(list(features(text, config.hash_bits)))
        indices, counts = np.unique(all_indices, return_counts=True)
        sparse_features.append(
            (indices.astype(np.int32), (counts / len(all_indices)).astype(np.float32))
        )

    epochs = max(config.min_epochs, min(config.min_steps // max(len(texts), 1), 100))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        indices, frequencies = sparse_features[example_index]
        vectors = embeddings.take(indices, axis=0)
        hidden = frequencies @ vectors
        error = -_softmax(output @ hidden)
        error[labels[example_index]] += 1
        error *= config.learning_rate * (1 - step / len(order))
        embeddings[indices] = vectors + np.outer(frequencies, error @ output)
        output += np.outer(error, hidden)
    return Model(embeddings, output)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts in hash order, up to `max_rows` and `max_bytes`.

    Returns (`draw`, `text`, `label`), where `draw` is the seeded hash of `doc_id`. `labels` must
    have `doc_id` and `label`. Null ids and labels other than 0 or 1 are ignored, any text larger
    than `max_bytes` is skipped, and rows are deduplicated.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(config.seed)).alias("draw")
    valid_df = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_df = valid_df.select(
        sample_hash, "doc_id", F.col("label").cast("int")
    ).distinct()
    sampled_df = F.broadcast(sampled_df.orderBy("draw", "label").limit(config.max_rows))
    size = F.octet_length("text")
    texts_df = docs.select("doc_id", to_utf8("text").alias("text")).join(
        sampled_df, "doc_id"
    )
    texts_df = (
        texts_df.filter(size <= config.max_bytes)
        .select("draw", "text", "label")
        .distinct()
    )
    texts_df = checkpoint(
        texts_df.withColumn("place", F.struct("draw", "label", F.xxhash64("text")))
    )
    # Compute the cutoff from sizes alone, so texts past the limit are never shuffled to one task.
    sizes_df = (
        texts_df.select("place", size.alias("size"))
        .orderBy("place")
        .limit(config.max_rows)
    )
    sizes_df = sizes_df.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("place"))
    )
    within_limit_df = F.broadcast(sizes_df.filter(F.col("so_far") <= config.max_bytes))
    return texts_df.join(within_limit_df, "place", "semi").drop("place")


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Train on the output of `sample_training_data`. With no labelled text, every score is 0.5."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        model = fit_sgd(
            [text for _, text, _ in rows], [label for *_, label in rows], config
        )
        yield pa.record_batch(
            {"weights": [model.embeddings.tobytes(), model.output.tobytes()]}
        )

    train_df = sample_training_data(docs, labels, config).repartition(1)
    weight_rows = train_df.mapInArrow(fit_partition, "weights binary").collect()
    layers = [
        np.frombuffer(row.weights, np.float32).reshape(-1, config.dimensions)
        for row in weight_rows
    ]
    return Model(*layers) if layers else fit_sgd([], [], config)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1 given only its text.

    Null text is treated as empty, and empty text is scored on the end-of-text feature alone.
    """
    return docs.select(
        "doc_id", _predict_probability(docs.sparkSession, model).alias("score")
    )


def filter_by_score(docs: DataFrame, model: Model, min_score: float) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return docs.filter(_predict_probability(docs.sparkSession, model) >= min_score)


def _predict_probability(spark: SparkSession, model: Model) -> Column:
    hash_bits = len(model.embeddings).bit_length() - 1
    # The output layer is linear, so apply it once to the embedding table instead of per document.
    feature_logits = spark.sparkContext.broadcast(model.output @ model.embeddings.T)

    def score_text(data: bytes) -> float:
        logits, count = np.zeros(2), 0
        for indices in features(data, hash_bits):
            logits += feature_logits.value.take(indices, axis=1).sum(axis=1)
            count += len(indices)
        return float(_softmax(logits / count)[1])

    return map_texts(score_text, "text", "double")
