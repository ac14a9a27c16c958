"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded sample with
FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013), whose L1 and L2 penalties
leave most of them at zero. In each epoch, every shard of the sample is trained in its own task and Spark
averages the updates. Probabilities are calibrated by temperature scaling on a held-out part of the sample.
N-grams are hashed, so the model size does not depend on the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    get,
    lit,
    when,
    xxhash64,
)

from tracklake.llm.arrays import (
    Columns,
    iter_chunks,
    map_text_chunks,
    offsets,
    reduce_segments,
    find_runs,
    encode_utf8,
)
from tracklake.sources.scratch import ScratchTable

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_CHUNK_BYTES = 1 << 16
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.01, 100, 161)

_Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _fold_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


# Code point offsets for alphabetic scripts that lowercase letters and map other characters to a space.
_FOLD_OFFSETS = np.array(
    [*(_fold_character(chr(code)) - code for code in range(0x2100)), 0]
).astype(np.uint32)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and FTRL hyperparameters.

    At most ``examples_per_language`` distinct, untruncated texts are sampled by hash for each language. Training
    fails on more than ``max_languages`` labels, which bounds the model size at one megabyte per language.
    """

    examples_per_language: int = 2000
    max_languages: int = 200
    epochs: int = 3
    shards: int = 4
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier with one IDF value per feature and a feature-by-language ``weights`` matrix."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, using only its text.

        The prediction is ``UNDETERMINED`` with score 0 if the text is null or has no letters, or if the model
        had no training data. Ties go to the first language in alphabetical order.
        """
        if not self.languages:
            return documents.select(
                "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
            )
        prediction = map_text_chunks(
            self._guess, "lang string, score double", _CHUNK_BYTES
        )
        return documents.select(
            "doc_id", _has_letter().alias("readable"), prediction.alias("guess")
        ).select(
            "doc_id",
            when(col("readable"), col("guess.lang"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(col("readable"), col("guess.score")).otherwise(0.0).alias("score"),
        )

    def logits(self, texts: list[bytes]) -> np.ndarray:
        """Return the uncalibrated score of each text for each language."""
        features, values, bounds = _tf_idf(texts, self.idf)
        weights = self.weights.take(features, axis=0)
        return np.array(
            [values[low:high] @ weights[low:high] for low, high in pairwise(bounds)],
            float,
        )

    def _guess(self, texts: list[bytes]) -> Columns:
        probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
        return {
            "lang": [self.languages[idx] for idx in probs.argmax(axis=1)],
            "score": probs.max(axis=1),
        }


def train_language_model(
    labelled_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows with no label or no letters. The training set may be empty."""
    valid_df = labelled_df.where(col("lang").isNotNull() & _has_letter())
    valid_df = valid_df.select(
        col("lang").cast("string"),
        encode_utf8().alias("text"),
        xxhash64("text").alias("draw"),
    )
    counts_df = valid_df.groupBy("lang").agg(approx_count_distinct("draw"))
    lang_counts = dict(sorted(counts_df.take(training.max_languages + 1)))
    if len(lang_counts) > training.max_languages:
        raise ValueError(f"There are more than {training.max_languages} languages.")
    model = LanguageModel(
        tuple(lang_counts),
        _compute_idf(valid_df),
        np.zeros((_NUM_FEATURES, len(lang_counts)), np.float32),
    )
    if not lang_counts:
        return model
    with ScratchTable(
        _sample_per_language(valid_df, lang_counts, training.examples_per_language)
    ) as sample:
        is_holdout = col("place") % _CALIBRATE_EVERY == 0
        model = replace(
            model, weights=_fit(sample.frame.where(~is_holdout), model, training)
        )
        return replace(
            model,
            temperature=_calibrate_temperature(sample.frame.where(is_holdout), model),
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_idf(documents: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES + 1)
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                np.add.at(doc_freqs, _count_ngrams(chunk)[0], 1.0)
            doc_freqs[-1] += len(batch)
        yield _to_sparse_batch(doc_freqs)

    doc_freqs = _sum_sparse_batches(
        documents.select("text"), count_doc_freqs, _NUM_FEATURES + 1
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(
    df: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample each language's lowest-hash texts. A hash prefilter limits the sort to about twice the sample size."""
    label = (array_position(lit(list(lang_counts)), col("lang")) - 1).cast("int")
    fractions = lit(
        [2.0 * max_examples / max(count, 1) for count in lang_counts.values()]
    )
    sampled_df = df.withColumn("label", label).where(
        col("draw") / 2.0**64 + 0.5 <= get(fractions, col("label"))
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked_df = sampled_df.dropDuplicates(["label", "draw"]).select(
        "label", "text", row_number.alias("place")
    )
    return ranked_df.where(col("place") <= max_examples)


def _fit(
    train_df: DataFrame, model: LanguageModel, training: TrainingConfig
) -> np.ndarray:
    """Fit the weights with FTRL, which accumulates adjusted gradients (z) and squared gradients (n) per weight."""
    sharded_df = train_df.repartitionById(
        training.shards, col("place")
    ).sortWithinPartitions("place", "label")
    state = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(training.epochs):
        deltas = _sum_sparse_batches(
            sharded_df, partial(_train_shard, state, model.idf, training), state.size
        )
        state = state + (deltas / training.shards).astype(np.float32).reshape(
            state.shape
        )
    return _proximal_weights(*state, training)


def _train_shard(
    start: np.ndarray,
    idf: np.ndarray,
    training: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state = start.copy()
    for batch in batches:
        labels = iter(batch["label"].to_pylist())
        for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
            all_features, all_values, bounds = _tf_idf(chunk, idf)
            for low, high in pairwise(bounds):
                features = all_features[low:high]
                values = all_values[low:high]
                z, n = state.take(features, axis=1)
                weights = _proximal_weights(z, n, training)
                errors = np.exp(_log_softmax(values @ weights))
                errors[next(labels)] -= 1
                gradient = np.outer(values, errors)
                new_n = n + gradient**2
                state[0, features] = (
                    z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(n)) / training.alpha * weights
                )
                state[1, features] = new_n
    yield _to_sparse_batch(state - start)


def _proximal_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    soft_thresholded = np.clip(z, -training.l1, training.l1) - z
    return soft_thresholded / (
        (training.beta + np.sqrt(n)) / training.alpha + training.l2
    )


def _calibrate_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss. Label smoothing stops perfect predictions driving it to 0."""
    if not (num_examples := holdout_df.count()):
        return 1.0
    smoothing = 1 / (num_examples + 2)
    smoothed_labels = np.eye(len(model.languages)) * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.concatenate(
                [
                    model.logits(chunk)
                    for chunk in iter_chunks(batch["text"], _CHUNK_BYTES)
                ]
            )
            targets = smoothed_labels[batch["label"].to_numpy()]
            yield _to_sparse_batch(
                np.array(
                    [
                        -(targets * _log_softmax(logits / temp)).sum()
                        for temp in _TEMPERATURES
                    ]
                )
            )

    return float(
        _TEMPERATURES[
            _sum_sparse_batches(holdout_df, compute_losses, len(_TEMPERATURES)).argmin()
        ]
    )


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values)
    return pa.record_batch(
        {"cell": indices, "value": values.ravel()[indices].astype(float)}
    )


def _sum_sparse_batches(df: DataFrame, partition_fn: _Task, size: int) -> np.ndarray:
    """Sum the per-partition sparse arrays of length ``size`` in Spark, so the driver collects only the total."""
    summed_df = (
        df.mapInArrow(partition_fn, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    sparse = summed_df.toArrow()
    dense = np.zeros(size)
    dense[sparse["cell"].to_numpy()] = sparse["value"].to_numpy()
    return dense


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _tf_idf(
    texts: list[bytes], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, L2-normalized TF-IDF values and per-text offsets."""
    features, counts, bounds = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return (
        features,
        values
        / np.repeat(
            np.sqrt(reduce_segments(np.add, values**2, bounds)), np.diff(bounds)
        ),
        bounds,
    )


def _count_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams, their counts and per-text offsets."""
    padded = [
        f" {text.decode(errors='replace')}" + " " * (MAX_NGRAM_SIZE - 1)
        for text in texts
    ]
    lengths = [len(text) for text in padded]
    code_points = np.frombuffer(
        "".join([*padded, " " * MAX_NGRAM_SIZE]).encode("utf-32-le"), "<u4"
    )
    code_points = code_points + _FOLD_OFFSETS.take(code_points, mode="clip")
    key_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    ends = offsets(lengths)[1:]
    keys = np.empty((MAX_NGRAM_SIZE, ends[-1]), np.uint32)
    rolling_hashes = np.zeros(ends[-1], np.uint32)
    for step in range(MAX_NGRAM_SIZE):
        rolling_hashes ^= code_points[step : step + len(rolling_hashes)]
        rolling_hashes *= np.uint32(0x9E3779B1)
        np.right_shift(rolling_hashes, 32 - _FEATURE_BITS, out=keys[step])
    # N-grams that start in a text's trailing padding would cross into the next text, so count them as spaces.
    for pad_offset in range(1, MAX_NGRAM_SIZE):
        keys[:, ends - pad_offset] = keys[0, 0]
    keys |= np.repeat(key_prefixes[:-1], lengths)
    keys = np.sort(keys, axis=None)
    starts, counts = find_runs(keys)
    unique_keys = keys[starts]
    return (
        (unique_keys & _NUM_FEATURES - 1).astype(np.intp),
        counts,
        np.searchsorted(unique_keys, key_prefixes),
    )
