"""Quality classifier using a support vector machine with naive Bayes features (NBSVM).

Follows Wang and Manning (2012). Each n-gram indicator is scaled by its log-count ratio between the
two classes, computed over all labelled rows. A linear model with hinge loss is fitted to a bounded
sample of these vectors by dual coordinate descent (Hsieh et al., 2008). A sigmoid fitted to
cross-validated margins converts margins to probabilities (Platt, 1999).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from feedwatch.llm.batches import (
    map_text_batches,
    slice_by_size,
    limit_arrow_batch_size,
)
from feedwatch.llm.documents import sanitize_text
from feedwatch.llm.ngrams import ngram_indicators
from feedwatch.llm.steps import materialize_step
from feedwatch.operators.joins import skew_join

_SLICE_BYTES = 1 << 18
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.1
# Broadcast up to this many labels (about 30 MB) to avoid shuffling the texts in the join.
_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: feature log-count ``ratios``, plus ``weights`` and ``bias`` in log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return P(label = 1) for the full text. Null or blank texts use only the bias."""
        broadcast_params = spark.sparkContext.broadcast(
            (self.weights * self.ratios, self.ratios**2)
        )
        bias = self.bias
        feature_bits = len(self.ratios).bit_length() - 1

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, features = ngram_indicators(texts, feature_bits)
            dot_products, sq_norms = (
                np.bincount(text_indices, param[features], len(texts))
                for param in broadcast_params.value
            )
            return pa.array(
                _sigmoid(
                    dot_products / np.sqrt(np.where(sq_norms > 0, sq_norms, 1)) + bias
                )
            )

        return map_text_batches(score_batch, "double", text, slice_bytes=_SLICE_BYTES)


def labelled_texts(docs: DataFrame, labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labelled 0 or 1 in ``labels_df``.

    Labels are deduplicated. A document with both labels produces one row for each.
    """
    valid_labels_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    valid_labels_df = valid_labels_df.filter(col("label").isin(0, 1))
    texts_df = docs.select("doc_id", "text")
    if valid_labels_df.count() <= _BROADCAST_LABELS:
        return texts_df.join(broadcast(valid_labels_df.distinct()), "doc_id")
    return skew_join(texts_df, valid_labels_df.distinct(), "doc_id")


def fit_quality(
    labelled_df: DataFrame,
    feature_bits: int = 18,
    cost: float = 1.0,
    max_fit_rows: int = 16_000,
    max_fit_bytes: int = 64 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on rows with ``doc_id``, ``text`` and a ``label`` of 0 or 1.

    Rows with any other label are dropped, null text is treated as empty, and duplicate rows are
    all counted. The id is only used for sampling, and other columns are ignored. With one class,
    all scores are biased towards that class; with no rows, all scores are 0.5.

    Args:
        labelled_df: The training rows.
        feature_bits: N-grams are hashed to ``2**feature_bits`` features, which bounds model size.
        cost: The SVM parameter C, the weight of the hinge loss relative to the L2 penalty.
        max_fit_rows: Maximum number of rows for coordinate descent, sampled by hash.
        max_fit_bytes: Maximum total text size of the sample. Texts are never truncated.
        seed: Random seed. The same seed produces the same model.
    """
    sample_hash = xxhash64(lit(seed), "doc_id", "text", "label").alias("draw")
    train_df = labelled_df.select(
        sample_hash, col("label").cast("int"), sanitize_text().alias("text")
    )
    train_df = materialize_step(train_df.filter(col("label").isin(0, 1)), "labelled")
    ratios = log_count_ratios(train_df, feature_bits)
    broadcast_ratios = train_df.sparkSession.sparkContext.broadcast(ratios)

    def extract_features(texts: pa.Array) -> pa.Array:
        text_indices, features = ngram_indicators(texts, feature_bits)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), features.astype(np.int32)
        )

    def fit_svm(sample: pa.Table) -> pa.Table:
        order = np.argsort(sample["draw"].to_numpy())
        examples = sample["features"].to_numpy()[order]
        signs = sample["label"].to_numpy()[order] * 2.0 - 1
        weights, bias = _fit_calibrated_svm(
            examples, signs, broadcast_ratios.value, cost
        )
        return pa.table({"weights": [weights.tobytes()], "bias": [bias]})

    features = map_text_batches(
        extract_features, "array<int>", "text", slice_bytes=_SLICE_BYTES
    ).alias("features")
    sample_df = _sample(train_df, max_fit_rows, max_fit_bytes).select(
        "draw", "label", features
    )
    model_rows = (
        sample_df.groupBy()
        .applyInArrow(fit_svm, "weights binary, bias double")
        .collect()
    )
    if not model_rows:
        return QualityModel(ratios, np.zeros_like(ratios), 0.0)
    return QualityModel(
        ratios, np.frombuffer(model_rows[0].weights), model_rows[0].bias
    )


def log_count_ratios(df: DataFrame, feature_bits: int) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to class 0.

    Unseen features are uninformative and get a ratio of 0.
    """
    limit_arrow_batch_size(df.sparkSession)
    num_features = 1 << feature_bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * num_features, np.int64)
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                text_indices, features = ngram_indicators(
                    batch["text"][chunk], feature_bits
                )
                np.add.at(
                    totals,
                    batch["label"][chunk].to_numpy()[text_indices] * num_features
                    + features,
                    1,
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "rows": totals[totals > 0]}
        )

    partial_counts_df = df.select("label", "text").mapInArrow(
        count_features, "cell bigint, rows bigint"
    )
    table = partial_counts_df.groupBy("cell").agg(F.sum("rows").alias("rows")).toArrow()
    counts = np.zeros((2, num_features))
    counts.flat[table["cell"].to_numpy()] = table["rows"].to_numpy()
    log_freq_neg, log_freq_pos = np.log(
        (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    )
    return np.where(counts.any(axis=0), log_freq_pos - log_freq_neg, 0)


def _sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return the distinct rows with the lowest ``draw`` hashes, within the row and byte limits."""
    size = octet_length("text")
    df = df.filter(size <= max_bytes)
    sizes_df = df.select("draw", size.alias("size")).distinct()
    candidates = sizes_df.orderBy("draw").limit(max_rows).toArrow()
    selected_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    return df.filter(
        col("draw") <= int(max(selected_hashes, default=0))
    ).dropDuplicates(["draw"])


def _fit_calibrated_svm(
    examples: np.ndarray, signs: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    folds = np.arange(len(signs)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(signs))
    for fold in range(_CALIBRATION_FOLDS):
        is_train = folds != fold
        weights, bias = dual_coordinate_descent(
            examples[is_train], signs[is_train], ratios, cost
        )
        margins[~is_train] = [
            weights[features] @ _unit_vector(features, ratios) + bias
            for features in examples[~is_train]
        ]
    slope, intercept = _fit_platt_scaling(margins, signs > 0)
    weights, bias = dual_coordinate_descent(examples, signs, ratios, cost)
    return slope * weights, float(slope * bias + intercept)


def dual_coordinate_descent(
    examples: Sequence[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Each example is an array of feature indices, representing their L2-normalised ``ratios``.
    """
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(signs)
    rng = np.random.RandomState(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(signs)).tolist():
            features, sign = examples[i], float(signs[i])
            vector = _unit_vector(features, ratios)
            gradient = sign * (float(weights.take(features) @ vector) + bias) - 1
            dual = min(
                max(duals[i] - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            if step := (dual - duals[i]) * sign:
                weights[features] += step * vector
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def _unit_vector(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    vector = ratios.take(features)
    return vector / (float(vector @ vector) ** 0.5 or 1)


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the log-odds slope (always positive) and intercept, regularised towards 2 and 0."""
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    targets = np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = coefs = np.array([2.0, 0.0])
    # Use an upper bound on the Hessian so that a step cannot overshoot.
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    for _ in range(500):
        gradient = inputs.T @ (_sigmoid(inputs @ coefs) - targets) + coefs - prior
        coefs = coefs - np.linalg.solve(hessian_bound, gradient)
    return coefs if coefs[0] > 0 else prior


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
