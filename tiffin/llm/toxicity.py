"""Score toxicity by compression distance.

Each window of a text is compressed with one dictionary trained on toxic text and another trained on non-toxic
text. Windows where the toxic dictionary saves at least a threshold number of bytes count as evidence, and logistic
regression maps that evidence and the text length to a probability. The threshold and weights are calibrated on all
labelled documents, each compressed with out-of-fold dictionaries to avoid leakage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    log1p,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from tiffin.llm.batches import map_texts
from tiffin.llm.dictionaries import (
    NUM_FOLDS,
    DictionaryPair,
    DictionaryTrainer,
    assign_fold,
)
from tiffin.operators.groups import union_all
from tiffin.operators.joins import fits_broadcast
from tiffin.storage.workspace import materialize_as_table

TOXICITY_THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 8 << 20

# Candidate thresholds for calibration, in bytes saved per window.
_SAVINGS_THRESHOLDS = (2, 4, 7, 10, 14)
# Bin width of the calibration histogram over log bytes saved and log word count.
_CALIBRATION_BIN_WIDTH = 0.125
# With no labels, the prior gives every text a score of about 0.05.
_PRIOR_WEIGHTS = (-3.0, 0.0, 0.0, 0.0)
_PRIOR_STRENGTH = 0.05
# Labelled sets are often far more toxic than the corpus. That base rate alone must never get a text rejected.
_MAX_SCORE_WITHOUT_EVIDENCE = 0.2
_SAMPLE_LANES = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries (at most 32 kB each), a per-window byte savings threshold, and regression weights."""

    dictionaries: DictionaryPair
    threshold: int
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using all its windows. Null and empty texts have no evidence."""
        return map_texts(self.score_texts, "double", text)

    def score_texts(self, texts: list[bytes]) -> np.ndarray:
        word_counts, bytes_saved = self.dictionaries.savings(texts, [self.threshold])
        probs = _sigmoid(
            _features(np.log1p(bytes_saved[:, 0]), np.log1p(word_counts)) @ self.weights
        )
        return np.where(
            bytes_saved[:, 0] > 0, probs, np.minimum(probs, _MAX_SCORE_WITHOUT_EVIDENCE)
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in ``labels`` (doc_id, toxic: 0 or 1).

    The dictionaries are trained on a deterministic sample of at most ``sample_documents`` whole texts and
    ``sample_bytes`` per class. Calibration uses every labelled document. Label rows with a null are ignored, and an
    id with conflicting labels is treated as toxic. With no labels, or no toxic labels, all texts score low.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels = materialize_as_table(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        )
    )
    documents = documents.select("doc_id", "text")
    trainer = DictionaryTrainer(
        *_sample_texts(documents, labels, sample_documents, sample_bytes)
    )
    histogram = _calibration_cells(
        documents,
        labels,
        [trainer.train(without_fold=fold) for fold in range(NUM_FOLDS)],
    )
    fits = [
        _fit_logistic_regression(histogram[histogram[:, 0] == index, 1:])
        for index in range(len(_SAVINGS_THRESHOLDS))
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return ToxicityModel(
        trainer.train(), _SAVINGS_THRESHOLDS[best_index], fits[best_index][1]
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the unmodified rows whose text scores below ``threshold``. Only the text column affects the score."""
    return documents.filter(model.score(col("text")) < threshold)


def _sample_texts(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> list[list[bytes]]:
    """Return non-toxic and toxic texts, sampled deterministically by a hash of doc_id."""
    id_hash = xxhash64("doc_id")
    sampled_labels = union_all(
        labels.filter(col("toxic") == toxic).orderBy(id_hash).limit(max_documents)
        for toxic in (False, True)
    )
    max_bucket_bytes = max_bytes // _SAMPLE_LANES
    bucket_window = Window.partitionBy(
        "toxic", pmod(id_hash, lit(_SAMPLE_LANES))
    ).orderBy(id_hash)
    rows = (
        documents.filter(octet_length("text").between(1, max_bucket_bytes))
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumn("bytes_so_far", F.sum(octet_length("text")).over(bucket_window))
        .filter(col("bytes_so_far") <= max_bucket_bytes)
        .select("toxic", col("text").cast("binary"))
        .collect()
    )
    return [
        sorted(bytes(text) for toxic, text in rows if toxic == label)
        for label in (False, True)
    ]


def _calibration_cells(
    documents: DataFrame, labels: DataFrame, by_fold: list[DictionaryPair]
) -> np.ndarray:
    """Return rows of (threshold index, label, log bytes saved, log word count, document count).

    Texts are never shuffled: if the labels are too large to broadcast, savings are computed for all documents
    before the join.
    """
    if fits_broadcast(labels):
        documents = documents.join(broadcast(labels), "doc_id", "left_semi")
    savings = map_texts(
        partial(_unseen_savings, by_fold),
        "struct<words: long, saved: array<double>>",
        col("text"),
    )
    labelled_savings = documents.select("doc_id", savings.alias("savings")).join(
        labels, "doc_id"
    )
    by_threshold = labelled_savings.select(
        "toxic",
        "savings.words",
        posexplode("savings.saved").alias("threshold", "saved"),
    )
    bin_cols = [
        (F.round(log1p(name) / _CALIBRATION_BIN_WIDTH) * _CALIBRATION_BIN_WIDTH).alias(
            name
        )
        for name in ("saved", "words")
    ]
    histogram = by_threshold.groupBy("threshold", "toxic", *bin_cols).count().collect()
    return np.array(sorted(histogram), float).reshape(-1, 5)


def _unseen_savings(by_fold: list[DictionaryPair], texts: list[bytes]) -> list[dict]:
    folds = np.array([assign_fold(text) for text in texts])
    word_counts = np.zeros(len(texts), np.int64)
    bytes_saved = np.zeros((len(texts), len(_SAVINGS_THRESHOLDS)))
    for fold, dictionaries in enumerate(by_fold):
        indices = np.flatnonzero(folds == fold)
        word_counts[indices], bytes_saved[indices] = dictionaries.savings(
            [texts[i] for i in indices], _SAVINGS_THRESHOLDS
        )
    return [
        {"words": count, "saved": totals}
        for count, totals in zip(word_counts.tolist(), bytes_saved.tolist())
    ]


def _features(log_saved: np.ndarray, log_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length is only an interaction term, so it has no effect on texts without evidence."""
    has_evidence = log_saved > 0
    return np.column_stack(
        [np.ones(len(log_saved)), has_evidence, log_saved, has_evidence * log_words]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[float, tuple[float, ...]]:
    """Fit count-weighted logistic regression using Newton's method with line search. Return (loss, weights)."""
    toxic, log_saved, log_words, counts = histogram.T
    features = _features(log_saved, log_words)
    prior = np.array(_PRIOR_WEIGHTS)

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _PRIOR_STRENGTH / 2 * np.sum((weights - prior) ** 2)
        return counts @ (np.logaddexp(0, logits) - toxic * logits) + penalty

    weights = prior
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - toxic)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=compute_loss
        )
    return compute_loss(weights), tuple(weights.tolist())
