"""Scores text quality using positive-unlabelled (PU) learning, with trusted texts as positives.

The corpus is a mixture of high-quality (positive) and low-quality (negative) texts; the class prior
is the positive fraction. The negative-class loss on the corpus, minus the prior times that loss on
the trusted texts, is an unbiased estimate of the risk on the unlabelled negatives. Training
minimises the non-negative PU risk, which clamps this estimate at zero (Kiryo et al., 2017). The
prior is estimated from the top-scoring texts (Garg et al., 2021).

The model is linear in how far a text's statistics fall outside the typical range of the trusted
texts. It uses no vocabulary, so it applies to any language that the trusted texts cover.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from txnlake.errors import MissingInputError
from txnlake.llm import arrays
from txnlake.llm.scratch import scratch
from txnlake.llm.tasks import add_columns, map_batches
from txnlake.sources.files import Folder

_MODEL_FILE = "quality_model.json"

# Byte classes whose frequencies are used as features: lowercase, uppercase, digits, spaces and
# tabs, line breaks, sentence-ending punctuation, other punctuation, symbols and non-ASCII bytes.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".!?",
    b",;:'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 9

_CORPUS_PASSES = 3
_STEPS, _STEP_SIZE = 300, 0.1
# L2 regularisation strength, relative to the loss summed over the trusted texts.
_PENALTY = 0.5
# With 95% confidence, every tail fraction in a sample of size n is accurate to this / sqrt(n).
_SHARE_ERROR_COEFFICIENT = 1.36
# Top-scoring fractions of the trusted texts that set the thresholds for estimating the prior.
_TOP_SHARES = np.linspace(0.2, 1, 81)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Linear quality model: per-statistic centre and spread, deviation weights and class prior."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return log-scaled deviations above and below the typical range, plus a bias term."""
        standardised = (statistics - self.centre) / self.spread
        deviations = np.log1p(
            np.maximum(np.hstack([standardised, -standardised]) - 1, 0)
        )
        return np.column_stack([deviations, np.ones(len(deviations))])

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add a `score` column in [0, 1] based only on `text`. Null text is treated as empty."""

        def score_batch(texts: pa.Array) -> list:
            return [
                _sigmoid(
                    (self.features(extract_text_features(texts)) * self.weights).sum(
                        axis=1
                    )
                )
            ]

        return add_columns(docs_df, score_batch, "score double", col("text"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path` so that later crawls can be scored consistently."""
        content = json.dumps(asdict(self), default=np.ndarray.tolist)
        Folder(spark, path).write_text(_MODEL_FILE, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the model last saved to `path`. Raises `MissingInputError` if there is none."""
        content = Folder(spark, path).read_text(_MODEL_FILE)
        if content is None:
            raise MissingInputError(f"there is no quality model at {path}")
        params = json.loads(content)
        vectors = (np.array(params[name]) for name in ("centre", "spread", "weights"))
        return cls(*vectors, params["prior"])


def train_quality_model(
    docs_df: DataFrame, trusted_df: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train with all of `docs_df` as unlabelled data and the ids in `trusted_df` as positives.

    Gradient descent uses at most `sample_rows` texts from each of the trusted and unlabelled sets.
    Before each round, a full pass over the corpus estimates the prior and corrects the unlabelled
    sample's loss and gradient to match those of the corpus.

    Duplicate documents count once per occurrence; duplicate trusted ids count once. Rows with a
    null `doc_id` are never trusted. With no trusted documents there is no training signal, and
    every text scores 1.
    """
    with scratch(docs_df.sparkSession) as checkpoint:
        corpus_df = docs_df.select("doc_id", "text")
        corpus_df = add_columns(
            corpus_df, _extract_packed_features, "statistics binary", col("text")
        )
        corpus_df = checkpoint(corpus_df.drop("text"))
        trusted_stats = _sample_features(
            corpus_df.join(trusted_df.select("doc_id"), "doc_id", "left_semi"),
            sample_rows,
        )
        weights = np.zeros(2 * _NUM_FEATURES + 1)
        if not len(trusted_stats):
            weights[-1] = np.inf
            return QualityModel(
                np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), weights, 1.0
            )

        model = QualityModel(
            np.median(trusted_stats, axis=0),
            trusted_stats.std(axis=0) + 0.01,
            weights,
            1.0,
        )
        positives = model.features(trusted_stats)
        unlabelled = model.features(_sample_features(corpus_df, sample_rows))
        model = replace(model, weights=_fit_logistic_regression(positives, unlabelled))
        for _ in range(_CORPUS_PASSES):
            prior, corpus_loss = _estimate_prior_and_loss(corpus_df, model, positives)
            correction = corpus_loss - _compute_negative_class_loss(
                unlabelled, model.weights
            )
            weights = _minimise_risk(
                positives, unlabelled, prior, correction, model.weights
            )
            model = replace(model, weights=weights, prior=prior)
    return model


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute byte-class frequency, entropy, word length and repetition features for each text."""
    data, offsets = arrays.flatten_bytes(texts)
    sizes = np.maximum(np.diff(offsets), 1)[:, None]
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    entropy = -(byte_counts / sizes * np.log(np.maximum(byte_counts, 1) / sizes)).sum(
        axis=1
    )

    word_counts, word_hashes, word_lengths = arrays.split_words(data, offsets)
    row_idx = arrays.lengths_to_row_indices(word_counts)

    def mean_per_word(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(word_counts, 1)

    def count_occurrences(
        rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(
            (rows.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))
        )
        run_starts, run_lengths = arrays.find_runs(keys)
        return rows[run_starts], run_lengths

    unique_word_rows, word_freqs = count_occurrences(row_idx, word_hashes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unique_word_rows, word_freqs - 1)
    trigrams = (
        word_hashes[:-2] * arrays.GOLDEN_GAMMA + word_hashes[1:-1]
    ) * arrays.GOLDEN_GAMMA + word_hashes[2:]
    in_same_text = row_idx[2:] == row_idx[:-2]
    trigram_rows, trigram_freqs = count_occurrences(
        row_idx[2:][in_same_text], trigrams[in_same_text]
    )
    return np.column_stack(
        [
            byte_counts @ _BYTE_CLASS_MATRIX / sizes,
            entropy,
            np.log1p(word_counts),
            np.log1p(mean_per_word(row_idx, word_lengths)),
            mean_per_word(row_idx, word_lengths <= 3),
            mean_per_word(row_idx[word_lengths > 16]),
            mean_per_word(unique_word_rows),
            max_repeats / np.maximum(word_counts, 1),
            mean_per_word(
                row_idx[1:][
                    (word_hashes[1:] == word_hashes[:-1])
                    & (row_idx[1:] == row_idx[:-1])
                ]
            ),
            mean_per_word(trigram_rows, trigram_freqs - 1),
        ]
    ).astype(np.float32)


def _extract_packed_features(texts: pa.Array) -> list:
    statistics = extract_text_features(texts).ravel()
    return [
        arrays.build_binary_column(
            statistics, np.arange(len(texts) + 1) * _NUM_FEATURES
        )
    ]


def _unpack_features(statistics: pa.Array) -> np.ndarray:
    return (
        arrays.flatten_bytes(statistics)[0]
        .view(np.float32)
        .reshape(-1, _NUM_FEATURES)
        .astype(float)
    )


def _sample_features(corpus_df: DataFrame, max_rows: int) -> np.ndarray:
    """Sample up to `max_rows` feature rows by hash, so partitioning doesn't affect the result."""
    sample_key = xxhash64("doc_id", "statistics") / 2.0**64 + 0.5
    candidates_df = corpus_df.filter(
        sample_key <= 2 * max_rows / max(corpus_df.count(), 1)
    )
    sample = (
        candidates_df.orderBy(sample_key).limit(max_rows).select("statistics").collect()
    )
    return _unpack_features(
        pa.array([bytes(row.statistics) for row in sample], pa.binary())
    )


def _estimate_prior_and_loss(
    corpus_df: DataFrame, model: QualityModel, positives: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the class prior and evaluate `_compute_negative_class_loss` in one corpus pass.

    The ratio of the corpus fraction to the trusted fraction above any score threshold is an upper
    bound on the prior, and is tight when no negatives score above the threshold. The estimate is
    the bound that is lowest once its sampling error is added.
    """
    margins = positives @ model.weights
    thresholds = np.quantile(margins, 1 - _TOP_SHARES) - 1e-9

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in filter(len, batches):
            features = model.features(_unpack_features(batch["statistics"]))
            counts_above = ((features @ model.weights)[:, None] >= thresholds).sum(
                axis=0
            )
            loss = _compute_negative_class_loss(features, model.weights) * len(batch)
            values = np.concatenate([[len(batch)], counts_above, loss])
            yield [np.arange(len(values)), values]

    totals = map_batches(
        corpus_df.select("statistics"), compute_partial_sums, "term long, value double"
    )
    num_rows, *totals = (
        row[1] for row in sorted(totals.groupBy("term").sum("value").collect())
    )
    corpus_fraction, loss = np.split(np.array(totals) / num_rows, [len(thresholds)])
    trusted_fraction = (margins[:, None] >= thresholds).mean(axis=0)
    error = _SHARE_ERROR_COEFFICIENT * (len(margins) ** -0.5 + num_rows**-0.5)
    best_idx = np.argmin((corpus_fraction + error) / trusted_fraction)
    # Round away floating-point differences from summation order to keep runs reproducible.
    return min(
        1.0, float(corpus_fraction[best_idx] / trusted_fraction[best_idx])
    ), loss.round(8)


def _compute_negative_class_loss(
    features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the mean sigmoid loss with all texts labelled negative, followed by its gradient."""
    scores = _sigmoid(features @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ features) / len(features)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a trusted-vs-unlabelled logistic regression, which ranks well and needs no prior."""
    features = np.vstack([positives, unlabelled])
    is_trusted = np.arange(len(features)) < len(positives)
    sample_weights = np.where(is_trusted, 1 / len(positives), 1 / len(unlabelled))
    weights = np.zeros(features.shape[1])
    ridge = 1 / np.sqrt(len(positives))
    for _ in range(8):
        scores = _sigmoid(features @ weights)
        gradient = (sample_weights * (scores - is_trusted)) @ features + ridge * weights
        hessian = (features.T * (sample_weights * scores * (1 - scores))) @ features
        weights -= np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
    return weights


def _minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    correction: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk by gradient descent with momentum and step size decay."""
    weights = initial_weights.copy()
    momentum = np.zeros_like(initial_weights)
    for step in range(_STEPS):
        positive_term = prior * _compute_negative_class_loss(positives, weights)
        negative_risk = (
            _compute_negative_class_loss(unlabelled, weights)
            + correction
            - positive_term
        )
        is_overfitted = (
            negative_risk[0] + correction[1:] @ (weights - initial_weights) < 0
        )
        gradient = (0 if is_overfitted else negative_risk[1:]) - positive_term[1:]
        momentum = 0.8 * momentum + gradient + _PENALTY / len(positives) * weights
        weights -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * momentum
            / (np.linalg.norm(momentum) + 1e-12)
        )
        # Clamp the weights so that deviating from the trusted texts never raises a score.
        weights[:-1] = np.minimum(weights[:-1], 0)
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
