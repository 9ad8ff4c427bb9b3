"""Score text quality with a Bradley-Terry model trained on pairwise preferences.

A text's raw score is a weighted sum of its features. The probability that one text is preferred to
another is the logistic function of the difference in their raw scores. Raw scores only define a
ranking, so the classification threshold is set at a quantile of the raw scores of the whole corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import map_texts
from martlet.llm.columns import constant
from martlet.llm.text_features import FEATURE_COUNT, text_features
from martlet.operators.frames import literal_rows
from martlet.sources.scratch import materialize

MAX_PAIRS = 40_000
PAIRS_PER_DOCUMENT = 4
SCORE_THRESHOLD = 0.7

L2_PENALTY = 1e-3
NEWTON_STEPS = 30

# Raw scores are binned at this width and clipped to this bound to keep the histogram small.
RAW_SCORE_BIN_WIDTH = 1 / 128
RAW_SCORE_BOUND = 100


@dataclass(frozen=True)
class QualityRanker:
    weights: Sequence[float]
    threshold: float = 0.0  # Minimum passing raw score

    def merit(self) -> Column:
        """Return the raw score: the dot product of the `features` column and the weights."""
        weights = constant(list(self.weights), "array<double>")
        terms = F.zip_with(
            "features", weights, lambda feature, weight: feature * weight
        )
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if score >= `SCORE_THRESHOLD`)."""
        odds_against = F.exp(self.threshold - self.merit()) * (1 / SCORE_THRESHOLD - 1)
        scored_df = features_df.select(
            "doc_id", (1 / (1 + odds_against)).alias("score")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
        )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on the `doc_id` and `quality` (0 or 1) columns of `labels`, then score every document.

    Returns `doc_id`, `score` and `predicted`. The lowest-scoring `reject_share` of rows is
    rejected; by default, the quantile that best separates the labelled texts is used. Weights are
    fitted on at most `max_pairs` positive/negative pairs, and a score depends only on the text.

    Null text is treated as empty. Identical texts get the same score and prediction, regardless of
    id. Labels that are null or have no matching document are ignored. Unless both classes are
    present, all texts tie and pass, or fail if all labels are 0. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    features_df = materialize(extract_features(documents))
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    labelled_df = materialize(features_df.join(valid_labels, "doc_id"))
    ranker = fit_ranker(
        labelled_df, preferences_from_labels(labelled_df, max_pairs), max_pairs
    )
    histogram = raw_score_histogram(ranker, features_df)
    if reject_share is None:
        reject_share = _find_best_reject_share(ranker, histogram, labelled_df)
    return replace(ranker, threshold=raw_score_quantile(histogram, reject_share)).score(
        features_df
    )


def extract_features(documents: DataFrame) -> DataFrame:
    """Return the `doc_id` and text `features` of each row."""
    features = map_texts(documents, text_features, "array<float>")
    return documents.select("doc_id", features.alias("features"))


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build at most `max_pairs` pairs of a `winner` id (quality 1) and a `loser` id (quality 0)."""

    def sample_ids(quality: int) -> list[int]:
        ids = (
            labels.filter(F.col("quality") == quality)
            .select("doc_id")
            .dropna()
            .distinct()
        )
        sampled_ids = ids.orderBy(F.xxhash64("doc_id")).limit(
            math.ceil(max_pairs / PAIRS_PER_DOCUMENT)
        )
        return [row.doc_id for row in sampled_ids.collect()]

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    pairs = []
    for offset in range(PAIRS_PER_DOCUMENT):
        candidate_pairs = zip(
            cycle(positive_ids), islice(cycle(negative_ids), offset, None), strict=False
        )
        pairs += islice(candidate_pairs, max(len(positive_ids), len(negative_ids)))
    return literal_rows(
        labels.sparkSession, pairs[:max_pairs], "winner long, loser long"
    )


def fit_ranker(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit a ranker on a sample of at most `max_pairs` (`winner`, `loser`) id pairs."""
    pairs = preferences.select("winner", "loser").dropna()
    pairs = pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs)
    deduplicated_df = features_df.groupBy("doc_id").agg(F.min("features"))
    for side in ("winner", "loser"):
        pairs = pairs.join(deduplicated_df.toDF(side, f"of_{side}"), side)
    table = pairs.toArrow().sort_by([("winner", "ascending"), ("loser", "ascending")])
    winner_features, loser_features = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("of_winner", "of_loser")
    )
    differences = (winner_features.astype(np.float64) - loser_features).reshape(
        -1, FEATURE_COUNT
    )
    return QualityRanker(_minimise_logistic_loss(differences).tolist())


def raw_score_histogram(ranker: QualityRanker, features_df: DataFrame) -> np.ndarray:
    """Return the row count of each raw score bin, in ascending score order."""
    bins_per_side = round(RAW_SCORE_BOUND / RAW_SCORE_BIN_WIDTH)
    bin_index = F.floor(ranker.merit() / RAW_SCORE_BIN_WIDTH + 0.5) + bins_per_side
    bin_counts = features_df.groupBy(
        F.greatest(F.least(bin_index, F.lit(2 * bins_per_side)), F.lit(0))
    ).count()
    histogram = np.zeros(2 * bins_per_side + 1, np.int64)
    for index, row_count in bin_counts.collect():
        histogram[index] = row_count
    return histogram


def raw_score_quantile(histogram: np.ndarray, quantile: float) -> float:
    """Return the raw score at the bin edge closest to `quantile`, using the middle edge on ties."""
    errors = np.abs(_cumulative_counts(histogram) - quantile * histogram.sum())
    edges = np.flatnonzero(errors == errors.min())
    return float((edges[len(edges) // 2] - 0.5) * RAW_SCORE_BIN_WIDTH - RAW_SCORE_BOUND)


def _cumulative_counts(histogram: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(histogram)])


def _find_best_reject_share(
    ranker: QualityRanker, corpus_histogram: np.ndarray, labelled_df: DataFrame
) -> float:
    cum_negatives, cum_positives = (
        _cumulative_counts(
            raw_score_histogram(ranker, labelled_df.filter(F.col("quality") == quality))
        )
        for quality in (0, 1)
    )
    if not cum_negatives[-1]:
        return 0.0
    best_edges = np.flatnonzero(
        cum_negatives - cum_positives == (cum_negatives - cum_positives).max()
    )
    return (
        _cumulative_counts(corpus_histogram)[best_edges[len(best_edges) // 2]]
        / corpus_histogram.sum()
    )


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights to winner-minus-loser features using Newton's method."""
    weights = np.zeros(FEATURE_COUNT)
    if not len(differences):
        return weights
    scales = np.sqrt(np.mean(differences**2, axis=0)) + 0.05
    scaled_diffs = differences / scales
    for _ in range(NEWTON_STEPS):
        error_probs = (1 - np.tanh(scaled_diffs @ weights / 2)) / 2
        gradient = (
            scaled_diffs.T @ error_probs / len(scaled_diffs) - L2_PENALTY * weights
        )
        hessian = (
            (scaled_diffs.T * error_probs * (1 - error_probs))
            @ scaled_diffs
            / len(scaled_diffs)
        )
        weights += np.linalg.solve(
            hessian + L2_PENALTY * np.eye(FEATURE_COUNT), gradient
        )
    return weights / scales
