"""A text quality classifier trained with positive-unlabelled (PU) learning.

No negative examples are needed. Unlabelled text is a mixture of positives (high quality) and
negatives. Given an estimate of the positive class prior, the loss on negatives is the loss on all
text minus the contribution of positives, estimated from trusted examples. The classifier minimises
this unbiased risk estimate with a non-negativity correction (Kiryo et al. 2017).

No rows are sampled. Spark aggregates all rows into the cells of a feature grid, and the model is
fitted on those weighted cells, of which there are at most 3 ** len(FEATURES).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from tillbook.llm.joins import skew_aware_join
from tillbook.llm.tasks import map_texts, to_struct_array
from tillbook.llm.text_features import FEATURES, extract_features
from tillbook.sources.scratch import materialize, scratch_scope

MIN_SCORE = 0.3
TRAINING_STEPS = 600
LEARNING_RATE = 0.1
# L2 penalty strength as an equivalent number of trusted texts, so it weakens as more are added.
PENALTY_TEXTS = 1.0
MIN_PENALTY = 1e-4
# Floor on the standard deviation, so that scaling doesn't amplify near-constant features.
MIN_STDDEV = 0.02
# Failure probability of the confidence bound used to select the class prior estimate.
PRIOR_RISK = 0.1


class FeatureCells(NamedTuple):
    """Per-cell aggregates: mean feature values, trusted text count and total text count."""

    features: np.ndarray
    trusted: np.ndarray
    unlabelled: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over FEATURES, with the estimated positive class prior of its corpus."""

    weights: np.ndarray
    intercept: float
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if null, empty or blank."""
        return map_texts(text, lambda: self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        scores = _sigmoid(extract_features(texts) @ self.weights + self.intercept)
        has_content = pc.match_substring_regex(texts, r"[^\s\v\pZ]")
        return pc.if_else(has_content, scores, 0.0)


def fit_quality_model(documents: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    """Fit a model on (`doc_id`, `text`) rows, using `trusted_ids` as the positive examples.

    The unlabelled set contains every row, including trusted rows and duplicates. Null, duplicate
    and unmatched trusted ids have no effect. If there are no trusted texts, as with an empty input,
    the result is a constant model that scores every non-blank text 0.5.
    """
    with scratch_scope():
        features_df = materialize(_extract_features(documents))
        moments = features_df.agg(
            *map(avg, FEATURES), *map(stddev_pop, FEATURES)
        ).first()
        # Round so that Spark's floating-point summation order doesn't affect the model.
        mean, stddev = np.array(moments, float).round(9).reshape(2, -1)
        trusted_df = materialize(
            trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
        )
        training_df = skew_aware_join(
            features_df, trusted_df, "doc_id", FEATURES[0], "left"
        )
        cells = _aggregate_into_cells(
            training_df, np.nan_to_num(mean), np.nan_to_num(stddev)
        )
    if not cells.trusted.any():
        return QualityModel(np.zeros(len(FEATURES)), 0.0, 1.0)

    stddev = np.maximum(stddev, MIN_STDDEV)
    design_matrix = np.column_stack(
        [(cells.features - mean) / stddev, np.ones(len(cells.features))]
    )
    cells = cells._replace(features=design_matrix)
    prior = estimate_prior(cells)
    *weights, intercept = minimise_risk(cells, prior)
    return QualityModel(
        weights / stddev, float(intercept - weights / stddev @ mean), prior
    )


def estimate_prior(cells: FeatureCells) -> float:
    """Estimate the positive class prior using Best Bin Estimation (Garg et al. 2021).

    A preliminary trusted-versus-unlabelled classifier ranks the texts. The top bin is assumed to
    contain only positives, so its fraction of the unlabelled texts equals the prior times its
    fraction of the trusted texts. The cutoff minimises the upper confidence bound on that ratio.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_loss = _compute_logistic_loss(cells.features, cells.trusted, weights)
        return (
            positive_loss.slope
            + _compute_logistic_loss(-cells.features, cells.unlabelled, weights).slope
        )

    order = np.argsort(-cells.features @ _minimise_with_adam(compute_gradient, cells))
    trusted_frac, unlabelled_frac = (
        counts[order].cumsum() / counts.sum() for counts in cells[1:]
    )
    error_bound = sum(
        math.sqrt(math.log(4 / PRIOR_RISK) / (2 * counts.sum())) for counts in cells[1:]
    )
    cutoff = np.argmax(trusted_frac / (unlabelled_frac + error_bound))
    return float(min(unlabelled_frac[cutoff] / trusted_frac[cutoff], 1))


def minimise_risk(cells: FeatureCells, prior: float) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the convex logistic loss."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_gradient = (
            prior * _compute_logistic_loss(cells.features, cells.trusted, weights).slope
        )
        trusted_neg_loss = _compute_logistic_loss(
            -cells.features, cells.trusted, weights
        )
        unlabelled_neg_loss = _compute_logistic_loss(
            -cells.features, cells.unlabelled, weights
        )
        if unlabelled_neg_loss.value <= prior * trusted_neg_loss.value:
            return positive_gradient
        return (
            positive_gradient
            + unlabelled_neg_loss.slope
            - prior * trusted_neg_loss.slope
        )

    return _minimise_with_adam(compute_gradient, cells)


def _extract_features(documents: DataFrame) -> DataFrame:
    def extract_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **dict(zip(FEATURES, extract_features(texts).T.astype(np.float32)))
        )

    features = map_texts(
        col("text"), lambda: extract_batch, ", ".join(f"{n} float" for n in FEATURES)
    )
    return documents.select("doc_id", features.alias("measured")).select(
        "doc_id", "measured.*"
    )


def _aggregate_into_cells(
    df: DataFrame, mean: np.ndarray, stddev: np.ndarray
) -> FeatureCells:
    """Aggregate rows by binning each feature as below, within or above its mean +/- one stddev."""
    bin_ids = [
        (col(name) > mu - sigma).cast("int") + (col(name) > mu + sigma).cast("int")
        for name, mu, sigma in zip(FEATURES, mean.tolist(), stddev.tolist())
    ]
    cells = (
        df.groupBy(sum(bin_id * 3**i for i, bin_id in enumerate(bin_ids)).alias("cell"))
        .agg(
            *(avg(name).alias(name) for name in FEATURES),
            count("trusted").alias("trusted"),
            count("*").alias("unlabelled"),
        )
        .toArrow()
        .sort_by("cell")
    )
    features = np.column_stack([cells[name].to_numpy() for name in FEATURES]).round(9)
    return FeatureCells(
        features, cells["trusted"].to_numpy(), cells["unlabelled"].to_numpy()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class _Loss(NamedTuple):
    value: float
    slope: np.ndarray


def _compute_logistic_loss(
    features: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> _Loss:
    """Return the mean positive-label loss and gradient. Negate `features` for negative labels."""
    margins = features @ weights
    fractions = counts / counts.sum()
    return _Loss(
        fractions @ np.logaddexp(0, -margins),
        -(fractions * _sigmoid(-margins)) @ features,
    )


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], cells: FeatureCells
) -> np.ndarray:
    """Run Adam with learning rate decay and an L2 penalty on all but the last (intercept) weight."""
    weights, first_moment, second_moment = np.zeros((3, cells.features.shape[1]))
    l2_penalty = np.full(
        len(weights), max(PENALTY_TEXTS / cells.trusted.sum(), MIN_PENALTY)
    )
    l2_penalty[-1] = 0
    for step in range(1, TRAINING_STEPS + 1):
        gradient = gradient_fn(weights) + l2_penalty * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    return weights
