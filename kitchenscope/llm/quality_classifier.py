"""A quality classifier trained by positive-unlabelled (PU) learning from trusted documents.

With `prior` as the fraction of good text, the negative-class risk is the risk on the corpus minus
`prior` times the risk on the trusted documents. Clamping this estimate at zero prevents overfitting
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The prior
comes from the best-bin estimator (Garg et al., "Mixture Proportion Estimation and PU Learning",
2021).

Texts are read once to build a compact, checkpointed feature table. Each Newton step is one full
scan of that table and returns only small matrices.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import named
from kitchenscope.llm.batches import make_batched_udf, to_valid_utf8
from kitchenscope.llm.examples import MAX_EXAMPLES, sample_labels
from kitchenscope.llm.tables import write_checkpoint
from kitchenscope.llm.text_features import FEATURES, text_features
from kitchenscope.models.matrix_sums import sum_matrices

_NUM_WEIGHTS = 1 + 2 * len(FEATURES)
# Ridge penalties, each divided by the number of trusted documents. The ranking model that estimates
# the prior is regularised much more strongly, because overfitting biases the prior downwards.
_PENALTY, _RANKING_PENALTY = 2.0, 1000.0
_MIN_SPREAD = 0.01
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-5
_BINS = 400


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation above or below its trusted range."""

    centre: tuple[float, ...] = (0.0,) * len(FEATURES)
    spread: tuple[float, ...] = (1.0,) * len(FEATURES)
    weights: tuple[float, ...] = (0.0,) * _NUM_WEIGHTS
    prior: float = 0.5

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and `score`, the probability that its text is good."""
        return self._scored(_features(docs, id_column, text_column), id_column)

    def _scored(self, features: DataFrame, id_column: str) -> DataFrame:
        def apply_weight(value: Column, i: Column) -> Column:
            z_score = (value - F.lit(list(self.centre))[i]) / F.lit(list(self.spread))[
                i
            ]
            weight_offset = F.when(z_score < 0, 1 + len(FEATURES)).otherwise(1)
            log_deviation = F.log(F.greatest(F.abs(z_score), F.lit(1)))
            return F.lit(list(self.weights))[i + weight_offset] * log_deviation

        terms = F.transform("features", apply_weight)
        margin = F.aggregate(terms, F.lit(self.weights[0]), lambda acc, x: acc + x)
        return features.select("id", 1 / (1 + F.exp(-margin))).toDF(id_column, "score")

    def _design(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's design matrix and a boolean mask of its trusted rows."""
        values = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        z_scores = (values - self.centre) / self.spread
        log_deviations = np.log(np.maximum(np.hstack([z_scores, -z_scores]), 1))
        is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        return np.hstack([np.ones((len(batch), 1)), log_deviations]), is_trusted


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_trusted: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[QualityModel, DataFrame]:
    """Fit a model, and return it with the id and `score` of every row of `docs`.

    `trusted` lists ids of good documents, of which at most `max_trusted` are used; all of `docs`
    is the unlabelled set. `prior` is the fraction of good text, and is estimated if omitted.

    Null texts are scored as empty strings. Null ids are never trusted. Duplicate rows are each
    returned and counted, and other columns are ignored. If no document is trusted, every score is
    0.5. Empty input returns no rows.
    """
    if prior is not None and not 0 < prior <= 1:
        raise InputError("the share of good text must lie above 0 and be at most 1")
    trusted_sample = sample_labels(trusted, id_column, F.lit(True), max_trusted)
    labelled = _features(docs, id_column, text_column).join(
        trusted_sample.lookup, "id", "left"
    )
    labelled = labelled.select(
        "id", "features", F.col("label").isNotNull().alias("trusted")
    )
    trusted_values = [
        F.when(F.col("trusted"), F.col("features")[i]) for i in range(len(FEATURES))
    ]
    table = write_checkpoint(
        labelled,
        trusted=F.count_if("trusted"),
        centre=F.array(*map(F.avg, trusted_values)),
        spread=F.array(
            *(F.stddev_pop(value) + _MIN_SPREAD for value in trusted_values)
        ),
    )
    model = QualityModel()
    if table.measures["trusted"]:
        scale = tuple(table.measures["centre"]), tuple(table.measures["spread"])
        risks = _LogisticRisks(
            table.rows, QualityModel(*scale), table.measures["trusted"], table.count
        )
        if prior is None:
            ranking_weights = _minimize(
                risks.of_telling_apart, _RANKING_PENALTY / risks.n_trusted
            )
            prior = risks.best_bin_prior(ranking_weights)
        weights = _minimize(
            partial(risks.non_negative, prior=prior), _PENALTY / risks.n_trusted
        )
        model = QualityModel(*scale, tuple(weights.tolist()), prior)
    return model, model._scored(table.rows, id_column)


@dataclass(frozen=True)
class _LogisticRisks:
    """Empirical risks under logistic loss, each packed as a [Hessian | gradient | value] matrix.

    An objective is the maximum of two such convex risks.
    """

    table: DataFrame
    scale: QualityModel
    n_trusted: int
    n_all: int

    def of_telling_apart(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-versus-unlabelled risk. Minimising it ranks good text first."""
        positive_loss, _, unlabelled_loss = self._mean_losses(weights)
        return positive_loss + unlabelled_loss, positive_loss + unlabelled_loss

    def non_negative(
        self, weights: np.ndarray, prior: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class risk, and its sum with the unbiased negative-class risk."""
        positive_loss, positive_as_negative_loss, unlabelled_loss = self._mean_losses(
            weights
        )
        positive_risk = prior * positive_loss
        return (
            positive_risk,
            positive_risk + unlabelled_loss - prior * positive_as_negative_loss,
        )

    def best_bin_prior(self, weights: np.ndarray) -> float:
        """Estimate the prior as the ratio of corpus to trusted fractions above a score threshold.

        The threshold is chosen to minimise the ratio's upper confidence bound.
        """
        build_design_matrix = self.scale._design

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            inputs, is_trusted = build_design_matrix(batch)
            bins = np.minimum(_sigmoid(-inputs @ weights) * _BINS, _BINS - 1).astype(
                int
            )
            return np.array(
                [np.bincount(b, minlength=_BINS) for b in (bins[is_trusted], bins)]
            )

        sizes = np.array([[self.n_trusted], [self.n_all]])
        cdfs = (
            sum_matrices(self._inputs(), compute_histograms, (2, _BINS)).cumsum(axis=1)
            / sizes
        )
        trusted_cdf, corpus_cdf = cdfs[:, cdfs[0] > 0]
        uncertainty = np.sqrt(math.log(40) / (2 * sizes)).sum()
        best_bin = np.argmin((corpus_cdf + uncertainty) / trusted_cdf)
        return min(float(corpus_cdf[best_bin] / trusted_cdf[best_bin]), 1.0)

    def _inputs(self) -> DataFrame:
        return self.table.select("features", "trusted")

    def _mean_losses(self, weights: np.ndarray) -> list[np.ndarray]:
        build_design_matrix = self.scale._design

        def compute_losses(batch: pa.RecordBatch) -> np.ndarray:
            inputs, is_trusted = build_design_matrix(batch)
            cases = (-inputs[is_trusted], inputs[is_trusted], inputs)
            return np.vstack([_negative_class_loss(case, weights) for case in cases])

        sums = np.vsplit(
            sum_matrices(
                self._inputs(), compute_losses, (3 * _NUM_WEIGHTS, _NUM_WEIGHTS + 2)
            ),
            3,
        )
        return [
            sums[0] / self.n_trusted,
            sums[1] / self.n_trusted,
            sums[2] / self.n_all,
        ]


def _features(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    features = make_batched_udf(lambda: text_features, "array<double>")(
        to_valid_utf8(text_column)
    )
    return docs.select(named(id_column).alias("id"), features.alias("features"))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _negative_class_loss(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    margin = inputs @ weights
    probs = _sigmoid(margin)
    loss = np.full(_NUM_WEIGHTS, np.logaddexp(0, margin).sum())
    return np.column_stack(
        [(inputs.T * probs * (1 - probs)) @ inputs, probs @ inputs, loss]
    )


def _minimize(objective: Callable[[np.ndarray], tuple], penalty: float) -> np.ndarray:
    """Minimise the maximum of two risks plus a ridge penalty, using damped Newton steps."""
    weights = np.zeros(_NUM_WEIGHTS)
    step = np.zeros(_NUM_WEIGHTS)
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        trial = weights + step
        ridge = np.column_stack(
            [np.eye(_NUM_WEIGHTS), trial, np.full(_NUM_WEIGHTS, trial @ trial / 2)]
        )
        risks = [risk + penalty * ridge for risk in objective(trial)]
        loss = max(risk[0, -1] for risk in risks)
        if loss > best_loss:
            step = step / 4
            continue
        weights, best_loss = trial, loss
        step, predicted_loss = _newton_step(*risks)
        if best_loss - predicted_loss < _TOLERANCE:
            break
    return weights


def _newton_step(risk_a: np.ndarray, risk_b: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratic models, and its predicted loss.

    By duality, the step minimises the convex combination at which the two models are equal. The
    mixing weight is found by bisection.
    """
    low, high = 0.0, 1.0
    for _ in range(40):
        alpha = (low + high) / 2
        combined = (1 - alpha) * risk_a + alpha * risk_b
        step = -np.linalg.solve(combined[:, :-2], combined[:, -2])
        losses = [
            r[0, -1] + step @ (r[:, -2] + r[:, :-2] @ step / 2)
            for r in (risk_a, risk_b)
        ]
        low, high = (alpha, high) if losses[1] > losses[0] else (low, alpha)
    return step, max(losses)
