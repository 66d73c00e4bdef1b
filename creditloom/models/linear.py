"""Linear models on ``features``, fitted from Gram matrices that Spark aggregates over all rows.

These matrices grow quadratically with the number of features, so very wide vectors fall back to MLlib's gradient-based
solvers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    stddev,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from creditloom.functions.numbers import sigmoid
from creditloom.models.matrices import iter_matrices
from creditloom.models.network import Layer, forward
from creditloom.models.partials import tree_aggregate
from creditloom.sources.workspace import stage

MAX_SUMMED_WIDTH = 512
TOLERANCE = 1e-10


class SingleClassError(ValueError):
    """Raised when the training labels do not contain both classes."""


@dataclass(frozen=True, eq=False)
class LogisticModel:
    coefficients: np.ndarray
    intercept: float
    iterations: int
    objective: float

    @property
    def layers(self) -> list[Layer]:
        """The model as a network without hidden layers."""
        return [Layer(self.coefficients[None, :], np.array([self.intercept]))]

    def probability(self, features: Column | str = "features") -> Column:
        return sigmoid(forward(features, self.layers)[0])


def fit_logistic(
    examples: DataFrame, label: str, width: int, max_iterations: int = 200
) -> LogisticModel:
    """Fit a logistic regression by minimizing total log loss plus half the squared L2 norm of the coefficients.

    The intercept is not regularized. Newton's method converges in about seven passes over the stored rows, versus
    around a hundred for gradient methods. It also converges tightly enough that the fit is independent of partitioning.
    """
    num_rows, num_positives = examples.agg(count("*"), F.sum(label)).first()
    if not 0 < (num_positives or 0) < num_rows:
        raise SingleClassError(
            f"Cannot fit a logistic model: {label} must take both the values 0 and 1"
        )
    if width > MAX_SUMMED_WIDTH:
        params = {
            "regParam": 1 / num_rows,
            "standardization": False,
            "maxIter": max_iterations,
            "tol": TOLERANCE,
        }
        model = LogisticRegression(labelCol=label, **params).fit(
            _to_mllib_vectors(examples, label, width)
        )
        history = model.summary.objectiveHistory
        return LogisticModel(
            model.coefficients.toArray(),
            model.intercept,
            len(history) - 1,
            num_rows * history[-1],
        )

    design_df = _build_design_matrix(examples, label)
    penalty = np.append(np.ones(width), 0)
    weights = np.append(
        np.zeros(width), np.log(num_positives / (num_rows - num_positives))
    )
    objective, step = np.inf, np.zeros(width + 1)
    for iteration in range(1, max_iterations + 1):
        trial_weights = weights - step
        loss, gradient, hessian = _sum_terms(
            design_df, width, _log_loss_terms(trial_weights)
        )
        loss = loss + penalty @ trial_weights**2 / 2
        gradient = gradient + penalty * trial_weights
        if loss > objective:
            step /= 2
            continue
        weights, objective = trial_weights, loss
        step = np.linalg.solve(hessian + np.diag(penalty), gradient)
        if gradient @ step <= TOLERANCE * objective:
            break
    return LogisticModel(weights[:-1], float(weights[-1]), iteration, float(objective))


def out_of_fold_regression(
    examples: DataFrame, label: str, fold: str, folds: int, width: int, penalty: float
) -> Column:
    """Return each row's out-of-fold prediction from a ridge regression fitted on all other folds."""
    fit = _fit_ridge_normal_equations if width <= MAX_SUMMED_WIDTH else _fit_ridge_mllib
    weights = fit(examples, label, fold, folds, width, penalty)
    return get(forward("features", [Layer(weights[:, :-1], weights[:, -1])]), col(fold))


def _fit_ridge_normal_equations(
    examples: DataFrame, label: str, fold: str, folds: int, width: int, penalty: float
) -> np.ndarray:
    """Fit all ridge models in one pass by subtracting each held-out fold's Gram matrix from the total."""

    def compute_gram_matrices(rows: np.ndarray) -> tuple[np.ndarray]:
        fold_matrices = (rows[rows[:, -1] == fold_id, :-1] for fold_id in range(folds))
        return (np.stack([matrix.T @ matrix for matrix in fold_matrices]),)

    (fold_grams,) = _sum_terms(
        _build_design_matrix(examples, label, fold), width, compute_gram_matrices
    ) or compute_gram_matrices(np.zeros((0, width + 3)))
    train_grams = fold_grams.sum(axis=0) - fold_grams
    # The intercept's penalty only keeps the system solvable when the other folds are empty.
    penalty_matrix = np.diag(np.append(np.full(width, penalty), 1e-9))
    return np.linalg.solve(
        train_grams[:, :-1, :-1] + penalty_matrix, train_grams[:, :-1, -1:]
    )[:, :, 0]


def _fit_ridge_mllib(
    examples: DataFrame, label: str, fold: str, folds: int, width: int, penalty: float
) -> np.ndarray:
    weights = []
    for fold_id in range(folds):
        train_df = examples.where(col(fold) != fold_id)
        # MLlib uses the mean loss and divides its penalty by the label's standard deviation.
        scale = train_df.agg(stddev(label) / count("*")).first()[0]
        params = {
            "regParam": penalty * scale,
            "standardization": False,
            "solver": "l-bfgs",
            "tol": TOLERANCE,
        }
        model = LinearRegression(labelCol=label, **params).fit(
            _to_mllib_vectors(train_df, label, width)
        )
        weights.append([*model.coefficients.toArray(), model.intercept])
    return np.array(weights)


def _to_mllib_vectors(examples: DataFrame, label: str, width: int) -> DataFrame:
    """Convert ``features`` to MLlib vectors, filling nulls with 0. Sparse vectors stay sparse."""

    def fill_nulls(column_name: str) -> Column:
        return transform(column_name, lambda value: coalesce(value, lit(0.0)))

    if isinstance(examples.schema["features"].dataType, ArrayType):
        return examples.select(
            array_to_vector(fill_nulls("features")).alias("features"), label
        )
    # No column function builds a sparse vector, so write its four fields as a Parquet struct and read it as VectorUDT.
    fields = {
        "type": lit(0).cast("byte"),
        "size": lit(width),
        "indices": col("features.positions"),
    }
    vector = struct(
        *(field.alias(name) for name, field in fields.items()),
        fill_nulls("features.values").alias("values"),
    )
    schema = StructType([StructField("features", VectorUDT()), examples.schema[label]])
    return stage(examples.select(vector.alias("features"), label), read_as=schema)


def _build_design_matrix(examples: DataFrame, *extra_columns: str) -> DataFrame:
    return examples.select("features", lit(1).alias("intercept"), *extra_columns)


def _log_loss_terms(weights: np.ndarray):
    def compute_terms(rows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        features, label = rows[:, :-1], rows[:, -1]
        logit = features @ weights
        softplus = np.logaddexp(0, logit)
        probability = np.exp(logit - softplus)
        weighted = features * np.sqrt(probability * (1 - probability))[:, None]
        return (
            (softplus - label * logit).sum(),
            (probability - label) @ features,
            weighted.T @ weighted,
        )

    return compute_terms


def _sum_terms(design_df: DataFrame, width: int, terms_fn) -> tuple | None:
    """Apply ``terms_fn`` to each matrix of rows and sum the tuples element-wise. Return None for empty input."""

    def sum_tuples(tuples):
        total = None
        for addend in tuples:
            total = addend if total is None else tuple(map(np.add, total, addend))
        return total

    def sum_partition(_, batches):
        yield 0, sum_tuples(
            terms_fn(rows)
            for batch in batches
            for rows in iter_matrices(batch.columns, width)
        )

    return tree_aggregate(design_df, [sum_partition], 1, sum_tuples).get(0)
