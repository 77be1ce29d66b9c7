"""Linear models on standardised features, fitted from a :class:`QRFactor` and applied as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from gazeloom.models.factors import QRFactor
from gazeloom.models.scaling import Scaler, sql_double
from gazeloom.runtime import create_small_df

INTERCEPT = "intercept"
TERM_SCHEMA = (
    "place int, term string, coefficient double, feature_mean double, feature_std double,"
    " noise_precision double, weight_precision double, n_rows bigint"
)
# Singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-10


def scaler_from_factor(factor: QRFactor) -> Scaler:
    """Build a scaler from a factor's statistics, avoiding another pass over the data."""
    features = factor.columns[:-1]
    return Scaler(
        dict(zip(features, factor.mean.tolist())),
        dict(zip(features, factor.std.tolist())),
    )


@dataclass(frozen=True)
class LeastSquaresProblem:
    """A least-squares problem with centred, scaled features ``x`` and a centred label ``y``."""

    features: tuple[str, ...]
    scaler: Scaler
    n_rows: int
    x: np.ndarray
    y: np.ndarray
    x_mean: np.ndarray
    y_mean: float

    @classmethod
    def of(
        cls,
        factor: QRFactor,
        scaler: Scaler | None = None,
        features: Sequence[str] | None = None,
    ) -> LeastSquaresProblem:
        """Build a problem from a factor, by default using all its features scaled by its own statistics."""
        scaler = scaler or scaler_from_factor(factor)
        features = tuple(features or factor.columns[:-1])
        indices = [factor.columns.index(name) for name in features]
        inv_std = np.array(
            [1 / scaler.std[name] if scaler.std[name] else 0.0 for name in features]
        )
        x_mean = (
            factor.mean[indices] - [scaler.mean[name] for name in features]
        ) * inv_std
        centred = factor.centred
        return cls(
            features,
            scaler,
            factor.n_rows,
            centred[:, indices] * inv_std,
            centred[:, -1],
            x_mean,
            factor.mean[-1],
        )

    def intercept(self, weights: np.ndarray) -> np.ndarray:
        """Return the optimal intercept for a weight vector, or for each row of a weight matrix."""
        return self.y_mean - weights @ self.x_mean

    def mean_squared_error(
        self, weights: np.ndarray, intercept: np.ndarray | float
    ) -> np.ndarray:
        """Return the MSE on this data for a single model, or for one model per row of ``weights``."""
        residual_variance = (
            np.square(self.y - weights @ self.x.T).sum(axis=-1) / self.n_rows
        )
        return residual_variance + np.square(self.intercept(weights) - intercept)

    def model(self, weights: np.ndarray, **precisions: float) -> LinearModel:
        """Build a model with the given weights and their optimal intercept."""
        coefficients = dict(zip(self.features, weights.tolist()))
        return LinearModel(
            coefficients,
            float(self.intercept(weights)),
            self.scaler,
            self.n_rows,
            **precisions,
        )


@dataclass(frozen=True)
class LinearModel:
    """Coefficients of scaled features, bundled with the scaler so that the model takes unscaled input."""

    coefficients: dict[str, float]
    intercept: float
    scaler: Scaler
    n_rows: int
    noise_precision: float | None = None
    weight_precision: float | None = None

    def prediction(self) -> Column:
        """Return the predicted label as a column expression over the zero-filled features."""
        terms = [
            f"{sql_double(weight)} * {self.scaler.scaled_sql(name)}"
            for name, weight in self.coefficients.items()
        ]
        return expr(" + ".join([sql_double(self.intercept), *terms]))

    def mean_squared_error(self, factor: QRFactor) -> float:
        """Return the model's MSE on the rows summarised by ``factor``."""
        problem = LeastSquaresProblem.of(factor, self.scaler, list(self.coefficients))
        return float(
            problem.mean_squared_error(
                np.array(list(self.coefficients.values())), self.intercept
            )
        )

    def terms(self) -> list[dict]:
        """Return one :data:`TERM_SCHEMA` record per feature, plus one for the intercept."""
        return [
            {
                "place": index,
                "term": term,
                "coefficient": coefficient,
                "feature_mean": self.scaler.mean.get(term),
                "feature_std": self.scaler.std.get(term),
                "noise_precision": self.noise_precision,
                "weight_precision": self.weight_precision,
                "n_rows": self.n_rows,
            }
            for index, (term, coefficient) in enumerate(
                {**self.coefficients, INTERCEPT: self.intercept}.items()
            )
        ]


def model_to_frame(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Serialise a model to a DataFrame of terms for storage. The result is empty if ``model`` is None."""
    return create_small_df(spark, model.terms() if model else [], TERM_SCHEMA)


def model_from_frame(terms_df: DataFrame) -> LinearModel | None:
    """Deserialise a model written by :func:`model_to_frame`."""
    records = sorted(terms_df.collect(), key=lambda record: record.place)
    if not records:
        return None
    *features, intercept = records
    scaler = Scaler(
        {row.term: row.feature_mean for row in features},
        {row.term: row.feature_std for row in features},
    )
    coefficients = {row.term: row.coefficient for row in features}
    return LinearModel(
        coefficients,
        intercept.coefficient,
        scaler,
        intercept.n_rows,
        intercept.noise_precision,
        intercept.weight_precision,
    )


def least_squares(problem: LeastSquaresProblem) -> LinearModel:
    """Fit ordinary least squares, choosing the minimum-norm solution if the problem is rank-deficient."""
    return problem.model(np.linalg.lstsq(problem.x, problem.y, rcond=RANK_TOLERANCE)[0])
