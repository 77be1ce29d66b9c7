"""Bayesian ridge regression as an MLlib stage, for use in a ``Pipeline`` or with MLlib's tuning tools."""

from __future__ import annotations

import dataclasses
import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gazeloom.models.linear import LinearModel
from gazeloom.models.ridge import DEFAULT_SETTINGS, RidgeSettings, train_ridge
from gazeloom.models.scaling import Scaler
from gazeloom.names import FEATURES


class BayesianRidgeModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted Bayesian ridge model, including its feature scaler."""

    terms = Param(
        Params._dummy(),
        "terms",
        "the fitted linear model as JSON",
        TypeConverters.toString,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    @property
    def linear_model(self) -> LinearModel:
        """The deserialised linear model: coefficients, intercept, scaler and precisions."""
        fields = json.loads(self.getOrDefault(self.terms))
        return LinearModel(**{**fields, "scaler": Scaler(**fields["scaler"])})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), self.linear_model.prediction()
        )


class BayesianRidge(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Standardises the non-null ``inputCols`` and fits a Bayesian ridge model to ``labelCol`` in a single scan."""

    settings = Param(
        Params._dummy(),
        "settings",
        "the values of RidgeSettings, in order",
        TypeConverters.identity,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(inputCols=list(FEATURES), settings=DEFAULT_SETTINGS)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> BayesianRidgeModel:
        train_df = dataset.withColumn("label", col(self.getLabelCol()).cast("double"))
        model = train_ridge(
            train_df,
            self.getInputCols(),
            RidgeSettings(*self.getOrDefault(self.settings)),
        )
        if model is None:
            raise ValueError("There are no rows to fit a ridge on.")
        return BayesianRidgeModel(
            terms=json.dumps(dataclasses.asdict(model)),
            predictionCol=self.getPredictionCol(),
        )
