"""The price regressor as a ``pyspark.ml`` stage, for use in a ``Pipeline`` or with Spark ML hyperparameter tuning."""

import json
from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.learning.examples import filter_complete_examples
from priceloom.learning.model import PriceModel
from priceloom.learning.scoring import PREDICTION_COL, predict
from priceloom.learning.training import TrainingSettings, fit_model
from priceloom.runtime.scratch import materialize, temporary_tables
from priceloom.schemas import EXAMPLE_COLUMNS, FEATURES, LABEL


class PriceRegressorModel(
    Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted price regressor. ``transform`` adds the unclamped prediction, or null if a feature is missing."""

    network = Param(
        Params._dummy(),
        "network",
        "weights and statistics, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(inputCols=list(FEATURES), predictionCol=PREDICTION_COL)
        self._set(**params)

    @property
    def model(self) -> PriceModel:
        """The underlying `PriceModel`, as saved by the model store."""
        return PriceModel(**json.loads(self.getOrDefault(self.network)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(
            dataset, self.model, self.getPredictionCol(), self.getInputCols()
        )


class PriceRegressor(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasStepSize,
    HasRegParam,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that trains the network on rows whose six ``inputCols`` and ``labelCol`` are all finite.

    ``maxIter`` is the number of steps, ``stepSize`` the learning rate and ``regParam`` the L1 regularization strength.
    """

    batchSize = Param(
        Params._dummy(), "batchSize", "examples per step", TypeConverters.toInt
    )

    def __init__(self, **params: Any):
        super().__init__()
        defaults = TrainingSettings()
        self._setDefault(
            inputCols=list(FEATURES),
            labelCol=LABEL,
            predictionCol=PREDICTION_COL,
            maxIter=defaults.steps,
            batchSize=defaults.batch_size,
            stepSize=defaults.learning_rate,
            regParam=defaults.l1_strength,
            seed=defaults.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> PriceRegressorModel:
        if len(self.getInputCols()) != len(FEATURES):
            raise ValueError(f"inputCols must name {len(FEATURES)} columns")
        settings = TrainingSettings(
            steps=self.getMaxIter(),
            batch_size=self.getOrDefault(self.batchSize),
            learning_rate=self.getStepSize(),
            l1_strength=self.getRegParam(),
            seed=self.getSeed(),
        )
        numeric_cols = [
            F.col(name).cast("double")
            for name in (*self.getInputCols(), self.getLabelCol())
        ]
        examples = filter_complete_examples(
            dataset.select(numeric_cols).toDF(*EXAMPLE_COLUMNS)
        )
        with temporary_tables():
            # Generated ids are nondeterministic, so materialize them to keep them stable.
            examples = materialize(
                examples.withColumn("example_id", F.monotonically_increasing_id())
            )
            model = fit_model(examples, examples, settings)
        return PriceRegressorModel(
            network=json.dumps(asdict(model)),
            inputCols=self.getInputCols(),
            predictionCol=self.getPredictionCol(),
        )
