"""Generalised linear models, fitted with MLlib and applied as native column expressions."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.session import pinned, scratch_scope
from lendsight.sources.files import replacing
from lendsight.sources.tables import create_local_df

INTERCEPT = "intercept"

_FIT_SCHEMA = "feature string, coefficient double, observations bigint"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearFit:
    """Fitted coefficients keyed by feature name, on the original feature scale."""

    coefficients: Mapping[str, float]
    observations: int

    @classmethod
    def train(cls, train_df: DataFrame, family: str, reg_param: float = 0.0) -> Self:
        """Fit ``label`` to all other columns; a row can stand for the mean of ``count`` rows.

        Reweighted least squares needs a handful of passes where gradient methods need dozens.
        Features are fitted in units of their largest value, so that no finite one overflows.
        """
        features = [name for name in train_df.columns if name not in ("label", "count")]
        if "count" not in train_df.columns:
            train_df = train_df.withColumn("count", F.lit(1))
        regression = GeneralizedLinearRegression(
            family=family, weightCol="count", regParam=reg_param
        )
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        with scratch_scope(train_df.sparkSession):
            train_df = pinned(train_df)
            scale_exprs = (
                F.greatest(F.max(F.abs(name)), F.lit(1.0)) for name in features
            )
            observations, *scales = train_df.agg(F.sum("count"), *scale_exprs).first()
            if not observations:
                _log.warning("no rows to learn from; all coefficients are zero")
                return cls(dict.fromkeys([INTERCEPT, *features], 0.0), 0)
            scaled = {
                name: F.col(name) / scale
                for name, scale in zip(features, scales, strict=True)
            }
            model = regression.fit(assembler.transform(train_df.withColumns(scaled)))
        if model.summary.numIterations >= regression.getMaxIter():
            _log.warning(
                "the fit did not settle; the features may separate the labels perfectly"
            )
        coefficients = model.coefficients.toArray() / scales
        # Round to 10 significant digits, as further digits depend on task completion order.
        rounded = (float(f"{value:.10g}") for value in [model.intercept, *coefficients])
        return cls(dict(zip([INTERCEPT, *features], rounded)), observations)

    def predictor(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor: the intercept plus each feature times its coefficient."""
        terms = (self.coefficients[name] * value for name, value in features.items())
        return sum(terms, F.lit(self.coefficients[INTERCEPT]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table with one row per feature, overwriting ``path``."""
        with replacing(self.as_table(spark), path, "model") as writer:
            writer.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        rows = spark.read.schema(_FIT_SCHEMA).parquet(path).collect()
        return cls({row.feature: row.coefficient for row in rows}, rows[0].observations)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one row per feature."""
        rows = [
            (name, value, self.observations)
            for name, value in self.coefficients.items()
        ]
        return create_local_df(spark, rows, _FIT_SCHEMA)


def to_feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to named double columns for a ``select`` or ``groupBy``."""
    return [value.cast("double").alias(name) for name, value in features.items()]
