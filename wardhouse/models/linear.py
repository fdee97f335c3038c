"""Ridge and logistic regression with feature hashing.

Feature hashing avoids a pass to collect categories and handles null or unseen values. Fitting
solves normal equations whose size is fixed by the number of hash buckets, so each iteration takes
one pass over the data regardless of the row count.
"""

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_by_name

HASH_BUCKETS = 512

# Clip log-scale predictions so that amounts stay finite and positive for any input.
_MAX_LOG_VALUE = 40.0


@dataclass(frozen=True, kw_only=True)
class LinearModel:
    """Base model over numeric SQL expressions of roughly unit scale and categorical columns."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    penalty: float

    def _features(self, df: DataFrame) -> DataFrame:
        numeric_cols = {
            f"_number_{index}": F.expr(f"coalesce(double({expression}), 0D)")
            for index, expression in enumerate(self.numbers)
        }
        hasher = FeatureHasher(
            inputCols=list(self.categories),
            categoricalCols=list(self.categories),
            outputCol="_hashed",
            numFeatures=HASH_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_hashed"], outputCol="features"
        )
        assembled = assembler.transform(hasher.transform(df.withColumns(numeric_cols)))
        return assembled.drop(*numeric_cols, "_hashed")

    def _fit(self, df: DataFrame, label: Column, family: str, path: str) -> None:
        # Two low-weight dummy rows keep the fit well defined for empty input or a constant label.
        dummy_df = df.sparkSession.range(2, numPartitions=1)
        train_df = union_by_name(
            [
                df.withColumns({"label": label, "weight": F.lit(1.0)}),
                dummy_df.selectExpr("double(id) AS label", "0.01D AS weight"),
            ]
        )
        regression = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            regParam=self.penalty,
            maxIter=10,
            tol=1e-2,
        )
        regression.fit(self._features(train_df)).save(path)

    def _predict(self, df: DataFrame, path: str) -> DataFrame:
        model = GeneralizedLinearRegressionModel.load(path)
        return model.transform(self._features(df)).drop("features")


class AmountModel(LinearModel):
    """Predicts a positive amount on a log scale, so that errors are relative."""

    def fit(self, df: DataFrame, label_col: str, path: str) -> None:
        """Train on ``df``, whose ``label_col`` must be positive, and save the model to ``path``."""
        self._fit(df, F.log(label_col), "gaussian", path)

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add a ``prediction`` column using the model saved at ``path``."""
        clipped_amount = (
            f"exp(least(greatest(prediction, -{_MAX_LOG_VALUE}), {_MAX_LOG_VALUE}))"
        )
        return self._predict(df, path).withColumn("prediction", F.expr(clipped_amount))


class RiskModel(LinearModel):
    """Predicts the probability of a binary outcome."""

    def fit(self, df: DataFrame, label_col: str, path: str) -> None:
        """Train on ``df``, which is scanned several times, and save the model to ``path``."""
        self._fit(df, F.col(label_col).cast("double"), "binomial", path)

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add a ``prediction`` column using the model saved at ``path``."""
        return self._predict(df, path)
