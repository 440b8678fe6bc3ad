"""Linear models over lists of text features, trained and applied with MLlib."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_HASHED_FEATURES = 1 << 16

# Standardisation is disabled so that regularisation shrinks the coefficients of rare features.
SOLVER_PARAMS = {"maxIter": 25, "tol": 1e-4, "standardization": False}

# Regularisation strength, in rows: its effect decreases as the training set grows.
REGULARIZATION_ROWS = 10.0


def train_classifier(train_df: DataFrame, path: str) -> None:
    """Fit and save a logistic regression of ``label`` on ``terms``; predict 0.5 if no data."""
    _train(train_df, path, LogisticRegression, fallback=0.5)


def train_regressor(train_df: DataFrame, path: str) -> None:
    """Fit and save a linear regression of ``label`` on ``terms``; predict 0 if no data."""
    _train(train_df, path, LinearRegression, fallback=0.0)


def score(df: DataFrame, path: str) -> DataFrame:
    """Add an ``estimate`` column with predictions from the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(_hash_features(df))
    is_classifier = "probability" in scored.columns
    estimate = (
        vector_to_array(F.col("probability"))[1]
        if is_classifier
        else F.col("prediction")
    )
    return scored.select(*df.columns, estimate.alias("estimate"))


def _train(
    train_df: DataFrame,
    path: str,
    estimator_cls: Callable[..., Estimator],
    fallback: float,
) -> None:
    num_rows, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        constant = min_label if num_rows else fallback
        model = SQLTransformer(
            statement=f"SELECT *, {constant!r}D AS prediction FROM __THIS__"
        )
    else:
        model = estimator_cls(
            regParam=REGULARIZATION_ROWS / num_rows, **SOLVER_PARAMS
        ).fit(_hash_features(train_df))
    PipelineModel([model]).save(path)


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    ).transform(df)
