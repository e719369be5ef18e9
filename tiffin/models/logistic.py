"""Logistic regression helpers for the binary classification models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def fit_logistic(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on rows with ``features`` and a ``label`` of 0 or 1.

    The mean feature vector is added to each class with weight 0.5 as a prior, so even single-class data can be fitted.
    """
    mean_features = train_df.agg(Summarizer.mean(col("features")).alias("features"))
    prior = mean_features.selectExpr(
        "features", "explode(array(0D, 1D)) AS label", "0.5D AS weight"
    )
    weighted = train_df.withColumn("weight", lit(1.0)).unionByName(prior)
    return LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(weighted)


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the positive-class probability to a DataFrame that has a ``features`` column."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
