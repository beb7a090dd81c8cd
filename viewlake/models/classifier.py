"""Logistic regression on numeric feature columns."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_binary_classifier(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on a 0/1 label and return a probability expression that needs no UDF.

    Features must not be null. If the training data has fewer than two classes, no model is fitted
    and the Laplace-smoothed positive rate is returned.
    """
    n_rows, n_positive = train_df.agg(count("*"), count_if(col(label_col) == 1)).first()
    if n_positive in (0, n_rows):
        return lit((n_positive + 1) / (n_rows + 2))
    feature_cols = [feature.cast("double") for feature in features]
    vectors = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).alias("label"),
    )
    # With few features, iteratively reweighted least squares needs far fewer passes than a gradient method.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        vectors
    )
    log_odds = model.intercept + sum(
        float(weight) * column
        for weight, column in zip(model.coefficients, feature_cols)
    )
    return 1 / (1 + exp(-log_odds))
